"""Small test cases with hand-computed results. All accounts and payees are synthetic."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import product
from string import ascii_lowercase

import pytest
from pyspark.sql import functions as F

from ledgerloom.models.spend_categories import predict_spend_categories
from ledgerloom.operators import sketches, spending
from ledgerloom.operators.exports import Exports, find_duplicate_exports
from ledgerloom.operators.statements import normalize
from ledgerloom.plans import tiles
from ledgerloom.plans.staging import local_table
from tests.support import create_input_df, to_sorted_tuples

DAY = date(2024, 1, 5)


def ledger(spark, *rows):
    """Create a single-ledger DataFrame from (date, amount string, description) tuples."""
    typed_rows = [
        ("l", n, day, Decimal(amount), text)
        for n, (day, amount, text) in enumerate(rows, 1)
    ]
    return create_input_df(spark, "ledger_rows", typed_rows)


def make_monthly_transactions(description, *amounts):
    return [
        (date(2023, month, 3), amount, description)
        for month, amount in enumerate(amounts, 1)
        if amount
    ]


def test_duplicate_exports_use_earliest_arrival_as_original(spark):
    files = [
        (
            file_id,
            "a.csv",
            name,
            None,
            None,
            "Date,Amount,Description",
            datetime(2024, 1, day),
        )
        for file_id, name, day in [(1, "late", 9), (2, "first", 5), (3, "tied", 5)]
    ]
    lines_df = create_input_df(
        spark, "export_lines", [(file_id, 1, ",1,a") for file_id in (1, 2, 3)]
    )
    exports = Exports(
        create_input_df(spark, "export_files", files),
        lines_df,
        create_input_df(spark, "sidecars"),
    )
    assert to_sorted_tuples(find_duplicate_exports(exports)) == [
        (1, "late", 2, "first", 1),
        (3, "tied", 2, "first", 1),
    ]


def test_detects_price_change_between_stable_periods(spark):
    prices = ["-10"] * 3 + ["-11", None] + ["-12.50"] * 3 + ["-12.50"] * 4
    rows = make_monthly_transactions("Velmo Gym 12", *prices) + [
        (date(2023, 9, 20), "-1", "VELMO GYM 13")
    ]
    assert to_sorted_tuples(
        spending.price_changes(normalize(ledger(spark, *rows, rows[0])), 3)
    ) == [("l", "velmo gym", date(2023, 3, 3), date(2023, 6, 3), 10, 12.5, 3, 3, 25)]


def test_missed_month_ends_recurring_payment(spark):
    ledger_df = normalize(
        ledger(
            spark,
            *make_monthly_transactions(
                "Rent", "-9.10", "-9.90", "-9", None, "-9", "-9"
            ),
        )
    )
    assert to_sorted_tuples(spending.recurring_payments(ledger_df, 3)) == [
        ("l", "rent", -9, date(2023, 1, 3), date(2023, 3, 3), 3, 3)
    ]


def test_flags_payments_beyond_ten_interquartile_ranges(spark):
    ledger_df = ledger(
        spark, *((DAY, amount, "x") for amount in ("-1", "-2", "-3", "-4", "-25", "99"))
    )
    assert to_sorted_tuples(
        spending.unusual_payments(ledger_df, 10), "amount", "size_limit"
    ) == [(-25, 24)]


def test_predicts_every_category_with_high_label_cardinality(spark):
    payees = [f"q{a}{b}k" for a, b in product(ascii_lowercase, repeat=2)][:200]
    days = [DAY, DAY + timedelta(1)]
    rows = [
        (1, n, day, -5.0, name, name)
        for n, (name, day) in enumerate(product(payees, days))
    ]
    predictions_df = predict_spend_categories(
        create_input_df(spark, "statement_rows", rows), days[1]
    )
    assert to_sorted_tuples(predictions_df, "description", "predicted_category") == [
        (n, n) for n in payees
    ]


def test_common_fee_band_produces_no_candidate_pairs(spark):
    rng = random.Random(1)
    rows = [(n, [0, *(rng.getrandbits(60) for _ in range(11))]) for n in range(2000)]
    rows.append((2000, [*rows[5][1][:2], *range(1, 11)]))
    collisions_df = sketches.find_band_collisions(
        local_table(spark, rows, "set_id long, bands array<long>")
    )
    assert to_sorted_tuples(collisions_df) == [(5, 2000)] * 2


def test_near_duplicate_recall_does_not_degrade_in_large_clusters(spark):
    # Any two statements in a cluster share eight keys and have one unique key each: Jaccard 0.8.
    num_clusters, cluster_size = 200, 40
    key_expr = f"if(id % 9 = 0, id, id div {9 * cluster_size} * {9 * cluster_size} + id % 9) AS whole_amount"
    df = spark.range(num_clusters * cluster_size * 9).selectExpr(
        "id div 9 AS file_id", key_expr
    )
    pairs_df = sketches.find_near_duplicates(
        df.withColumns({"txn_date": F.lit(DAY), "norm_text": F.lit("")})
    )
    assert (
        0.997
        <= pairs_df.count() / (num_clusters * cluster_size * (cluster_size - 1) / 2)
        <= 1
    )


@pytest.mark.parametrize("is_counted", [False, True])
def test_tiled_join_distributes_hot_key_across_partitions(
    spark, monkeypatch, is_counted
):
    monkeypatch.setattr(tiles, "TILE_ROWS", 10)
    df = local_table(spark, [(0, 100, n) for n in range(100)], "key int, n int, a int")
    join_inputs = df, df.toDF("key", "n", "b")
    if is_counted:
        pairs_df = tiles.tiled_join_with_counts(*join_inputs, "key", "n")
    else:
        pairs_df = tiles.tiled_join(*join_inputs, ["key", "n"])
    actual = to_sorted_tuples(pairs_df.select("a", "b", F.spark_partition_id()))
    assert [row[:2] for row in actual] == list(product(range(100), repeat=2))
    assert len({row[2] for row in actual}) >= 8
