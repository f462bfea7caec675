"""Tests for common-period scoring of many short statements against a multi-year statement."""

from datetime import date, timedelta

from pyspark.sql import functions as F

from ledgerloom.operators.overlap import score_in_common_period
from ledgerloom.plans.staging import local_table
from tests.support import to_sorted_tuples


def score_against_first_file(spark, days_by_file):
    rows = [
        (n, date(2022, 1, 1) + timedelta(d))
        for n, days in enumerate(days_by_file)
        for d in days
    ]
    transactions_df = local_table(spark, rows, "file_id long, txn_date date")
    transactions_df = transactions_df.withColumns(
        {"whole_amount": F.lit(-4), "norm_text": F.lit("coffe")}
    )
    pairs_df = spark.range(len(days_by_file)).selectExpr(
        "id AS search_id", "id AS file_id", "0L AS left_id", "id AS right_id"
    )
    scores_df = score_in_common_period(pairs_df, transactions_df)
    return sorted(to_sorted_tuples(scores_df, "file_id", "shared_keys", "union_keys"))


def test_scores_single_day_periods_and_periods_within_date_gaps(spark):
    days_by_file = [[0, 1, 10, 11], [1], [4, 6], [5, 10, 20], [30]]
    expected = [(0, 4, 4), (1, 1, 1), (2, 0, 2), (3, 1, 3), (4, 0, 0)]
    assert score_against_first_file(spark, days_by_file) == expected


def test_long_statement_does_not_cause_join_fan_out(spark, monkeypatch):
    df_class, joined_dfs = type(spark.range(0)), []
    original_join = df_class.join

    def join_spy(*args):
        joined_dfs.append(original_join(*args))
        return joined_dfs[-1]

    monkeypatch.setattr(df_class, "join", join_spy)
    scores = score_against_first_file(
        spark, [range(1000), *([n, n + 9] for n in range(1, 51))]
    )
    assert scores == [(0, 1000, 1000), *((n, 2, 10) for n in range(1, 51))]
    assert max(df.count() for df in joined_dfs) < 2000
