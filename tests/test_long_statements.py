"""Tests for overlap scoring on skewed data, where one statement is far longer than the rest."""

import random
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators import overlap
from ledgerloom.plans import set_joins, staging
from ledgerloom.plans.owners import join_owners
from ledgerloom.plans.staging import local_table
from tests.support import to_sorted_tuples
from tests.work import get_max_task_row_fraction


def count_matches_by_search(left, right, max_days):
    right_to_left = {}

    def try_augment(left_day, visited):
        for right_day in right:
            if abs(left_day - right_day) <= max_days and right_day not in visited:
                visited.add(right_day)
                if right_day not in right_to_left or try_augment(
                    right_to_left[right_day], visited
                ):
                    right_to_left[right_day] = left_day
                    return True
        return False

    return sum(try_augment(left_day, set()) for left_day in left)


@pytest.mark.parametrize("max_days", [0, 3])
def test_date_tolerance_match_count_equals_maximum_bipartite_matching(spark, max_days):
    rng = random.Random(2)
    days_by_file = [
        rng.sample(range(90), size) for size in (1, 1, 2, 3, 4, 7, 8, 9, 16, 17, 33, 64)
    ]
    rows = [
        (n, date(2024, 1, 1) + timedelta(d))
        for n, days in enumerate(days_by_file)
        for d in days
    ]
    transactions_df = local_table(spark, rows, "file_id long, txn_date date")
    transactions_df = transactions_df.withColumns(
        {"whole_amount": F.lit(-4), "norm_text": F.lit("coffe")}
    )
    pairs_df = spark.range(144).selectExpr(
        "id AS search_id",
        "id % 12 AS file_id",
        "id div 12 AS left_id",
        "id % 12 AS right_id",
    )
    scores_df = overlap.score_with_date_tolerance(pairs_df, transactions_df, max_days)
    expected = [
        count_matches_by_search(left, right, max_days)
        for left in days_by_file
        for right in days_by_file
    ]
    assert to_sorted_tuples(scores_df, "search_id", "matched_keys") == list(
        enumerate(expected)
    )


def test_matching_single_day_avoids_linear_scan(spark, monkeypatch):
    original_get = F.get

    def guarded_get(days, index):
        return F.when(index.between(10, 400), F.raise_error("walked")).otherwise(
            original_get(days, index)
        )

    monkeypatch.setattr(F, "get", guarded_get)
    arrays_df = spark.range(1).selectExpr(
        "array(id + 990) AS few", "sequence(id, 999) AS many"
    )
    assert (
        arrays_df.select(
            overlap._max_matching_size(F.col("few"), F.col("many"), 3)
        ).first()[0]
        == 1
    )


def test_long_statement_join_is_distributed_across_tasks(at_scale, monkeypatch):
    joined_dfs = []

    def join_spy(*args, **kwargs):
        joined_dfs.append(join_owners(*args, **kwargs))
        return joined_dfs[-1]

    monkeypatch.setattr(set_joins, "join_owners", join_spy)
    members_df = at_scale.range(1010).selectExpr(
        "id div 1000 AS set_id", "id % 1000 AS member"
    )
    pairs_df = local_table(
        at_scale, [(0, 0), (0, 1), (1, 2)], "left_id int, right_id int"
    )
    shared_counts_df = set_joins.count_shared(
        set_joins.with_sizes(pairs_df, members_df), members_df
    )
    assert to_sorted_tuples(shared_counts_df, "left_id", "right_id", "shared") == [
        (0, 0, 1000),
        (0, 1, 10),
    ]
    assert get_max_task_row_fraction(joined_dfs[0]) < 0.3


def test_lookup_parallelism_scales_with_member_count(at_scale, monkeypatch):
    monkeypatch.setattr(staging, "MAX_HELD_ROWS", 200)
    at_scale.conf.set("spark.sql.shuffle.partitions", 2)
    members_df = at_scale.range(1600).selectExpr(
        "id div 1000 AS set_id", "id % 1000 AS member"
    )
    pairs_df = local_table(at_scale, [(0, 1), (1, 2)], "left_id long, right_id long")
    intersection_df = set_joins.common_members(
        set_joins.with_sizes(pairs_df, members_df), members_df
    )
    assert sorted(row.member for row in intersection_df.collect()) == list(range(600))
    assert get_max_task_row_fraction(intersection_df) < 0.2
