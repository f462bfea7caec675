"""Overlap metrics between a probe statement and its candidates.

`candidate_pairs` comes from `searches.comparisons`, and `transactions` holds the normalised
rows of those statements. Searches that compare the same two statements share the computation.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.operators.searches import comparisons
from ledgerloom.operators.statements import (
    MATCH_KEY,
    to_set_members,
    key_digest,
    key_sets,
)
from ledgerloom.plans.set_joins import (
    PAIR,
    SIZED_PAIR,
    join_to_both_sides,
    common_members,
    count_shared,
    overlap_percent,
    union_size,
    with_sizes,
)
from ledgerloom.plans.staging import materialize

# Sentinel for a null date. Its distance from any real date exceeds every tolerance.
_NULL_DAY_SENTINEL = -(1 << 40)


def score_candidates(candidate_pairs: DataFrame, keys: DataFrame) -> DataFrame:
    """Add `shared_keys`, `union_keys` and `overlap_pct`, given materialized `key_sets`."""
    pairs = materialize(with_sizes(_distinct_pairs(candidate_pairs), keys))
    is_self_pair = F.col("left_id") == F.col("right_id")
    shared_counts = count_shared(pairs.filter(~is_self_pair), keys).select(
        *PAIR, "shared"
    )
    pair_counts = pairs.join(shared_counts, PAIR, "left").withColumn(
        "shared",
        F.coalesce("shared", F.when(is_self_pair, F.col("left_size")).otherwise(0)),
    )
    return candidate_pairs.join(pair_counts, PAIR).select(
        *candidate_pairs.columns, *_score_columns()
    )


def best_matches(scores: DataFrame) -> DataFrame:
    """Return each search's `best_path` and its `overlap_pct`, breaking ties by smallest path."""
    best_path = F.min_by("file_path", F.struct(-F.col("overlap_pct"), "file_path"))
    return scores.groupBy("search_id").agg(
        best_path.alias("best_path"), F.max("overlap_pct").alias("overlap_pct")
    )


def shared_transactions(candidate_pairs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return each pair's shared `transaction_keys`, with their first row number on each side."""
    members = materialize(to_set_members(keys, "first_row_no", *MATCH_KEY))
    intersection = common_members(
        with_sizes(candidate_pairs.drop("file_path"), members), members
    )
    return intersection.select(
        "search_id",
        "file_id",
        F.col("left.first_row_no").alias("probe_row_no"),
        F.col("right.first_row_no").alias("candidate_row_no"),
        *(f"left.{name}" for name in MATCH_KEY),
    )


def unmatched_transactions(candidates: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return each usable probe's rows that match no candidate other than the probe itself."""
    output_cols = ["row_no", "txn_date", "whole_amount", "description"]
    rows = materialize(to_set_members(transactions, *output_cols))
    keys = materialize(rows.select("set_id", "member").distinct())
    non_self_pairs = comparisons(candidates).filter(
        F.col("left_id") != F.col("right_id")
    )
    intersection = common_members(
        with_sizes(non_self_pairs.select("search_id", *PAIR), keys), keys
    )
    matched_keys = intersection.select("search_id", "member").distinct()
    return (
        candidates.filter(F.col("probe_problem").isNull())
        .select("search_id", F.col("probe_id").alias("set_id"))
        .distinct()
        .join(rows, "set_id")
        .join(matched_keys, matched_keys.columns, "left_anti")
        .select("search_id", *output_cols)
    )


def score_in_common_period(
    candidate_pairs: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Score each pair within its overlapping date range, `first_date` to `last_date`.

    A shared dated key always falls in that range, so only the two set sizes need recomputing,
    which is done from each statement's daily key counts.
    """
    keys = materialize(
        key_sets(transactions.filter(F.col("txn_date").isNotNull()), "txn_date")
    )
    date_ranges = keys.groupBy("set_id").agg(
        F.count("*").alias("size"),
        F.min("txn_date").alias("from"),
        F.max("txn_date").alias("to"),
    )
    periods = materialize(
        join_to_both_sides(_distinct_pairs(candidate_pairs), date_ranges)
        .filter(F.col("left_from") <= F.col("right_to"))
        .filter(F.col("right_from") <= F.col("left_to"))
        .withColumn("first_date", F.greatest("left_from", "right_from"))
        .withColumn("last_date", F.least("left_to", "right_to"))
    )
    sizes = _count_keys_in_periods(periods, keys)
    shared_counts = count_shared(periods.select(*SIZED_PAIR), keys)
    return (
        candidate_pairs.join(sizes, PAIR, "left")
        .join(shared_counts.select(*PAIR, "shared"), PAIR, "left")
        .fillna(0, ["left_size", "right_size", "shared"])
        .select("search_id", "file_id", "first_date", "last_date", *_score_columns())
    )


def score_with_date_tolerance(
    candidate_pairs: DataFrame, transactions: DataFrame, max_days: int
) -> DataFrame:
    """Score each pair, matching keys one-to-one with a date tolerance of `max_days`.

    A statement's keys with the same amount and text are collected into a sorted array of
    distinct days, so the array size is bounded by the number of calendar days.
    """
    day = F.coalesce(F.unix_date("txn_date"), F.lit(_NULL_DAY_SENTINEL))
    days_by_key = materialize(
        transactions.withColumns({"day": day, "txn_date": F.lit(None)})
        .groupBy(F.col("file_id").alias("set_id"), key_digest().alias("member"))
        .agg(F.sort_array(F.collect_set("day")).alias("days"))
    )
    sizes = days_by_key.groupBy("set_id").agg(F.sum(F.size("days")).alias("size"))
    pairs = materialize(
        join_to_both_sides(_distinct_pairs(candidate_pairs), sizes).fillna(
            0, ["left_size", "right_size"]
        )
    )
    left_days = F.col("left.days")
    right_days = F.col("right.days")
    is_left_shorter = F.size(left_days) <= F.size(right_days)
    match_counts = (
        common_members(pairs, days_by_key)
        .withColumn("few", F.when(is_left_shorter, left_days).otherwise(right_days))
        .withColumn("many", F.when(is_left_shorter, right_days).otherwise(left_days))
        .groupBy(*PAIR)
        .agg(
            F.sum(_max_matching_size(F.col("few"), F.col("many"), max_days)).alias(
                "shared"
            )
        )
    )
    pair_counts = pairs.join(match_counts, PAIR, "left").fillna(0, ["shared"])
    return candidate_pairs.join(pair_counts, PAIR).select(
        "search_id",
        "file_id",
        F.col("left_size").alias("probe_keys"),
        F.col("right_size").alias("candidate_keys"),
        F.col("shared").alias("matched_keys"),
        overlap_percent().alias("overlap_pct"),
    )


def _count_keys_in_periods(periods: DataFrame, keys: DataFrame) -> DataFrame:
    """Count each side's keys within the pair's period, as `left_size` and `right_size`.

    Each size is the difference of two cumulative counts, so the cost per pair is independent of
    statement length. Window partitions are bounded at one row per calendar day of a statement.
    """
    period_cols = ["first_date", "last_date"]
    day_key = ["set_id", "txn_date"]
    sides = periods.select(
        *PAIR, *period_cols, F.posexplode(F.array(*PAIR)).alias("side", "set_id")
    )
    endpoints = sides.select(
        "*", F.posexplode(F.array(*period_cols)).alias("end", "txn_date")
    )
    day_window = Window.partitionBy("set_id").orderBy("txn_date")
    cumulative_counts = (
        keys.select(*day_key, F.lit(True).alias("is_key"))
        .union(endpoints.select(*day_key, F.lit(False)))
        .groupBy(*day_key)
        .agg(
            F.count_if("is_key").alias("on_day"),
            F.bool_or(~F.col("is_key")).alias("is_end"),
        )
        .withColumn("so_far", F.sum("on_day").over(day_window))
        .filter("is_end")
    )
    prior_count = F.col("so_far") - F.col("on_day")
    signed_count = F.when(F.col("end") == 0, -prior_count).otherwise(F.col("so_far"))
    size_aggs = [
        F.sum(F.when(F.col("side") == side, signed_count)).alias(name)
        for side, name in enumerate(("left_size", "right_size"))
    ]
    return (
        endpoints.join(cumulative_counts, day_key)
        .groupBy(*PAIR, *period_cols)
        .agg(*size_aggs)
    )


def _max_matching_size(shorter: Column, longer: Column, max_days: int) -> Column:
    """Return the size of the maximum matching between two sorted arrays of days.

    Greedily matching each day in `shorter` to the earliest unmatched day in `longer` within
    `max_days` is optimal. Binary search finds that day without scanning the longer array.
    """
    exponents = F.sequence(F.ceil(F.log2(F.size(longer))).cast("int"), F.lit(0))

    def match_day(acc: Column, day: Column) -> Column:
        def advance_index(index: Column, exponent: Column) -> Column:
            target = index + F.call_function("shiftleft", F.lit(1), exponent)
            return F.when(F.get(longer, target - 1) < day - max_days, target).otherwise(
                index
            )

        def record_match(index: Column) -> Column:
            found = F.when(F.get(longer, index) <= day + max_days, 1).otherwise(0)
            return F.struct(
                (index + found).alias("free"), (acc["pairs"] + found).alias("pairs")
            )

        return F.aggregate(exponents, acc["free"], advance_index, record_match)

    initial = F.struct(F.lit(0).alias("free"), F.lit(0).alias("pairs"))
    return F.when(shorter == longer, F.size(shorter)).otherwise(
        F.aggregate(shorter, initial, match_day)["pairs"]
    )


def _distinct_pairs(candidate_pairs: DataFrame) -> DataFrame:
    return candidate_pairs.select(*PAIR).distinct()


def _score_columns() -> list[Column]:
    return [
        F.col("shared").alias("shared_keys"),
        union_size().alias("union_keys"),
        overlap_percent().alias("overlap_pct"),
    ]
