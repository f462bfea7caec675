"""Exact comparisons between sets that are stored as rows.

`members` has one row per `set_id` and `member`. `pairs` has `left_id` and `right_id`;
*sized* pairs also have `left_size` and `right_size`.

Sets are never joined on `member` alone, because a frequent member would produce a quadratic
number of pairs. Candidate pairs are generated first, then verified by scanning the smaller set.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.plans.owners import join_owners
from ledgerloom.plans.staging import materialize, required_shuffle_partitions

PAIR = ["left_id", "right_id"]
SIZED_PAIR = [*PAIR, "left_size", "right_size"]


def set_sizes(members: DataFrame) -> DataFrame:
    """Return the `size` of each non-empty set."""
    return members.groupBy("set_id").agg(F.count("*").alias("size"))


def rename_for_side(df: DataFrame, side: str, *join_keys: str) -> DataFrame:
    """Rename `set_id` to `<side>_id`, and other columns except `join_keys` to `<side>_<name>`."""
    renames = {name: f"{side}_{name}" for name in df.columns if name not in join_keys}
    return df.withColumnsRenamed({**renames, "set_id": f"{side}_id"})


def join_to_both_sides(pairs: DataFrame, attributes: DataFrame) -> DataFrame:
    """Join `attributes` (one row per `set_id`) to `pairs` as `left_*` and `right_*` columns."""
    for side in ("left", "right"):
        pairs = pairs.join(rename_for_side(attributes, side), f"{side}_id", "left")
    return pairs


def with_sizes(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Add `left_size` and `right_size` to `pairs`."""
    return join_to_both_sides(pairs, set_sizes(members)).fillna(
        0, ["left_size", "right_size"]
    )


def common_members(sized_pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Return each pair's intersection, as one row per pair and `member`.

    The `left` and `right` structs contain any additional columns of `members`. The cost of a
    pair is proportional to its smaller set, so a very large set is not replicated for each
    comparison. It is never processed by a single task either, and the lookup's partition count
    scales with the number of members.
    """

    def if_left_is_smaller(then_col: str, else_col: str) -> Column:
        is_smaller = F.col("left_size") <= F.col("right_size")
        return F.when(is_smaller, F.col(then_col)).otherwise(F.col(else_col))

    detail_cols = [name for name in members.columns if name not in ("set_id", "member")]
    packed = members.select("set_id", "member", F.struct(*detail_cols).alias("details"))
    pairs = materialize(sized_pairs).select(
        "*",
        if_left_is_smaller("left_id", "right_id").alias("small_id"),
        if_left_is_smaller("right_id", "left_id").alias("large_id"),
    )
    pair_count, lookups = pairs.agg(
        F.count("*"), F.sum(F.least("left_size", "right_size"))
    ).first()
    small, large = (
        rename_for_side(packed, side, "member") for side in ("small", "large")
    )
    small = join_owners(small, pairs, "small_id", by=["member"], count=pair_count)
    join_keys = ["large_id", "member"]
    if num_tasks := required_shuffle_partitions(
        members.sparkSession, (lookups or 0) + members.count()
    ):
        small, large = (
            side.repartition(num_tasks, *join_keys) for side in (small, large)
        )
    return small.join(large, join_keys).select(
        *sized_pairs.columns,
        "member",
        if_left_is_smaller("small_details", "large_details").alias("left"),
        if_left_is_smaller("large_details", "small_details").alias("right"),
    )


def count_shared(sized_pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Return the pairs that intersect, with the intersection size as `shared`."""
    intersections = common_members(sized_pairs, members)
    return intersections.groupBy(*sized_pairs.columns).agg(F.count("*").alias("shared"))


def union_size() -> Column:
    """Return the union size of a sized pair that has a `shared` count."""
    return F.col("left_size") + F.col("right_size") - F.col("shared")


def overlap_percent(*shared_and_union: Column) -> Column:
    """Return the Jaccard similarity as a percentage, or 0 for two empty sets.

    Uses the given intersection and union sizes, defaulting to `shared` and `union_size()`.
    """
    shared, union = shared_and_union or (F.col("shared"), union_size())
    return F.coalesce(F.try_divide(shared, union) * 100, F.lit(0.0))
