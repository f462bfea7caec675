"""Exact set similarity and containment joins that avoid comparing all pairs.

`members` has the schema described in `set_joins`, and `copies` is its `group_copies` result.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.plans.components import connected_components
from ledgerloom.plans.copies import originals
from ledgerloom.plans.set_joins import (
    PAIR,
    SIZED_PAIR,
    rename_for_side,
    count_shared,
    set_sizes,
    union_size,
)
from ledgerloom.plans.staging import broadcast_if_small, materialize
from ledgerloom.plans.tiles import tiled_join_with_counts

LARGE_GROUP_THRESHOLD = 256

# Up to this frequency, a member generates fewer than four ID pairs per set containing it. Those
# pairs are smaller than the shuffles needed to rank the member and look it up.
MAX_RARE_FREQUENCY = 8

_SALT_BUCKETS = 32


def find_similar_pairs(
    members: DataFrame, copies: DataFrame, min_percent: float
) -> DataFrame:
    """Return sized pairs of originals that overlap by at least `min_percent`, with `shared`.

    *Rare* members, which occur in at most `MAX_RARE_FREQUENCY` sets, are counted directly for
    each pair of those sets.

    The rest use prefix filtering (Xiao et al., "Efficient similarity joins for near duplicate
    detection", 2008). They are sorted by ascending frequency, and a member's `reach` is the
    number of members in its set that sort at or after it. A pair's overlap is bounded by the
    reach of its rarest common member, so low-reach members, which are the most frequent,
    generate no candidates.
    """
    index = _build_inverted_index(members)
    is_rare = F.size("set_ids") <= MAX_RARE_FREQUENCY
    frequent_members = broadcast_if_small(
        materialize(index.filter(~is_rare).select("member"))
    )
    ranked = _rank_shared_members(
        members.join(frequent_members, "member", "left_semi"), copies
    )
    rare_counts = _count_rare_members(
        index.filter(is_rare), ranked, copies, min_percent
    )
    smaller, larger = _prefixes(ranked, min_percent)
    return _verify_prefix_matches(
        _join_prefixes(smaller, larger), ranked, min_percent, rare_counts
    )


def find_spanning_pairs(
    members: DataFrame,
    copies: DataFrame,
    min_percent: float,
    skew_threshold: int | None = None,
) -> DataFrame:
    """Return a subset of `find_similar_pairs` that yields the same connected components.

    More than `skew_threshold` near-duplicates would generate too many pairs. Each is therefore
    compared with one pivot set first, and only sets still in different components are paired.
    """
    skew_threshold = LARGE_GROUP_THRESHOLD if skew_threshold is None else skew_threshold
    ranked = _rank_shared_members(members, copies)
    smaller, larger = _prefixes(ranked, min_percent)
    skewed = larger.filter(F.col("right_holders") > skew_threshold)
    if skewed.isEmpty():
        return _verify_prefix_matches(
            _join_prefixes(smaller, larger), ranked, min_percent
        )
    pivots = skewed.groupBy("member").agg(
        F.min("right_id").alias("left_id"),
        F.min_by("right_size", "right_id").alias("left_size"),
    )
    edges = materialize(
        _filter_similar_pairs(skewed.join(pivots, "member"), ranked, min_percent)
    )
    candidates = _join_across_components(ranked, edges, min_percent)
    return edges.union(_verify_prefix_matches(candidates, ranked, min_percent))


def find_containment_pairs(
    members: DataFrame,
    copies: DataFrame,
    ranks: DataFrame,
    skew_threshold: int | None = None,
) -> DataFrame:
    """Return sized pairs of originals in which the right set is a superset of the left.

    The result includes each left set's superset with the lowest `rank`, given per `set_id` in
    `ranks`. A superset must contain the left set's rarest member, so only sets with that member
    are candidates. If there are more than `skew_threshold`, the lowest-ranked is checked first,
    which often avoids checking the rest.
    """
    skew_threshold = LARGE_GROUP_THRESHOLD if skew_threshold is None else skew_threshold
    frequencies = _count_member_frequencies(members, copies)
    rarest = materialize(
        frequencies.groupBy("set_id", "size")
        .agg(
            F.min(F.struct("holders", "member")).alias("rarest"),
            F.count("*").alias("count"),
        )
        .filter(F.col("count") == F.col("size"))
        .select("set_id", "size", "rarest.*")
    )
    left = rename_for_side(rarest, "left", "member")
    right = rename_for_side(frequencies, "right", "member")
    is_larger = F.col("left_size") < F.col("right_size")

    def filter_contained(candidates: DataFrame) -> DataFrame:
        overlaps = count_shared(
            candidates.filter(is_larger).select(*SIZED_PAIR), frequencies
        )
        return overlaps.filter(F.col("shared") == F.col("left_size"))

    if left.filter(F.col("left_holders") > skew_threshold).isEmpty():
        return filter_contained(left.join(right, "member"))
    pivots = (
        right.filter(F.col("right_holders") > skew_threshold)
        .join(rename_for_side(ranks, "right"), "right_id")
        .groupBy("member")
        .agg(
            *(
                F.min_by(name, "right_rank").alias(name)
                for name in ("right_id", "right_size")
            )
        )
    )
    matched = materialize(filter_contained(left.join(pivots, "member")))

    # Join on the distinct sizes first, so only strictly larger sets become candidates.
    join_keys = ["member", "right_size"]
    unmatched = left.join(matched, "left_id", "left_anti")
    size_matches = unmatched.join(right.select(*join_keys).distinct(), "member").filter(
        is_larger
    )
    return matched.union(filter_contained(size_matches.join(right, join_keys)))


def _build_inverted_index(members: DataFrame) -> DataFrame:
    """Map each member that occurs in multiple sets, including duplicate sets, to its `set_ids`.

    The list is complete for rare members and capped at one extra ID, which marks a member as
    frequent. Spark also applies that limit before the shuffle, so the rows of a frequent member
    are never all sent to one task.
    """
    member_window = Window.partitionBy("member")
    return materialize(
        members.filter(F.col("set_id").isNotNull() & F.col("member").isNotNull())
        .withColumn("place", F.row_number().over(member_window.orderBy("set_id")))
        .filter(F.col("place") <= MAX_RARE_FREQUENCY + 1)
        .withColumn("set_ids", F.collect_list("set_id").over(member_window))
        # Keep one row per member that occurs in at least two sets.
        .filter(F.col("place") == 2)
        .select("member", "set_ids")
    )


def _count_rare_members(
    index: DataFrame, ranked: DataFrame, copies: DataFrame, min_percent: float
) -> DataFrame:
    """Return sized pairs of originals, with their count of common rare members as `shared`.

    The smaller set is on the left. A pair is pruned if it could not reach `min_percent` even
    if all its `ranked` members matched.
    """
    sets = originals(copies).join(
        set_sizes(ranked).toDF("set_id", "ranked"), "set_id", "left"
    )
    sets = materialize(sets.fillna(0, ["ranked"]))
    left, right = (
        F.struct(F.col(f"{side}_size").alias("size"), F.col(f"{side}_id").alias("id"))
        for side in ("left", "right")
    )
    smaller = F.least(left, right)
    larger = F.greatest(left, right)
    return materialize(
        index.withColumn("left_id", F.explode("set_ids"))
        .withColumn("right_id", F.explode("set_ids"))
        .filter(F.col("left_id") < F.col("right_id"))
        .groupBy(*PAIR)
        .agg(F.count("*").alias("shared"))
        .join(rename_for_side(sets, "left"), "left_id")
        .join(rename_for_side(sets, "right"), "right_id")
        .filter(
            _is_similar(min_percent, more_shared=F.least("left_ranked", "right_ranked"))
        )
        .select(smaller["id"], larger["id"], smaller["size"], larger["size"], "shared")
        .toDF(*SIZED_PAIR, "shared")
    )


def _count_member_frequencies(members: DataFrame, copies: DataFrame) -> DataFrame:
    """Return members that occur in multiple originals, with their frequency and set `size`."""
    deduplicated = members.select("set_id", "member").join(originals(copies), "set_id")
    frequencies = deduplicated.groupBy("member").agg(F.count("*").alias("holders"))
    return materialize(
        deduplicated.join(frequencies.filter(F.col("holders") > 1), "member")
    )


def _rank_shared_members(members: DataFrame, copies: DataFrame) -> DataFrame:
    """Compute the `reach` of each shared member.

    Frequency ties are ordered by hash bucket, so the window runs over counts, not members.
    """
    bucket = F.pmod(F.hash("member"), F.lit(_SALT_BUCKETS))
    frequencies = _count_member_frequencies(members, copies).withColumn("lane", bucket)
    bucket_keys = ["set_id", "holders", "lane"]
    frequency_window = Window.partitionBy("set_id").orderBy(F.desc("holders"), "lane")
    reach = F.sum("count").over(frequency_window).alias("reach")
    reach_by_bucket = (
        frequencies.groupBy(*bucket_keys).count().select(*bucket_keys, reach)
    )
    return materialize(frequencies.join(reach_by_bucket, bucket_keys).drop("lane"))


def _join_prefixes(smaller: DataFrame, larger: DataFrame) -> DataFrame:
    """Join two prefixes on `member`, distributing the pairs of skewed members across tasks."""
    smaller = smaller.withColumnRenamed("left_holders", "holders")
    larger = larger.withColumnRenamed("right_holders", "holders")
    return tiled_join_with_counts(smaller, larger, "member", "holders")


def _prefixes(ranked: DataFrame, min_percent: float) -> tuple[DataFrame, DataFrame]:
    """Return each set's prefix for matching larger sets, and its prefix for smaller ones."""
    size, reach = F.col("size"), F.col("reach")
    as_smaller = ranked.filter(reach * (100 + min_percent) >= size * 2 * min_percent)
    as_larger = ranked.filter(reach * 100 >= size * min_percent)
    return rename_for_side(as_smaller, "left", "member"), rename_for_side(
        as_larger, "right", "member"
    )


def _verify_prefix_matches(
    matches: DataFrame,
    members: DataFrame,
    min_percent: float,
    rare_counts: DataFrame | None = None,
) -> DataFrame:
    """Prune pairs whose reach is too low for `min_percent`, then verify the rest exactly."""
    is_ordered = F.struct("left_size", "left_id") < F.struct("right_size", "right_id")
    total_size = F.col("left_size") + F.col("right_size")
    max_shared = F.least("left_reach", "right_reach")
    can_match = max_shared * (100 + min_percent) >= total_size * min_percent
    return _filter_similar_pairs(
        matches.filter(is_ordered & can_match), members, min_percent, rare_counts
    )


def _filter_similar_pairs(
    candidates: DataFrame,
    members: DataFrame,
    min_percent: float,
    rare_counts: DataFrame | None = None,
) -> DataFrame:
    """Return the candidate pairs that overlap by at least `min_percent`.

    Pairs in `rare_counts` are also candidates; their `shared` is the overlap outside `members`.
    """
    pairs = candidates.select(*SIZED_PAIR)
    if rare_counts is None:
        totals = count_shared(pairs.distinct(), members)
    else:
        counts = count_shared(
            pairs.union(rare_counts.select(*SIZED_PAIR)).distinct(), members
        )
        totals = (
            rare_counts.union(counts)
            .groupBy(*SIZED_PAIR)
            .agg(F.sum("shared").alias("shared"))
        )
    return totals.filter(_is_similar(min_percent))


def _is_similar(min_percent: float, more_shared: Column | int = 0) -> Column:
    return (F.col("shared") + more_shared) * 100 >= (
        union_size() - more_shared
    ) * min_percent


def _join_across_components(
    ranked: DataFrame, edges: DataFrame, min_percent: float
) -> DataFrame:
    """Join prefixes via their component labels, so no pairs are generated within a component."""
    nodes = ranked.select(F.col("set_id").alias("node")).distinct()
    components = connected_components(nodes, edges.select(*PAIR).toDF("a", "b"))
    labels = components.select(F.col("node").alias("set_id"), "component")
    smaller, larger = _prefixes(materialize(ranked.join(labels, "set_id")), min_percent)
    join_keys = ["member", "right_component"]
    return (
        smaller.join(larger.select(*join_keys).distinct(), "member")
        .filter(F.col("left_component") != F.col("right_component"))
        .join(larger, join_keys)
    )
