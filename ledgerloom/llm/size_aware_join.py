"""Size-aware heavy-light join for finding sets that share several tokens.

Based on Deng, Tao and Li, "Overlap set similarity joins with theoretical guarantees" (2018).
Small sets enumerate their subsets of the required size and join with each other on those subsets.
Large sets have too many subsets, so they scan their tokens' posting lists and count the overlap
with every other set. The size boundary between the two minimizes the estimated cost.

The input has one posting per set and `token`, with the set's `set_id`, `size` and `group`, plus
`reach`, an upper bound on its overlap with any set matched on this token. Sets in the same group
are known to belong together and are not paired. Only postings outside a list's largest group
(flagged `outsider`) probe that list, so a hot token within a single group has only linear cost.
"""

from itertools import accumulate
from math import comb

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.plans.staging import stage
from ledgerloom.plans.tiles import tiled_join

# Approximate cost of shuffling one posting, measured in posting list comparisons.
ENTRY_COST = 20

# Sets with more subsets are never cheaper to enumerate than to scan, so the cost model skips them.
MAX_SUBSETS = 2048

# Sample one in this many tokens to estimate the cost of the subset posting lists.
_TOKENS_PER_SAMPLE = 4

_SET_COLUMNS = ["set_id", "size", "group"]


def find_candidate_pairs(
    postings: DataFrame, subset_size: int, min_percent: int, boundary: int | None = None
) -> DataFrame:
    """Return cross-group pairs `a` < `b` that share at least `subset_size` tokens.

    Only matches that pass the positional filter count. Sets with at most `boundary` tokens are
    treated as small; the boundary affects performance only.
    """
    token_postings = stage(_get_cross_group_postings(postings))
    if boundary is None:
        boundary = _find_min_cost_boundary(token_postings, subset_size)

    sets = _collect_token_lists(token_postings).withColumn(
        "passive", F.size("tokens") <= boundary
    )
    by_token = sets.select(
        *_SET_COLUMNS, "passive", F.inline("tokens"), F.lit(1).alias("weight")
    )
    by_subset = _get_cross_group_postings(
        _enumerate_subsets(sets.filter("passive"), subset_size)
    ).withColumns({"passive": F.lit(False), "weight": F.lit(subset_size)})
    all_postings = stage(
        by_token.drop("place").unionByName(by_subset.drop("comparisons"))
    )
    return (
        _find_cooccurrences(all_postings, min_percent)
        .groupBy("a", "b")
        .agg(F.sum("weight").alias("shared"))
        .filter(F.col("shared") >= subset_size)
        .select("a", "b")
    )


def choose_size_boundary(postings: DataFrame, subset_size: int) -> int:
    """Return the size boundary that `find_candidate_pairs` uses by default."""
    return _find_min_cost_boundary(_get_cross_group_postings(postings), subset_size)


def passes_positional_filter(min_percent: int) -> Column:
    """Check whether a posting and its `other_` match can reach `min_percent` Jaccard similarity."""
    max_overlap = F.least("reach", "other_reach")
    return (100 + min_percent) * max_overlap >= min_percent * (
        F.col("size") + F.col("other_size")
    )


def _get_cross_group_postings(postings: DataFrame) -> DataFrame:
    """Keep postings whose token spans multiple groups, adding `outsider` and `comparisons`."""
    token_stats = (
        postings.groupBy("token", "group")
        .count()
        .groupBy("token")
        .agg(
            F.sum("count").alias("length"),
            F.max(F.struct("count", "group")).alias("main"),
        )
        .filter(F.col("length") > F.col("main.count"))
    )
    outside_main_group = F.col("group") != F.col("main.group")
    comparisons = F.col("length") - F.when(outside_main_group, 1).otherwise(
        F.col("main.count")
    )
    return postings.join(token_stats, "token").select(
        *postings.columns,
        outside_main_group.alias("outsider"),
        comparisons.alias("comparisons"),
    )


def _collect_token_lists(postings: DataFrame) -> DataFrame:
    sorted_tokens = F.sort_array(
        F.collect_list(F.struct("place", "token", "reach", "outsider"))
    )
    return postings.groupBy(*_SET_COLUMNS).agg(
        sorted_tokens.alias("tokens"), F.sum("comparisons").alias("comparisons")
    )


def _enumerate_subsets(
    sets: DataFrame, subset_size: int, *extra_cols: str
) -> DataFrame:
    """Return one posting per subset, with its hash as `token` and its last member's `reach`."""
    base_cols = [*_SET_COLUMNS, *extra_cols]
    subsets = sets.select(*base_cols, "tokens", F.lit(0).cast("long").alias("token"))
    for _ in range(subset_size):
        subsets = subsets.select(
            *base_cols, "tokens", "token", F.posexplode("tokens").alias("at", "pick")
        )
        subsets = subsets.select(
            *base_cols,
            F.slice("tokens", F.col("at") + 2, F.size("tokens")).alias("tokens"),
            F.xxhash64("token", "pick.token").alias("token"),
            "pick.reach",
        )
    return subsets.drop("tokens")


def _find_min_cost_boundary(postings: DataFrame, subset_size: int) -> int:
    max_length = sum(
        comb(length, subset_size) <= MAX_SUBSETS for length in range(1, MAX_SUBSETS)
    )
    sets = _collect_token_lists(postings).withColumn("n_tokens", F.size("tokens"))
    sets = sets.filter(F.col("n_tokens") <= max_length)
    sampled = sets.withColumn(
        "tokens",
        F.filter("tokens", lambda posting: posting["token"] % _TOKENS_PER_SAMPLE == 0),
    )
    subset_costs = _get_cross_group_postings(
        _enumerate_subsets(sampled, subset_size, "n_tokens")
    ).select(
        "n_tokens", F.lit(0), F.col("comparisons") * _TOKENS_PER_SAMPLE**subset_size
    )
    scan_savings = sets.select("n_tokens", F.lit(1), -F.col("comparisons"))
    cost_deltas = subset_costs.union(scan_savings).toDF(
        "n_tokens", "sets", "comparisons"
    )
    by_length = cost_deltas.groupBy("n_tokens").sum("sets", "comparisons")

    marginal_costs = [0] * (max_length + 1)
    for length, count, comparisons in by_length.collect():
        marginal_costs[length] = (
            ENTRY_COST * count * comb(length, subset_size) + comparisons
        )
    costs = list(accumulate(marginal_costs))
    return costs.index(min(costs))


def _find_cooccurrences(postings: DataFrame, min_percent: int) -> DataFrame:
    """Return one row per co-occurrence of two sets in a posting list.

    Two `passive` postings (the single-token postings of small sets) are never paired.
    """
    passive_join_keys = F.when(F.col("passive"), F.lit([False])).otherwise(
        F.lit([False, True])
    )
    probe_side = postings.filter("outsider").select(
        "token",
        F.explode(passive_join_keys).alias("passive"),
        *_SET_COLUMNS,
        "reach",
        "weight",
    )
    other_cols = [
        F.col(name).alias(f"other_{name}")
        for name in (*_SET_COLUMNS, "reach", "outsider")
    ]
    is_canonical_pair = ~F.col("other_outsider") | (
        F.col("set_id") < F.col("other_set_id")
    )
    return (
        tiled_join(
            probe_side,
            postings.select("token", "passive", *other_cols),
            ["token", "passive"],
        )
        .filter(
            passes_positional_filter(min_percent)
            & (F.col("group") != F.col("other_group"))
            & is_canonical_pair
        )
        .select(
            F.least("set_id", "other_set_id").alias("a"),
            F.greatest("set_id", "other_set_id").alias("b"),
            "weight",
        )
    )
