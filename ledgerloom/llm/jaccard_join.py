"""Exact document self-join on the Jaccard similarity of word shingles.

1. Deduplicate documents by shingle set, so that exact duplicates are processed once.
2. Prune sets that have too many unshared shingles to reach the similarity threshold.
3. Generate candidates with `size_aware_join`, using prefix filtering: with shingles ordered by
   ascending frequency, similar sets must share several shingles in their prefixes
   (Wang, Li and Feng, "Can we beat the prefix filtering?", 2012).
4. Verify the candidate pairs against their full texts.

Shingles use 64-bit hashes and sets use 128-bit hashes. Collisions are the only source of error.
"""

from functools import cached_property, partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.documents import (
    row_hash,
    flat_map_texts,
    row_join_key,
    apply_text_udf,
    unique_column_name,
)
from ledgerloom.llm.shingles import ShingleSets, count_shared_shingles
from ledgerloom.llm.size_aware_join import (
    find_candidate_pairs,
    passes_positional_filter,
)
from ledgerloom.llm.unshared_shingles import MAX_TAG_BITS, count_unshared
from ledgerloom.plans.components import connected_components
from ledgerloom.plans.staging import (
    broadcast_if_small,
    prevent_filter_pushdown,
    materialize,
    stage,
)

# Hashes used only for candidate generation are truncated to the bit length of their count plus
# this many bits. About 1% then collide, which adds work but causes no false negatives.
_SPARE_BITS = 6


class _HashBits(NamedTuple):
    token: int
    tag: int


class JaccardJoin:
    """Matches documents whose shingle sets have a Jaccard similarity of at least `min_percent`.

    A shingle is `shingle_words` consecutive words, split on ASCII whitespace with A-Z lowercased;
    a shorter text forms one shingle. Null or blank texts have no shingles and never match. Every
    row is a document, including duplicates and rows with a null `doc_id`. Texts are not truncated.

    The other parameters only affect performance: small sets enumerate subsets of `subset_size`
    shingles, `boundary` overrides the cutoff between small and large sets, and when more than
    `crowd` sets share a shingle, they are compared with one leader before any pairwise comparison.
    """

    def __init__(
        self,
        docs: DataFrame,
        shingle_words: int = 5,
        min_percent: int = 80,
        *,
        subset_size: int = 2,
        boundary: int | None = None,
        crowd: int = 16,
    ):
        if not 0 < min_percent <= 100 or min(shingle_words, subset_size) < 1:
            raise ValueError(
                "min_percent must be from 1 to 100, and the sizes positive"
            )
        self._docs = docs
        self._width = shingle_words
        self._percent = min_percent
        self._boundary = boundary
        self._crowd = crowd
        min_overlap_if_distinct = -(-min_percent // max(100 - min_percent, 1))
        self._subset_size = min(subset_size, min_overlap_if_distinct)

    def components(self) -> DataFrame:
        """Return `doc_id`, `n_shingles` and `component_id` (the component's minimum id) per row.

        Null ids sort last, so `component_id` is null only if all ids in the component are null.
        """
        labels = broadcast_if_small(self._labels.select("digest", "least_id"))
        return self._summaries.join(labels, "digest", "left").select(
            "doc_id",
            F.col("size").alias("n_shingles"),
            F.coalesce("least_id", "doc_id").alias("component_id"),
        )

    def deduplicated(self) -> DataFrame:
        """Return the row with the minimum id in each component, preserving all columns."""
        is_canonical = F.col("doc_id").eqNullSafe(F.col("least_id")) & (
            F.col("address") == F.col("kept")
        )
        decisions = (
            self._summaries.join(self._labels, "digest")
            .groupBy(
                F.struct("doc_id", "address").alias("row"), is_canonical.alias("stays")
            )
            .count()
            .filter(~F.col("stays") | (F.col("count") > 1))
        )
        join_key = unique_column_name(self._docs, "row")
        decisions = materialize(decisions.select(F.col("row").alias(join_key), "stays"))
        count = decisions.count()
        docs = self._docs.withColumn(join_key, row_join_key())
        unaffected = docs.join(
            broadcast_if_small(decisions.select(join_key), count), join_key, "left_anti"
        )
        duplicate_keys = broadcast_if_small(decisions.filter("stays").select(join_key))
        deduplicated = docs.join(duplicate_keys, join_key, "left_semi").dropDuplicates(
            [join_key]
        )
        return unaffected.union(deduplicated).drop(join_key)

    def links(self) -> DataFrame:
        """Return all matching pairs of distinct sets: ids `a` < `b`, `shared` and `similarity`."""
        return self._links_across(self._prefixes.withColumn("group", F.col("set_id")))

    def members(self) -> DataFrame:
        """Map each candidate `doc_id` to its `set_id`. Documents with the same set all match."""
        return self._summaries.join(self._classes, "digest").select("doc_id", "set_id")

    @cached_property
    def _summaries(self) -> DataFrame:
        """Each row's `doc_id`, row hash (`address`), and shingle set `size`, `digest` and `tag`."""
        summarize = partial(_summarize_shingles, width=self._width)
        summary = apply_text_udf(
            summarize, "size long, digest binary, tag long", "text"
        )
        rows = self._docs.select(
            "doc_id", row_hash().alias("address"), summary.alias("set")
        )
        return stage(rows.select("doc_id", "address", "set.*"))

    @cached_property
    def _bits(self) -> _HashBits:
        num_shingles, num_rows = self._summaries.agg(
            F.sum("size"), F.count("*")
        ).first()
        token_bits, tag_bits = (
            (count or 0).bit_length() + _SPARE_BITS
            for count in (num_shingles, num_rows)
        )
        return _HashBits(token_bits, min(tag_bits, MAX_TAG_BITS))

    @cached_property
    def _classes(self) -> DataFrame:
        """Distinct sets that have multiple rows or may match another, with their `first` row."""
        unshared = count_unshared(self._docs, self._width, self._percent, *self._bits)
        sort_key = F.struct(
            F.col("doc_id").isNull().alias("no_id"), "doc_id", "address"
        )
        distinct_sets = (
            self._summaries.filter(F.col("size") > 0)
            .groupBy(
                "digest", "size", (F.col("tag") % (1 << self._bits.tag)).alias("tag")
            )
            .agg(F.min(sort_key).alias("first"), F.count("*").alias("rows"))
        )
        has_unique_tag = F.count("*").over(Window.partitionBy("tag")) == 1
        max_overlap = F.col("size") - F.coalesce("unshared", F.lit(0))
        return stage(
            distinct_sets.join(unshared, "tag", "left")
            .withColumn(
                "alone",
                has_unique_tag & (100 * max_overlap < self._percent * F.col("size")),
            )
            .filter(~F.col("alone") | (F.col("rows") > 1))
            .select("digest", "size", "first", "alone")
            .withColumn("set_id", F.monotonically_increasing_id())
        )

    @cached_property
    def _sets(self) -> DataFrame:
        """The `set_id`, `size` and a representative `text` of each set that may match another."""
        join_key = F.struct("first.doc_id", "first.address").alias("row")
        candidates = self._classes.filter(~F.col("alone")).select(
            join_key, "set_id", "size"
        )
        texts = self._docs.select(row_join_key().alias("row"), "text")
        sets = texts.join(broadcast_if_small(candidates), "row").drop("row")
        return stage(sets.dropDuplicates(["set_id"]))

    @cached_property
    def _prefixes(self) -> DataFrame:
        """Postings for each set's prefix (its rarest shingles), excluding unshared shingles."""
        build_postings = partial(
            _build_postings, width=self._width, bits=self._bits.token
        )
        texts = self._sets.select("set_id", "text")
        postings = flat_map_texts(texts, build_postings, "set_id long, token long")
        token_counts = postings.groupBy("token").agg(F.count("*").alias("holders"))
        token_counts = token_counts.filter(F.col("holders") > 1)
        frequency_window = Window.partitionBy("set_id").orderBy(
            F.desc("holders"), F.desc("token")
        )
        max_overlap = F.least("size", F.col("rest") + (self._subset_size - 1))
        return stage(
            postings.join(token_counts, "token")
            .withColumn("rest", F.row_number().over(frequency_window))
            .join(self._sets.select("set_id", "size"), "set_id")
            .filter(100 * max_overlap >= self._percent * F.col("size"))
            .withColumns({"reach": max_overlap, "place": -F.col("rest")})
            .drop("rest")
        )

    @cached_property
    def _labels(self) -> DataFrame:
        """Per `digest`, its component's minimum id (`least_id`) and that row's hash (`kept`)."""
        nodes = self._classes.select(F.col("set_id").alias("node"), "digest", "first")
        groups = connected_components(nodes, self._verified(self._pairs_with_leaders()))
        groups = materialize(groups.select("node", "component").toDF("set_id", "group"))
        edges = self._links_across(
            self._prefixes.join(broadcast_if_small(groups), "set_id")
        )
        components = connected_components(nodes, edges.select("a", "b").union(groups))
        canonical_rows = components.groupBy("component").agg(
            F.min("first").alias("least")
        )
        return materialize(
            components.join(canonical_rows, "component")
            .select("digest", "least.doc_id", "least.address")
            .toDF("digest", "least_id", "kept")
        )

    def _pairs_with_leaders(self) -> DataFrame:
        """Pair each set containing a hot token with the leader, the set with most overlap potential."""
        hot_postings = self._prefixes.filter(F.col("holders") > self._crowd)
        other_cols = [
            F.col(name).alias(f"other_{name}") for name in ("set_id", "size", "reach")
        ]
        leader = F.max(F.struct(2 * F.col("reach") - F.col("size"), *other_cols))
        leaders = (
            hot_postings.groupBy("token")
            .agg(leader.alias("leader"))
            .select("token", "leader.*")
        )
        return (
            hot_postings.join(leaders, "token")
            .filter(
                passes_positional_filter(self._percent)
                & (F.col("set_id") != F.col("other_set_id"))
            )
            .select(F.col("set_id").alias("a"), F.col("other_set_id").alias("b"))
            .distinct()
        )

    def _links_across(self, postings: DataFrame) -> DataFrame:
        postings = postings.drop("holders")
        pairs = find_candidate_pairs(
            postings, self._subset_size, self._percent, self._boundary
        )
        return self._verified(pairs)

    def _verified(self, pairs: DataFrame) -> DataFrame:
        for side in ("a", "b"):
            texts = self._sets.select("set_id", "size", "text")
            pairs = pairs.join(texts.toDF(side, f"size_{side}", f"text_{side}"), side)
        overlap = apply_text_udf(
            partial(count_shared_shingles, width=self._width),
            "long",
            "text_a",
            "text_b",
        )
        pair_counts = pairs.select(
            "a", "b", "size_a", "size_b", overlap.alias("shared")
        )
        union_size = F.col("size_a") + F.col("size_b") - F.col("shared")
        return (
            prevent_filter_pushdown(pair_counts, "shared")
            .filter(100 * F.col("shared") >= self._percent * union_size)
            .select(
                "a", "b", "shared", (F.col("shared") / union_size).alias("similarity")
            )
        )


def _summarize_shingles(texts: pa.Array, width: int) -> pa.Array:
    return ShingleSets(texts, width).summaries()


def _build_postings(batch: pa.RecordBatch, width: int, bits: int) -> pa.RecordBatch:
    sets = ShingleSets(batch["text"], width)
    set_ids = batch["set_id"].take(sets.owners())
    return pa.record_batch({"set_id": set_ids, "token": sets.tokens(bits)})
