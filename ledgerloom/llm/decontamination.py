"""Detect benchmark passages in training text using the Aho-Corasick automaton in `window_index`.

A single scan finds all passages without a shuffle.
"""

import math
from collections.abc import Sequence
from functools import partial, reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.arrays import ranges_to_mask, concat_ranges, segment_sums
from ledgerloom.llm.documents import (
    row_join_key,
    apply_text_udf,
    total_text_bytes,
    unique_column_name,
    flatten_struct,
)
from ledgerloom.llm.window_index import NormalisedWords, WindowIndex
from ledgerloom.llm.words import SPANS_SCHEMA
from ledgerloom.plans.staging import broadcast_if_small, stage

# Limits how much benchmark text is collected and broadcast at once.
MAX_ITEM_BYTES = 8 << 20


def mark_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window_words: int = 13,
    fields: Sequence[str] = ("text",),
    max_item_bytes: int = MAX_ITEM_BYTES,
) -> DataFrame:
    """Add `n_words`, `n_hit`, `hit_spans` and `item_ids` to each document.

    `benchmark_df` has an `item_id` and the text columns in `fields`, such as a question and its
    answer. A window is `window_words` consecutive words of a field, or the whole field if it is
    shorter. A document word is a hit if it falls within any occurrence of a window. `hit_spans`
    locates consecutive hits in the original text, and `item_ids` lists the matched items, sorted.

    Null and empty texts have no words, and long texts are not truncated. Each document row is
    evaluated independently. Duplicate items count once; an item with a null id produces hits but
    is omitted from `item_ids`.

    Items totaling up to `max_item_bytes` use a single automaton. Larger benchmarks are sharded
    into several automata of about that size, with the same result: each one scans the documents
    once and keeps only its hits.
    """
    scanned_df, matches_col = _scan_for_contamination(
        docs_df, benchmark_df, window_words, fields, max_item_bytes
    )
    return flatten_struct(scanned_df, F.col(matches_col)).drop(matches_col)


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window_words: int = 13,
    fields: Sequence[str] = ("text",),
    max_item_bytes: int = MAX_ITEM_BYTES,
) -> DataFrame:
    """Return the documents in which `mark_contamination` finds no hits, unchanged."""
    scanned_df, matches_col = _scan_for_contamination(
        docs_df, benchmark_df, window_words, fields, max_item_bytes
    )
    return scanned_df.filter(F.col(matches_col)["n_hit"] == 0).drop(matches_col)


def _scan_for_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    width: int,
    fields: Sequence[str],
    max_item_bytes: int,
) -> tuple[DataFrame, str]:
    """Return the documents with a struct column of match results, and that column's name."""
    if width < 1:
        raise ValueError("a window needs at least one word")
    benchmark_df = benchmark_df.select(
        "item_id", F.explode(F.array(*fields)).alias("text")
    ).distinct()
    n_shards = max(1, math.ceil(total_text_bytes(benchmark_df) / max_item_bytes))
    id_type = benchmark_df.schema["item_id"].dataType.simpleString()
    hit_fields = f"hit_spans:{SPANS_SCHEMA},item_ids:array<{id_type}>"

    def broadcast_index(shard_id: int) -> Broadcast:
        shard_df = benchmark_df.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shards)) == shard_id
        )
        return docs_df.sparkSession.sparkContext.broadcast(
            WindowIndex(shard_df.toArrow(), width)
        )

    def build_matches_column(index: Broadcast, prior_hits: Column) -> Column:
        prior_hits = F.coalesce(
            prior_hits, F.struct(F.array(), F.array()).cast(f"struct<{hit_fields}>")
        )
        result_type = f"struct<n_words:long,n_hit:long,{hit_fields}>"
        matches = apply_text_udf(
            partial(_find_matches, index=index),
            result_type,
            "text",
            prior_hits["hit_spans"],
        )
        item_ids = F.sort_array(
            F.array_union(prior_hits["item_ids"], matches["item_ids"])
        )
        return matches.withField("item_ids", item_ids)

    def stage_shard_hits(shard_id: int) -> DataFrame:
        index = broadcast_index(shard_id)
        matches_df = docs_df.select(
            row_join_key().alias("row"),
            build_matches_column(index, F.lit(None)).alias("found"),
        )
        hits_df = stage(
            matches_df.filter(F.col("found.n_hit") > 0).select("row", "found.*")
        )
        index.destroy()
        return hits_df

    matches_col = unique_column_name(docs_df, "findings")
    if n_shards == 1:
        return (
            docs_df.withColumn(
                matches_col, build_matches_column(broadcast_index(0), F.lit(None))
            ),
            matches_col,
        )
    marked_df = _join_hits(
        docs_df,
        reduce(DataFrame.union, map(stage_shard_hits, range(1, n_shards))),
        matches_col,
    )
    return (
        marked_df.withColumn(
            matches_col, build_matches_column(broadcast_index(0), F.col(matches_col))
        ),
        matches_col,
    )


def _join_hits(docs_df: DataFrame, hits_df: DataFrame, name: str) -> DataFrame:
    """Add struct column `name` with each row's merged `hit_spans` and `item_ids` (null if none)."""
    key_col = unique_column_name(docs_df, "row")
    array_cols = ("hit_spans", "item_ids")
    hits_struct = F.struct(
        *(F.flatten(F.collect_list(column)).alias(column) for column in array_cols)
    )
    merged_df = (
        hits_df.distinct()
        .groupBy(F.col("row").alias(key_col))
        .agg(hits_struct.alias(name))
    )
    n_elements = hits_df.agg(F.sum(sum(map(F.size, array_cols)))).first()[0] or 0
    keyed_df = docs_df.withColumn(key_col, row_join_key())
    return keyed_df.join(
        broadcast_if_small(merged_df, n_elements), key_col, "left"
    ).drop(key_col)


def _find_matches(
    texts: pa.Array, prior_spans: pa.ListArray, index: Broadcast
) -> pa.StructArray:
    words = NormalisedWords(texts)
    starts, ends, windows = index.value.occurrences(words)
    hit_mask = ranges_to_mask(len(words.starts), starts, ends)
    spans = prior_spans.flatten()
    doc_offsets = words.offsets[pc.list_parent_indices(prior_spans).to_numpy()]
    span_starts, span_lengths = (
        spans.field(name).to_numpy() for name in ("first_word", "n_words")
    )
    hit_mask[concat_ranges(doc_offsets + span_starts, span_lengths)] = True
    matches = {
        "n_words": words.counts,
        "n_hit": segment_sums(hit_mask, words.offsets),
        "hit_spans": words.spans(hit_mask),
        "item_ids": index.value.items_found(words.owners[starts], windows, len(texts)),
    }
    return pa.record_batch(matches).to_struct_array()
