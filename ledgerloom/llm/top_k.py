"""Exact top-k inner-product search by exhaustive term-at-a-time accumulation.

Queries and candidates are partitioned into blocks with a bounded number of entries, and each
pair of query and candidate blocks (a tile) is processed in a task. The task builds posting lists
for the candidates, accumulates each query's weighted postings into a dense score array, and
selects the local top k with `np.partition`. The per-tile results are then merged.
"""

import math
from collections.abc import Iterator
from functools import cache, partial
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from ledgerloom.llm.arrays import from_list_array, offsets_to_segment_ids
from ledgerloom.plans.staging import repartition_across_cores

BLOCK_ENTRIES = 1 << 20

# Posting lists covering at least this fraction of a block are stored dense to avoid indexed adds.
_DENSITY_THRESHOLD = 1 / 8

_LONG = np.iinfo(np.int64)


def quantize(embeddings: DataFrame, scale: int) -> DataFrame:
    """Convert each `embedding` to a sparse vector with weight i = floor(`scale` * component i).

    Vectors that are null or have a null or non-finite component are dropped. Weights are
    clamped to the range of a long.
    """
    vector = F.col("embedding").cast("array<double>")
    weights = F.transform(vector, lambda x: F.floor(x * scale))
    nonzero_indices = F.transform(
        "weights", lambda weight, index: F.when(weight != 0, index)
    )
    return (
        embeddings.filter(F.forall(vector, lambda x: F.abs(x) < math.inf))
        .select("vec_id", weights.alias("weights"))
        .select(
            "vec_id", F.array_compact(nonzero_indices), F.array_remove("weights", 0)
        )
        .toDF("vec_id", "terms", "weights")
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    block_entries: int = BLOCK_ENTRIES,
) -> DataFrame:
    """Return up to `k` top candidates per query as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs need a `vec_id`, integer `terms` and `weights` of the same length. The score is
    the inner product, with missing terms treated as 0. With all-integer weights it is exact and
    clamped to the range of a long. Ties go to the smaller id, and a query never matches its own id.

    Rows containing a null or non-finite value are dropped. Duplicate candidates are ranked
    separately. Identical queries are deduplicated; distinct queries that share an id are ranked
    independently.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    weight_types = [
        df.schema["weights"].dataType.elementType for df in (queries, candidates)
    ]
    score_type = (
        "long"
        if all(isinstance(dtype, IntegralType) for dtype in weight_types)
        else "double"
    )
    queries, candidates = _filter_valid_vectors(
        queries, score_type
    ).distinct(), _filter_valid_vectors(candidates, score_type)
    n_query_blocks, n_candidate_blocks = (
        _block_count(df, block_entries) for df in (queries, candidates)
    )
    tiles = _group_into_tiles(
        queries, "row", n_query_blocks, "column", n_candidate_blocks
    ).cogroup(
        _group_into_tiles(
            candidates, "column", n_candidate_blocks, "row", n_query_blocks
        )
    )

    def search(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        return _search_tile(queries, candidates, k)

    local_top_k = tiles.applyInArrow(
        search, f"query_id long, key long, vec_id long, score {score_type}"
    )
    rank_window = Window.partitionBy("query_id", "key").orderBy(
        F.desc("score"), "vec_id"
    )
    return (
        local_top_k.withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def _filter_valid_vectors(vectors: DataFrame, number: str) -> DataFrame:
    typed = vectors.select(
        F.col("vec_id").cast("long"),
        F.col("terms").cast("array<long>"),
        F.col("weights").cast(f"array<{number}>"),
    )
    return typed.filter(
        F.col("vec_id").isNotNull()
        & (F.size("terms") == F.size("weights"))
        & F.forall("terms", lambda term: term.isNotNull())
        & F.forall("weights", lambda weight: F.abs(weight.cast("double")) < math.inf)
    )


def _block_count(vectors: DataFrame, block_entries: int) -> int:
    n_entries = vectors.agg(F.sum(F.size("terms") + 1)).first()[0] or 1
    return -(-n_entries // block_entries)


def _group_into_tiles(
    vectors: DataFrame,
    block_col: str,
    n_blocks: int,
    other_block_col: str,
    n_other_blocks: int,
) -> GroupedData:
    """Hash each vector to a block, replicate it across the other side's blocks, group by tile."""
    replicated = vectors.withColumn("key", F.xxhash64(*vectors.columns)).select(
        "*",
        F.pmod("key", F.lit(n_blocks)).cast("int").alias(block_col),
        F.explode(F.sequence(F.lit(0), F.lit(n_other_blocks - 1))).alias(
            other_block_col
        ),
    )
    return repartition_across_cores(replicated, "row", "column").groupBy(
        "row", "column"
    )


def _search_tile(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    candidates = candidates.sort_by("vec_id")
    candidate_ids = candidates["vec_id"].to_numpy()
    query_rows, top_ids, top_scores = [], [], []
    for query_index, scores in enumerate(_accumulate_scores(queries, candidates)):
        eligible_indices = np.flatnonzero(
            candidate_ids != queries["vec_id"][query_index].as_py()
        )
        top_indices = eligible_indices[_top_k_indices(scores[eligible_indices], k)]
        query_rows += [query_index] * len(top_indices)
        top_ids += candidate_ids[top_indices].tolist()
        top_scores += scores[top_indices].tolist()
    query_rows = queries.select(["vec_id", "key"]).take(
        pa.array(query_rows, pa.int64())
    )
    return pa.table(
        {
            "query_id": query_rows["vec_id"],
            "key": query_rows["key"],
            "vec_id": pa.array(top_ids, pa.int64()),
            "score": pa.array(
                top_scores, candidates.schema.field("weights").type.value_type
            ),
        }
    )


def _accumulate_scores(queries: pa.Table, candidates: pa.Table) -> Iterator[np.ndarray]:
    """Yield the scores of all candidates for each query."""
    query_offsets, query_terms = from_list_array(queries["terms"])
    all_query_weights = from_list_array(queries["weights"])[1]
    candidate_offsets, weights = from_list_array(candidates["weights"])
    max_l1_norm = np.bincount(
        offsets_to_segment_ids(candidate_offsets), np.abs(weights.astype(float))
    ).max(initial=1)
    get_posting_lists = cache(partial(_build_posting_lists, candidates, query_terms))
    for start, end in pairwise(query_offsets):
        query_weights = all_query_weights[start:end].tolist()
        dtype = _narrowest_type(
            weights.dtype, max_l1_norm * max([1, *map(abs, query_weights)])
        )
        posting_lists = get_posting_lists(dtype)
        scores = np.zeros(len(candidates), dtype)
        for term, query_weight in zip(query_terms[start:end].tolist(), query_weights):
            if term in posting_lists:
                rows, posting_weights = posting_lists[term]
                scores[rows] += query_weight * posting_weights
        yield (
            scores.clip(_LONG.min, _LONG.max).astype(np.int64)
            if dtype == object
            else scores
        )


def _narrowest_type(weight_type: np.dtype, bound: float) -> np.dtype:
    """Return the fastest dtype that can hold sums up to `bound` without overflow."""
    if weight_type != np.int64:
        return weight_type
    safe_dtypes = (
        dtype for dtype in (np.int32, np.int64) if bound <= np.iinfo(dtype).max / 2
    )
    return np.dtype(next(safe_dtypes, object))


def _build_posting_lists(
    candidates: pa.Table, query_terms: np.ndarray, number: np.dtype
) -> dict[int, tuple[np.ndarray | slice, np.ndarray]]:
    """Map each query term found in the candidates to its distinct row indices and weights."""
    offsets, terms = from_list_array(candidates["terms"])
    match_indices = np.flatnonzero(np.isin(terms, query_terms))
    term_order = match_indices[np.argsort(terms[match_indices], kind="stable")]
    terms, rows = terms[term_order], offsets_to_segment_ids(offsets)[term_order]
    weights = from_list_array(candidates["weights"])[1][term_order].astype(number)
    is_first = np.ones(len(terms), bool)
    is_first[1:] = (terms[1:] != terms[:-1]) | (rows[1:] != rows[:-1])
    rows, weights = rows[is_first], np.add.reduceat(
        weights, np.flatnonzero(is_first), dtype=number
    )

    def make_posting_list(
        start: int, end: int
    ) -> tuple[np.ndarray | slice, np.ndarray]:
        if end - start < _DENSITY_THRESHOLD * len(candidates):
            return rows[start:end], weights[start:end]
        dense_weights = np.zeros(len(candidates), number)
        dense_weights[rows[start:end]] = weights[start:end]
        return slice(None), dense_weights

    terms, starts = (
        array.tolist() for array in np.unique(terms[is_first], return_index=True)
    )
    return dict(zip(terms, starmap(make_posting_list, pairwise([*starts, len(rows)]))))


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the `k` highest scores without sorting. Ties go to the lower index."""
    if len(scores) <= k:
        return np.arange(len(scores))
    threshold = np.partition(scores, -k)[-k]
    above = np.flatnonzero(scores > threshold)
    return np.concatenate(
        [above, np.flatnonzero(scores == threshold)[: k - len(above)]]
    )
