"""Tests for top-k search against brute-force pairwise scoring."""

import math
import random

import pytest

from ledgerloom.llm.top_k import BLOCK_ENTRIES, quantize, top_k
from ledgerloom.plans.staging import local_table
from tests.llm.corpora import sorted_rows


def make_vectors_df(spark, rows, dtype="long"):
    schema = f"vec_id long, terms array<long>, weights array<{dtype}>, row int, key int, score int"
    return local_table(spark, [(*row, 1, 2, 3) for row in rows], schema)


def brute_force(queries, candidates, k):
    for query_id, terms, weights in queries:
        query_weights = dict(zip(terms, weights))
        scores = [
            (
                -sum(
                    query_weights.get(term, 0) * weight for term, weight in zip(*vector)
                ),
                vec_id,
            )
            for vec_id, *vector in candidates
            if vec_id != query_id
        ]
        for rank, (negated_score, vec_id) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, vec_id, -negated_score


@pytest.mark.parametrize(
    ("k", "block_entries", "number"),
    [(5, BLOCK_ENTRIES, "long"), (5, 40, "long"), (500, 100, "double")],
)
def test_sparse_vectors_with_many_ties_match_brute_force(
    spark, k, block_entries, number
):
    rng = random.Random(10)
    rows = [
        (
            vec_id,
            rng.sample(range(-5, 15), vec_id % 6),
            rng.choices(range(-2, 3), k=vec_id % 6),
        )
        for vec_id in range(150)
    ]
    queries, candidates = rows[::7], rows + rows[:15]
    queries_df = make_vectors_df(spark, queries * 2, number)
    actual_df = top_k(
        queries_df, make_vectors_df(spark, candidates, number), k, block_entries
    )
    assert sorted(map(tuple, actual_df.collect())) == sorted(
        brute_force(queries, candidates, k)
    )


@pytest.mark.parametrize("scale", [1, 2**15, 2**28])
def test_scores_are_exact_for_short_and_long_posting_lists_at_any_magnitude(
    spark, scale
):
    rng = random.Random(scale)
    rows = [
        (
            vec_id,
            [-1, *rng.sample(range(80), 3)],
            rng.choices(range(-scale, 2 * scale), k=4),
        )
        for vec_id in range(120)
    ]
    queries = [*rows[::10], (500, [-1, 999], [0, 0]), (501, [-1], [1])]
    actual_df = top_k(make_vectors_df(spark, queries), make_vectors_df(spark, rows), 7)
    assert sorted(map(tuple, actual_df.collect())) == sorted(
        brute_force(queries, rows, 7)
    )


def test_sums_weights_of_duplicate_terms(spark):
    candidates = [(1, [7, 7], [2, 3]), *((vec_id, [8], [1]) for vec_id in range(2, 30))]
    actual_df = top_k(
        make_vectors_df(spark, [(0, [7, 7], [1, 10])]),
        make_vectors_df(spark, candidates),
        2,
    )
    assert sorted_rows(actual_df) == [(0, 1, 1, 55), (0, 2, 2, 0)]


def test_handles_edge_case_embeddings(spark):
    rows = [
        (0, [0.5, -0.0001]),
        (1, [1.0]),
        (2, []),
        (3, [1e30, 0.0]),
        (4, None),
        (5, [1.0, None]),
        (6, [math.nan, 1.0]),
        (7, [-math.inf, 1.0]),
        (None, [1.0, 1.0]),
        (8, [0.0, 2.0, 9.0]),
    ]
    sparse_df = quantize(
        local_table(spark, rows, "vec_id long, embedding array<float>"), 1024
    )
    assert sorted_rows(top_k(sparse_df.filter("vec_id = 0"), sparse_df, 10)) == [
        (0, 1, 3, 2**63 - 1),
        (0, 2, 1, 512 * 1024),
        (0, 3, 2, 0),
        (0, 4, 8, -2048),
    ]


def test_handles_empty_queries_or_candidates(spark):
    empty_df = make_vectors_df(spark, [])
    single_df = make_vectors_df(spark, [(1, [1], [1])])
    for queries_df, candidates_df in [
        (empty_df, single_df),
        (single_df, empty_df),
        (single_df, single_df),
    ]:
        assert top_k(queries_df, candidates_df, 3).collect() == []
