"""Tests for source mixing: hand-computed targets and how closely the samples match them."""

import random
from collections import Counter

import pytest

from ledgerloom.llm.mixing import SourceMix, round_robin_weights, fixed_weights
from ledgerloom.plans import running, staging
from tests.llm.corpora import (
    assert_keeps_extra_columns,
    documents,
    sorted_rows,
    edge_case_documents,
)

SOURCE_COLUMN_DDL = ", source string"


def make_sized_documents(spark, sizes):
    rows = [
        (doc_id, "w " * size, source) for doc_id, (source, size) in enumerate(sizes)
    ]
    return documents(spark, rows, SOURCE_COLUMN_DDL)


def collect_targets(mix):
    return {row.source: row.target for row in mix.targets().collect()}


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    # Sources B, a, é, null get weights 1, 2, 3, 1. Capping é pushes a over its cap too.
    docs_df = make_sized_documents(
        spark, [("a", 80), (None, 210), ("é", 10), ("B", 400)]
    )
    targets = collect_targets(
        SourceMix(docs_df, round_robin_weights([1, 2, 3]), max_epochs=3)
    )
    assert targets == pytest.approx({"B": 215, "a": 240, "é": 30, None: 215})


def test_targets_equal_caps_when_budget_is_unreachable(spark):
    docs_df = make_sized_documents(
        spark, [("a", 10), ("b", 20), ("unweighted", 500), ("empty", 0)]
    )
    mix = SourceMix(
        docs_df, fixed_weights({"a": 1, "b": 5, "empty": 1, "absent": 9}), max_epochs=2
    )
    assert collect_targets(mix) == {"a": 20, "b": 40, "unweighted": 0, "empty": 0}
    assert Counter(row.source for row in mix.documents().collect()) == {"a": 2, "b": 2}


def test_samples_approximate_targets_regardless_of_partitioning(spark, monkeypatch):
    rng = random.Random(11)
    sources = rng.choices(["hot", "b", "c", "d", None], [30, 6, 1, 3, 4], k=900)
    docs_df = make_sized_documents(
        spark, [(source, rng.randint(0, 40)) for source in sources]
    )
    mix = SourceMix(docs_df, round_robin_weights([1, 2, 3]), max_epochs=3)
    rows = mix.allocation().collect()
    sampled_sizes = Counter()
    for row in rows:
        assert abs(row.copies - row.target / row.source_size) < 1
        sampled_sizes[row.source] += row.copies * row.size
    assert dict(sampled_sizes) == pytest.approx(collect_targets(mix), abs=20)

    reseeded_mix = SourceMix(
        docs_df, round_robin_weights([1, 2, 3]), max_epochs=3, seed=1
    )
    assert sorted_rows(reseeded_mix.allocation()) != sorted_rows(rows)
    monkeypatch.setattr(staging, "MAX_BROADCAST_ROWS", -1)
    monkeypatch.setattr(running, "SPLIT_ABOVE_ROWS", 4)
    repartitioned_mix = SourceMix(
        docs_df.repartition(5), round_robin_weights([1, 2, 3]), max_epochs=3
    )
    assert sorted_rows(repartitioned_mix.allocation()) == sorted_rows(rows)


def test_mixes_edge_case_documents_without_python_udfs(spark):
    rows = [
        (*row, [None, "", "s"][i % 3]) for i, row in enumerate(edge_case_documents())
    ]
    docs_df = documents(spark, rows, SOURCE_COLUMN_DDL)
    mix = SourceMix(docs_df, round_robin_weights([1, 2, 3]), max_epochs=3)
    allocation = mix.allocation().collect()
    mixed_df = mix.documents()
    assert len(allocation) == len(rows)
    expected_ids = [(row.doc_id,) for row in allocation for _ in range(row.copies)]
    assert sorted_rows(mixed_df.select("doc_id")) == sorted_rows(expected_ids)
    assert mixed_df.columns == docs_df.columns
    assert_keeps_extra_columns(mixed_df)
    plan = mixed_df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        operator in plan for operator in ("Python", "Pandas", "Arrow", "Cartesian")
    )


def test_handles_empty_input(spark):
    mix = SourceMix(
        make_sized_documents(spark, []), round_robin_weights([1]), max_epochs=3
    )
    assert mix.allocation().count() == mix.documents().count() == 0
