"""Tests for the Jaccard join against a brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest

from ledgerloom.llm.jaccard_join import JaccardJoin
from ledgerloom.llm.size_aware_join import find_candidate_pairs, choose_size_boundary
from ledgerloom.plans import components, staging, tiles
from ledgerloom.plans.staging import local_table
from tests.llm.corpora import (
    assert_keeps_extra_columns,
    documents,
    apply_random_edits,
    sorted_rows,
    ascii_lower,
    edge_case_documents,
    random_words,
    split_words,
)

ENTRIES_SCHEMA = "set_id long, size long, group long, token long, reach long, place int"


def shingles(text, width):
    words = split_words(ascii_lower(text))
    starts = range(max(len(words) - width + 1, bool(words)))
    return frozenset(tuple(words[start : start + width]) for start in starts)


def meets_jaccard_threshold(a, b, percent):
    overlap = len(a & b)
    return overlap > 0 and 100 * overlap >= percent * (len(a) + len(b) - overlap)


def brute_force(rows, width, percent):
    """Return (ID, shingle count, minimum ID in its component, component label) for each row."""
    shingle_sets = [shingles(text, width) for _, text in rows]
    labels = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        if labels[a] != labels[b] and meets_jaccard_threshold(
            shingle_sets[a], shingle_sets[b], percent
        ):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    ids_by_label = {label: [] for label in labels}
    for (doc_id, _), label in zip(rows, labels):
        ids_by_label[label] += [] if doc_id is None else [doc_id]
    return [
        (doc_id, len(shingle_set), min(ids_by_label[label], default=None), label)
        for (doc_id, _), shingle_set, label in zip(rows, shingle_sets, labels)
    ]


def make_near_duplicates():
    """Build clusters of varied text length (one large), an edit chain and low-vocabulary texts."""
    rng = random.Random(1)
    texts = [random_words(rng, rng.randint(1, 14), vocabulary=3) for _ in range(60)]
    for length, copies in [(12, 6), (30, 8), (90, 8), (400, 6), (150, 70)]:
        base = random_words(rng, length)
        texts += [
            apply_random_edits(rng, base, rng.randint(0, 1 + length // 35))
            for _ in range(copies)
        ]
        texts += [base[: length * percent // 100] for percent in (79, 80, 90, 91)]
    for _ in range(12):
        texts.append(apply_random_edits(rng, texts[-1], 2))
    rng.shuffle(texts)
    return [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]


def test_components_and_deduplication_match_brute_force(spark):
    rows = make_near_duplicates() + edge_case_documents()
    expected = brute_force(rows, 3, 90)
    join = JaccardJoin(documents(spark, rows), 3, 90)
    assert sorted_rows(join.components()) == sorted_rows(row[:3] for row in expected)

    deduplicated_df = join.deduplicated()
    representatives = {label: (min_id,) for _, _, min_id, label in expected}
    assert sorted_rows(deduplicated_df.select("doc_id")) == sorted_rows(
        representatives.values()
    )
    assert_keeps_extra_columns(deduplicated_df)


def test_large_input_plans_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(staging, "MAX_BROADCAST_ROWS", -1)
    monkeypatch.setattr(components, "EDGES_PER_TASK", 40)
    monkeypatch.setattr(tiles, "TILE_ROWS", 8)
    rows = make_near_duplicates()
    actual_df = JaccardJoin(
        documents(spark, rows), 5, 80, boundary=6, crowd=3
    ).components()
    assert sorted_rows(actual_df) == sorted_rows(
        row[:3] for row in brute_force(rows, 5, 80)
    )


@pytest.mark.parametrize(
    ("percent", "subset_size", "boundary"),
    [(90, 2, 0), (90, 2, 1000), (75, 3, 9), (40, 2, 4)],
)
def test_finds_all_similar_pairs_for_any_size_boundary(
    spark, percent, subset_size, boundary
):
    rows = make_near_duplicates()
    docs_df = documents(spark, rows)
    join = JaccardJoin(docs_df, 2, percent, subset_size=subset_size, boundary=boundary)
    doc_to_set = dict(join.members().collect())
    edges = {(edge.a, edge.b) for edge in join.links().collect()}
    actual = {
        (a, b)
        for a, b in combinations(sorted(doc_to_set), 2)
        if doc_to_set[a] == doc_to_set[b]
        or tuple(sorted((doc_to_set[a], doc_to_set[b]))) in edges
    }
    shingle_sets = {doc_id: shingles(text, 2) for doc_id, text in rows}
    pairs = combinations(shingle_sets, 2)
    assert actual == {
        (a, b)
        for a, b in pairs
        if meets_jaccard_threshold(shingle_sets[a], shingle_sets[b], percent)
    }


def test_handles_empty_input(spark):
    join = JaccardJoin(documents(spark, []))
    assert join.components().count() == join.deduplicated().count() == 0


def make_entries_df(spark, token_sets, group_of=lambda set_id: set_id):
    rows = [
        (set_id, 100, group_of(set_id), token, 100, token)
        for set_id, tokens in enumerate(token_sets)
        for token in tokens
    ]
    return local_table(spark, rows, ENTRIES_SCHEMA)


def test_size_boundary_separates_sets_with_frequent_tokens_from_sets_with_many_subsets(
    spark,
):
    rng = random.Random(2)
    frequent_token_sets = [rng.sample(range(60), 3) for _ in range(2000)]
    rare_token_sets = [range(100 * pair, 100 * pair + 30) for pair in range(1, 40)] * 2
    assert (
        3
        <= choose_size_boundary(
            make_entries_df(spark, frequent_token_sets + rare_token_sets), 2
        )
        < 30
    )


def test_candidate_pairs_exclude_sets_in_same_group(spark):
    entries_df = make_entries_df(
        spark, [(1, 2)] * 3000, group_of=lambda set_id: min(set_id, 1)
    )
    assert find_candidate_pairs(entries_df, 2, 90).count() == 2999
