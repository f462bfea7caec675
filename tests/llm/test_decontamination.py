"""Tests for benchmark decontamination against a brute-force n-gram lookup."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from ledgerloom.llm import decontamination, window_index
from ledgerloom.llm.decontamination import (
    MAX_ITEM_BYTES,
    drop_contaminated,
    mark_contamination,
)
from ledgerloom.llm.window_index import MAX_PATTERN_BYTES, NormalisedWords, WindowIndex
from ledgerloom.plans.staging import local_table, stage
from tests.llm.corpora import (
    assert_keeps_extra_columns,
    documents,
    sorted_rows,
    ascii_lower,
    edge_case_documents,
    random_words,
)

ITEMS_SCHEMA = "item_id long, text string"


def normalize_words(text):
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))


def brute_force(rows, items, width):
    item_ids_by_ngram = {}
    for item_id, words in ((item_id, normalize_words(text)) for item_id, text in items):
        for start in range(max(len(words) - width + 1, bool(words))):
            item_ids_by_ngram.setdefault(words[start : start + width], set()).add(
                item_id
            )
    for doc_id, words in ((doc_id, normalize_words(text)) for doc_id, text in rows):
        hit_positions, matched_ids = set(), set()
        for length in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - length + 1):
                if ids := item_ids_by_ngram.get(words[start : start + length]):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= ids
        yield doc_id, len(words), len(hit_positions), sorted(matched_ids - {None})


@pytest.mark.parametrize("pattern_bytes", [MAX_PATTERN_BYTES, 1000])
@pytest.mark.parametrize("max_item_bytes", [MAX_ITEM_BYTES, 1000])
def test_matches_brute_force_with_single_or_multiple_automata(
    spark, monkeypatch, max_item_bytes, pattern_bytes
):
    monkeypatch.setattr(window_index, "MAX_PATTERN_BYTES", pattern_bytes)
    rng = random.Random(4)
    items = [(i, " ".join(random_words(rng, 12, vocabulary=6))) for i in range(20)]
    items += [
        items[0],
        (20, items[1][1]),
        (21, "One!"),
        (22, None),
        (23, "?"),
        (None, "no id"),
    ]
    rows = [(i, ", ".join(random_words(rng, i, vocabulary=6))) for i in range(80)]
    rows += edge_case_documents()
    marked_df = mark_contamination(
        documents(spark, rows),
        local_table(spark, items, ITEMS_SCHEMA),
        6,
        max_item_bytes=max_item_bytes,
    )
    actual_df = marked_df.select("doc_id", "n_words", "n_hit", "item_ids")
    assert sorted_rows(actual_df) == sorted_rows(brute_force(rows, items, 6))


@pytest.mark.parametrize("hashes_clash", [False, True])
@pytest.mark.parametrize("piece_words", range(1, 7))
def test_finds_each_occurrence_once_for_any_pattern_length(
    monkeypatch, piece_words, hashes_clash
):
    monkeypatch.setattr(
        window_index, "_longest_affordable_piece", lambda *_: piece_words
    )
    if hashes_clash:
        monkeypatch.setattr(
            window_index, "_hashes", lambda ngrams: np.array(list(map(len, ngrams)))
        )
    rng = random.Random(piece_words)
    items = [" ".join(rng.choices("abc", k=count)) for count in range(20)]
    texts = [" ".join(rng.choices("abc", k=count)) for count in range(60)] + items
    words = NormalisedWords(pa.array(texts))
    index = WindowIndex(pa.table({"item_id": range(20), "text": items}), 6)

    item_ngrams = {
        item[i : i + 6]
        for item in map(normalize_words, items)
        for i in range(len(item) - 5)
    }
    item_ngrams |= set(map(normalize_words, items[1:6]))
    expected = [
        (offset + start, offset + end)
        for offset, doc_words in zip(words.offsets, map(normalize_words, texts))
        for start in range(len(doc_words))
        for end in range(start + 1, len(doc_words) + 1)
        if doc_words[start:end] in item_ngrams
    ]
    assert sorted(zip(*index.occurrences(words)[:2])) == expected


def test_multiple_automata_stage_hits_without_document_text(spark, monkeypatch):
    staged_dfs = []

    def stage_spy(df):
        staged_dfs.append(stage(df))
        return staged_dfs[-1]

    monkeypatch.setattr(decontamination, "stage", stage_spy)
    items_df = local_table(spark, [(i, f"item {i}") for i in range(10)], ITEMS_SCHEMA)
    docs_df = documents(spark, [(i, f"about item {i}") for i in range(100)])
    clean_df = drop_contaminated(docs_df, items_df, max_item_bytes=20)
    assert clean_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in clean_df.collect()) == list(range(10, 100))
    assert len(staged_dfs) == 2 and sum(df.count() for df in staged_dfs) <= 10
    assert not any("text" in df.columns for df in staged_dfs)


def test_hit_spans_index_into_original_text(spark):
    # A synthetic benchmark question.
    rows = [("q1", "What is the café called?", "Zoë's")]
    items_df = local_table(
        spark, rows, "item_id string, question string, answer string"
    )
    text = "😀 So: WHAT  is\nthe café? zoë-s, I think."
    rows = [
        (1, text),
        (2, "somewhat is the"),
        (3, "what is"),
        (4, "the café"),
        (5, None),
    ]
    docs_df = documents(spark, rows).coalesce(1).sortWithinPartitions("doc_id")
    marked_df = mark_contamination(docs_df, items_df, 3, fields=("question", "answer"))
    contaminated_row = marked_df.filter("doc_id = 1").first()
    assert [text[span.start : span.end] for span in contaminated_row.hit_spans] == [
        "WHAT  is\nthe café? zoë-s"
    ]
    assert contaminated_row.item_ids == ["q1"]
    assert_keeps_extra_columns(marked_df)

    clean_df = drop_contaminated(docs_df, items_df, 3, fields=("question", "answer"))
    assert clean_df.columns == docs_df.columns
    assert sorted_rows(clean_df.select("doc_id", "text")) == rows[1:]


def test_handles_empty_benchmark_or_corpus(spark):
    docs_df = documents(spark, [(1, "a b")])
    empty_df = local_table(spark, [], ITEMS_SCHEMA)
    assert sorted_rows(
        mark_contamination(docs_df, empty_df).select("n_words", "n_hit")
    ) == [(2, 0)]
    items_df = local_table(spark, [(1, "a")], ITEMS_SCHEMA)
    assert mark_contamination(documents(spark, []), items_df).collect() == []
