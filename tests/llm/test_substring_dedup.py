"""Tests for substring deduplication against brute-force n-gram counting."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from ledgerloom.llm.count_min import CountMin
from ledgerloom.llm.substring_dedup import remove_repeated_passages
from ledgerloom.llm.words import splitmix64_finalize
from tests.llm.corpora import (
    assert_keeps_extra_columns,
    documents,
    apply_random_edits,
    sorted_rows,
    edge_case_documents,
    random_words,
    split_words,
)


def brute_force(rows, width):
    texts = [split_words(text) for _, text in rows]
    ngrams_per_doc = [
        list(zip(*(words[shift:] for shift in range(width)))) for words in texts
    ]
    counts = Counter(ngram for ngrams in ngrams_per_doc for ngram in ngrams)
    for (doc_id, _), words, doc_ngrams in zip(rows, texts, ngrams_per_doc):
        starts = [pos for pos, ngram in enumerate(doc_ngrams) if counts[ngram] > 1]
        removed_positions = {
            pos for start in starts for pos in range(start, start + width)
        }
        remaining_words = [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]
        yield doc_id, len(words), len(removed_positions), remaining_words


def make_docs_with_shared_passages():
    rng = random.Random(3)
    passage = random_words(rng, 40)
    texts = [
        ["again"] * 30,
        passage[:12] + ["and"] + passage[:12],
        random_words(rng, 200, vocabulary=2),
    ]
    for _ in range(150):
        shared = apply_random_edits(rng, passage, 1)[: rng.randint(0, 40)]
        texts.append(
            random_words(rng, rng.randint(0, 30))
            + shared
            + random_words(rng, rng.randint(0, 30))
        )
    return [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]


@pytest.mark.parametrize(
    ("width", "sketch"),
    [(12, None), (12, CountMin(shards=5, depth=2, width=8)), (1, None)],
)
def test_result_is_exact_regardless_of_sketch_size(spark, width, sketch):
    rows = make_docs_with_shared_passages() + edge_case_documents()
    result = remove_repeated_passages(documents(spark, rows), width, sketch).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, split_words(row.text))
        for row in result
    ]
    assert sorted_rows(actual) == sorted_rows(brute_force(rows, width))


def test_preserves_remaining_text_and_extra_columns(spark):
    rows = [(1, " Ünï\t😀  a b\nc  end\n"), (2, "x a b c "), (3, None), (4, "a  b")]
    result_df = remove_repeated_passages(documents(spark, rows), 3)
    actual = {
        row.doc_id: (row.text, sorted_rows(row.removed_spans))
        for row in result_df.collect()
    }
    assert actual == {
        1: (" Ünï\t😀  end\n", [(8, 13, 2, 3)]),
        2: ("x ", [(2, 7, 1, 3)]),
        3: (None, []),
        4: ("a  b", []),
    }
    assert_keeps_extra_columns(result_df)


def test_handles_empty_input(spark):
    assert remove_repeated_passages(documents(spark, [])).count() == 0


def test_merged_sketches_have_no_false_negatives_and_few_false_positives(spark):
    items = np.concatenate([np.arange(60_000), np.arange(1000), np.zeros(500, int)])
    sketch = CountMin.sized_for(len(items))
    batches = [
        sketch.pieces(
            splitmix64_finalize(chunk.view(np.uint64)),
            pa.StructArray.from_arrays([chunk], ["item"]),
        )
        for chunk in np.array_split(items, 4)
    ]
    sketches_df = spark.createDataFrame(pa.Table.from_batches(batches))
    candidates = sketch.repeated_places(sketches_df).toArrow()["item"].to_numpy()
    assert (candidates < 1000).sum() == 2500
    assert (candidates >= 1000).sum() < 0.02 * len(items)
