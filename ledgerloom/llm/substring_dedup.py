"""Substring deduplication: remove passages that occur more than once in a corpus.

The first pass counts sliding word windows in a count-min sketch. The second groups only the
candidate duplicates by a 128-bit fingerprint and discards false positives that occur just once.

The sketch keys each window by its *anchor*, the word n-gram in it with the lowest hash
(Schleimer, Wilkerson and Aiken, "Winnowing", 2003). Identical windows at two positions have
identical anchors at two positions, so an anchor is at least as frequent as its windows and the
estimate remains an upper bound. Adjacent windows share anchors, making the sketch ten times smaller.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerloom.llm.arrays import (
    ranges_to_mask,
    from_list_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    slice_texts,
)
from ledgerloom.llm.count_min import CountMin
from ledgerloom.llm.documents import row_hash, flat_map_texts, total_text_bytes
from ledgerloom.llm.words import SPANS_SCHEMA, Words, splitmix64_finalize, window_hashes
from ledgerloom.plans.staging import stage

_RUN_SCHEMA = "struct<address: long, first: int, windows: int>"
_RESULT_SCHEMA = (
    f"text string, n_words long, n_removed long, removed_spans {SPANS_SCHEMA}"
)


def remove_repeated_passages(
    docs: DataFrame, window_words: int = 50, sketch: CountMin | None = None
) -> DataFrame:
    """Remove from `text` every word covered by a window that occurs more than once.

    Words are split on ASCII whitespace and compared exactly. Duplicates are detected on the
    original input and all occurrences are removed, including those within a single document.
    A passage's trailing whitespace is removed with it; everything else is preserved. Adds
    `n_words`, `n_removed` and `removed_spans`.

    Each row is a separate document, so duplicate rows all become empty. Texts shorter than a
    window are unchanged, nulls stay null, and long texts are processed in full. `sketch` affects
    performance only and is sized for the corpus by default.
    """
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    anchor_words = -(-window_words // 3)
    if sketch is None:
        anchors_per_word = 2 / (window_words - anchor_words + 2)
        sketch = CountMin.sized_for(total_text_bytes(docs) / 5 * anchors_per_word)

    result_schema = StructType.fromDDL(_RESULT_SCHEMA)
    passthrough_df = docs.drop(*result_schema.names)
    passthrough_struct = F.struct(
        *(passthrough_df[i] for i in range(len(passthrough_df.columns)))
    )
    keyed_docs = docs.select(
        row_hash().alias("address"), "text", passthrough_struct.alias("carried")
    )

    count_windows = partial(
        _sketch_windows, sketch=sketch, width=window_words, anchor_words=anchor_words
    )
    sketch_parts = keyed_docs.select("address", "text").mapInArrow(
        count_windows, sketch.piece_schema(_RUN_SCHEMA)
    )
    runs = F.collect_set(F.struct("first", "windows")).alias("runs")
    candidate_runs = stage(
        sketch.repeated_places(sketch_parts).groupBy("address").agg(runs)
    )

    # Both later passes read this join with the same columns, so the texts are shuffled once.
    keyed_docs = keyed_docs.join(candidate_runs, "address", "left")
    fingerprint = partial(_fingerprint_candidates, width=window_words)
    candidate_docs = keyed_docs.filter(F.col("runs").isNotNull())
    false_positives = (
        flat_map_texts(candidate_docs, fingerprint, "high long, low long, address long")
        .groupBy("high", "low")
        .agg(F.count("*").alias("occurrences"), F.min("address").alias("address"))
        .filter(F.col("occurrences") == 1)
        .groupBy("address")
        .agg(F.collect_list("high").alias("acquitted"))
    )
    annotated_docs = keyed_docs.join(false_positives, "address", "left")
    schema = StructType([keyed_docs.schema["carried"], *result_schema])
    deduplicated = flat_map_texts(
        annotated_docs, partial(_remove_duplicate_spans, width=window_words), schema
    )
    return deduplicated.select("carried.*", *result_schema.names)


def _sketch_windows(
    batches: Iterator[pa.RecordBatch], sketch: CountMin, width: int, anchor_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        parts = [
            _compute_anchors(batch[part], width, anchor_words)
            for part in slice_texts(batch["text"])
        ]
        hashes, runs = zip(*parts)
        yield sketch.pieces(np.concatenate(hashes), pa.concat_arrays(runs))


def _compute_anchors(
    batch: pa.RecordBatch, width: int, anchor_words: int
) -> tuple[np.ndarray, pa.Array]:
    """Return each anchor's hash and the run of consecutive windows that share it."""
    words = Words(batch["text"])
    hashes = window_hashes(words.hashes(), anchor_words)
    position_mask = np.uint64(0xFFFFFFFF)
    window_min = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    ngrams_per_window = width - anchor_words + 1
    while span < ngrams_per_window:
        step = min(span, ngrams_per_window - span)
        window_min = np.minimum(window_min[:-step], window_min[step:])
        span += step

    starts = words.window_starts(width)
    anchors = (window_min[starts] & position_mask).astype(np.int64)
    run_starts = np.flatnonzero(np.diff(anchors, prepend=-1))
    doc_indices = words.owners[starts[run_starts]]
    runs = {
        "address": batch["address"].take(doc_indices),
        "first": (starts[run_starts] - words.offsets[doc_indices]).astype(np.int32),
        "windows": np.diff(run_starts, append=len(starts)).astype(np.int32),
    }
    return hashes[anchors[run_starts]], pa.record_batch(runs).to_struct_array()


def _find_candidate_windows(words: Words, runs: pa.ListArray, width: int) -> np.ndarray:
    """Return the distinct word indices at which candidate windows start."""
    doc_indices = pc.list_parent_indices(runs).to_numpy()
    run_starts, counts = (field.to_numpy() for field in runs.flatten().flatten())
    # Clamp runs to the text: on an `address` collision, each text also gets the other's runs.
    counts = np.maximum(
        np.minimum(counts, words.counts[doc_indices] - width + 1 - run_starts), 0
    )
    is_candidate = np.zeros(len(words.starts), bool)
    is_candidate[concat_ranges(words.offsets[doc_indices] + run_starts, counts)] = True
    return np.flatnonzero(is_candidate)


def _fingerprint_candidates(batch: pa.RecordBatch, width: int) -> pa.RecordBatch:
    words = Words(batch["text"])
    starts = _find_candidate_windows(words, batch["runs"], width)
    high, low = (
        window_hashes(words.hashes(seed), width)[starts].view(np.int64)
        for seed in (0, 1)
    )
    row_hashes = batch["address"].take(words.owners[starts])
    return pa.record_batch({"high": high, "low": low, "address": row_hashes})


def _remove_duplicate_spans(batch: pa.RecordBatch, width: int) -> pa.RecordBatch:
    words = Words(batch["text"])
    starts = _find_candidate_windows(words, batch["runs"], width)
    offsets, false_positives = from_list_array(batch["acquitted"])
    if len(false_positives):
        salts = splitmix64_finalize(np.arange(len(batch), dtype=np.uint64))
        fingerprints = (
            window_hashes(words.hashes(), width)[starts] ^ salts[words.owners[starts]]
        )
        false_positives = (
            false_positives.view(np.uint64) ^ salts[offsets_to_segment_ids(offsets)]
        )
        starts = starts[
            ~pc.is_in(fingerprints, pa.array(false_positives)).to_numpy(
                zero_copy_only=False
            )
        ]

    removal_mask = ranges_to_mask(len(words.starts), starts, starts + width)
    return pa.record_batch(
        {
            "carried": batch["carried"],
            "text": pc.if_else(
                batch["text"].is_valid(), _remove_words(words, removal_mask), None
            ),
            "n_words": words.counts,
            "n_removed": np.bincount(words.owners[removal_mask], minlength=len(batch)),
            "removed_spans": words.spans(removal_mask),
        }
    )


def _remove_words(words: Words, removal_mask: np.ndarray) -> pa.StringArray:
    """Return the texts with each run of masked words and its trailing whitespace removed."""
    run_starts, run_ends = words.runs(removal_mask)
    doc_indices = words.owners[run_starts]
    text_ends = words.text_offsets[1:] - 1
    removed_starts = words.starts[run_starts]
    removed_ends = np.minimum(
        np.append(words.starts, len(words.data))[run_ends], text_ends[doc_indices]
    )

    retained_starts = np.sort(np.concatenate([words.text_offsets[:-1], removed_ends]))
    retained_ends = np.sort(np.concatenate([removed_starts, text_ends]))
    retained_data = b"".join(
        words.data[start:end] for start, end in zip(retained_starts, retained_ends)
    )
    bytes_removed = np.bincount(
        doc_indices, removed_ends - removed_starts, len(text_ends)
    ).astype(np.int64)
    offsets = lengths_to_offsets(
        text_ends - words.text_offsets[:-1] - bytes_removed
    ).astype(np.int32)
    return pa.StringArray.from_buffers(
        len(text_ends), pa.py_buffer(offsets), pa.py_buffer(retained_data)
    )
