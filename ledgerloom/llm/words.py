"""Vectorised tokenisation and hashing of text batches, without a Python object per word."""

import string
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from ledgerloom.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    segment_sums,
)

WHITESPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(
    set(range(128)) - set((string.ascii_letters + string.digits).encode())
)

# A span is `text[start:end]`, with offsets in code points of the original text.
SPANS_SCHEMA = "array<struct<start: long, end: long, first_word: long, n_words: long>>"

_LOW_BYTES = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
_VECTORISED_WORD_BYTES = 64
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


class Words:
    """A batch of texts split into words on ASCII `separators`. A null text has no words.

    `data` holds the texts, each followed by a line feed, with A-Z lowercased if `lower` is set.
    Word i is `data[starts[i]:ends[i]]` and belongs to text `owners[i]`. Text t has `counts[t]`
    words, starting at word index `offsets[t]`.
    """

    def __init__(
        self, texts: pa.Array, separators: bytes = WHITESPACE, lower: bool = False
    ):
        parts = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        joined = b"\n".join([*parts, b""])
        self.data = joined.lower() if lower else joined
        self.text_offsets = lengths_to_offsets([len(part) + 1 for part in parts])

        word_byte_table = bytes(byte not in separators for byte in range(256))
        self.in_word = np.frombuffer(joined.translate(word_byte_table), bool)
        boundaries = np.flatnonzero(np.diff(self.in_word, prepend=False))
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.offsets)
        self.owners = offsets_to_segment_ids(self.offsets)

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each word. Different seeds give independent hashes."""
        lengths = self.ends - self.starts
        uint64_view = self._eight_bytes_at()
        hashes = splitmix64_finalize(lengths.astype(np.uint64) + np.uint64(seed << 32))
        hashes = splitmix64_finalize(
            hashes ^ uint64_view[self.starts] & _LOW_BYTES[np.minimum(lengths, 8)]
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _VECTORISED_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            chunks = (
                uint64_view[self.starts[pending] + offset]
                & _LOW_BYTES[np.minimum(remaining, 8)]
            )
            hashes[pending] = splitmix64_finalize(hashes[pending] ^ chunks)
            pending = pending[remaining > 8]
        for index in pending:
            word_bytes = self.data[self.starts[index] : self.ends[index]]
            hashes[index] = xxhash.xxh3_64_intdigest(word_bytes, seed)
        return hashes

    def beginnings(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of words with at least `size` bytes, and their prefixes as integers.

        Each prefix is `size` bytes long, and `size` must be at most 8.
        """
        indices = np.flatnonzero(self.ends - self.starts >= size)
        return indices, self._eight_bytes_at()[self.starts[indices]] & _LOW_BYTES[size]

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every `width`-word window that lies within a single text."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts - width + 1, 0))

    def runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and exclusive end index of each run of flagged words within a text."""
        continues_run = np.zeros(len(mask) + 1, bool)
        continues_run[1:-1] = mask[:-1] & mask[1:]
        continues_run[self.offsets] = False
        return (
            np.flatnonzero(mask & ~continues_run[:-1]),
            np.flatnonzero(mask & ~continues_run[1:]) + 1,
        )

    def spans(self, mask: np.ndarray) -> pa.ListArray:
        """Return each text's runs of flagged words as spans matching `SPANS_SCHEMA`."""
        run_starts, run_ends = self.runs(mask)
        continuation_offsets = np.flatnonzero(
            np.frombuffer(self.data, np.uint8) & 0xC0 == 0x80
        )

        def to_char_offsets(byte_offsets: np.ndarray) -> np.ndarray:
            return byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)

        text_ids = self.owners[run_starts]
        text_starts = to_char_offsets(self.text_offsets[text_ids])
        fields = {
            "start": to_char_offsets(self.starts[run_starts]) - text_starts,
            "end": to_char_offsets(self.ends[run_ends - 1]) - text_starts,
            "first_word": run_starts - self.offsets[text_ids],
            "n_words": run_ends - run_starts,
        }
        spans = pa.record_batch(fields).to_struct_array()
        return to_list_array(np.searchsorted(run_starts, self.offsets), spans)

    def spellings(self) -> pa.LargeBinaryArray:
        """Return the words as an Arrow binary array."""
        word_bytes = np.frombuffer(self.data, np.uint8)[self.in_word]
        buffers = [
            None,
            pa.py_buffer(lengths_to_offsets(self.ends - self.starts)),
            pa.py_buffer(word_bytes),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self.starts), buffers)

    def _eight_bytes_at(self) -> np.ndarray:
        return np.ndarray(len(self.data) + 1, "<u8", self.data + bytes(8), strides=1)


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection where each input bit affects all output bits."""
    values = values ^ values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` hashes by repeated doubling, ignoring text boundaries."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = splitmix64_finalize(hashes[:-step] * _GOLDEN_RATIO + hashes[step:])
        current_width += step
    return hashes


def deduplicate_segments(
    offsets: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each segment, and return the new offsets and values."""
    values = values.copy()
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    return (
        lengths_to_offsets(segment_sums(is_first[:-1], offsets)),
        values[is_first[:-1]],
    )
