"""An Aho-Corasick index over the word windows (n-grams) of benchmark items.

Items and documents are normalised the same way: A-Z is lowercased, and each run of non-alphanumeric
ASCII characters becomes one space. Patterns are padded with spaces, so only whole words match.

Indexing full windows stores each word of an item once per window that covers it. If that takes too
much memory, the automaton stores shorter n-grams (*pieces*), spaced so that every window contains
one, and the windows around each matched piece are verified exactly. The result is the same.
"""

from collections.abc import Iterable, Iterator
from operator import eq

import ahocorasick
import numpy as np
import pyarrow as pa
import xxhash

from ledgerloom.llm.arrays import (
    to_list_array,
    ranges_to_mask,
    lengths_to_offsets,
    concat_ranges,
)
from ledgerloom.llm.words import NOT_ALPHANUMERIC, Words

# In each task, the automaton uses about 50 bytes of memory per pattern byte.
MAX_PATTERN_BYTES = 5 << 20


class NormalisedWords(Words):
    """`Words` joined by single spaces into `text`, with one character per byte.

    `spaces` holds the offsets of the spaces in `text`.
    """

    def __init__(self, texts: pa.Array):
        super().__init__(texts, NOT_ALPHANUMERIC, lower=True)
        data = np.frombuffer(self.data, np.uint8).copy()
        keep_mask = self.in_word.copy()
        data[self.ends], keep_mask[self.ends] = ord(" "), True
        self.text = " " + data[keep_mask].tobytes().decode("latin-1")
        self.spaces = lengths_to_offsets(self.ends - self.starts + 1)

    def edges(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the bounds of word ranges in `text`, including the surrounding spaces."""
        return np.stack([self.spaces[starts], self.spaces[ends] + 1])


class WindowIndex:
    """An index of the `width`-word windows in `items`. A shorter item is a single window."""

    def __init__(self, items: pa.Table, width: int):
        words = NormalisedWords(items["text"].combine_chunks())
        window_counts = np.maximum(words.counts - width + 1, words.counts > 0)
        starts = concat_ranges(words.offsets[:-1], window_counts)
        item_rows = words.owners[starts]
        lengths = np.minimum(words.counts, width)[item_rows]

        self.width = width
        self.piece_words = _longest_affordable_piece(len(words.text), width)
        self._margin = width - self.piece_words
        has_piece = (starts - words.offsets[item_rows]) % (self._margin + 1) == 0
        piece_starts = starts + self._margin * (lengths == width)
        self._automaton = _automaton(
            words, piece_starts[has_piece], (starts + lengths)[has_piece]
        )

        self._text = words.text
        bounds = words.edges(starts, starts + lengths)
        window_ids = (
            pa.array(_slice_text(self._text, bounds), pa.large_string())
            .dictionary_encode()
            .indices
        )
        window_ids = window_ids.to_numpy().astype(np.int64)
        self._edges = bounds[:, np.unique(window_ids, return_index=True)[1]]
        hashes = _hashes(_slice_text(self._text, self._edges))
        self._by_hash = np.argsort(hashes)
        self._hashes = hashes[self._by_hash]

        encoded_ids = items["item_id"].combine_chunks().dictionary_encode()
        item_codes = encoded_ids.indices.fill_null(-1).to_numpy()[item_rows]
        sorted_window_ids, self._holders = _distinct_pairs(
            window_ids[item_codes >= 0], item_codes[item_codes >= 0]
        )
        self._holder_offsets = np.searchsorted(
            sorted_window_ids, np.arange(len(hashes) + 1)
        )
        self._item_ids = encoded_ids.dictionary

    def occurrences(
        self, words: NormalisedWords
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start word index, exclusive end index and window ID of each match."""
        starts, ends = self._candidates(words)
        bounds = words.edges(starts, ends)
        hashes = _hashes(_slice_text(words.text, bounds))
        left, right = (
            np.searchsorted(self._hashes, hashes, side) for side in ("left", "right")
        )
        candidates = np.repeat(np.arange(len(starts)), right - left)
        windows = self._by_hash[concat_ranges(left, right - left)]
        actual = _slice_text(words.text, bounds[:, candidates])
        expected = _slice_text(self._text, self._edges[:, windows])
        is_equal = np.fromiter(map(eq, actual, expected), bool)
        return (
            starts[candidates[is_equal]],
            ends[candidates[is_equal]],
            windows[is_equal],
        )

    def items_found(
        self, text_ids: np.ndarray, windows: np.ndarray, count: int
    ) -> pa.ListArray:
        """Return the distinct IDs of the items that share a window with each of `count` texts."""
        text_ids, windows = _distinct_pairs(text_ids, windows)
        starts = self._holder_offsets[windows]
        lengths = self._holder_offsets[windows + 1] - starts
        item_codes = self._holders[concat_ranges(starts, lengths)]
        text_ids, item_codes = _distinct_pairs(np.repeat(text_ids, lengths), item_codes)
        return to_list_array(
            np.searchsorted(text_ids, np.arange(count + 1)),
            self._item_ids.take(item_codes),
        )

    def _candidates(self, words: NormalisedWords) -> tuple[np.ndarray, np.ndarray]:
        """Return the word ranges of automaton matches and of full windows around matched pieces."""
        matches = self._automaton.iter(words.text) if self._automaton else ()
        end_offsets, lengths = np.fromiter(matches, (np.int64, 2)).T
        ends = np.searchsorted(words.spaces, end_offsets)
        piece_starts = ends[lengths == self.piece_words] - self.piece_words
        n_words = len(words.starts)
        window_starts = np.flatnonzero(
            ranges_to_mask(
                n_words, np.maximum(piece_starts - self._margin, 0), piece_starts + 1
            )
        )
        window_starts = window_starts[window_starts + self.width <= n_words]
        is_short = lengths < self.width
        starts = np.concatenate([(ends - lengths)[is_short], window_starts])
        ends = np.concatenate([ends[is_short], window_starts + self.width])
        in_same_text = words.owners[starts] == words.owners[ends - 1]
        return starts[in_same_text], ends[in_same_text]


def _longest_affordable_piece(item_bytes: int, width: int) -> int:
    """Return the largest piece length, in words, that fits `MAX_PATTERN_BYTES`, or 1 if none does.

    A piece of n words is shared by `width` - n + 1 windows.
    """
    feasible_lengths = (
        n
        for n in range(1, width + 1)
        if item_bytes * n <= MAX_PATTERN_BYTES * (width - n + 1)
    )
    return max(feasible_lengths, default=1)


def _automaton(
    words: NormalisedWords, starts: np.ndarray, ends: np.ndarray
) -> ahocorasick.Automaton | None:
    """Build an automaton mapping each range's text to its word count, or None with no ranges."""
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for pattern in _slice_text(words.text, words.edges(starts, ends)):
        automaton.add_word(pattern, pattern.count(" ") - 1)
    automaton.make_automaton()
    return automaton if len(starts) else None


def _slice_text(text: str, bounds: np.ndarray) -> Iterator[str]:
    return (text[start:end] for start, end in zip(*bounds))


def _hashes(passages: Iterable[str]) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, map(str.encode, passages)), np.uint64
    )


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique(left << 32 | right), 1 << 32)
