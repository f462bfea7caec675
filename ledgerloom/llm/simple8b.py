"""Simple-8b encoding of unsigned 32-bit ids, in independently decodable blocks.

Based on Anh and Moffat, "Index compression using 64-bit words" (2010). The top four bits of a
word select how many equal-width slots the other sixty are split into. A slot stores id + 1. Zero
is the escape code: the id is read from a separate list, so rare large ids do not widen other slots.
"""

from typing import NamedTuple

import numpy as np

from ledgerloom.llm.arrays import lengths_to_offsets

# Slot count and bits per slot, indexed by selector.
SLOTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BITS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])

BLOCK_IDS = 2048

_SELECTOR_SHIFT = np.uint64(60)
_ESCAPE_BIT_WIDTHS = (30, 20, 15, 12, 10, 8, 6, 4)
_TRIAL_BLOCKS = 4
_UNPACKABLE_SENTINEL = np.iinfo(np.uint32).max


class PackedIds(NamedTuple):
    """Encoded ids. Block i starts at `words[word_offsets[i]]` and `escapes[escape_offsets[i]]`."""

    word_offsets: np.ndarray
    escape_offsets: np.ndarray
    words: np.ndarray
    escapes: np.ndarray


def pack(ids: np.ndarray, escape_bits: int | None = None) -> PackedIds:
    """Encode the ids, escaping any that need a slot wider than `escape_bits` (at most 30).

    `escape_bits` defaults to the width that best compresses a few sample blocks.
    """
    ids = ids.astype(np.uint32, copy=False)
    is_escaped = ids >= (1 << (escape_bits or _best_escape_bits(ids))) - 1
    symbols = np.where(is_escaped, np.uint32(0), ids + np.uint32(1))
    selectors = _densest_selectors(symbols)
    starts = _word_starts(selectors)
    selectors = selectors[starts]

    words = selectors.astype(np.uint64) << _SELECTOR_SHIFT
    for selector in range(2, len(SLOTS)):
        word_indices = np.flatnonzero(selectors == selector)
        offsets = starts[word_indices]
        packed = words[word_indices]
        for slot in range(SLOTS[selector] if len(word_indices) else 0):
            packed |= symbols[offsets + slot].astype(np.uint64) << np.uint64(
                slot * BITS[selector]
            )
        words[word_indices] = packed

    block_starts = np.arange(0, len(ids) + BLOCK_IDS, BLOCK_IDS)
    escape_indices = np.flatnonzero(is_escaped)
    word_offsets, escape_offsets = (
        np.searchsorted(indices, block_starts) for indices in (starts, escape_indices)
    )
    return PackedIds(word_offsets, escape_offsets, words, ids[escape_indices])


def unpack(words: np.ndarray, escapes: np.ndarray) -> np.ndarray:
    """Decode the ids in a range of whole blocks, vectorized over words with the same selector."""
    selectors = (words >> _SELECTOR_SHIFT).astype(np.uint8)
    starts = lengths_to_offsets(SLOTS[selectors])
    ids = np.zeros(starts[-1], np.uint32)
    for selector in range(2, len(SLOTS)):
        word_indices = np.flatnonzero(selectors == selector)
        offsets = starts[word_indices]
        packed = words[word_indices]
        mask = np.uint64((1 << BITS[selector]) - 1)
        for slot in range(SLOTS[selector] if len(word_indices) else 0):
            ids[offsets + slot] = packed >> np.uint64(slot * BITS[selector]) & mask
    is_escaped = ids == 0
    ids -= np.uint32(1)
    ids[is_escaped] = escapes
    return ids


def _best_escape_bits(ids: np.ndarray) -> int:
    stride = max(len(ids) // _TRIAL_BLOCKS, BLOCK_IDS)
    sample = np.concatenate(
        [ids[i : i + BLOCK_IDS] for i in range(0, len(ids) + 1, stride)]
    )

    def packed_size(escape_bits: int) -> int:
        packed = pack(sample, escape_bits)
        return packed.words.nbytes + packed.escapes.nbytes

    return min(_ESCAPE_BIT_WIDTHS, key=packed_size)


def _densest_selectors(symbols: np.ndarray) -> np.ndarray:
    """Return the selector that packs the most symbols from each position, within its block."""
    padding = -len(symbols) % BLOCK_IDS
    window_max = np.pad(
        symbols, (0, padding), constant_values=_UNPACKABLE_SENTINEL
    ).reshape(-1, BLOCK_IDS)
    selectors = np.full(window_max.shape, len(SLOTS) - 1, np.uint8)
    for selector in reversed(range(len(SLOTS) - 1)):
        step = SLOTS[selector] - SLOTS[selector + 1]
        window_max = np.maximum(window_max[:, :-step], window_max[:, step:])
        fits = window_max < np.uint32(1 << BITS[selector])
        if not fits.any():
            break
        selectors[:, : fits.shape[1]] -= fits
    return selectors.ravel()[: len(symbols)]


def _word_starts(selectors: np.ndarray) -> np.ndarray:
    """Return each word's start position under greedy packing, vectorized across blocks."""
    is_start = np.zeros(len(selectors), bool)
    positions = np.arange(0, len(selectors), BLOCK_IDS)
    while len(positions):
        is_start[positions] = True
        positions = positions + SLOTS[selectors[positions]]
        positions = positions[
            (positions % BLOCK_IDS > 0) & (positions < len(selectors))
        ]
    return np.flatnonzero(is_start)
