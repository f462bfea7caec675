"""Word shingle sets for a batch of texts, with each shingle stored as a 64-bit hash."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from ledgerloom.llm.arrays import lengths_to_offsets, offsets_to_segment_ids
from ledgerloom.llm.words import Words, deduplicate_segments, window_hashes


class ShingleSets:
    """The sorted, distinct hashes of each text's `width`-word shingles, with A-Z lowercased.

    A text shorter than `width` words forms one shingle, and a text with no words has none.
    """

    def __init__(self, texts: pa.Array, width: int):
        words = Words(texts, lower=True)
        hashes = words.hashes()
        offsets = lengths_to_offsets(
            np.maximum(words.counts - width + 1, words.counts > 0)
        )
        shingles = np.empty(offsets[-1], np.uint64)
        is_full_width = np.repeat(words.counts >= width, np.diff(offsets))
        shingles[is_full_width] = window_hashes(hashes, width)[
            words.window_starts(width)
        ]
        for text_index in np.flatnonzero((words.counts > 0) & (words.counts < width)):
            word_hashes = hashes[
                words.offsets[text_index] : words.offsets[text_index + 1]
            ]
            shingles[offsets[text_index]] = xxhash.xxh3_64_intdigest(word_hashes)

        self.offsets, self.shingles = deduplicate_segments(offsets, shingles)
        self.sizes = np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each shingle belongs to."""
        return offsets_to_segment_ids(self.offsets)

    def tokens(self, bits: int) -> np.ndarray:
        """Truncate hashes to their low `bits`, to shrink shuffles that tolerate rare collisions."""
        return (self.shingles & np.uint64((1 << bits) - 1)).view(np.int64)

    def split(self) -> list[np.ndarray]:
        """Return one array of shingle hashes per text."""
        return [
            self.shingles[start:end] for start, end in pairwise(self.offsets.tolist())
        ]

    def summaries(self) -> pa.StructArray:
        """Return each set's `size`, 128-bit `digest` and integer `tag` (62 bits of the digest)."""
        digests = [xxhash.xxh3_128_digest(shingle_set) for shingle_set in self.split()]
        tags = (
            np.frombuffer(b"".join(digests), np.uint64)[::2] >> np.uint64(2)
        ).astype(np.int64)
        fields = {
            "size": self.sizes,
            "digest": pa.array(digests, pa.binary()),
            "tag": tags,
        }
        return pa.record_batch(fields).to_struct_array()


def count_shared_shingles(left: pa.Array, right: pa.Array, width: int) -> pa.Array:
    """Count the shingles shared by each pair of texts. Texts must not be null."""
    texts = pa.concat_arrays([left, right]).dictionary_encode()
    sets = ShingleSets(texts.dictionary, width).split()
    pairs = texts.indices.to_numpy().reshape(2, -1).T.tolist()
    counts = [
        len(np.intersect1d(sets[a], sets[b], assume_unique=True)) for a, b in pairs
    ]
    return pa.array(counts, pa.int64())
