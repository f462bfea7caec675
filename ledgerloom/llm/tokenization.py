"""Encode texts as token ids using a tokenizer file from the `tokenizers` library."""

import json
import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from ledgerloom.filesystem import FileSystem
from ledgerloom.llm.arrays import (
    to_list_array,
    from_list_array,
    lengths_to_offsets,
    slice_texts,
)
from ledgerloom.llm.words import Words

# Size limit of the word-to-ids cache. Each entry takes about fifty bytes.
MAX_CACHED_WORDS = 1_500_000
_MIN_CHUNK_WORDS = 1 << 14

# Limit the input per call: the library uses on the order of a hundred bytes per token to encode.
_BYTES_PER_CALL = 1 << 17

# Words are batched into lines of about this size, with a standalone marker after each word.
LINE_BYTES = 2048
_MARKER = "~"

_SPACING_PROBE = " It's\ta  naïve\r\n\n(x+1)=2,\vTEST\f́e 12 34 'll ... 中 文 "


def broadcast_tokenizer_definition(spark: SparkSession, file: str) -> Broadcast:
    """Broadcast a tokenizer's JSON. A bare file name is resolved against `$TOKENIZER_DIR`."""
    path = (
        file
        if "/" in file
        else f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{file}"
    )
    return spark.sparkContext.broadcast(FileSystem(spark).read_text(path))


class Encoder:
    """Encodes whole texts without special tokens, padding or truncation, treating null as empty.

    If the tokenizer discards whitespace and tokenizes each word independently, each distinct
    word is encoded only once, which produces the same ids several times faster.
    """

    def __init__(self, definition: str):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.by_words = self._ignores_white_space()
        # The cache is chunked so that appending words does not copy existing entries.
        self._words = pa.chunked_array([], pa.large_binary())
        self._word_ids = pa.chunked_array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        if not self.by_words:
            return self._encode_each(texts.fill_null(""))
        distinct_words, indexed_texts = _dictionary_encode_words(texts)
        word_ids = self._look_up(distinct_words)
        parts = [pa.array([], pa.list_(pa.int32()))]
        for part in slice_texts(texts):
            word_offsets, word_indices = from_list_array(indexed_texts[part])
            offsets, ids = from_list_array(word_ids.take(word_indices))
            parts.append(to_list_array(offsets[word_offsets], ids))
        return pa.concat_arrays(parts)

    def decode(self, offsets: np.ndarray, ids: np.ndarray) -> pa.StringArray:
        """Decode each sequence of ids delimited by `offsets` into text."""
        sequences = to_list_array(offsets, ids).to_pylist()
        return pa.array(
            self.tokenizer.decode_batch(sequences, skip_special_tokens=False),
            pa.string(),
        )

    def _ignores_white_space(self) -> bool:
        """Check that separators are dropped and the probe encodes identically word by word."""
        pre_tokenizer = self.tokenizer.pre_tokenizer
        config = (
            json.dumps(json.loads(pre_tokenizer.__getstate__()))
            if pre_tokenizer
            else ""
        )
        drops_separators = any(
            keyword in config
            for keyword in ('"Removed"', '"Whitespace', '"BertPreTokenizer"')
        )
        probe_ids, *word_ids = self._encode_each(
            pa.array([_SPACING_PROBE, *_SPACING_PROBE.split()])
        )
        return drops_separators and probe_ids.as_py() == [
            token_id for ids in word_ids for token_id in ids.as_py()
        ]

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        parts = [pa.array([], pa.list_(pa.int32()))]
        for part in slice_texts(texts, _BYTES_PER_CALL):
            strings = texts[part].to_pylist()
            encodings = self.tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            ids = np.fromiter(
                chain.from_iterable(encoding.ids for encoding in encodings), np.int32
            )
            parts.append(
                to_list_array(lengths_to_offsets(list(map(len, encodings))), ids)
            )
        return pa.concat_arrays(parts)

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct words, encoding only the cache misses."""
        match_indices = pc.index_in(self._words, words)
        hit_indices = match_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        new_words = words.take(miss_indices)
        new_ids = self._encode_words(new_words.cast(pa.string()))
        ids = pa.concat_arrays(
            [*self._word_ids.filter(match_indices.is_valid()).chunks, new_ids]
        )
        if len(self._words) < MAX_CACHED_WORDS:
            self._words = _append_chunk(self._words, new_words)
            self._word_ids = _append_chunk(self._word_ids, new_ids)
        inverse_indices = np.empty(len(words), np.int64)
        inverse_indices[np.concatenate([hit_indices, miss_indices])] = np.arange(
            len(words)
        )
        return ids.take(inverse_indices)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words in batches, which halves the cost, then split the ids on the markers."""
        line_offsets = [0, *(line.stop for line in slice_texts(words, LINE_BYTES))]
        delimited = pc.binary_join_element_wise(words, _MARKER, " ")
        ids = from_list_array(
            self._encode_each(
                pc.binary_join(to_list_array(line_offsets, delimited), " ")
            )
        )[1]
        marker_ids = self.tokenizer.encode(_MARKER, add_special_tokens=False).ids
        word_ends = np.flatnonzero(np.isin(ids, marker_ids))
        if len(marker_ids) == 1 and len(word_ends) == len(words):
            return to_list_array(
                np.append(0, word_ends - np.arange(len(word_ends))),
                np.delete(ids, word_ends),
            )
        if len(line_offsets) <= 2:
            return self._encode_each(words)
        lines = slice_texts(words, LINE_BYTES)
        return pa.concat_arrays([self._encode_words(words[line]) for line in lines])


def _dictionary_encode_words(texts: pa.Array) -> tuple[pa.Array, pa.ListArray]:
    """Return the distinct words and each text's indices into them, splitting a slice at a time."""
    word_arrays, counts = [], []
    for part in list(slice_texts(texts)) or [slice(0)]:
        words = Words(texts[part])
        word_arrays.append(words.spellings())
        counts.append(words.counts)
    chunks = pa.chunked_array(word_arrays).dictionary_encode().chunks
    encoded = pa.concat_arrays(chunks or [word_arrays[0].dictionary_encode()])
    return encoded.dictionary, to_list_array(
        lengths_to_offsets(np.concatenate(counts)), encoded.indices
    )


def _append_chunk(array: pa.ChunkedArray, new_chunk: pa.Array) -> pa.ChunkedArray:
    chunks = array.chunks
    if chunks and len(chunks[-1]) < _MIN_CHUNK_WORDS:
        new_chunk = pa.concat_arrays([chunks.pop(), new_chunk])
    return pa.chunked_array([*chunks, new_chunk])
