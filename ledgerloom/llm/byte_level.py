"""An encoding and decoding fast path for byte-level BPE tokenizers, with identical output.

The pre-tokenizer regex always splits before a space followed by a non-whitespace character. A
*word* here spans from one such space to the next, and each distinct word is encoded only once.
Every token maps to a fixed byte sequence, so decoding is a table lookup.
"""

import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers.pre_tokenizers import ByteLevel

from ledgerloom.llm.arrays import (
    to_list_array,
    from_list_array,
    lengths_to_offsets,
    slice_texts,
)
from ledgerloom.llm.tokenization import LINE_BYTES, Encoder

# Leading UTF-8 bytes of ASCII control characters, the space and all other Unicode whitespace.
_MAY_START_WHITESPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])

# Bytes that the vocabulary maps to code points starting at U+0100. All others map to Latin-1.
_UNPRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]


def create_plain_text_encoder(definition: str) -> Encoder:
    """Create the fastest encoder for a tokenizer, treating special token strings as plain text."""
    encoder = (ByteLevelEncoder if _is_byte_level(json.loads(definition)) else Encoder)(
        definition
    )
    encoder.tokenizer.encode_special_tokens = True
    return encoder


class ByteLevelEncoder(Encoder):
    """An `Encoder` for tokenizers that apply only byte-level pre-tokenization and BPE."""

    def __init__(self, definition: str):
        super().__init__(definition)
        ids = range(self.tokenizer.get_vocab_size())
        tokens = [token or "" for token in map(self.tokenizer.id_to_token, ids)]
        vocab_text = "".join(tokens).translate(
            dict(enumerate(_UNPRINTABLE_BYTES, 0x100))
        )
        self._lengths = np.array(list(map(len, tokens)))
        self._spellings = _to_binary_array(
            vocab_text.encode("latin-1", "replace"), lengths_to_offsets(self._lengths)
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        segments, text_offsets = _split_prefixes_and_words(texts)
        is_word = np.ones(len(segments), bool)
        is_word[text_offsets[:-1]] = False
        words, prefixes = (
            segments.filter(mask).dictionary_encode() for mask in (is_word, ~is_word)
        )
        encodings = [
            self._look_up(words.dictionary),
            self._encode_each(prefixes.dictionary.cast("utf8")),
        ]
        encoding_indices = np.empty(len(segments), np.int64)
        encoding_indices[is_word] = words.indices.to_numpy()
        encoding_indices[~is_word] = prefixes.indices.to_numpy() + len(words.dictionary)
        offsets, ids = from_list_array(
            pa.concat_arrays(encodings).take(encoding_indices)
        )
        return to_list_array(offsets[text_offsets], ids)

    def decode(self, offsets: np.ndarray, ids: np.ndarray) -> pa.StringArray:
        tokens = self._spellings.take(ids)
        byte_offsets = np.frombuffer(tokens.buffers()[1], np.int64, len(ids) + 1)
        return _to_binary_array(tokens.buffers()[2], byte_offsets[offsets]).cast(
            pa.string()
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words in batches, then split the token ids at word boundaries by byte length."""
        line_offsets = [0, *(line.stop for line in slice_texts(words, LINE_BYTES))]
        ids = from_list_array(
            self._encode_each(pc.binary_join(to_list_array(line_offsets, words), ""))
        )[1]
        word_offsets = lengths_to_offsets(pc.binary_length(words).to_numpy())
        return to_list_array(
            np.searchsorted(lengths_to_offsets(self._lengths[ids]), word_offsets), ids
        )


def _is_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not config.get("normalizer")
        and "merges" in model
        and not any(map(model.get, unsupported_options))
        and all(symbol in model["vocab"] for symbol in ByteLevel.alphabet())
        and all(token["special"] for token in config.get("added_tokens", ()))
    )


def _split_prefixes_and_words(
    texts: pa.Array,
) -> tuple[pa.LargeBinaryArray, np.ndarray]:
    """Split each text into a prefix (everything before its first word) followed by its words.

    Return the flattened segments and each text's offset into them.
    """
    text_bytes = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    data = b"".join([*text_bytes, b"\n\n"])
    offsets = lengths_to_offsets(list(map(len, text_bytes)))
    byte_values = np.frombuffer(data, np.uint8)
    is_word_start = (byte_values[:-1] == ord(" ")) & ~_MAY_START_WHITESPACE[
        byte_values[1:]
    ]
    is_word_start[offsets - 1] = False
    word_starts = np.flatnonzero(is_word_start)
    first_word_indices = np.searchsorted(word_starts, offsets)
    return _to_binary_array(
        data, np.insert(word_starts, first_word_indices, offsets)
    ), first_word_indices + np.arange(len(offsets))


def _to_binary_array(
    data: bytes | pa.Buffer, offsets: np.ndarray
) -> pa.LargeBinaryArray:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
