"""Binary file format for a shard of token ids. All numbers are little-endian.

magic            8 bytes
counts           5 x int64: documents, blocks, words, escapes and ids per block
doc_ids          int64 per document
doc_offsets      int64 token offset per document, plus an end offset
word_offsets     int64 word offset per block, plus an end offset
escape_offsets   int64 escape offset per block, plus an end offset
words            uint64, Simple-8b
escapes          uint32
has_doc_id       one byte per document
"""

from typing import BinaryIO

import numpy as np
import pyarrow as pa

from ledgerloom.llm import simple8b
from ledgerloom.llm.arrays import from_list_array

MAGIC = b"S8BIDS01"

_SECTIONS = {
    "doc_ids": "<i8",
    "doc_offsets": "<i8",
    "word_offsets": "<i8",
    "escape_offsets": "<i8",
    "words": "<u8",
    "escapes": "<u4",
    "has_doc_id": "?",
}


def write_shard(file: BinaryIO, doc_ids: pa.Array, token_ids: pa.ListArray) -> None:
    """Write the documents' token ids to an open file as one shard."""
    offsets, values = from_list_array(token_ids)
    packed = simple8b.pack(values)
    sections = packed._asdict() | {
        "doc_ids": doc_ids.fill_null(0).to_numpy(),
        "doc_offsets": offsets,
        "has_doc_id": doc_ids.is_valid().to_numpy(zero_copy_only=False),
    }
    num_blocks = len(packed.word_offsets) - 1
    counts = [
        len(doc_ids),
        num_blocks,
        len(packed.words),
        len(packed.escapes),
        simple8b.BLOCK_IDS,
    ]
    file.write(MAGIC + np.array(counts, "<i8").tobytes())
    for name, dtype in _SECTIONS.items():
        file.write(sections[name].astype(dtype, copy=False).tobytes())


class ShardReader:
    """Random-access reader for an open shard file that decodes only the blocks it needs."""

    def __init__(self, file: BinaryIO):
        if file.read(len(MAGIC)) != MAGIC:
            raise ValueError("not a shard of token ids")
        num_docs, num_blocks, num_words, num_escapes, self._block_ids = np.frombuffer(
            file.read(40), "<i8"
        ).tolist()
        lengths = [
            num_docs,
            num_docs + 1,
            num_blocks + 1,
            num_blocks + 1,
            num_words,
            num_escapes,
            num_docs,
        ]
        self._file = file
        self._origins = {}
        offset = file.tell()
        for (name, dtype), length in zip(_SECTIONS.items(), lengths, strict=True):
            self._origins[name] = offset
            offset += length * np.dtype(dtype).itemsize

        null_mask = ~self._read("has_doc_id", 0, num_docs)
        self.doc_ids = pa.array(self._read("doc_ids", 0, num_docs), mask=null_mask)
        self.doc_offsets = self._read("doc_offsets", 0, num_docs + 1)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at shard offsets [`start`, `stop`)."""
        start_block = start // self._block_ids
        stop_block = -(-stop // self._block_ids)
        word_range = self._read("word_offsets", start_block, stop_block + 1)[[0, -1]]
        escape_range = self._read("escape_offsets", start_block, stop_block + 1)[
            [0, -1]
        ]
        ids = simple8b.unpack(
            self._read("words", *word_range), self._read("escapes", *escape_range)
        )
        return ids[
            start - start_block * self._block_ids : stop - start_block * self._block_ids
        ]

    def _read(self, section: str, start: int, stop: int) -> np.ndarray:
        dtype = np.dtype(_SECTIONS[section])
        self._file.seek(self._origins[section] + start * dtype.itemsize)
        data = self._file.read((stop - start) * dtype.itemsize)
        if len(data) < (stop - start) * dtype.itemsize:
            raise ValueError("the shard is cut short")
        return np.frombuffer(data, dtype)
