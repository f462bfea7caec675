"""Exact round-trip tests for Simple-8b encoding and token shards."""

import io
import os
import random
import tracemalloc
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgerloom.llm import simple8b, token_shards
from ledgerloom.llm.shard_format import ShardReader, write_shard
from ledgerloom.llm.token_shards import read_token_shards, write_token_shards
from ledgerloom.llm.tokenization import Encoder
from tests.llm.corpora import documents, sorted_rows, edge_case_documents, random_words


def read_tokenizer_definition(name):
    return (Path(os.environ["TOKENIZER_DIR"]) / name).read_text()


@pytest.fixture(scope="module")
def word_encoder():
    return Encoder(read_tokenizer_definition("word_bpe_49k.json"))


def ids_of_every_width():
    rng = np.random.default_rng(8)
    runs = [rng.integers(0, max((1 << bits) - 1, 1), 700) for bits in range(33)]
    return np.concatenate(
        [*runs, [2**32 - 1] * 370, [0, 2**30 - 2, 2**30 - 1]]
    ).astype(np.uint32)


def test_packs_as_many_ids_as_fit_per_word():
    packed = simple8b.pack(np.array([4, 70_000, 0, 32_000, 9]), escape_bits=15)
    assert packed.words.tolist() == [
        12 << 60 | 32_001 << 45 | 1 << 30 | 5,
        15 << 60 | 10,
    ]
    assert packed.escapes.tolist() == [70_000]


@pytest.mark.parametrize("escape_bits", [None, 30, 7])
@pytest.mark.parametrize(
    "count", [0, 1, simple8b.BLOCK_IDS, simple8b.BLOCK_IDS + 1, None]
)
def test_pack_unpack_round_trip(escape_bits, count):
    ids = ids_of_every_width()[:count]
    packed = simple8b.pack(ids, escape_bits)
    assert simple8b.unpack(packed.words, packed.escapes).tolist() == ids.tolist()
    if (escape_bits, count) == (30, None):
        assert set((packed.words >> 60).tolist()) == set(range(16))


def test_escapes_rare_large_ids():
    ids = np.tile([3] * 99 + [1_000_000], 100)
    assert len(simple8b.pack(ids).escapes) == 100


def test_shard_supports_random_access_reads():
    ids, buffer = ids_of_every_width(), io.BytesIO()
    write_shard(buffer, pa.array([7, None]), pa.array([ids[:5], ids[5:]]))
    reader = ShardReader(io.BytesIO(buffer.getvalue()))
    assert reader.doc_ids.to_pylist() == [7, None]
    for start, stop in [
        (0, 0),
        (0, len(ids)),
        (2047, 2049),
        (4096, 6144),
        (23_000, len(ids)),
    ]:
        assert reader.ids(start, stop).tolist() == ids[start:stop].tolist()
    with pytest.raises(ValueError, match="cut short"):
        ShardReader(io.BytesIO(buffer.getvalue()[:-9]))


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.text(max_size=3)
            | st.sampled_from([*" \n~Σ́İ\u00a0", "'s", "<|endoftext|>"])
        )
    )
)
def test_per_word_encoding_matches_full_text_encoding(word_encoder, fragments):
    texts = list(map("".join, fragments))
    expected = word_encoder.tokenizer.encode_batch(texts, add_special_tokens=False)
    assert word_encoder.by_words
    assert word_encoder.encode(pa.array(texts, pa.string())).to_pylist() == [
        e.ids for e in expected
    ]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_stream_contains_all_documents_in_order(spark, inbox, name):
    rng = random.Random(9)
    rows = [
        (i, " ".join(random_words(rng, i))) for i in range(120)
    ] + edge_case_documents()[:-1]
    docs_df = documents(spark, rows)
    manifest_df = write_token_shards(
        docs_df, str(inbox), name, 2, shard_text_bytes=4000
    )
    assert manifest_df.count() > 10
    (inbox / "shard-000000-00000-of-a-lost-task.s8b").write_bytes(b"half a file")

    stored = sorted(
        read_token_shards(spark, str(inbox)).collect(), key=lambda row: row.start
    )
    end_offsets = np.cumsum([len(row.ids) for row in stored]).tolist()
    assert [row.start + row.n_tokens for row in stored] == end_offsets
    sort_keys = [(row.doc_id is None, row.doc_id or 0) for row in stored]
    assert sort_keys == sorted(sort_keys)
    tokenizer = Tokenizer.from_str(read_tokenizer_definition(name))
    expected = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2])
        for doc_id, text in rows
    ]
    assert sorted_rows((row.doc_id, row.ids) for row in stored) == sorted_rows(expected)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_or_null_text(spark, tmp_path, rows):
    write_token_shards(documents(spark, rows), str(tmp_path), "word_bpe_49k.json", 2)
    assert sorted_rows(read_token_shards(spark, str(tmp_path))) == [
        (1, 0, 1, [2])
    ] * len(rows)


def test_encoding_large_batch_has_bounded_peak_memory(word_encoder):
    rng = random.Random(3)
    texts = [" ".join(random_words(rng, 500)) for _ in range(3)] + [""]
    batch = pa.array(texts * ((12 << 20) // len("".join(texts))))
    tracemalloc.start()
    try:
        ids = word_encoder.encode(batch)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    expected = word_encoder.tokenizer.encode_batch(texts, add_special_tokens=False)
    assert ids.equals(pa.array([e.ids for e in expected] * (len(batch) // 4), ids.type))
    assert peak_bytes < 5 * batch.nbytes


def test_arrow_batches_are_limited_to_shard_size(spark, tmp_path, monkeypatch):
    original_write = token_shards._write_shards
    shard_bytes = 1 << 20

    def write_with_size_check(batches, **kwargs):
        def check_batch_size(batch):
            if batch.nbytes > 1.1 * shard_bytes:
                raise MemoryError(f"a batch of {batch.nbytes} bytes")
            return batch

        return original_write(map(check_batch_size, batches), **kwargs)

    monkeypatch.setattr(token_shards, "_write_shards", write_with_size_check)
    n_docs = 100 * spark.sparkContext.defaultParallelism
    docs_df = spark.range(n_docs).selectExpr(
        "id AS doc_id", "repeat('ledger ', 3000) AS text"
    )
    manifest_df = write_token_shards(
        docs_df, str(tmp_path), "word_bpe_49k.json", 2, shard_bytes
    )
    assert sum(row.n_docs for row in manifest_df.collect()) == n_docs
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch", None) is None
