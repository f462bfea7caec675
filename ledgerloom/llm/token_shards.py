"""Store a corpus as a single stream of token ids in Simple-8b shards (see `shard_format`).

Shard file names are unique per task attempt. Only the manifest, which Spark commits last,
defines which files make up the stream, so failed or retried tasks cannot corrupt the output.
"""

import uuid
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.filesystem import FileSystem, escape_glob_path
from ledgerloom.llm.arrays import (
    SLICE_BYTES,
    to_list_array,
    from_list_array,
    slice_by_size,
    slice_texts,
)
from ledgerloom.llm.documents import total_text_bytes
from ledgerloom.llm.shard_format import ShardReader, write_shard
from ledgerloom.llm.tokenization import Encoder, broadcast_tokenizer_definition
from ledgerloom.plans.running import position_blocks, running_sum
from ledgerloom.plans.staging import materialize, repartition_across_cores
from ledgerloom.session import temporary_setting
from ledgerloom.sinks.outputs import write_table
from ledgerloom.task_files import create_file, open_file

# Each task encodes a distinct word only once, so larger tasks reduce the total work.
TASK_TEXT_BYTES = 160 << 20
SHARD_TEXT_BYTES = 6 << 20

_MAX_BATCH_BYTES = 64 << 20
_IDS_PER_BATCH = 1 << 20
_SHARD_NUMBER_BITS = 20
_MANIFEST_SCHEMA = "file string, place long, n_docs long, n_tokens long"


def write_token_shards(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    shard_text_bytes: int = SHARD_TEXT_BYTES,
) -> DataFrame:
    """Tokenize each text in full, append `end_id`, and write the ids ordered by `doc_id`.

    Null texts are treated as empty. Every row is written: null ids sort last, and ties are broken
    by a hash of the text. Each shard holds whole documents totalling about `shard_text_bytes` of
    text. Empty input produces no shards. Other columns are ignored.

    Returns the manifest: each shard's `file`, `n_docs`, `n_tokens` and `start` in the stream.
    Rerunning overwrites the manifest but does not delete earlier shards.
    """
    spark = docs.sparkSession
    folder = FileSystem(spark).qualified(folder)
    n_partitions = max(
        spark.sparkContext.defaultParallelism,
        -(-total_text_bytes(docs) // TASK_TEXT_BYTES),
    )
    keyed_docs = docs.select(
        F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("tie")
    )
    sort_keys = [F.asc_nulls_last("doc_id"), "tie"]
    write_partition = partial(
        _write_shards,
        folder=folder,
        definition=broadcast_tokenizer_definition(spark, tokenizer_file),
        end_id=end_id,
        budget=shard_text_bytes,
    )
    sorted_docs = keyed_docs.repartitionByRange(
        n_partitions, *sort_keys
    ).sortWithinPartitions(*sort_keys)
    # Each batch is copied several times off-heap, so limit it to about one shard.
    batch_bytes = min(max(shard_text_bytes, SLICE_BYTES), _MAX_BATCH_BYTES)
    with temporary_setting(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", batch_bytes
    ):
        shards = materialize(sorted_docs.mapInArrow(write_partition, _MANIFEST_SCHEMA))
    blocks = position_blocks(F.col("place"))
    shard_ends = running_sum(
        shards, F.col("n_tokens"), "end", order=["place"], blocks=blocks
    )
    manifest = shard_ends.withColumn("start", F.col("end") - F.col("n_tokens")).drop(
        "place", "end"
    )
    return write_table(manifest, f"{folder}/manifest")


def read_token_shards(
    spark: SparkSession, folder: str, as_bytes: bool = False
) -> DataFrame:
    """Return one row per document: `doc_id`, `start` offset in the stream, `n_tokens` and `ids`.

    `ids` is an array, or little-endian uint32 bytes if `as_bytes` is set.
    """
    folder = FileSystem(spark).qualified(folder)
    manifest = spark.read.parquet(escape_glob_path(f"{folder}/manifest")).select(
        "file", "start"
    )
    schema = f"doc_id long, start long, n_tokens long, ids {'binary' if as_bytes else 'array<int>'}"
    read_partition = partial(_read_shards, folder=folder, as_bytes=as_bytes)
    return repartition_across_cores(manifest, "file").mapInArrow(read_partition, schema)


def _write_shards(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    definition: Broadcast,
    end_id: int,
    budget: int,
) -> Iterator[pa.RecordBatch]:
    encoder = Encoder(definition.value)
    partition_id = TaskContext.get().partitionId()
    attempt_id = uuid.uuid4().hex[:16]
    shards = (
        batch[part] for batch in batches for part in slice_texts(batch["text"], budget)
    )
    for shard_number, docs in enumerate(shards):
        offsets, ids = from_list_array(encoder.encode(docs["text"]))
        ids = np.insert(ids, offsets[1:], end_id)
        filename = f"shard-{partition_id:06d}-{shard_number:05d}-{attempt_id}.s8b"
        with create_file(f"{folder}/{filename}") as file:
            write_shard(
                file,
                docs["doc_id"],
                to_list_array(offsets + np.arange(len(offsets)), ids),
            )
        sort_key = partition_id << _SHARD_NUMBER_BITS | shard_number
        entry = {
            "file": filename,
            "place": sort_key,
            "n_docs": len(docs),
            "n_tokens": len(ids),
        }
        # Arrow's memory pool would otherwise retain freed buffers for the worker's lifetime.
        pa.default_memory_pool().release_unused()
        yield pa.RecordBatch.from_pylist([entry])


def _read_shards(
    batches: Iterator[pa.RecordBatch], folder: str, as_bytes: bool
) -> Iterator[pa.RecordBatch]:
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        with open_file(f"{folder}/{entry['file']}") as file:
            shard = ShardReader(file)
            for part in slice_by_size(np.diff(shard.doc_offsets), _IDS_PER_BATCH):
                offsets = shard.doc_offsets[part.start : part.stop + 1]
                ids = shard.ids(offsets[0], offsets[-1])
                yield pa.record_batch(
                    {
                        "doc_id": shard.doc_ids[part],
                        "start": entry["start"] + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": _build_id_column(offsets - offsets[0], ids, as_bytes),
                    }
                )


def _build_id_column(offsets: np.ndarray, ids: np.ndarray, as_bytes: bool) -> pa.Array:
    if not as_bytes:
        return to_list_array(offsets, ids.view(np.int32))
    buffers = [
        None,
        pa.py_buffer((4 * offsets).astype(np.int32)),
        pa.py_buffer(ids.astype("<u4")),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
