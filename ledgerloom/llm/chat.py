"""Format conversations for fine-tuning using the template in `chat_template`."""

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.arrays import slice_by_size
from ledgerloom.llm.chat_template import ChatCodec, LossConfig
from ledgerloom.llm.tokenization import broadcast_tokenizer_definition
from ledgerloom.plans.running import position_blocks, running_sum
from ledgerloom.plans.staging import broadcast_if_small, materialize

PART_BYTES = 1 << 20

_FORMATTED_SCHEMA = "conv_id long, part long, text string, input_ids array<int>, loss_mask array<boolean>"
_PARSED_SCHEMA = (
    "conv_id long, part long, formatted_chars long, "
    "turns array<struct<role: string, text: string>>, loss_text string"
)
_DIGEST_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
    "formatted_chars long"
)
_DIGESTS_PER_BATCH = 4096
_TEXT_BYTES_PER_BATCH = 4 << 20
_IDS_PER_BATCH = 1 << 20


def format_conversations(
    turns_df: DataFrame,
    tokenizer_file: str,
    loss: LossConfig = LossConfig(),
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Format each conversation as `conv_id`, `part`, rendered `text`, `input_ids` and `loss_mask`.

    `turns_df` has `conv_id`, `turn`, `role` and `text`; other columns are ignored. Each row is one
    turn, and duplicates are kept. Turns are ordered by `turn` (nulls last), then by role and text.
    A null role or text is treated as empty, and rows with a null id form a single conversation.

    Conversations larger than `part_bytes` are split into parts of about that size, with increasing
    `part` numbers. For all others `part` is null. Individual turns are never split.
    """
    role, text = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    keyed_df = turns_df.select(
        F.struct(F.col("conv_id").cast("long").alias("conv_id")).alias("key"),
        F.struct(
            F.coalesce("turn", F.lit(2**63 - 1)).alias("place"), role, text
        ).alias("turn"),
        (F.octet_length(role).cast("long") + F.octet_length(text) + 1).alias("bytes"),
    )
    conversations_df = (
        _assign_part_numbers(keyed_df, part_bytes)
        .groupBy("key", "part")
        .agg(
            F.sort_array(F.collect_list("turn")).alias("turns"),
            F.sum("bytes").alias("bytes"),
        )
        .select("key.conv_id", "part", "turns", "bytes")
    )
    definition = broadcast_tokenizer_definition(turns_df.sparkSession, tokenizer_file)
    format_func = partial(_format_batches, definition=definition, loss=loss)
    return conversations_df.mapInArrow(format_func, _FORMATTED_SCHEMA)


def parse_conversations(formatted_df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode each row's token ids into `turns` and the `loss_text` selected by the loss mask."""
    definition = broadcast_tokenizer_definition(
        formatted_df.sparkSession, tokenizer_file
    )
    return _select_parser_input(formatted_df).mapInArrow(
        partial(_parse_batches, definition=definition), _PARSED_SCHEMA
    )


def digest_conversations(formatted_df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode and checksum each formatted conversation for validation against its source.

    `turns_sha256` covers each turn's role and text, each followed by a line feed. `loss_chars`
    and `loss_sha256` describe the text selected by the loss mask. Multipart conversations are
    hashed incrementally; all other conversations avoid the shuffle.
    """
    definition = broadcast_tokenizer_definition(
        formatted_df.sparkSession, tokenizer_file
    )
    input_df = _select_parser_input(formatted_df)
    unsplit_df = input_df.filter(F.col("part").isNull()).mapInArrow(
        lambda batches: _digest_batches(_parse_batches(batches, definition)),
        _DIGEST_SCHEMA,
    )
    multipart_df = (
        input_df.filter(F.col("part").isNotNull())
        .mapInArrow(partial(_parse_batches, definition=definition), _PARSED_SCHEMA)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
        .mapInArrow(_digest_batches, _DIGEST_SCHEMA)
    )
    return unsplit_df.union(multipart_df)


def _assign_part_numbers(turns_df: DataFrame, part_bytes: int) -> DataFrame:
    sizes_df = turns_df.groupBy("key").agg(F.sum("bytes").alias("bytes"))
    oversized_keys_df = broadcast_if_small(
        materialize(sizes_df.filter(F.col("bytes") > part_bytes).select("key"))
    )
    cumulative_df = running_sum(
        turns_df.join(oversized_keys_df, "key", "left_semi"),
        F.col("bytes"),
        "end",
        group=["key"],
        order=["turn"],
        blocks=position_blocks(F.col("turn.place")),
    )
    multipart_df = cumulative_df.withColumn(
        "part", F.expr(f"(end - bytes) div {part_bytes}")
    ).drop("end")
    return multipart_df.unionByName(
        turns_df.join(oversized_keys_df, "key", "left_anti"), allowMissingColumns=True
    )


def _select_parser_input(formatted_df: DataFrame) -> DataFrame:
    return formatted_df.select("conv_id", "part", "input_ids", "loss_mask")


def _format_batches(
    batches: Iterator[pa.RecordBatch], definition: Broadcast, loss: LossConfig
) -> Iterator[pa.RecordBatch]:
    codec = None
    for batch in batches:
        codec = codec or ChatCodec(definition.value)
        for row_slice in slice_by_size(
            batch["bytes"].to_numpy(), _TEXT_BYTES_PER_BATCH
        ):
            keys = {name: batch[name][row_slice] for name in ("conv_id", "part")}
            yield pa.record_batch(
                keys | codec.assemble(batch["turns"][row_slice], loss)
            )


def _parse_batches(
    batches: Iterator[pa.RecordBatch], definition: Broadcast
) -> Iterator[pa.RecordBatch]:
    codec = None
    for batch in batches:
        codec = codec or ChatCodec(definition.value)
        for row_slice in slice_by_size(
            batch["input_ids"].value_lengths().to_numpy(), _IDS_PER_BATCH
        ):
            rows = batch[row_slice]
            keys = {name: rows[name] for name in ("conv_id", "part")}
            yield pa.record_batch(
                keys | codec.parse(rows["input_ids"], rows["loss_mask"])
            )


def _digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts = (row for batch in batches for row in batch.to_pylist())
    digests = (
        _digest_conversation(*group) for group in groupby(parts, itemgetter("conv_id"))
    )
    while rows := list(islice(digests, _DIGESTS_PER_BATCH)):
        batch = pa.RecordBatch.from_pylist(rows)
        yield batch.set_column(0, "conv_id", batch["conv_id"].cast(pa.int64()))


def _digest_conversation(conv_id: int | None, parts: Iterator[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        for turn in part["turns"]:
            turns_hash.update(f"{turn['role']}\n{turn['text']}\n".encode())
        loss_hash.update(part["loss_text"].encode())
        n_turns += len(part["turns"])
        loss_chars += len(part["loss_text"])
        formatted_chars += part["formatted_chars"]
    return {
        "conv_id": conv_id,
        "n_turns": n_turns,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_hash.hexdigest(),
        "formatted_chars": formatted_chars,
    }
