"""Read Feather and Parquet files written by any tool, using Arrow on the executors.

Spark has no Feather source, rejects Parquet's nanosecond timestamps, and fails an entire scan on
one corrupt file. Here each file is opened in a task and divided into splits by record batch or row
group, which other tasks then read. Feather V1 files have no batches, so they are memory-mapped and
split by row range. If memory mapping is unavailable, Arrow loads the whole file as a single split.
"""

import sys
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain, pairwise

import pyarrow as pa
from pyarrow import feather, parquet
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerloom.plans.staging import materialize, repartition_across_cores
from ledgerloom.task_files import map_file, open_file

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SPLIT_BYTES = 64 << 20

_SPLIT_SCHEMA = pa.schema(
    {
        "file_id": pa.int64(),
        "location": pa.string(),
        "column_names": pa.list_(pa.string()),
        "split": pa.int64(),
        "split_end": pa.int64(),
    }
)
_DECODING_ERRORS = (
    pa.ArrowInvalid,
    pa.ArrowNotImplementedError,
    KeyError,
    OSError,
    UnicodeError,
)


def plan_splits(locations: DataFrame) -> DataFrame:
    """Divide each file (`file_id`, `location`) into batch or row ranges starting at `split`.

    Each split includes the file's `column_names`, which is null if the file cannot be opened.
    """
    plan = partial(_plan, piece_bytes=SPLIT_BYTES)
    return materialize(
        repartition_across_cores(locations, "location").mapInArrow(
            plan, from_arrow_schema(_SPLIT_SCHEMA)
        )
    )


def scan_splits(splits: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Read `columns` as strings, tagging each row with its split. Missing columns are null.

    Rows within a split stay contiguous and ordered. If decoding fails, the split ends with a
    marker row that has `is_damaged` set.
    """
    keys = [_SPLIT_SCHEMA.field(name) for name in ("file_id", "location", "split")]
    schema = pa.schema(
        [*keys, ("is_damaged", pa.bool_()), *((name, "string") for name in columns)]
    )
    scan = partial(_scan, columns=list(columns), schema=schema)
    return repartition_across_cores(splits, "location", "split").mapInArrow(
        scan, from_arrow_schema(schema)
    )


class _Reader:
    """Range reader for an open Parquet or Feather file.

    `names` lists the columns, `count` is the number of chunks (row groups, record batches or
    row slices), and `read` returns the record batches for a range of chunks.
    """

    def __init__(self, file: pa.NativeFile, location: str):
        magic = file.read_at(4, 0)
        if magic == b"PAR1":
            table = parquet.ParquetFile(file, coerce_int96_timestamp_unit="us")
            self.names = table.schema_arrow.names
            self.count = table.num_row_groups
            self.read = lambda chunks, names: chain.from_iterable(
                table.iter_batches(row_groups=[index], columns=names)
                for index in chunks
            )
        elif magic == b"FEA1":
            mapped = map_file(location)
            table = feather.read_table(
                file if mapped is None else pa.BufferReader(mapped)
            )
            rows_per_chunk, self.count = (
                (len(table), 1) if mapped is None else (1, len(table))
            )
            self.names = table.column_names
            self.read = lambda chunks, names: (
                table.slice(chunks.start * rows_per_chunk, len(chunks) * rows_per_chunk)
                .select(names)
                .to_batches(1 << 16)
            )
        else:
            table = pa.ipc.open_file(file)
            self.names = table.schema.names
            self.count = table.num_record_batches
            self.read = lambda chunks, names: map(table.get_batch, chunks)


def _plan(
    batches: Iterator[pa.RecordBatch], piece_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        splits = []
        for entry in batch.to_pylist():
            try:
                with open_file(entry["location"]) as file:
                    reader = _Reader(file, entry["location"])
                    step = max(reader.count * piece_bytes // file.size(), 1)
            except _DECODING_ERRORS:
                splits.append(entry | {"split": 0, "split_end": 0})
                continue
            bounds = pairwise([0, *range(step, reader.count, step), reader.count])
            entry["column_names"] = reader.names
            splits += [
                entry | {"split": start, "split_end": end} for start, end in bounds
            ]
        yield pa.RecordBatch.from_pylist(splits, _SPLIT_SCHEMA)


def _scan(
    batches: Iterator[pa.RecordBatch], columns: list[str], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    def build_batch(
        num_rows: int, constants: dict, values: dict[str, pa.Array]
    ) -> pa.RecordBatch:
        arrays = [
            (
                values[field.name].cast(field.type)
                if field.name in values
                else pa.repeat(
                    pa.scalar(constants.get(field.name), field.type), num_rows
                )
            )
            for field in schema
        ]
        return pa.record_batch(arrays, schema=schema)

    for split in (split for batch in batches for split in batch.to_pylist()):
        try:
            with open_file(split["location"]) as file:
                reader = _Reader(file, split["location"])
                names = [name for name in columns if name in reader.names]
                for data_batch in reader.read(
                    range(split["split"], split["split_end"]), names
                ):
                    data_batch.validate(full=True)
                    # Copy each slice, or the cast would also count all the text before its offset.
                    values = {
                        name: pa.concat_arrays([data_batch[name]]) for name in names
                    }
                    yield build_batch(len(data_batch), split, values)
        except _DECODING_ERRORS:
            yield build_batch(1, split | {"is_damaged": True}, {})
