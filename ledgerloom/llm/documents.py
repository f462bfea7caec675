"""Shared helpers for operators on document DataFrames.

A document is a row with an integer `doc_id` and a `text`. Both are nullable, and neither has to be
unique. Operators that add columns overwrite any with the same name and preserve all others.
"""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerloom.llm.arrays import slice_texts


def row_hash() -> Column:
    """Return a hash for joining results back to a row, even if its id is null or duplicated."""
    return F.xxhash64("doc_id", "text")


def row_join_key() -> Column:
    """Return a null-safe join key made of `doc_id` and `row_hash`."""
    return F.struct("doc_id", row_hash().alias("address"))


def total_text_bytes(df: DataFrame) -> int:
    """Return the total size of the `text` column in bytes."""
    return df.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name based on `name` that does not collide with any in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def flatten_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns."""
    temp_col = unique_column_name(df, "fields")
    df = df.withColumn(temp_col, struct)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: F.col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def apply_text_udf(
    func: Callable[..., pa.Array], result_type: str, *columns: Column | str
) -> Column:
    """Apply `func` to size-limited slices of `columns`. The first column must hold the text."""

    @F.arrow_udf(result_type)
    def apply(*arrays: pa.Array) -> pa.Array:
        row_slices = list(slice_texts(arrays[0])) or [slice(0)]
        return pa.concat_arrays(
            [func(*(array[row_slice] for array in arrays)) for row_slice in row_slices]
        )

    return apply(*columns)


def flat_map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: StructType | str,
) -> DataFrame:
    """Apply `func` to size-limited slices of `df` and return the rows it produces."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_texts(batch["text"]):
                yield func(batch[row_slice])

    return df.mapInArrow(map_batches, schema)


def get_consistent_labels(labels_df: DataFrame) -> DataFrame:
    """Return one binary `label` per `doc_id`.

    Nulls and labels other than 0 or 1 are ignored. Documents with conflicting labels are dropped.
    """
    parsed_df = labels_df.select(
        "doc_id", F.col("label").try_cast("double").alias("label")
    )
    is_valid = F.col("label").isin(0, 1) & F.col("doc_id").isNotNull()
    return (
        parsed_df.filter(is_valid)
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
        .filter(is_valid)
    )
