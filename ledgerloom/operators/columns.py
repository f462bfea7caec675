"""Schema validation and transformations based on column names and types."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, FractionalType, StringType

from ledgerloom.functions.amounts import format_currency
from ledgerloom.functions.dates import format_date
from ledgerloom.schemas import CANONICAL_COLUMNS


def rename_columns(
    df: DataFrame, renames: Mapping[str, str] | Iterable[tuple[str, str]]
) -> DataFrame:
    """Apply (old, new) renames in order; skip missing sources and overwrite existing targets."""
    names = list(df.columns)
    for old, new in renames.items() if isinstance(renames, Mapping) else renames:
        if old in names:
            names = [
                new if name == old else None if name == new else name for name in names
            ]
    indexed = df.toDF(*(f"_{index}" for index in range(len(names))))
    return indexed.select(
        *(
            F.col(f"_{index}").alias(name)
            for index, name in enumerate(names)
            if name is not None
        )
    )


def assert_columns(df: DataFrame, expected: Sequence[str]) -> DataFrame:
    """Return `df` if its columns match `expected` exactly and in order, else raise ValueError."""
    if df.columns != list(expected):
        raise ValueError(f"expected the columns {list(expected)}, found {df.columns}")
    return df


def missing_columns(names: Column) -> Column:
    """Return the canonical columns missing from the `names` array, comma-separated, or null."""
    missing = [
        F.when(F.array_position(names, name) == 0, name) for name in CANONICAL_COLUMNS
    ]
    return F.nullif(F.concat_ws(",", *missing), F.lit(""))


def format_cells(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Format every column not in `keep` as a display string, based on its type.

    Strings are unchanged, fractional numbers are formatted as currency and dates as YYYY-MM-DD.
    Nulls and values of any other type become the empty string.
    """
    formatters = {
        StringType: F.lit,
        FractionalType: format_currency,
        DateType: format_date,
    }
    formatted = {}
    for field in df.schema:
        exprs = [
            formatter(df[field.name])
            for data_type, formatter in formatters.items()
            if isinstance(field.dataType, data_type)
        ]
        formatted[field.name] = F.coalesce(*exprs, F.lit(""))
    return df.withColumns(
        {name: formatted[name] for name in df.columns if name not in keep}
    )


def money_as_double(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double for output. Apply only after all aggregation is done."""
    decimal_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: F.col(name).cast("double") for name in decimal_cols})
