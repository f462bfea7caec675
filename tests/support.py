"""Helpers for building small test inputs and comparing results."""

import inspect
import math
import re
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from ledgerloom.plans.staging import local_table
from ledgerloom.queries import (
    exports,
    sql_definitions,
)
from ledgerloom.schemas import TABLE_SCHEMAS


def create_input_df(
    spark: SparkSession, table_name: str, rows: Iterable[tuple] = ()
) -> DataFrame:
    """Create a DataFrame from `rows` using the named input table's schema."""
    return local_table(spark, rows, TABLE_SCHEMAS[table_name])


def append_part_file(
    spark: SparkSession, folder: Path, table_name: str, rows: Iterable[tuple]
) -> None:
    """Append `rows` to a table in `folder` as a new Parquet part file."""
    table_dir = folder / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_path = table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    pq.write_table(create_input_df(spark, table_name, rows).toArrow(), part_path)


def write_tables(spark: SparkSession, folder: Path, **tables: Iterable[tuple]) -> str:
    """Write all input tables to `folder`, leaving unspecified tables empty."""
    for table_name in TABLE_SCHEMAS:
        append_part_file(spark, folder, table_name, tables.get(table_name, ()))
    return str(folder)


def connect_duckdb(folder: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with each table in `folder` registered as a view."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def run_reference_sql(folder: str | Path, query_name: str) -> list[tuple]:
    """Run the named reference query in DuckDB and return its rows."""
    return connect_duckdb(folder).execute(sql_definitions.load(query_name)).fetchall()


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect `columns` (all by default) as tuples, sorted with nulls first."""
    return _sort_rows((df.select(*columns) if columns else df).collect())


def assert_matches_sql(result_df: DataFrame, folder: str | Path, query: str) -> None:
    """Assert that `result_df` has the same columns and rows as the DuckDB query result.

    Floats in `*_mean`, `*_std` and `-- floating-point sums: name` columns are compared with a tolerance.
    """
    approx_suffixes = (
        "_mean",
        "_std",
        *re.findall(r"^-- floating-point sums: (\w+)", query, re.M),
    )
    cursor = connect_duckdb(folder).execute(query)
    assert result_df.columns == [column[0] for column in cursor.description]
    expected = _sort_rows(cursor.fetchall())
    actual = to_sorted_tuples(result_df)
    for expected_row, actual_row in zip(expected, actual):
        for name, expected_value, actual_value in zip(
            result_df.columns, expected_row, actual_row
        ):
            if (
                expected_value != actual_value
                and name.endswith(approx_suffixes)
                and isinstance(expected_value, float)
            ):
                assert math.isclose(
                    expected_value, actual_value, rel_tol=1e-9, abs_tol=1e-9
                ), (expected_row, actual_row)
            elif expected_value != actual_value:
                assert repr(actual_row) == repr(expected_row)
    assert len(actual) == len(expected)


def read_part_files(folder: str | Path, header: bool = True) -> str:
    """Concatenate the part files in `folder`, dropping repeated headers if `header` is set."""
    parts = [path.read_bytes().decode() for path in sorted(Path(folder).glob("part-*"))]
    return "".join(
        parts[:1] + [part.split("\n", 1)[1] if header else part for part in parts[1:]]
    )


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(value: object) -> tuple:
        is_nan = isinstance(value, float) and math.isnan(value)
        return (0,) if value is None else (2,) if is_nan else (1, value)

    return sorted(map(tuple, rows), key=lambda row: [sort_key(value) for value in row])
