"""Read the balance report's inputs from a manifest and the CSV files it lists."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.filesystem import FileSystem
from ledgerloom.functions.csv_text import get_field_value, split_raw_fields
from ledgerloom.operators.report import find_listed_files, manifest_paths
from ledgerloom.plans.staging import local_table, materialize
from ledgerloom.schemas import TABLE_SCHEMAS
from ledgerloom.sources.csv_files import drop_header, read_lines, read_records
from ledgerloom.sources.files import InputFile, find_files
from ledgerloom.sources.listing import split_root


def read_manifest(spark: SparkSession, path: str) -> tuple[DataFrame, list[InputFile]]:
    """Read a manifest with one path per line; return it and the listed files that exist.

    Paths are resolved relative to the manifest's directory, on the same file system.
    """
    lines = read_lines(spark, _find_required_file(spark, path))
    root, location = split_root(FileSystem(spark).status(str(path)).location)
    paths = materialize(
        manifest_paths(lines, base_folder=location.rpartition("/")[0]).withColumn(
            "file_path", F.concat(F.lit(root), "file_path")
        )
    )
    distinct_paths = paths.select("file_path").distinct().toLocalIterator()
    files = find_files(spark, (row.file_path for row in distinct_paths))
    rows = [(file.file_id, file.path) for file in files]
    return (
        find_listed_files(
            paths, local_table(spark, rows, TABLE_SCHEMAS["balance_files"])
        ),
        files,
    )


def read_balance_rows(spark: SparkSession, files: Sequence[InputFile]) -> DataFrame:
    """Read Date, Amount and Account Name by position, as strings, from CSV files with headers.

    If a record does not have exactly three fields, its date is replaced with an error message
    so that it is quarantined with the other malformed rows.
    """
    fields = F.col("fields")
    error = F.concat(F.lit("not three CSV fields: "), "line_text")
    return _split_fields(drop_header(read_records(spark, files))).select(
        "file_id",
        F.col("line_no").alias("row_no"),
        F.when(F.size(fields) == 3, get_field_value(fields, 1))
        .otherwise(error)
        .alias("date_text"),
        get_field_value(fields, 2).alias("amount_text"),
        get_field_value(fields, 3).alias("account_name"),
    )


def read_categories(spark: SparkSession, path: str) -> DataFrame:
    """Read account name and type by position from a CSV file with a header.

    Raises `ValueError` if any record is malformed.
    """
    fields = F.col("fields")
    records = _split_fields(
        drop_header(read_records(spark, _find_required_file(spark, path)))
    )
    malformed = records.filter(fields.isNull() | (F.size(fields) != 2)).first()
    if malformed:
        raise ValueError(f"{path}, line {malformed.line_no}: expected two CSV fields")
    return records.select(
        get_field_value(fields, 1).alias("account_name"),
        get_field_value(fields, 2).alias("account_type"),
    )


def _split_fields(records: DataFrame) -> DataFrame:
    return records.withColumn("fields", split_raw_fields(F.col("line_text")))


def _find_required_file(spark: SparkSession, path: str) -> list[InputFile]:
    files = find_files(spark, [path])
    if not files:
        raise FileNotFoundError(path)
    return files
