"""Writers for outputs that are overwritten on each run. Each is a directory of part files."""

import logging
import time
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from ledgerloom.filesystem import FileSystem, escape_glob_path
from ledgerloom.operators.columns import assert_columns

logger = logging.getLogger(__name__)

MAX_LOGGED_PROBLEMS = 100

# Standard CSV. Spark's defaults escape with backslashes, trim spaces and drop NULs.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_with_backup(spark: SparkSession, writer: DataFrameWriter, path: str) -> None:
    """Write to `path`, leaving any existing output in place until the write completes.

    The previous output is then moved to a sibling `_replaced` directory. It is not deleted
    because the caller owns the path.
    """
    fs = FileSystem(spark)
    if not fs.exists(path):
        writer.save(path)
        return
    parent, slash, name = path.rstrip("/").rpartition("/")
    version = (
        f"{name}-{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:8]}"
    )
    staging_path = f"{parent}{slash}_staging/{version}"
    writer.save(staging_path)
    fs.move(path, f"{parent}{slash}_replaced/{version}")
    fs.move(staging_path, path)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as Parquet and return a DataFrame that reads the written table."""
    write_with_backup(df.sparkSession, df.write.format("parquet"), path)
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob_path(path))


def write_csv(
    df: DataFrame,
    path: str,
    columns: Mapping[str, Column | str],
    order: Sequence[str],
    sep: str = ",",
) -> None:
    """Write CSV with a header, sorted by `order` across part files in filename order.

    `columns` maps each output column name to a source column name or expression.
    """
    exprs = [
        F.col(column) if isinstance(column, str) else column
        for column in columns.values()
    ]
    output_df = df.orderBy(*order).select(*exprs).toDF(*columns)
    write_with_backup(
        df.sparkSession,
        output_df.write.format("csv").options(sep=sep, **CSV_OPTIONS),
        path,
    )


def check_csv_header(
    spark: SparkSession, path: str, expected: Sequence[str], sep: str
) -> None:
    """Raise unless the CSV at `path` reads back with exactly the expected columns."""
    assert_columns(
        spark.read.options(sep=sep, **CSV_OPTIONS).csv(escape_glob_path(path)), expected
    )


def report_problems(problems: DataFrame, path: str, log_prefix: str) -> DataFrame:
    """Write all problems to a table, log up to `MAX_LOGGED_PROBLEMS` and return the table."""
    written_df = write_table(problems, path)
    sample_rows = written_df.take(MAX_LOGGED_PROBLEMS + 1)
    for problem in sample_rows[:MAX_LOGGED_PROBLEMS]:
        logger.warning("%s: %s", log_prefix, problem.asDict())
    if len(sample_rows) > MAX_LOGGED_PROBLEMS:
        logger.warning("%s: the full list is in %s", log_prefix, path)
    return written_df
