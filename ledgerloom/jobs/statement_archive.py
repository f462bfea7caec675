"""Convert statement files exported by any tool into a single typed table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.statements import check_statements, usable_statements
from ledgerloom.plans.staging import broadcast_if_small
from ledgerloom.schemas import CANONICAL_COLUMNS, TRANSACTION
from ledgerloom.sinks.outputs import report_problems, write_table
from ledgerloom.sources.files import expand_glob
from ledgerloom.sources.statement_files import read_statements


def convert_archive(
    spark: SparkSession,
    pattern: str,
    output_dir: str,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Write the files matching a glob pattern to the Parquet table `statements` and return it.

    The columns are File, Row (the line number for CSV), Date, Amount, Description and any
    `extra_columns` as strings. The table is sorted by File and Row, so a filter on File reads only
    that statement's row groups. A file with any corruption is skipped entirely and listed with
    the reason in `unusable_statements`. Rerunning overwrites both tables.
    """
    files_df, rows_df = read_statements(
        spark, expand_glob(spark, pattern), extra_columns
    )
    report_unusable_files(files_df, output_dir)
    extra_exprs = (F.col("extras")[index] for index in range(len(extra_columns)))
    converted_df = (
        rows_df.join(broadcast_if_small(usable_statements(files_df)), "file_id")
        .select("file_path", "row_no", *TRANSACTION, *extra_exprs)
        .toDF("File", "Row", *CANONICAL_COLUMNS, *extra_columns)
    )
    return write_table(converted_df.orderBy("File", "Row"), f"{output_dir}/statements")


def report_unusable_files(files_df: DataFrame, output_dir: str) -> DataFrame:
    """Report files that cannot be decoded or have the wrong extension or columns."""
    unusable_df = check_statements(files_df).filter(F.col("problem").isNotNull())
    return report_problems(
        unusable_df.select("file_path", "problem", "missing_columns"),
        f"{output_dir}/unusable_statements",
        "statement not usable",
    )
