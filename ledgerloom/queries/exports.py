"""Queries that inspect, validate and convert bank exports before import."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.jobs import export_reports as job
from ledgerloom.operators.columns import money_as_double
from ledgerloom.operators.exports import (
    covered_periods,
    judge_exports,
    find_duplicate_exports,
    text_cells,
)
from ledgerloom.plans.staging import scratch_folder
from ledgerloom.queries.books import Books
from ledgerloom.schemas import TRANSACTION
from ledgerloom.sinks.outputs import write_table
from ledgerloom.sinks.store import Store


def scan_csv_meta(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse all readable exports into a common typed schema, regardless of bank layout.

    Use `Exports.readable_records` to also get the unmapped columns, as `other_values`.
    """
    exports = Books(spark, data_dir).exports()
    job.report_unreadable(exports, output_dir or scratch_folder(spark))
    records = exports.readable_records().select(
        "file_id", "line_no", "ledger_name", *TRANSACTION
    )
    return money_as_double(records)


def scan_csv_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every export as string cells with mapped column names, even if parsing fails."""
    return text_cells(Books(spark, data_dir).exports())


def validate_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each export, returning 'ok' or the first reason an import would reject it."""
    exports = Books(spark, data_dir).exports()
    results = judge_exports(exports.layouts, exports.parse())
    return results.select(
        "file_id", "verdict", "missing_columns", "record_count", "bad_records"
    )


def export_line_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the lines that block an import to a quarantine table, with their error reasons."""
    malformed = Books(spark, data_dir).exports().malformed_lines()
    return write_table(
        malformed, f"{output_dir or scratch_folder(spark)}/malformed_lines"
    )


def profile_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the date range and column statistics of each readable export.

    See `job.profile_files` for the equivalent on CSV files.
    """
    exports = Books(spark, data_dir).exports()
    return money_as_double(
        job.profile_exports(exports, output_dir or scratch_folder(spark))
    )


def export_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store each readable export separately as CSV with canonical column names and formats.

    See `job.convert_files` for the equivalent that reads and writes CSV files.
    """
    store = Store(spark, output_dir or scratch_folder(spark))
    return job.store_canonical_csv(Books(spark, data_dir).exports(), store)


def export_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date ranges covered by each ledger's exports, and any coverage gaps."""
    return covered_periods(Books(spark, data_dir).exports())


def duplicate_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate exports, regardless of layout or target ledger."""
    return find_duplicate_exports(Books(spark, data_dir).exports())
