"""Profiling and CSV download jobs that do not modify the source exports or ledgers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.dates import format_date
from ledgerloom.operators.exports import Exports, canonical_csv
from ledgerloom.operators.profiles import describe_files
from ledgerloom.plans.staging import scratch_folder
from ledgerloom.sinks.ledger_store import LedgerStore
from ledgerloom.sinks.outputs import write_with_backup, report_problems, write_csv
from ledgerloom.sinks.store import Store, Table
from ledgerloom.sources.export_files import ExportFile, read_exports

CANONICAL_EXPORTS = Table(
    "canonical_exports",
    "file_id bigint, sort_no bigint, csv_text string",
    key=("file_id", "sort_no"),
    is_ordered=True,
)


def profile_files(
    spark: SparkSession, export_files: Sequence[ExportFile], output_dir: str
) -> DataFrame:
    """Return the `file_path`, date range and statistics of each readable export file."""
    exports = Exports(*read_exports(spark, export_files))
    paths = exports.layouts.select("file_id", "file_path")
    return paths.join(profile_exports(exports, output_dir), "file_id")


def profile_exports(exports: Exports, output_dir: str) -> DataFrame:
    """Return one profile per readable export, including empty exports."""
    report_unreadable(exports, output_dir)
    return describe_files(
        exports.readable().select("file_id"), exports.readable_records()
    )


def convert_files(
    spark: SparkSession, export_files: Sequence[ExportFile], output_dir: str
) -> None:
    """Convert export files to canonical UTF-8 CSV, partitioned by `file_id`.

    The nth export is written to `exports/file_id=<n>`. Concatenate its part files in name order
    to get the full CSV file.
    """
    exports = Exports(*read_exports(spark, export_files))
    report_unreadable(exports, output_dir)
    lines = (
        canonical_csv(exports)
        .orderBy("file_id", "sort_no")
        .select("file_id", "csv_text")
    )
    write_with_backup(
        spark,
        lines.write.format("text").partitionBy("file_id"),
        f"{output_dir}/exports",
    )


def store_canonical_csv(exports: Exports, store: Store) -> DataFrame:
    """Store canonical CSV lines in one table, for when there are too many exports to partition by.

    Use `store.lookup(CANONICAL_EXPORTS, file_id)` to retrieve one export's lines.
    """
    report_unreadable(exports, store.root)
    store.overwrite(CANONICAL_EXPORTS, canonical_csv(exports))
    store.commit()
    return store.read(CANONICAL_EXPORTS)


def write_download(ledger_rows: DataFrame, path: str) -> None:
    """Write one ledger in its own order, under the header Date,Amount,Description."""
    columns = {
        "Date": format_date(F.col("txn_date")),
        "Amount": "amount",
        "Description": "description",
    }
    write_csv(ledger_rows, path, columns, order=["row_no"])


def download_ledger(
    spark: SparkSession, store_dir: str, ledger_name: str, output_dir: str | None = None
) -> str:
    """Write a stored ledger to `download.csv`, and return that path, which any job can read."""
    store = LedgerStore(spark, store_dir)
    if not store.exists():
        raise ValueError(f"{store_dir} holds no ledgers")
    path = f"{output_dir or scratch_folder(spark)}/download.csv"
    write_download(store.ledger(ledger_name), path)
    return path


def report_unreadable(exports: Exports, output_dir: str) -> None:
    """Record unreadable exports and their failure reasons in `unreadable_exports`."""
    report_problems(
        exports.unreadable(), f"{output_dir}/unreadable_exports", "export not readable"
    )
