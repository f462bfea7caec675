"""The balance report job and the incremental refresh of the stored latest-rows table."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.amounts import format_fixed
from ledgerloom.functions.dates import format_date
from ledgerloom.operators import histories, report
from ledgerloom.plans.staging import materialize, run_concurrently
from ledgerloom.sinks.outputs import check_csv_header, report_problems, write_csv
from ledgerloom.sinks.store import Store, Table
from ledgerloom.sources.balance_files import (
    read_balance_rows,
    read_categories,
    read_manifest,
)

REPORT_COLUMNS = ("Account Name", "Amount", "Date", "Total", "account_type")

LATEST_ROWS = Table(
    "latest_rows",
    "file_id bigint, row_no bigint, balance_date date, amount decimal(18,2), account_name string",
    key=("file_id",),
)


class BalanceReport(NamedTuple):
    rows: DataFrame
    subtotals: DataFrame


def report_from_manifest(
    spark: SparkSession,
    manifest_path: str,
    categories_path: str,
    output_dir: str,
    sep: str = ",",
    fail_on_malformed: bool = False,
) -> BalanceReport:
    """Publish a report for the balance files listed in a manifest. See `publish_report`."""
    manifest, files = read_manifest(spark, manifest_path)
    categories = read_categories(spark, categories_path)
    balance_rows = read_balance_rows(spark, files)
    return publish_report(
        manifest, balance_rows, categories, output_dir, sep, fail_on_malformed
    )


def publish_report(
    manifest: DataFrame,
    balance_rows: DataFrame,
    categories: DataFrame,
    output_dir: str,
    sep: str = ",",
    fail_on_malformed: bool = False,
) -> BalanceReport:
    """Write `report.csv` and `subtotals.csv` from the same report rows.

    Missing files are skipped and recorded in `missing_files`. Malformed rows are quarantined in
    `malformed_rows`. With `fail_on_malformed`, they also fail the job before the report is written.
    """
    spark = manifest.sparkSession
    manifest = materialize(manifest)
    latest_rows, malformed_rows = histories.latest_and_malformed(balance_rows)
    entries = report.listed_rows(manifest, latest_rows)
    report_rows, *_ = run_concurrently(
        spark,
        lambda: materialize(report.balance_report(entries, categories)),
        lambda: warn_about_missing_files(manifest, output_dir),
        lambda: quarantine_malformed_rows(
            manifest, malformed_rows, output_dir, fail_on_malformed
        ),
    )
    subtotals, _ = run_concurrently(
        spark,
        lambda: publish_subtotals(report_rows, output_dir, sep),
        lambda: write_report(report_rows, f"{output_dir}/report.csv", sep),
    )
    return BalanceReport(report_rows, subtotals)


def write_report(report_rows: DataFrame, path: str, sep: str = ",") -> None:
    """Write the report in manifest order and validate its header against `REPORT_COLUMNS`."""
    columns = {
        "Account Name": "account_name",
        "Amount": format_fixed(F.col("amount")),
        "Date": format_date(F.col("balance_date")),
        "Total": format_fixed(F.col("total")),
        "account_type": "account_type",
    }
    write_csv(report_rows, path, columns, ["line_no", "account_type"], sep)
    check_csv_header(report_rows.sparkSession, path, REPORT_COLUMNS, sep)


def publish_subtotals(
    report_rows: DataFrame, output_dir: str, sep: str = ","
) -> DataFrame:
    """Write `subtotals.csv`, with account types in order of first appearance."""
    subtotals = materialize(report.subtotals(report_rows))
    columns = {"account_type": "account_type", "Amount": format_fixed(F.col("amount"))}
    write_csv(subtotals, f"{output_dir}/subtotals.csv", columns, ["sort_no"], sep)
    return subtotals


def warn_about_missing_files(manifest: DataFrame, output_dir: str) -> None:
    """Write manifest entries whose file cannot be opened to `missing_files`."""
    missing_files = manifest.filter(F.col("file_id").isNull()).select(
        "line_no", "file_path"
    )
    report_problems(
        missing_files, f"{output_dir}/missing_files", "listed file cannot be opened"
    )


def quarantine_malformed_rows(
    manifest: DataFrame,
    malformed_rows: DataFrame,
    output_dir: str,
    fail_on_malformed: bool = False,
) -> None:
    """List the malformed rows of the listed files in `malformed_rows`; raise on any if `fail`."""
    files = manifest.select("file_id", "file_path").distinct()
    path = f"{output_dir}/malformed_rows"
    quarantined = report_problems(
        malformed_rows.join(files, "file_id"), path, "malformed balance row"
    )
    if fail_on_malformed and not quarantined.isEmpty():
        raise ValueError(f"the balance files have malformed rows; see {path}")


def refresh_latest_rows(store: Store, new_balance_rows: DataFrame) -> DataFrame:
    """Upsert new rows into the store's `LATEST_ROWS` without reprocessing historical rows.

    Returns the full table with each file's `outcome`. Only rows for changed files are written,
    and an interrupted run can be completed by rerunning it.
    """
    new_history = histories.balance_history(new_balance_rows)
    merged = materialize(
        histories.merge_latest_rows(store.read(LATEST_ROWS), new_history)
    )
    store.upsert(LATEST_ROWS, merged.filter(F.col("outcome") != "kept").drop("outcome"))
    store.commit()
    return merged
