"""Queries on balance histories and the balance report."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.jobs import balance_report as job
from ledgerloom.operators import histories, reconcile, report
from ledgerloom.operators.columns import money_as_double
from ledgerloom.operators.imports import merge_exports
from ledgerloom.plans.staging import materialize, scratch_folder
from ledgerloom.queries.books import Books
from ledgerloom.sinks.outputs import write_table
from ledgerloom.sinks.store import Store


def balance_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sep: str = ",",
    fail_on_malformed: bool = False,
) -> DataFrame:
    """Return the latest balance per file in the manifest, with a running total and account type.

    Writes the report and its subtotals as CSV. See `job.report_from_manifest` for file input.
    """
    books = Books(spark, data_dir)
    published = job.publish_report(
        books.manifest(),
        books["balance_rows"],
        books["account_categories"],
        output_dir or scratch_folder(spark),
        sep,
        fail_on_malformed,
    )
    return money_as_double(published.rows)


def balance_subtotals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return subtotals by account type, in order of first appearance, and write them as CSV."""
    books = Books(spark, data_dir)
    report_df = report.join_weighted_categories(
        books.report_entries(), books["account_categories"]
    )
    return money_as_double(
        job.publish_subtotals(report_df, output_dir or scratch_folder(spark))
    )


def format_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the report and its subtotals for display, with currency amounts and ISO dates."""
    books = Books(spark, data_dir)
    df = materialize(
        report.balance_report(books.report_entries(), books["account_categories"])
    )
    return report.format_report(df, report.subtotals(df))


def scan_manifest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the file and read order for each manifest line, and warn about missing files."""
    manifest = materialize(Books(spark, data_dir).manifest())
    job.warn_about_missing_files(manifest, output_dir or scratch_folder(spark))
    return report.add_read_order(manifest)


def load_balance_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fail_on_malformed: bool = False,
) -> DataFrame:
    """Load all files in the manifest into one typed table, quarantining malformed rows."""
    books = Books(spark, data_dir)
    manifest = books.manifest()
    malformed = histories.malformed_balance_rows(books["balance_rows"])
    output_dir = output_dir or scratch_folder(spark)
    job.quarantine_malformed_rows(manifest, malformed, output_dir, fail_on_malformed)
    return money_as_double(report.listed_rows(manifest, books.history()))


def balance_row_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write balance rows with a malformed date or amount to a quarantine table and return them."""
    malformed = histories.malformed_balance_rows(Books(spark, data_dir)["balance_rows"])
    return write_table(
        malformed, f"{output_dir or scratch_folder(spark)}/malformed_rows"
    )


def latest_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid row of each balance file, whether or not it is in the manifest."""
    return money_as_double(Books(spark, data_dir).latest_rows())


def upsert_latest_balance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    last_run: datetime = datetime(2024, 12, 1),
) -> DataFrame:
    """Upsert rows that arrived at or after `last_run` into the stored latest balances.

    If the table does not exist, it is first backfilled from the rows that arrived earlier.
    """
    balances = Books(spark, data_dir)["balance_rows"]
    is_new = F.col("arrived_at") >= F.lit(last_run.isoformat()).cast("timestamp_ntz")
    store = Store(spark, output_dir or scratch_folder(spark))
    if not store.has(job.LATEST_ROWS):
        job.refresh_latest_rows(store, balances.filter(~is_new))
    return money_as_double(job.refresh_latest_rows(store, balances.filter(is_new)))


def balance_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change in each file's balance between consecutive recorded dates."""
    return money_as_double(
        histories.balance_movements(Books(spark, data_dir).history())
    )


def balance_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dates with conflicting amounts in a file, flagging those that affect the report."""
    return money_as_double(
        histories.balance_conflicts(Books(spark, data_dir).history())
    )


def account_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link files of the same account across renames, which the report may double-count."""
    return histories.account_lineages(Books(spark, data_dir).history())


def net_worth_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-end subtotals, forward-filling each account's last balance."""
    books = Books(spark, data_dir)
    return money_as_double(
        report.month_end_subtotals(
            books.manifest(), books.history(), books["account_categories"]
        )
    )


def stale_accounts(
    spark: SparkSession,
    data_dir: str,
    report_date: date = date(2024, 12, 31),
    max_age_days: int = 90,
) -> DataFrame:
    """Find files in the manifest whose reported balance is stale, undated or missing."""
    books = Books(spark, data_dir)
    return money_as_double(
        report.stale_entries(
            books.manifest(), books.latest_rows(), report_date, max_age_days
        )
    )


def category_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names whose amounts the subtotals omit or double-count, and unused categories."""
    books = Books(spark, data_dir)
    audit = report.audit_categories(books.report_entries(), books["account_categories"])
    return money_as_double(audit)


def reconcile_balance_with_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each balance change against the ledger's transactions for the same period."""
    books = Books(spark, data_dir)
    return money_as_double(
        reconcile.reconcile_movements(
            books["balance_files"], books.history(), books["ledger_rows"]
        )
    )


def roll_forward_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the new exports, then add to each latest balance the transactions booked after it."""
    books = Books(spark, data_dir)
    ledger_rows = merge_exports(books["ledger_rows"], books.exports())
    return money_as_double(
        reconcile.roll_forward(books["balance_files"], books.latest_rows(), ledger_rows)
    )
