"""Queries for ledger import, storage, profiling and analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.jobs import ledger_import
from ledgerloom.jobs.export_reports import write_download
from ledgerloom.jobs.ledger_review import review_ledgers
from ledgerloom.operators import imports, ledgers, profiles, spending
from ledgerloom.operators.columns import money_as_double
from ledgerloom.plans.staging import materialize, scratch_folder
from ledgerloom.queries.books import Books
from ledgerloom.schemas import TRANSACTION
from ledgerloom.sinks.ledger_store import LedgerStore
from ledgerloom.sources.statement_files import Statements


def import_ledger(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge importable exports into the store (CSV with a sidecar) and return all ledgers.

    A new store is seeded from the `ledger_rows` table; later runs update only the ledgers that
    have new exports. See `ledger_import.import_files` for the equivalent on CSV files.
    """
    store = LedgerStore(spark, output_dir or scratch_folder(spark))
    ledger_df = _import_exports(Books(spark, data_dir), store)
    return money_as_double(ledger_df.withColumnRenamed("row_no", "sort_no"))


def review_imported_ledgers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Import exports, then return each stored ledger's metrics and best-matching statement.

    The import step is the same as in `import_ledger`.
    """
    books = Books(spark, data_dir)
    store = LedgerStore(spark, output_dir or scratch_folder(spark))
    _import_exports(books, store)
    statements = Statements(books["statement_files"], books["statement_rows"])
    return money_as_double(review_ledgers(store, statements, books.stop_words))


def import_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each export's import status, new row count and resulting ledger size."""
    books = Books(spark, data_dir)
    return imports.import_log(books["ledger_rows"], books.exports())


def import_collapsed_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find legitimate repeat purchases that a merge would deduplicate, and the amount dropped."""
    return money_as_double(
        imports.collapsed_purchases(Books(spark, data_dir).exports())
    )


def import_by_match_key(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert only records that are new by match key, so reworded descriptions add no duplicates.

    A new store is seeded from the `ledger_rows` table. Returns the inserted records.
    """
    books = Books(spark, data_dir)
    store = LedgerStore(
        spark, output_dir or scratch_folder(spark), file_format="parquet"
    )
    if not store.exists():
        store.overwrite(books["ledger_rows"])
    inserted = ledger_import.import_new_transactions(
        store, books.exports(), books.stop_words
    )
    return money_as_double(inserted)


def sink_ledger(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all ledgers as CSV with their sidecar, then read them back.

    Empty descriptions become null in the CSV round trip.
    """
    store = LedgerStore(spark, output_dir or scratch_folder(spark))
    store.overwrite(Books(spark, data_dir)["ledger_rows"])
    store.commit()
    ledger_df = store.rows().withColumn(
        "description", F.nullif("description", F.lit(""))
    )
    return money_as_double(ledger_df.drop("row_no"))


def compact_ledgers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Drop exact duplicates, store each ledger newest first and return rows with copy counts."""
    compacted = materialize(
        ledgers.compact_ledgers(Books(spark, data_dir)["ledger_rows"])
    )
    store = LedgerStore(spark, output_dir or scratch_folder(spark))
    store.overwrite(compacted)
    store.commit()
    ledger_df = compacted.select(
        "ledger_name", "first_row_no", "row_no", *TRANSACTION, "copies"
    )
    return money_as_double(ledger_df.withColumnRenamed("row_no", "sort_no"))


def select_account(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    ledger_name: str = "ostrevan-operating",
) -> DataFrame:
    """One ledger by name, also written as the CSV download `download.csv`."""
    ledger_df = ledgers.select_account(
        Books(spark, data_dir)["ledger_rows"], ledger_name
    )
    write_download(ledger_df, f"{output_dir or scratch_folder(spark)}/download.csv")
    return money_as_double(ledger_df)


def describe_ledgers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the date range and exact column statistics of each ledger, regardless of size."""
    return money_as_double(
        profiles.describe(Books(spark, data_dir)["ledger_rows"], "ledger_name")
    )


def approx_ledger_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate amount quartiles per ledger and overall (null `ledger_name`)."""
    return profiles.approximate_quartiles(
        Books(spark, data_dir)["ledger_rows"], "ledger_name"
    )


def ledger_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction with its ledger's running total."""
    ledger_df = Books(spark, data_dir)["ledger_rows"].drop("description")
    return money_as_double(ledgers.running_totals(ledger_df))


def ledger_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate transactions within a ledger that differ in description or cents."""
    books = Books(spark, data_dir)
    return ledgers.near_duplicates(books.normalize(books["ledger_rows"]))


def monthly_cash_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ledger's monthly inflows and outflows after merging in the new exports."""
    books = Books(spark, data_dir)
    merged_df = imports.merge_exports(books["ledger_rows"], books.exports())
    return money_as_double(spending.monthly_cash_flow(merged_df))


def top_payees(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return each ledger's top payees by total spend."""
    books = Books(spark, data_dir)
    payments = books.normalize(spending.filter_payments(books["ledger_rows"]))
    return money_as_double(spending.top_payees(payments, count))


def recurring_payments(
    spark: SparkSession, data_dir: str, min_months: int = 3
) -> DataFrame:
    """Find payments that recur monthly, such as subscriptions, rent and fees."""
    books = Books(spark, data_dir)
    payments = books.normalize(spending.filter_payments(books["ledger_rows"]))
    return spending.recurring_payments(payments, min_months)


def payment_price_changes(
    spark: SparkSession, data_dir: str, min_months: int = 3
) -> DataFrame:
    """Find monthly bills in the ledgers or bill accounts that changed to a new stable price."""
    books = Books(spark, data_dir)
    payments = books.normalize(
        spending.filter_payments(books["ledger_rows"].union(books["bill_rows"]))
    )
    return money_as_double(spending.price_changes(payments, min_months))


def unusual_amounts(
    spark: SparkSession, data_dir: str, threshold: float = 10
) -> DataFrame:
    """Find payments that are high outliers for their ledger, such as misplaced decimal points."""
    ledger_df = Books(spark, data_dir)["ledger_rows"]
    return money_as_double(spending.unusual_payments(ledger_df, threshold))


def ledger_gaps(spark: SparkSession, data_dir: str, factor: int = 6) -> DataFrame:
    """Find unusually long gaps between transactions, which may indicate a missed import."""
    return ledgers.silent_periods(Books(spark, data_dir)["ledger_rows"], factor)


def _import_exports(books: Books, store: LedgerStore) -> DataFrame:
    """Apply pending exports to the store and return the rows of all its ledgers."""
    exports = ledger_import.pending_exports(
        store, books["export_files"], books["export_lines"], books["sidecars"]
    )
    if not store.exists():
        return ledger_import.apply_exports(store, exports, books["ledger_rows"])
    ledger_import.apply_exports(store, exports, store.rows_of(exports.importable()))
    return store.rows()
