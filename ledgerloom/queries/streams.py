"""Queries that run a streaming job over all available input and return its output table.

When rerun with the same `output_dir`, each query resumes and reads only new part files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.columns import money_as_double
from ledgerloom.plans.staging import materialize, scratch_folder
from ledgerloom.queries.books import Books
from ledgerloom.schemas import TRANSACTION
from ledgerloom.sinks.ledger_store import LedgerStore
from ledgerloom.sinks.store import Store
from ledgerloom.streaming import exports, histories, overlap


def stream_latest_balance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track the latest balance for each file, handling out-of-order rows."""
    store_dir = output_dir or scratch_folder(spark)
    stream_df = Books(spark, data_dir).stream("balance_rows")
    histories.track_latest_rows(stream_df, store_dir).awaitTermination()
    return money_as_double(Store(spark, store_dir).read(histories.CURRENT_ROWS))


def stream_subtotals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the report's subtotals by account type as balance rows arrive."""
    store_dir = output_dir or scratch_folder(spark)
    books = Books(spark, data_dir)
    manifest = materialize(books.manifest())
    categories = books["account_categories"]
    stream_df = books.stream("balance_rows")
    histories.track_subtotals(
        stream_df, manifest, categories, store_dir
    ).awaitTermination()
    return money_as_double(Store(spark, store_dir).read(histories.SUBTOTALS))


def stream_balance_arrivals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """The health of the balance feed by day: its volume, malformed rows and late rows."""
    store_dir = output_dir or scratch_folder(spark)
    stream_df = Books(spark, data_dir).stream("balance_rows")
    histories.track_arrivals(stream_df, store_dir).awaitTermination()
    return Store(spark, store_dir).read(histories.ARRIVALS)


def stream_import_ledger(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream export lines into deduplicated ledgers; `is_new` flags rows not in `ledger_rows`."""
    store_dir = output_dir or scratch_folder(spark)
    books = Books(spark, data_dir)
    initial_df = books["ledger_rows"]
    store = LedgerStore(spark, store_dir, file_format="parquet")
    if not store.exists():
        last_row_no = F.max("row_no").alias("row_no")
        store.overwrite(
            initial_df.groupBy("ledger_name", *TRANSACTION).agg(last_row_no)
        )
        store.commit()
    stream_df = books.stream("export_lines")
    exports.import_lines(
        stream_df, books.exports().layouts, store_dir
    ).awaitTermination()

    # Inserted rows are numbered after their ledger's highest existing `row_no`.
    max_row_nos = initial_df.groupBy("ledger_name").agg(
        F.max("row_no").alias("opening_end")
    )
    is_new = F.coalesce(F.col("row_no") > F.col("opening_end"), F.lit(True))
    ledger_df = (
        LedgerStore(spark, store_dir).rows().join(max_row_nos, "ledger_name", "left")
    )
    return money_as_double(
        ledger_df.select("ledger_name", *TRANSACTION, is_new.alias("is_new"))
    )


def stream_export_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track the date range, amount statistics and error count of each ledger's export lines."""
    store_dir = output_dir or scratch_folder(spark)
    books = Books(spark, data_dir)
    stream_df = books.stream("export_lines")
    exports.track_profiles(
        stream_df, books.exports().layouts, store_dir
    ).awaitTermination()
    return money_as_double(Store(spark, store_dir).read(exports.EXPORT_PROFILES))


def stream_overlap_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each search's overlap scores and best match as statement rows arrive."""
    store_dir = output_dir or scratch_folder(spark)
    books = Books(spark, data_dir)
    stream_df = books.stream("statement_rows")
    overlap.track_scores(
        stream_df, books.candidates, store_dir, books.stop_words
    ).awaitTermination()
    return Store(spark, store_dir).read(overlap.SCORES)
