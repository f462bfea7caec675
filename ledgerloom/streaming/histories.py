"""Streaming jobs over balance rows. State holds one aggregate per file or day, not the raw rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.operators import report
from ledgerloom.operators.histories import (
    balance_history,
    latest_row_agg,
    parse_balance_rows,
)
from ledgerloom.plans.staging import materialize
from ledgerloom.sinks.store import Store, Table
from ledgerloom.streaming.runner import start, start_upserts

CURRENT_ROWS = Table(
    "current_rows",
    "file_id bigint, row_no bigint, balance_date date, amount decimal(18,2), "
    "account_name string, row_count bigint",
    key=("file_id",),
)
SUBTOTALS = Table(
    "subtotals",
    "account_type string, entry_count bigint, amount decimal(38,2)",
    ("account_type",),
)
ARRIVALS = Table(
    "arrivals",
    "arrival_date date, row_count bigint, bad_rows bigint, late_rows bigint",
    key=("arrival_date",),
)


def track_latest_rows(
    balance_rows: DataFrame, store_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain `CURRENT_ROWS`: the latest row and valid row count for each file."""
    return start_upserts(
        _latest_rows_by_file(balance_rows), store_dir, CURRENT_ROWS, interval
    )


def track_subtotals(
    balance_rows: DataFrame,
    manifest: DataFrame,
    categories: DataFrame,
    store_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the report's `SUBTOTALS` in sync with the `CURRENT_ROWS` they aggregate.

    A file's newer row replaces its previous contribution, even if the account type changes.
    """

    def process_batch(batch_df: DataFrame) -> None:
        store = Store(batch_df.sparkSession, store_dir)
        store.upsert(CURRENT_ROWS, materialize(batch_df))
        entries = report.listed_rows(manifest, store.read(CURRENT_ROWS))
        store.overwrite(
            SUBTOTALS,
            report.sum_by_type(report.join_weighted_categories(entries, categories)),
        )
        store.commit()

    return start(_latest_rows_by_file(balance_rows), store_dir, process_batch, interval)


def track_arrivals(
    balance_rows: DataFrame,
    store_dir: str,
    late_after_days: int = 7,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain `ARRIVALS`: total, malformed and late row counts per arrival date."""
    is_malformed = F.col("problem").isNotNull()
    is_late = ~is_malformed & (
        F.datediff("arrival_date", "balance_date") > late_after_days
    )
    daily_counts = (
        parse_balance_rows(balance_rows)
        .withColumn("arrival_date", F.col("arrived_at").cast("date"))
        .groupBy("arrival_date")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(is_malformed).alias("bad_rows"),
            F.count_if(is_late).alias("late_rows"),
        )
    )
    return start_upserts(daily_counts, store_dir, ARRIVALS, interval)


def _latest_rows_by_file(balance_rows: DataFrame) -> DataFrame:
    return (
        balance_history(balance_rows)
        .groupBy("file_id")
        .agg(latest_row_agg().alias("newest"), F.count("*").alias("row_count"))
        .select("file_id", "newest.*", "row_count")
    )
