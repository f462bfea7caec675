"""Streaming jobs that parse export lines using static layouts from `resolve_layouts`.

A stream cannot wait for the end of a file, so malformed records are rejected individually
instead of failing the whole export.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.operators.exports import parse_records
from ledgerloom.operators.profiles import amount_mean
from ledgerloom.plans.staging import broadcast_if_small, materialize
from ledgerloom.sinks.ledger_store import LedgerStore
from ledgerloom.sinks.store import Store, Table
from ledgerloom.streaming.runner import start, start_upserts

QUARANTINE = Table(
    "quarantine",
    "file_id bigint, line_no bigint, line_text string, problem string",
    key=("file_id", "line_no"),
)
EXPORT_PROFILES = Table(
    "export_profiles",
    "ledger_name string, record_count bigint, bad_records bigint, date_min date, date_max date, "
    "amount_count bigint, amount_min decimal(18,2), amount_max decimal(18,2), "
    "amount_mean double, amount_std double",
    key=("ledger_name",),
)


def import_lines(
    export_lines: DataFrame,
    layouts: DataFrame,
    store_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Insert new transactions into the ledger store and write rejected records to `QUARANTINE`.

    Transactions are deduplicated against the stored ledgers, so duplicates are detected however
    late they arrive, without keeping a second copy of the ledgers in streaming state.
    """
    layouts = broadcast_if_small(layouts)

    def process_batch(batch_df: DataFrame) -> None:
        records = materialize(_validate_records(batch_df, layouts))
        is_valid = F.col("problem").isNull()
        _write_quarantine(
            Store(batch_df.sparkSession, store_dir), records.filter(~is_valid)
        )
        ledger_store = LedgerStore(
            batch_df.sparkSession, store_dir, file_format="parquet"
        )
        ledger_store.insert_unseen(records.filter(is_valid))
        ledger_store.commit()

    return start(export_lines, store_dir, process_batch, interval)


def track_profiles(
    export_lines: DataFrame,
    layouts: DataFrame,
    store_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain `EXPORT_PROFILES`: per-ledger record and error counts, and date and amount stats."""
    is_valid = F.col("problem").isNull()
    txn_date, amount = (
        F.when(is_valid, F.col(name)) for name in ("txn_date", "amount")
    )
    valid_layouts = broadcast_if_small(layouts.filter(F.col("layout_problem").isNull()))
    profiles = (
        parse_records(export_lines, valid_layouts)
        .groupBy("ledger_name")
        .agg(
            F.count("*").alias("record_count"),
            F.count("problem").alias("bad_records"),
            F.min(txn_date).alias("date_min"),
            F.max(txn_date).alias("date_max"),
            F.count(amount).alias("amount_count"),
            F.min(amount).alias("amount_min"),
            F.max(amount).alias("amount_max"),
            amount_mean(amount).alias("amount_mean"),
            F.stddev_samp(amount).alias("amount_std"),
        )
    )
    return start_upserts(profiles, store_dir, EXPORT_PROFILES, interval)


def _validate_records(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    problem = F.coalesce("problem", F.when(F.col("has_other_columns"), "extra_column"))
    unmatched_lines = lines.filter(F.col("line_text") != "").join(
        layouts, "file_id", "left_anti"
    )
    records = parse_records(lines, layouts).withColumns(
        {
            "problem": problem,
            "line_text": F.when(problem.isNotNull(), F.col("line_text")),
        }
    )
    return records.unionByName(
        unmatched_lines.withColumn("problem", F.lit("unknown_export")),
        allowMissingColumns=True,
    )


def _write_quarantine(store: Store, rejected_df: DataFrame) -> None:
    existing_df = store.matching(QUARANTINE, rejected_df)
    store.append(
        QUARANTINE, rejected_df.join(existing_df, list(QUARANTINE.key), "left_anti")
    )
    store.commit()
