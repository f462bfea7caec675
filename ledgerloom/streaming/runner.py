"""Helpers for starting streaming queries. Each query writes to the `Store` in its `store_dir`."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.plans.staging import materialize
from ledgerloom.sinks.store import Store, Table


def start(
    stream: DataFrame,
    store_dir: str,
    process_batch: Callable[[DataFrame], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Run `process_batch` on each micro-batch of new or updated rows, checkpointing in `store_dir`.

    With an `interval` such as '1 minute' the query runs until stopped; otherwise it processes the
    available data and stops. Spark can replay the last batch on restart, so `process_batch` must
    be idempotent. No watermark is set, because late rows must still be counted.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", f"{store_dir}/progress")
        .foreachBatch(lambda batch_df, _: process_batch(batch_df))
        .trigger(**trigger)
        .start()
    )


def start_upserts(
    aggregates: DataFrame, store_dir: str, table: Table, interval: str | None = None
) -> StreamingQuery:
    """Upsert a streaming aggregate into a stored table, writing only the groups that changed."""

    def upsert_batch(batch_df: DataFrame) -> None:
        store = Store(batch_df.sparkSession, store_dir)
        store.upsert(table, materialize(batch_df))
        store.commit()

    return start(aggregates, store_dir, upsert_batch, interval)
