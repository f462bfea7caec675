"""Balance histories against the transactions of their ledgers.

A balance file's ledger is the one named like the file. Transactions are summed per day
before they meet the history, so a ledger of any size adds one row per day at most.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.amounts import money_sum
from ledgerloom.functions.paths import ledger_name_of
from ledgerloom.operators.histories import daily_rows


def reconcile_movements(
    balance_files: DataFrame, history: DataFrame, ledger_rows: DataFrame
) -> DataFrame:
    """Each change in balance, with the transactions of its period and what is `unexplained`.

    Both kinds of day share one timeline per file, on which a period's transactions are the
    difference of two running sums. Files without a stored ledger are left out.
    """
    booked = _file_ledgers(balance_files).join(_daily_sums(ledger_rows), "ledger_name")
    standings = daily_rows(history).withColumnRenamed("balance_date", "day")
    by_file = Window.partitionBy("file_id")
    by_day = by_file.orderBy("day")
    running = {
        "has_ledger": F.count("txn_count").over(by_file) > 0,
        "txn_count": F.coalesce(F.sum("txn_count").over(by_day), F.lit(0)),
        "txn_sum": F.coalesce(F.sum("txn_sum").over(by_day), F.lit(0)),
    }
    movement, txn_count, txn_sum = (
        F.col(name) - F.lag(name).over(by_day)
        for name in ("amount", "txn_count", "txn_sum")
    )
    return (
        standings.unionByName(booked.drop("ledger_name"), allowMissingColumns=True)
        .withColumns(running)
        .filter(F.col("has_ledger") & F.col("amount").isNotNull())
        .select(
            "file_id",
            F.col("day").alias("balance_date"),
            F.lag("day").over(by_day).alias("previous_date"),
            movement.alias("movement"),
            txn_count.alias("txn_count"),
            txn_sum.alias("txn_sum"),
        )
        .filter(F.col("previous_date").isNotNull())
        .withColumn("unexplained", F.col("movement") - F.col("txn_sum"))
    )


def roll_forward(
    balance_files: DataFrame, latest: DataFrame, ledger_rows: DataFrame
) -> DataFrame:
    """Each dated latest balance plus its ledger's later transactions, as `current_amount`."""
    is_later = F.col("day") > F.col("balance_date")
    return (
        latest.dropna(subset=["balance_date", "amount"])
        .join(_file_ledgers(balance_files), "file_id")
        .join(_daily_sums(ledger_rows), "ledger_name", "left")
        .groupBy("file_id", "balance_date", "amount")
        .agg(
            F.sum(F.when(is_later, F.col("txn_count")).otherwise(0)).alias("txn_count"),
            money_sum(F.when(is_later, F.col("txn_sum"))).alias("txn_sum"),
        )
        .withColumn("current_amount", F.col("amount") + F.col("txn_sum"))
        .drop("txn_sum")
    )


def _file_ledgers(balance_files: DataFrame) -> DataFrame:
    return balance_files.select(
        "file_id", ledger_name_of(F.col("file_path")).alias("ledger_name")
    )


def _daily_sums(ledger_rows: DataFrame) -> DataFrame:
    return ledger_rows.groupBy("ledger_name", F.col("txn_date").alias("day")).agg(
        F.count("*").alias("txn_count"), money_sum("amount").alias("txn_sum")
    )
