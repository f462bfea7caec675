"""Spending analytics over ledger transactions. A *payment* is a row with a negative amount."""

import math
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.amounts import from_cents, money_sum, to_cents
from ledgerloom.functions.dates import month_number
from ledgerloom.functions.text import extract_payee
from ledgerloom.operators.ledgers import LEDGER_COLUMNS
from ledgerloom.operators.payees import with_payee
from ledgerloom.operators.statements import MATCH_KEY
from ledgerloom.plans.quartiles import exact_quartiles
from ledgerloom.plans.staging import stage


def filter_payments(ledger_rows: DataFrame) -> DataFrame:
    """Return the rows with a negative amount."""
    return ledger_rows.filter(F.col("amount") < 0)


def monthly_cash_flow(ledger_rows: DataFrame) -> DataFrame:
    """Sum inflows and outflows per ledger and month. Undated rows fall under a null month."""
    amount = F.col("amount")
    month_start = F.trunc("txn_date", "month").alias("month_start")
    return ledger_rows.groupBy("ledger_name", month_start).agg(
        F.count("*").alias("txn_count"),
        money_sum(F.when(amount > 0, amount)).alias("inflow"),
        money_sum(F.when(amount < 0, amount)).alias("outflow"),
        money_sum(amount).alias("net_flow"),
    )


def top_payees(normalized_payments: DataFrame, top_n: int) -> DataFrame:
    """Return each ledger's `top_n` payees by total spend.

    Spark applies the rank limit before the shuffle, so each ledger's task processes few rows.
    """
    rank_window = Window.partitionBy("ledger_name").orderBy(F.desc("spent"), "payee")
    return (
        with_payee(normalized_payments)
        .groupBy("ledger_name", "payee")
        .agg((-F.sum("amount")).alias("spent"), F.count("*").alias("txn_count"))
        .withColumn("sort_no", F.row_number().over(rank_window))
        .filter(F.col("sort_no") <= top_n)
        .select(
            "ledger_name",
            F.col("sort_no").cast("bigint"),
            "payee",
            "spent",
            "txn_count",
        )
    )


def spending_by_category(usable_files: DataFrame, transactions: DataFrame) -> DataFrame:
    """Aggregate each folder's payments by month and category, deduplicated by match key.

    A key's amount comes from its first row in the first file. Its category is its payee's most
    frequent label in the folder, the smallest on a tie, or null if there is none.
    """
    first_row = F.min(F.struct("file_id", "row_no", "amount"))
    key_counts = stage(
        transactions.join(usable_files, "file_id")
        .groupBy("folder", *MATCH_KEY, "spend_category")
        .agg(first_row.alias("first"), F.count("*").alias("rows"))
        .withColumn("payee", extract_payee(F.col("norm_text")))
    )
    top_category = F.min_by(
        "spend_category", F.struct(-F.col("votes"), "spend_category")
    )
    payee_categories = (
        key_counts.filter((F.col("payee") != "") & F.col("spend_category").isNotNull())
        .groupBy("folder", "payee", "spend_category")
        .agg(F.sum("rows").alias("votes"))
        .groupBy("folder", "payee")
        .agg(top_category.alias("category"))
    )
    amount = F.min("first")["amount"].alias("amount")
    return (
        filter_payments(key_counts.groupBy("folder", *MATCH_KEY, "payee").agg(amount))
        .filter(F.col("amount") > -math.inf)
        .join(payee_categories, ["folder", "payee"], "left")
        .groupBy(
            "folder", F.trunc("txn_date", "month").alias("month_start"), "category"
        )
        .agg(F.count("*").alias("txn_count"), F.sum(-F.col("amount")).alias("spent"))
    )


def recurring_payments(normalized_payments: DataFrame, min_months: int) -> DataFrame:
    """Find runs of consecutive months with payments of the same ledger, text and whole amount."""
    series_key = ["ledger_name", "norm_text", "whole_amount"]
    month_rank = F.row_number().over(Window.partitionBy(*series_key).orderBy("month"))
    return (
        normalized_payments.filter(
            F.col("txn_date").isNotNull() & (F.col("norm_text") != "")
        )
        .groupBy(*series_key, month_number(F.col("txn_date")).alias("month"))
        .agg(
            F.min("txn_date").alias("first_date"),
            F.max("txn_date").alias("last_date"),
            F.count("*").alias("txn_count"),
        )
        .withColumn("run", F.col("month") - month_rank)
        .groupBy(*series_key, "run")
        .agg(
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            F.count("*").alias("month_count"),
            F.sum("txn_count").alias("txn_count"),
        )
        .filter(F.col("month_count") >= min_months)
        .drop("run")
    )


def price_changes(normalized_payments: DataFrame, min_months: int) -> DataFrame:
    """Detect price changes between successive stable runs for each ledger and payee.

    A month has a price if all its payments have the same amount. A stable run is `min_months` or
    more consecutive months at one price. Window partitions hold at most one row per month.
    """
    series_key = ["ledger_name", "payee"]
    run_window = Window.partitionBy(*series_key).orderBy("first_date")
    price_window = Window.partitionBy(*series_key, "price").orderBy("month")
    runs = (
        with_payee(normalized_payments.filter(F.col("txn_date").isNotNull()))
        .groupBy(*series_key, month_number(F.col("txn_date")).alias("month"))
        .agg(
            (-F.max("amount")).alias("price"),
            (F.min("amount") == F.max("amount")).alias("has_price"),
            F.min("txn_date").alias("first_date"),
            F.max("txn_date").alias("last_date"),
        )
        .filter("has_price")
        .withColumn("seen", F.row_number().over(price_window))
        .groupBy(*series_key, "price", F.col("month") - F.col("seen"))
        .agg(F.min("first_date"), F.max("last_date"), F.count("*"))
        .toDF(*series_key, "price", "run", "first_date", "last_date", "months")
        .filter(F.col("months") >= min_months)
        .withColumn(
            "old", F.lag(F.struct("price", "months", "last_date")).over(run_window)
        )
    )
    old_price = F.col("old.price")
    new_price = F.col("price")
    change_pct = (new_price - old_price).cast("double") / old_price.cast("double") * 100
    return runs.filter(old_price != new_price).select(
        *series_key,
        F.col("old.last_date").alias("last_old_date"),
        F.col("first_date").alias("first_new_date"),
        old_price.alias("old_price"),
        new_price.alias("new_price"),
        F.col("old.months").alias("old_months"),
        F.col("months").alias("new_months"),
        change_pct.alias("change_pct"),
    )


def unusual_payments(ledger_rows: DataFrame, iqr_multiplier: float) -> DataFrame:
    """Return outlier payments over `iqr_multiplier` IQRs above their ledger's upper quartile."""
    payments = filter_payments(ledger_rows)
    abs_amount = -F.col("amount")
    q1 = from_cents(F.col("q1"))
    q3 = from_cents(F.col("q3"))
    thresholds = exact_quartiles(
        payments, to_cents(abs_amount), ["ledger_name"]
    ).select(
        "ledger_name",
        (q3 + F.lit(Decimal(str(iqr_multiplier))) * (q3 - q1)).alias("size_limit"),
    )
    return (
        payments.join(thresholds, "ledger_name")
        .filter(abs_amount > F.col("size_limit"))
        .select(*LEDGER_COLUMNS, "size_limit")
    )
