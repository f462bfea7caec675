"""Balance histories: one file per account, each row its standing at the end of a day.

A *history* is a table of `file_id`, `row_no`, `balance_date`, `amount`, `account_name`.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.amounts import parse_amount
from ledgerloom.functions.csv_text import is_malformed
from ledgerloom.functions.dates import parse_date
from ledgerloom.plans.components import connected_components
from ledgerloom.plans.staging import compute_once, materialize

HISTORY_COLUMNS = ("file_id", "row_no", "balance_date", "amount", "account_name")
_FAULT_COLUMNS = ("row_no", "date_text", "amount_text", "problem")


def parse_balance_rows(balance_rows: DataFrame) -> DataFrame:
    """Add `balance_date`, `amount` and `problem`: null, 'date', 'amount' or 'both'."""
    date_text = F.col("date_text")
    amount_text = F.col("amount_text")
    values = {
        "balance_date": parse_date(date_text),
        "amount": parse_amount(amount_text),
    }
    bad_date = is_malformed(date_text, F.col("balance_date"))
    bad_amount = is_malformed(amount_text, F.col("amount"))
    problem = F.when(bad_date & bad_amount, "both").when(bad_date, "date")
    return compute_once(balance_rows.withColumns(values), *values).withColumn(
        "problem", problem.when(bad_amount, "amount")
    )


def balance_history(balance_rows: DataFrame) -> DataFrame:
    """The rows that fit the fixed schema, typed. An empty date or amount fits, as null."""
    parsed = parse_balance_rows(balance_rows)
    return parsed.filter(F.col("problem").isNull()).select(*HISTORY_COLUMNS)


def malformed_balance_rows(balance_rows: DataFrame) -> DataFrame:
    """The rows that `balance_history` sets aside, as they were written."""
    return (
        parse_balance_rows(balance_rows)
        .filter(F.col("problem").isNotNull())
        .select("file_id", *_FAULT_COLUMNS)
    )


def newest_row() -> Column:
    """Aggregate: the row of the latest date. Null dates are oldest; the last row wins ties."""
    return F.max(F.struct("balance_date", "row_no", "amount", "account_name"))


def latest_rows(history: DataFrame) -> DataFrame:
    """The newest row of each file, whatever account name it carries."""
    newest = history.groupBy("file_id").agg(newest_row().alias("newest"))
    return newest.select("file_id", "newest.*").select(*HISTORY_COLUMNS)


def latest_and_malformed(balance_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """`latest_rows` and `malformed_balance_rows` from a single pass over the rows."""
    fault = F.when(F.col("problem").isNotNull(), F.struct(*_FAULT_COLUMNS)).alias(
        "fault"
    )
    both = materialize(
        parse_balance_rows(balance_rows)
        .groupBy("file_id", fault)
        .agg(newest_row().alias("newest"))
    )
    latest = both.filter(F.col("fault").isNull()).select("file_id", "newest.*")
    malformed = both.filter(F.col("fault").isNotNull()).select("file_id", "fault.*")
    return latest.select(*HISTORY_COLUMNS), malformed


def merge_latest_rows(stored: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Fold newly arrived history into stored latest rows, noting each file's `outcome`.

    A row that arrives late loses to a newer stored one, and a repeated batch changes nothing.
    """
    both = stored.withColumn("stored_row_no", F.col("row_no")).unionByName(
        arrivals, allowMissingColumns=True
    )
    outcome = (
        F.when(F.col("stored_row_no").isNull(), "inserted")
        .when(F.col("stored_row_no") != F.col("row_no"), "updated")
        .otherwise("kept")
    )
    return (
        both.groupBy("file_id")
        .agg(
            newest_row().alias("newest"), F.max("stored_row_no").alias("stored_row_no")
        )
        .select("file_id", "stored_row_no", "newest.*")
        .select(*HISTORY_COLUMNS, outcome.alias("outcome"))
    )


def daily_rows(history: DataFrame) -> DataFrame:
    """One amount per file and day: that of the day's last row that has one."""
    return (
        history.dropna(subset=["balance_date", "amount"])
        .groupBy("file_id", "balance_date")
        .agg(F.max_by("amount", "row_no").alias("amount"))
    )


def balance_movements(history: DataFrame) -> DataFrame:
    """Each day's balance with the `previous_date` on record and the `movement` since.

    The window sees one row per calendar day, however many rows the file has.
    """
    by_day = Window.partitionBy("file_id").orderBy("balance_date")
    return daily_rows(history).withColumns(
        {
            "previous_date": F.lag("balance_date").over(by_day),
            "movement": F.col("amount") - F.lag("amount").over(by_day),
        }
    )


def balance_conflicts(history: DataFrame) -> DataFrame:
    """Days on which a file gives different amounts; `is_latest` if the report uses the day."""
    row_with_amount = F.when(F.col("amount").isNotNull(), F.col("row_no"))
    last_day = F.max("balance_date").over(Window.partitionBy("file_id"))
    return (
        history.filter(F.col("balance_date").isNotNull())
        .groupBy("file_id", "balance_date")
        .agg(
            F.count("amount").alias("row_count"),
            F.min("amount").alias("low_amount"),
            F.max("amount").alias("high_amount"),
            F.max_by("amount", row_with_amount).alias("last_amount"),
        )
        .withColumn("is_latest", F.col("balance_date") == last_day)
        .filter(F.col("low_amount") < F.col("high_amount"))
    )


def account_lineages(history: DataFrame) -> DataFrame:
    """Chain files that share an account name, and mark the most recent of each chain.

    A file is linked to the first file of each of its names, so a name that many files
    use adds one edge per file and not one per pair.
    """
    names = materialize(
        history.groupBy(F.col("file_id").alias("node"), "account_name").agg(
            F.max("balance_date").alias("last_date")
        )
    )
    named = names.filter(F.col("account_name") != "").withColumnRenamed("node", "a")
    first_files = named.groupBy("account_name").agg(F.min("a").alias("b"))
    files = connected_components(
        names.groupBy("node").agg(F.max("last_date").alias("last_date")),
        named.join(first_files, "account_name"),
    )
    most_recent = F.max_by("node", F.struct("last_date", F.bitwise_not("node")))
    current = files.groupBy("component").agg(most_recent.alias("current_id"))
    return files.join(current, "component").select(
        F.col("node").alias("file_id"),
        F.col("component").alias("lineage_id"),
        F.col("component_size").alias("file_count"),
        (F.col("node") == F.col("current_id")).alias("is_current"),
    )
