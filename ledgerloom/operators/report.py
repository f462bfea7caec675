"""The balance report: the newest balance of each file that a manifest lists.

A *manifest* is a table of `line_no`, `file_path` and `file_id`, which is null where the
file is missing. An *entry* is a manifest line joined to its file's latest balance.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.amounts import money_sum
from ledgerloom.functions.paths import resolve_path, trim_whitespace
from ledgerloom.operators.histories import latest_row_agg
from ledgerloom.operators.columns import format_cells
from ledgerloom.plans.running import (
    number_by_position,
    number_rows,
    position_blocks,
    running_sum,
)
from ledgerloom.plans.staging import prevent_filter_pushdown, materialize


def manifest_paths(manifest_lines: DataFrame, base_folder: str) -> DataFrame:
    """The `file_path` that each line names, relative to the manifest's folder. Blanks go."""
    text = trim_whitespace(F.col("line_text"))
    paths = manifest_lines.filter(text != "").select(
        "line_no", resolve_path(text, base_folder).alias("file_path")
    )
    return prevent_filter_pushdown(paths, "file_path")


def find_listed_files(paths: DataFrame, balance_files: DataFrame) -> DataFrame:
    """The manifest: each of `manifest_paths` with its file. A repeated path counts twice."""
    return paths.join(balance_files, "file_path", "left").select(
        "line_no", "file_path", "file_id"
    )


def add_read_order(manifest: DataFrame) -> DataFrame:
    """Add `sort_no`, which counts the lines that have a file and is null for the others."""
    is_missing = F.col("file_id").isNull()
    found = number_by_position(manifest.filter(~is_missing), "sort_no", "line_no")
    return found.unionByName(manifest.filter(is_missing), allowMissingColumns=True)


def listed_rows(manifest: DataFrame, history: DataFrame) -> DataFrame:
    """The rows of the listed files as one table, once for each line that lists their file."""
    return manifest.join(history, "file_id").select("line_no", *history.columns)


def add_running_total(entries: DataFrame) -> DataFrame:
    """Add `total` in manifest order. A null amount has no total, and the sum carries on."""
    amount = F.col("amount")
    line_no = F.col("line_no")
    summed = running_sum(
        entries, amount, "total", blocks=position_blocks(line_no), order=[line_no]
    )
    return summed.withColumn("total", F.when(amount.isNotNull(), F.col("total")))


def join_categories(entries: DataFrame, categories: DataFrame) -> DataFrame:
    """Add `account_type`. An entry repeats for each category row of exactly its name."""
    return entries.join(categories, "account_name", "left")


def balance_report(entries: DataFrame, categories: DataFrame) -> DataFrame:
    """The report rows. Totals come first, so repeated categories never change them."""
    return join_categories(add_running_total(materialize(entries)), categories).select(
        "line_no", "account_name", "amount", "balance_date", "total", "account_type"
    )


def join_weighted_categories(entries: DataFrame, categories: DataFrame) -> DataFrame:
    """Like `join_categories`, but equal category rows add to `copies` instead of repeating."""
    counted = categories.groupBy("account_name", "account_type").agg(
        F.count("*").alias("copies")
    )
    return join_categories(entries, counted).fillna(1, ["copies"])


def sum_by_type(typed: DataFrame) -> DataFrame:
    """Per account type, null included: `entry_count`, `amount` and its `first_line`.

    `typed` holds report rows, or the result of `weigh_categories`.
    """
    copies = F.col("copies") if "copies" in typed.columns else F.lit(1)
    return typed.groupBy("account_type").agg(
        F.sum(copies).alias("entry_count"),
        money_sum(F.col("amount") * copies).alias("amount"),
        F.min("line_no").alias("first_line"),
    )


def subtotals(typed: DataFrame) -> DataFrame:
    """The amounts of `sum_by_type`, with `sort_no` in order of first appearance."""
    return number_rows(
        materialize(sum_by_type(typed)),
        "sort_no",
        blocks=position_blocks(F.col("first_line")),
        order=["first_line", "account_type"],
    ).select("account_type", "amount", "sort_no")


def format_report(report: DataFrame, type_totals: DataFrame) -> DataFrame:
    """The report and its subtotals as one table of display text, told apart by `block`."""
    rows = report.withColumns({"block": F.lit("report"), "sort_no": F.col("line_no")})
    totals = type_totals.withColumn("block", F.lit("subtotals"))
    cells = rows.unionByName(totals, allowMissingColumns=True).select(
        "block",
        "sort_no",
        "account_name",
        F.col("amount").alias("amount_text"),
        F.col("balance_date").alias("date_text"),
        F.col("total").alias("total_text"),
        "account_type",
    )
    return format_cells(cells, keep=["sort_no"])


def stale_entries(
    manifest: DataFrame, latest: DataFrame, report_date: date, max_age_days: int
) -> DataFrame:
    """The listed files whose newest balance is absent, undated or too old."""
    age_days = F.datediff(F.lit(report_date), "balance_date").cast("bigint")
    problem = (
        F.when(F.col("row_no").isNull(), "no_rows")
        .when(F.col("balance_date").isNull(), "no_date")
        .when(age_days > max_age_days, "stale")
    )
    return (
        manifest.filter(F.col("file_id").isNotNull())
        .join(latest, "file_id", "left")
        .withColumns({"problem": problem, "age_days": age_days})
        .filter(F.col("problem").isNotNull())
        .select("line_no", "file_id", "problem", "balance_date", "amount", "age_days")
    )


def audit_categories(entries: DataFrame, categories: DataFrame) -> DataFrame:
    """The account names that have no entry, no category row or several category rows."""
    mentions = entries.select(
        "account_name", "amount", F.lit(True).alias("is_entry")
    ).unionByName(
        categories.select("account_name", F.lit(False).alias("is_entry")),
        allowMissingColumns=True,
    )
    problem = (
        F.when(F.col("entry_count") == 0, "unused")
        .when(F.col("category_count") == 0, "uncategorised")
        .when(F.col("category_count") > 1, "repeated")
    )
    return (
        mentions.filter(F.col("account_name").isNotNull())
        .groupBy("account_name")
        .agg(
            F.count_if("is_entry").alias("entry_count"),
            F.count_if(~F.col("is_entry")).alias("category_count"),
            money_sum("amount").alias("amount"),
        )
        .select(
            "account_name",
            problem.alias("problem"),
            "entry_count",
            "category_count",
            "amount",
        )
        .filter(F.col("problem").isNotNull())
    )


def month_end_subtotals(
    manifest: DataFrame, history: DataFrame, categories: DataFrame
) -> DataFrame:
    """The subtotals as of the end of each month that has a balance row.

    A balance is not copied forward month by month. It is booked into its types when
    it appears and out again when it is superseded, and only the sums per type are carried.
    """
    listings = manifest.groupBy("file_id").agg(F.count("*").alias("listings"))
    closings = materialize(
        history.filter(F.col("balance_date").isNotNull())
        .groupBy("file_id", F.trunc("balance_date", "month").alias("month"))
        .agg(latest_row_agg().alias("newest"))
        .join(listings, "file_id")
        .select("file_id", "month", "listings", "newest.amount", "newest.account_name")
    )
    months = closings.select("month").distinct()

    by_month = Window.partitionBy("account_type").orderBy("month")
    last_unchanged_month = F.coalesce(
        F.add_months("next_change", -1), months.agg(F.max("month")).scalar()
    )
    standing_months = F.sequence(
        "month", last_unchanged_month, F.expr("INTERVAL 1 MONTH")
    )
    return (
        _changes_by_type(closings, categories)
        .withColumns(
            {
                "entry_count": F.sum("entry_count").over(by_month),
                "amount": F.sum("amount").over(by_month),
                "next_change": F.lead("month").over(by_month),
            }
        )
        .filter(F.col("entry_count") > 0)
        .withColumn("months", standing_months)
        .withColumn("month", F.explode("months"))
        .join(months, "month")
        .select(
            F.last_day("month").alias("month_end"),
            "account_type",
            "entry_count",
            "amount",
        )
    )


def _changes_by_type(closings: DataFrame, categories: DataFrame) -> DataFrame:
    superseded_in = F.lead("month").over(Window.partitionBy("file_id").orderBy("month"))
    bookings = F.array(
        F.struct(F.col("month"), F.col("listings").alias("weight")),
        F.struct(
            F.col("superseded_in").alias("month"), (-F.col("listings")).alias("weight")
        ),
    )
    weight = F.col("weight") * F.col("copies")
    return (
        join_weighted_categories(
            closings.withColumn("superseded_in", superseded_in), categories
        )
        .select("account_type", "amount", "copies", F.inline(bookings))
        .filter(F.col("month").isNotNull())
        .groupBy("account_type", "month")
        .agg(
            F.sum(weight).alias("entry_count"),
            money_sum(weight * F.col("amount")).alias("amount"),
        )
    )
