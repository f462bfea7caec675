"""Parse bank exports according to their layouts and validate each file.

An export is *readable* if it is mapped and has no malformed records. It is
*importable* if it also has no columns other than Date, Amount and Description.
"""

from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.amounts import parse_amount
from ledgerloom.functions.csv_text import (
    format_csv_record,
    get_field_value,
    is_malformed,
    quote,
    split_raw_fields,
    unquote,
)
from ledgerloom.functions.dates import format_date, match_date
from ledgerloom.operators.layouts import resolve_layouts
from ledgerloom.plans.copies import group_copies
from ledgerloom.plans.running import number_by_position
from ledgerloom.plans.staging import (
    broadcast_if_small,
    prevent_filter_pushdown,
    materialize,
    stage,
)
from ledgerloom.schemas import CANONICAL_COLUMNS, TRANSACTION


def split_records(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Join non-empty lines to their layouts; extract raw `fields` and the canonical strings."""
    fields = F.col("fields")
    return (
        lines.filter(F.col("line_text") != "")
        .join(layouts, "file_id")
        .withColumn("fields", split_raw_fields(F.col("line_text")))
        .withColumns(
            {
                "date_text": get_field_value(fields, F.col("date_field")),
                "amount_text": get_field_value(fields, F.col("amount_field")),
                "description": get_field_value(fields, F.col("description_field")),
            }
        )
    )


def record_problem() -> Column:
    """Return a `split_records` row's first validation error. Requires `txn_date` and `amount`."""
    return (
        F.when(F.col("layout_problem").isNotNull(), F.col("layout_problem"))
        .when(F.col("fields").isNull(), "quoting")
        .when(F.size("fields") != F.size("column_names"), "field_count")
        .when(is_malformed(F.col("date_text"), F.col("txn_date")), "date")
        .when(is_malformed(F.col("amount_text"), F.col("amount")), "amount")
    )


def parse_records(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Parse lines into typed records, with any validation error in `problem`. Supports streaming.

    The raw `fields` are retained only where `has_other_columns` is true.
    """
    has_other_columns = F.size("other_fields") > 0
    parsed = (
        split_records(lines, layouts)
        .withColumn("txn_date", match_date(F.col("date_text"), F.col("date_regex")))
        .withColumn("amount", parse_amount(F.col("amount_text")))
        .select(
            *lines.columns,
            "ledger_name",
            "received_at",
            *TRANSACTION,
            has_other_columns.alias("has_other_columns"),
            "other_fields",
            F.when(has_other_columns, F.col("fields")).alias("fields"),
            record_problem().alias("problem"),
        )
    )
    return prevent_filter_pushdown(parsed, "txn_date", "amount", "problem")


def judge_exports(layouts: DataFrame, records: DataFrame) -> DataFrame:
    """Add `record_count`, `bad_records` and a `verdict` ('ok' if importable) to each layout."""
    counts = records.groupBy("file_id").agg(
        F.count("*").alias("record_count"), F.count("problem").alias("bad_records")
    )
    is_mapped = F.col("layout_problem").isNull()
    verdict = (
        F.when(~is_mapped, F.col("layout_problem"))
        .when(F.col("bad_records") > 0, "bad_record")
        .when(F.size("other_fields") > 0, "extra_column")
        .otherwise("ok")
    )
    return layouts.join(counts, "file_id", "left").withColumns(
        {
            "verdict": verdict,
            "record_count": F.coalesce("record_count", F.lit(0)),
            "bad_records": F.when(is_mapped, F.coalesce("bad_records", F.lit(0))),
        }
    )


def transaction_csv() -> Column:
    """Format a transaction's date, amount and description as a canonical CSV record."""
    unquoted_values = [format_date(F.col("txn_date")), F.col("amount").cast("string")]
    fields = [F.coalesce(value, F.lit("")) for value in unquoted_values]
    return F.concat_ws(",", *fields, quote(F.col("description")))


class Exports:
    """A batch of exports whose parsed records are cached and shared across derived views."""

    def __init__(self, files: DataFrame, lines: DataFrame, sidecars: DataFrame):
        self.layouts = materialize(resolve_layouts(files, sidecars))
        self.lines = lines
        self.export_count = self.layouts.count()

    def lookup(self, lookup_table: DataFrame) -> DataFrame:
        """Broadcast a lookup table with at most one row per export, if it is small enough."""
        return broadcast_if_small(lookup_table, self.export_count)

    def parse(self) -> DataFrame:
        """Parse all records without caching, for single-pass use; see `parse_records`."""
        return parse_records(self.lines, self.lookup(self.layouts))

    @cached_property
    def records(self) -> DataFrame:
        """The result of `parse`, staged so that repeated scans benefit from column pruning."""
        return stage(self.parse().drop("line_text"))

    @cached_property
    def verdicts(self) -> DataFrame:
        """The validation result for each export; see `judge_exports`."""
        return materialize(judge_exports(self.layouts, self.records))

    def readable(self) -> DataFrame:
        """Return the `verdicts` of the readable exports."""
        return self.verdicts.filter(F.col("verdict").isin("ok", "extra_column"))

    def importable(self) -> DataFrame:
        """Return the `verdicts` of the importable exports."""
        return self.verdicts.filter(F.col("verdict") == "ok")

    def readable_records(self) -> DataFrame:
        """Return readable exports' records, with the `other_fields` values in `other_values`."""
        malformed_exports = self.verdicts.filter(F.col("verdict") == "bad_record")
        values = F.transform(
            "other_fields", lambda pos: get_field_value(F.col("fields"), pos)
        )
        return (
            self.records.filter(F.col("problem").isNull())
            .join(broadcast_if_small(malformed_exports), "file_id", "left_anti")
            .withColumn("other_values", values)
        )

    def importable_records(self) -> DataFrame:
        """Return the records of the importable exports."""
        return self.readable_records().filter(~F.col("has_other_columns"))

    def rejected(self) -> DataFrame:
        """Return the exports that cannot be imported, with the rejection reason."""
        return self.verdicts.filter(F.col("verdict") != "ok").select(
            "file_id",
            "file_path",
            "ledger_name",
            "verdict",
            "missing_columns",
            "bad_records",
        )

    def unreadable(self) -> DataFrame:
        """Return the exports that cannot be read, with the rejection reason."""
        return self.rejected().filter(F.col("verdict") != "extra_column")

    def malformed_lines(self) -> DataFrame:
        """Return the lines of mapped exports that fail validation."""
        mapped = self.layouts.filter(F.col("layout_problem").isNull())
        return (
            parse_records(self.lines, self.lookup(mapped))
            .filter(F.col("problem").isNotNull())
            .select("file_id", "line_no", "line_text", "problem")
        )


def text_cells(exports: Exports) -> DataFrame:
    """Return one unparsed value per record and renamed column, for inspecting unreadable files.

    Empty fields become empty strings, missing fields become null and extra fields are dropped.
    """
    layouts = exports.lookup(exports.layouts.filter(F.col("column_names").isNotNull()))
    return (
        prevent_filter_pushdown(split_records(exports.lines, layouts), "fields")
        .filter(F.col("fields").isNotNull())
        .select("*", F.posexplode("column_names").alias("index", "column_name"))
        .filter(F.col("column_name").isNotNull())
        .withColumn("cell_text", unquote(F.get("fields", "index")))
        .select("file_id", "line_no", "column_name", "cell_text")
    )


def canonical_csv(exports: Exports) -> DataFrame:
    """Format readable exports as `csv_text` lines needing no sidecar; `sort_no` 1 is the header."""
    other_names = F.transform(
        "other_fields", lambda pos: F.get("column_names", pos - 1)
    )
    header = format_csv_record(F.concat(F.lit(list(CANONICAL_COLUMNS)), other_names))
    headers = exports.readable().select(
        "file_id", F.lit(1).cast("bigint").alias("sort_no"), header.alias("csv_text")
    )
    csv_text = F.concat_ws(",", transaction_csv(), F.transform("other_values", quote))
    lines = exports.readable_records().select(
        "file_id", "line_no", csv_text.alias("csv_text")
    )
    numbered = number_by_position(lines, "record_no", "line_no", group=["file_id"])
    return headers.union(numbered.select("file_id", F.col("record_no") + 1, "csv_text"))


def find_duplicate_exports(exports: Exports) -> DataFrame:
    """Find readable exports with the same distinct transactions as an earlier export.

    The original is the first by `received_at`, then `file_id`, matching the import order.
    Layout and line order are ignored. Exports without records are never duplicates.
    """
    transaction = F.struct(*TRANSACTION, *map(F.isnull, TRANSACTION))
    members = (
        exports.readable_records()
        .select("file_id", transaction)
        .toDF("set_id", "member")
    )
    groups = group_copies(members.distinct()).withColumnsRenamed(
        {"set_id": "file_id", "size": "transaction_count", "original_id": "content"}
    )
    groups = groups.join(
        exports.layouts.select("file_id", "ledger_name", "received_at"), "file_id"
    )
    earliest = F.min(F.struct("received_at", "file_id", "ledger_name"))
    originals = groups.groupBy("content").agg(
        earliest["file_id"].alias("original_id"),
        earliest["ledger_name"].alias("original_ledger"),
    )
    return (
        groups.join(originals, "content")
        .filter(F.col("file_id") != F.col("original_id"))
        .select(
            "file_id",
            "ledger_name",
            "original_id",
            "original_ledger",
            "transaction_count",
        )
    )


def covered_periods(exports: Exports) -> DataFrame:
    """Merge each ledger's export date ranges into contiguous periods, with the gap before each.

    Exports are pre-aggregated by start date, so each window partition has at most one row per day.
    """
    date_ranges = (
        exports.parse()
        .groupBy("ledger_name", "file_id")
        .agg(
            F.min("txn_date").alias("first_date"),
            F.max("txn_date").alias("last_date"),
            (F.count("problem") == 0).alias("is_readable"),
        )
        .filter(F.col("is_readable") & F.col("first_date").isNotNull())
        .groupBy("ledger_name", "first_date")
        .agg(F.max("last_date").alias("last_date"), F.count("*").alias("export_count"))
    )
    window = Window.partitionBy("ledger_name").orderBy("first_date")
    covered_until = F.max("last_date").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_days = F.datediff("first_date", covered_until).cast("bigint") - 1
    return (
        date_ranges.withColumn("gap_days", F.when(gap_days > 0, gap_days))
        .withColumn("run", F.count("gap_days").over(window))
        .groupBy("ledger_name", "run")
        .agg(
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            F.sum("export_count").alias("export_count"),
            F.max("gap_days").alias("gap_days"),
        )
        .drop("run")
    )
