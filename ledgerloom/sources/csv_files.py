"""Read text and CSV files as numbered lines.

Spark's multiline CSV reader is not splittable, so each file is read by a single task. This
module reads files as plain text, split according to their size, and then reassembles the few
multiline records.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.csv_text import ends_inside_quotes, starts_inside_quotes
from ledgerloom.plans.running import number_by_position
from ledgerloom.plans.staging import broadcast_if_small, materialize
from ledgerloom.sources.files import (
    InputFile,
    file_ids,
    number_scanned_rows,
    scan_paths,
)

# Maximum size of a record reassembled in one task, and the per-line overhead counted towards it.
MAX_RECORD_BYTES = 64 << 20
_BYTES_PER_LINE = 32


def read_lines(spark: SparkSession, files: Sequence[InputFile]) -> DataFrame:
    """Read files as `file_id`, 1-based `line_no` and `line_text`, keeping the CR of a CRLF."""
    raw_df = spark.read.text(scan_paths(files), lineSep="\n")
    lines = number_scanned_rows(raw_df, files, F.col("value").alias("line_text"))
    return lines.withColumnRenamed("row_no", "line_no")


def read_records(spark: SparkSession, files: Sequence[InputFile]) -> DataFrame:
    """Read one row per CSV record, numbered by its first line, without the line terminator.

    The schema matches `read_lines`. Quotes more than `MAX_RECORD_BYTES` apart are treated as
    unmatched: each line between them remains a separate record, and the two lines containing
    the quotes are malformed records.
    """
    records = read_lines(spark, files)
    odd_quote_lines = materialize(_lines_with_odd_quotes(records))
    if not odd_quote_lines.filter("opens").isEmpty():
        records = _merge_multiline_records(
            records,
            broadcast_if_small(materialize(_find_multiline_spans(odd_quote_lines))),
        )
    text = F.col("line_text")
    without_cr = F.when(
        text.endswith("\r"), F.left(text, F.length(text) - 1)
    ).otherwise(text)
    records = records.withColumn("line_text", without_cr)
    multipart_files = [file for file in files if len(file.parts) > 1]
    if not multipart_files:
        return records
    # Each part file in a directory may repeat the header.
    headers_df = headers(
        records.join(file_ids(spark, multipart_files), "file_id", "left_semi")
    )
    is_repeated_header = (F.col("line_no") > 1) & text.eqNullSafe(F.col("header_text"))
    records = records.join(
        broadcast_if_small(headers_df, len(multipart_files)), "file_id", "left"
    )
    return records.filter(~is_repeated_header).drop("header_text")


def headers(records: DataFrame) -> DataFrame:
    """Return the `header_text` of each non-empty file."""
    first_records = records.filter(F.col("line_no") == 1)
    return materialize(
        first_records.select("file_id", F.col("line_text").alias("header_text"))
    )


def drop_header(records: DataFrame) -> DataFrame:
    """Drop each file's header and any empty lines."""
    return records.filter((F.col("line_no") > 1) & (F.col("line_text") != ""))


def _lines_with_odd_quotes(lines: DataFrame) -> DataFrame:
    text = F.col("line_text")
    quote_count = F.octet_length(text) - F.octet_length(
        F.replace(text, F.lit('"'), F.lit(""))
    )
    return lines.filter(quote_count % 2 == 1).select(
        "file_id",
        "line_no",
        ends_inside_quotes(text).alias("opens"),
        starts_inside_quotes(text).alias("closes"),
    )


def _find_multiline_spans(odd_quote_lines: DataFrame) -> DataFrame:
    """Map each `line_no` in a multiline record to the record's `first_line`.

    A multiline record runs from one line with an odd number of quotes to the next. A line whose
    quote neither opens nor closes a field, or is unmatched, remains a separate malformed record.
    """
    numbered = materialize(
        number_by_position(odd_quote_lines, "turn", "line_no", group=["file_id"])
    )
    start_lines = numbered.filter("opens").select(
        "file_id", "turn", F.col("line_no").alias("first_line")
    )
    end_lines = numbered.filter("closes").withColumn("turn", F.col("turn") - 1)
    spans = start_lines.join(end_lines, ["file_id", "turn"])
    if not end_lines.filter("opens").isEmpty():
        spans = _drop_overlapping_spans(materialize(spans))
    line_no = F.explode(F.sequence("first_line", "line_no")).alias("line_no")
    within_line_limit = (
        F.col("line_no") - F.col("first_line")
    ) * _BYTES_PER_LINE < MAX_RECORD_BYTES
    return spans.filter(within_line_limit).select("file_id", "first_line", line_no)


def _drop_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Drop spans that start on a line that already closes the previous record."""
    numbered = number_by_position(spans, "span_no", "turn", group=["file_id"])
    chained = numbered.withColumn("chain", F.col("turn") - F.col("span_no"))
    chain_starts = chained.groupBy("file_id", "chain").agg(
        F.min("turn").alias("first_turn")
    )
    is_valid_span = (F.col("turn") - F.col("first_turn")) % 2 == 0
    return chained.join(chain_starts, ["file_id", "chain"]).filter(is_valid_span)


def _merge_multiline_records(lines: DataFrame, span_lines: DataFrame) -> DataFrame:
    line_key = ["file_id", "line_no"]
    record_key = ["file_id", "first_line"]
    fragments = materialize(lines.join(span_lines, line_key))
    record_size = F.sum(F.octet_length("line_text") + _BYTES_PER_LINE).alias("bytes")
    oversized = (
        fragments.groupBy(*record_key)
        .agg(record_size)
        .filter(F.col("bytes") > MAX_RECORD_BYTES)
    )
    fragments = fragments.join(oversized, record_key, "left_anti")
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "line_text")))[
        "line_text"
    ]
    multiline_records = materialize(
        fragments.groupBy(*record_key).agg(
            F.array_join(sorted_lines, "\n").alias("line_text"),
            F.max("line_no").alias("last_line"),
        )
    )
    line_no = F.explode(F.sequence("first_line", "last_line")).alias("line_no")
    merged_line_keys = broadcast_if_small(multiline_records.select("file_id", line_no))
    return lines.join(merged_line_keys, line_key, "left_anti").union(
        multiline_records.drop("last_line")
    )
