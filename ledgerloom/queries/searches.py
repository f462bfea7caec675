"""Queries that run the searches defined in the `overlap_searches` table."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.jobs import overlap_search as job
from ledgerloom.operators import overlap, sketches
from ledgerloom.operators.searches import match_patterns
from ledgerloom.operators.statements import transaction_keys
from ledgerloom.plans.staging import scratch_folder
from ledgerloom.queries.books import Books
from ledgerloom.sinks.outputs import write_table
from ledgerloom.sources.statement_files import Statements


def scan_glob(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the statements matching each search's glob, or one row of nulls if none match."""
    books = Books(spark, data_dir)
    files = books["statement_files"].select("file_id", "file_path")
    return match_patterns(books["overlap_searches"], files).select(
        "search_id", *files.columns
    )


def find_overlap(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the candidate with the highest overlap per search, or the reason there is none.

    Writes all scores as CSV. See `job.find_overlap` to run a search directly on files.
    """
    books = Books(spark, data_dir)
    statements = Statements(books["statement_files"], books["statement_rows"])
    output_dir = output_dir or scratch_folder(spark)
    results = job.run_searches(
        books["overlap_searches"], statements, output_dir, books.stop_words
    )
    return results.best


def overlap_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the proportion of match keys that each probe shares with each usable candidate."""
    books = Books(spark, data_dir)
    job.report_unusable(books.candidates, output_dir or scratch_folder(spark))
    scores = job.score_searches(
        books.candidates, books["statement_rows"], books.stop_words
    )
    return scores.drop("file_path")


def intersect_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shared transactions behind each probe-candidate overlap score."""
    books = Books(spark, data_dir)
    return overlap.shared_transactions(
        books.comparisons(), transaction_keys(books.searched_rows())
    )


def unmatched_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probe rows that have no match in any of the other compared files."""
    books = Books(spark, data_dir)
    return overlap.unmatched_transactions(books.candidates, books.searched_rows())


def overlap_in_common_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score overlap within the common date range, so a short statement can match a long one."""
    books = Books(spark, data_dir)
    return overlap.score_in_common_period(books.comparisons(), books.searched_rows())


def date_tolerant_overlap(
    spark: SparkSession, data_dir: str, max_days: int = 3
) -> DataFrame:
    """Score overlap, allowing posting dates to differ between banks by up to `max_days`."""
    books = Books(spark, data_dir)
    return overlap.score_with_date_tolerance(
        books.comparisons(), books.searched_rows(), max_days
    )


def approx_overlap_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a compact sketch of each statement and estimate all scores from the sketches."""
    books = Books(spark, data_dir)
    path = f"{output_dir or scratch_folder(spark)}/statement_summaries"
    sketches_df = write_table(sketches.build_statement_sketches(books.prepared()), path)
    return sketches.estimate_scores(books.comparisons(), sketches_df)
