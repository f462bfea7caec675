"""Queries that validate statements and normalise their transactions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators import spending, statements
from ledgerloom.plans.staging import scratch_folder
from ledgerloom.queries.books import Books
from ledgerloom.sinks.outputs import write_table


def require_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find statements that would fail a search due to their extension or missing columns."""
    checked = statements.check_statements(Books(spark, data_dir)["statement_files"])
    return checked.filter(F.col("problem").isNotNull()).drop("folder", "file_format")


def prepare_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the match key for each row of the usable statements."""
    return (
        Books(spark, data_dir)
        .prepared()
        .select("file_id", "row_no", *statements.MATCH_KEY)
    )


def tokenize_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each description's lowercase tokens, before and after stop word removal."""
    books = Books(spark, data_dir)
    return statements.token_breakdown(books["statement_rows"], books.stop_words)


def stem_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the description vocabulary with stems and frequencies, excluding stop words."""
    books = Books(spark, data_dir)
    return statements.vocabulary(books["statement_rows"], books.stop_words)


def transaction_keys(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each statement's distinct match keys to a table for reuse by later searches."""
    keys = statements.transaction_keys(Books(spark, data_dir).prepared())
    return write_table(keys, f"{output_dir or scratch_folder(spark)}/transaction_keys")


def union_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each household's overlapping statements into a deduplicated transaction history."""
    books = Books(spark, data_dir)
    return statements.consolidate_folders(books.usable_statements(), books.prepared())


def spending_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each household's spending by month and category, using its own payee labels."""
    books = Books(spark, data_dir)
    return spending.spending_by_category(books.usable_statements(), books.prepared())
