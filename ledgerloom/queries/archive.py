"""Queries across all statements in the archive, regardless of directory."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators import archive, payees, sketches
from ledgerloom.operators.statements import key_sets
from ledgerloom.plans.staging import materialize
from ledgerloom.queries.books import Books


def all_pairs_overlap(
    spark: SparkSession, data_dir: str, min_percent: float = 50
) -> DataFrame:
    """Return all pairs of statements whose match keys overlap by at least `min_percent`."""
    return archive.overlapping_pairs(
        Books(spark, data_dir).statement_keys(), min_percent
    )


def approx_similar_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate statements using sketches, which may miss a few matches."""
    return sketches.find_near_duplicates(Books(spark, data_dir).prepared())


def statement_families(
    spark: SparkSession, data_dir: str, min_percent: float = 50
) -> DataFrame:
    """Cluster duplicate statements and successive downloads of a history by transitive overlap."""
    books = Books(spark, data_dir)
    return archive.statement_families(
        books.usable_statements(), books.statement_keys(), min_percent
    )


def contained_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find redundant statements whose transactions all appear in a single other statement."""
    books = Books(spark, data_dir)
    return archive.contained_statements(
        books.usable_statements(), books.statement_keys()
    )


def minimal_statement_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select statements that cover all of each household's transactions with no redundant file."""
    books = Books(spark, data_dir)
    return archive.statements_to_keep(
        books.usable_statements(), key_sets(books.prepared())
    )


def route_statements(
    spark: SparkSession, data_dir: str, min_percent: float = 50
) -> DataFrame:
    """Match each statement to a ledger based on their shared transactions."""
    books = Books(spark, data_dir)
    ledger_keys = materialize(
        key_sets(books.normalize(books["ledger_rows"]), owner="ledger_name")
    )
    return archive.route_statements(
        books.usable_statements(), books.statement_keys(), ledger_keys, min_percent
    )


def missing_from_ledger(
    spark: SparkSession, data_dir: str, min_percent: float = 50
) -> DataFrame:
    """Find statement transactions that fall in their ledger's date range but are not in it."""
    books = Books(spark, data_dir)
    ledger_rows = books.normalize(books["ledger_rows"])
    return archive.missing_from_ledgers(books.prepared(), ledger_rows, min_percent)


def payee_alias_groups(
    spark: SparkSession, data_dir: str, min_occurrences: int = 2
) -> DataFrame:
    """Group aliases of the same payee that still differ after normalisation."""
    books = Books(spark, data_dir)
    return payees.alias_groups(
        books.usable_statements(), books.prepared(), min_occurrences
    )


def approx_frequent_payees(
    spark: SparkSession, data_dir: str, min_share: float = 0.002
) -> DataFrame:
    """Find payees that are frequent across the archive and so make unrelated files overlap."""
    return payees.frequent_payees(Books(spark, data_dir).prepared(), min_share)


def approx_distinct_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate archive duplication by comparing row and distinct transaction counts per month."""
    return sketches.distinct_keys_by_month(Books(spark, data_dir).prepared())
