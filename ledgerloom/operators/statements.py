"""Validate statements and derive the match key used to compare their transactions.

The *match key* is a transaction's date, its amount without cents and the stems of its
description. It is stable across banks and file formats, and uses null-safe equality.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.amounts import truncate_amount
from ledgerloom.functions.paths import get_extension, get_parent_folder
from ledgerloom.functions.text import (
    ENGLISH_STOP_WORDS,
    normalize_description,
    remove_stop_words,
    stem_tokens,
    tokenize,
)
from ledgerloom.operators.columns import missing_columns
from ledgerloom.plans.owners import TASK_COLUMN, join_owners
from ledgerloom.plans.staging import prevent_filter_pushdown, is_small, materialize

FILE_FORMATS = ("csv", "parquet", "feather", "avro")
MATCH_KEY = ("txn_date", "whole_amount", "norm_text")


def check_statements(statement_files: DataFrame) -> DataFrame:
    """Validate each statement, returning its `folder`, `file_format` and `problem`.

    The problem is null for a *usable* statement, 'extension', or 'columns' with details in
    `missing_columns`. Any `read_problem` added by the file reader is also propagated.
    """
    path = F.col("file_path")
    read_problem = (
        F.col("read_problem") if "read_problem" in statement_files.columns else None
    )
    file_problem = F.when(
        ~get_extension(path).isin(*FILE_FORMATS), "extension"
    ).otherwise(read_problem)
    missing_cols = F.when(file_problem.isNull(), missing_columns(F.col("column_names")))
    return statement_files.select(
        "file_id",
        path,
        get_parent_folder(path).alias("folder"),
        get_extension(path).alias("file_format"),
        F.when(missing_cols.isNotNull(), "columns")
        .otherwise(file_problem)
        .alias("problem"),
        missing_cols.alias("missing_columns"),
    )


def usable_statements(statement_files: DataFrame) -> DataFrame:
    """Return the statements that pass validation and can be compared."""
    checked_files = check_statements(statement_files)
    return checked_files.filter(F.col("problem").isNull()).drop(
        "problem", "missing_columns"
    )


def normalize(
    df: DataFrame, stop_words: Collection[str] = ENGLISH_STOP_WORDS
) -> DataFrame:
    """Add `whole_amount` and `norm_text` to a DataFrame with `amount` and `description`."""
    columns = {
        "whole_amount": truncate_amount(F.col("amount")),
        "norm_text": normalize_description(F.col("description"), stop_words),
    }
    return prevent_filter_pushdown(df.withColumns(columns), "norm_text")


def prepare_transactions(
    statements: DataFrame,
    statement_rows: DataFrame,
    stop_words: Collection[str] = ENGLISH_STOP_WORDS,
) -> DataFrame:
    """Normalise the rows of the given statements, filtering first to avoid stemming the rest."""
    return normalize(
        _filter_by_statements(statements.select("file_id"), statement_rows), stop_words
    )


def key_digest() -> Column:
    """Return a 128-bit hash of the match key, so that joins do not carry descriptions.

    Among a trillion keys, the probability of any collision is about 1e-15.
    """
    parts = [*MATCH_KEY, *map(F.isnull, MATCH_KEY)]
    hex_hashes = [
        F.lpad(F.hex(F.xxhash64(F.lit(seed), *parts)), 16, "0") for seed in (1, 2)
    ]
    return F.unhex(F.concat(*hex_hashes))


def to_set_members(
    df: DataFrame, *extra_cols: str, owner: str = "file_id"
) -> DataFrame:
    """Project normalised rows to `set_id`, `member` and any `extra_cols` for `plans.set_joins`."""
    return df.select(
        F.col(owner).alias("set_id"), key_digest().alias("member"), *extra_cols
    )


def key_sets(df: DataFrame, *key_cols: str, owner: str = "file_id") -> DataFrame:
    """Return each owner's distinct match keys via `to_set_members`, plus unhashed `key_cols`."""
    return to_set_members(df, *key_cols, owner=owner).distinct()


def transaction_keys(transactions: DataFrame) -> DataFrame:
    """Return each statement's distinct match keys, with their `first_row_no` and `row_count`."""
    return (
        transactions.groupBy("file_id", *MATCH_KEY)
        .agg(F.min("row_no").alias("first_row_no"), F.count("*").alias("row_count"))
        .select("file_id", "first_row_no", *MATCH_KEY, "row_count")
    )


def consolidate_folders(usable_files: DataFrame, transactions: DataFrame) -> DataFrame:
    """Deduplicate match keys per folder, keeping each key's first row and its `file_count`."""
    return (
        transaction_keys(transactions)
        .join(usable_files, "file_id")
        .groupBy("folder", *MATCH_KEY)
        .agg(
            F.min("file_id").alias("file_id"),
            F.min_by("first_row_no", "file_id").alias("row_no"),
            F.count("*").alias("file_count"),
        )
        .select("folder", "file_id", "row_no", *MATCH_KEY, "file_count")
    )


def token_breakdown(
    statement_rows: DataFrame, stop_words: Collection[str]
) -> DataFrame:
    """Return each description's tokens before and after stop word removal."""
    tokens = F.col("words")
    filtered_tokens = F.col("kept")
    return (
        statement_rows.withColumn("words", tokenize(F.col("description")))
        .withColumn("kept", remove_stop_words(tokens, stop_words))
        .select(
            "file_id",
            "row_no",
            F.array_join(tokens, " ").alias("all_tokens"),
            F.array_join(filtered_tokens, " ").alias("kept_tokens"),
            (F.array_size(tokens) - F.array_size(filtered_tokens))
            .cast("bigint")
            .alias("stop_count"),
        )
    )


def vocabulary(df: DataFrame, stop_words: Collection[str]) -> DataFrame:
    """Return every non-stop-word token with its `stem` and `occurrences`. Each is stemmed once."""
    token = F.col("token")
    return (
        df.select(F.explode_outer(tokenize(F.col("description"))).alias("token"))
        .filter(token.isNotNull() & ~token.isin(sorted(stop_words)))
        .groupBy(token)
        .agg(F.count("*").alias("occurrences"))
        .select(token, stem_tokens(F.array(token))[0].alias("stem"), "occurrences")
    )


def _filter_by_statements(file_ids: DataFrame, df: DataFrame) -> DataFrame:
    """Filter `df` to the statements in `file_ids`.

    If `file_ids` is too large to broadcast, anti-join on the excluded IDs, which often fit.
    """
    if is_small(file_ids.count()):
        return df.join(F.broadcast(file_ids), "file_id", "left_semi")
    df = df.filter(F.col("file_id").isNotNull())
    excluded_ids = materialize(
        df.select("file_id").distinct().join(file_ids, "file_id", "left_anti")
    )
    return join_owners(df, excluded_ids, "file_id", "left_anti", by=df.columns).drop(
        TASK_COLUMN
    )
