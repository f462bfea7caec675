"""The overlap search job: find the statement most similar to a probe statement."""

from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.amounts import format_fixed
from ledgerloom.functions.text import ENGLISH_STOP_WORDS
from ledgerloom.operators import overlap, searches
from ledgerloom.operators.statements import key_sets, prepare_transactions
from ledgerloom.plans.set_joins import PAIR
from ledgerloom.plans.staging import local_table, materialize, run_concurrently
from ledgerloom.schemas import TABLE_SCHEMAS
from ledgerloom.sinks.outputs import report_problems, write_csv
from ledgerloom.sources.files import expand_glob
from ledgerloom.sources.statement_files import (
    Statements,
    read_statements,
    require_usable,
)


class SearchResults(NamedTuple):
    """Output of the overlap search job.

    `best` has one row per search, `scores` one per scored candidate, and `unusable` one per
    file that caused a search to fail.
    """

    best: DataFrame
    scores: DataFrame
    unusable: DataFrame


def find_overlap(
    spark: SparkSession,
    probe_path: str,
    pattern: str,
    output_dir: str,
    stop_words: Collection[str] = ENGLISH_STOP_WORDS,
) -> SearchResults:
    """Compare the probe file with every file that matches a glob pattern.

    Raises `ValueError` if any file is unusable, naming the file and any missing columns.
    """
    results = search_files(spark, [(probe_path, pattern)], output_dir, stop_words)
    require_usable(results.unusable)
    return results


def search_files(
    spark: SparkSession,
    requests: Sequence[tuple[str, str]],
    output_dir: str,
    stop_words: Collection[str] = ENGLISH_STOP_WORDS,
) -> SearchResults:
    """Run a batch of (probe path, pattern) searches, numbered from 1, reading each file once."""
    rows = [
        (n, str(probe), str(pattern)) for n, (probe, pattern) in enumerate(requests, 1)
    ]
    paths = [probe for _, probe, _ in rows]
    for pattern in dict.fromkeys(pattern for _, _, pattern in rows):
        paths += expand_glob(spark, pattern)
    search_requests = local_table(spark, rows, TABLE_SCHEMAS["overlap_searches"])
    return run_searches(
        search_requests, read_statements(spark, paths), output_dir, stop_words
    )


def run_searches(
    search_requests: DataFrame,
    statements: Statements,
    output_dir: str,
    stop_words: Collection[str] = ENGLISH_STOP_WORDS,
) -> SearchResults:
    """Find the best candidate for each search and write all scores to `scores.csv`.

    An unusable file fails only the searches that include it.
    """
    candidates = searches.list_candidates(search_requests, statements.files)
    outcomes = searches.search_outcomes(candidates)
    valid_candidates = candidates.join(
        outcomes.filter(F.col("outcome") == "ok"), "search_id", "left_semi"
    )
    scores, unusable = run_concurrently(
        search_requests.sparkSession,
        lambda: materialize(
            score_searches(materialize(valid_candidates), statements.rows, stop_words)
        ),
        lambda: report_unusable(candidates, output_dir),
    )
    columns = {"Search": "search_id", "File": "file_path", "Overlap": "pct_text"}
    write_csv(scores, f"{output_dir}/scores.csv", columns, ["search_id", "file_path"])
    best_matches = outcomes.join(overlap.best_matches(scores), "search_id", "left")
    return SearchResults(best_matches, scores, unusable)


def score_searches(
    candidates: DataFrame, statement_rows: DataFrame, stop_words: Collection[str]
) -> DataFrame:
    """Score each usable probe against its usable candidates. `pct_text` has two decimal places."""
    statements = searches.searched_statements(candidates)
    match_keys = materialize(
        key_sets(prepare_transactions(statements, statement_rows, stop_words))
    )
    scores = overlap.score_candidates(searches.comparisons(candidates), match_keys)
    return scores.drop(*PAIR).withColumn("pct_text", format_fixed(F.col("overlap_pct")))


def report_unusable(candidates: DataFrame, output_dir: str) -> DataFrame:
    """List the probes and candidates that cannot be compared in `unusable_statements`."""
    unusable = searches.unusable_statements(candidates)
    return report_problems(
        unusable, f"{output_dir}/unusable_statements", "statement not usable"
    )
