"""Resolve overlap searches into the statement pairs to compare.

A search specifies one *probe* statement by its path, and its *candidates* by a glob pattern.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.globs import (
    glob_regex,
    literal_affix_hash,
    literal_affix_lengths,
)
from ledgerloom.functions.paths import get_parent_folder
from ledgerloom.operators.statements import check_statements
from ledgerloom.plans.staging import materialize, repartition_across_cores


def match_patterns(searches: DataFrame, files: DataFrame) -> DataFrame:
    """Return one row per search and file whose `file_path` matches its `glob_pattern`.

    A search without a match keeps one row, with null file columns. To avoid a cross join,
    patterns are grouped by their literal prefix and suffix lengths (`form`). A path gets one
    affix hash (`anchor`) for each group that targets its folder or has a wildcard in the
    folder, and is tested only against patterns with the same hash.
    """
    pattern = F.col("glob_pattern")
    patterns = materialize(
        searches.select(pattern)
        .distinct()
        .withColumns(
            {"regex": glob_regex(pattern), "form": literal_affix_lengths(pattern)}
        )
        .withColumn("form_id", F.xxhash64(F.col("form").cast("string")))
        .withColumn("anchor", literal_affix_hash(F.split(pattern, "/"), F.col("form")))
    )
    affix_lengths = F.col("form")
    is_literal_folder = F.forall(
        F.slice(affix_lengths, 1, F.size(affix_lengths) - 1), lambda x: x.isNull()
    )
    scope = F.xxhash64(
        F.size(affix_lengths), F.when(is_literal_folder, get_parent_folder(pattern))
    )
    pattern_groups = patterns.select(
        "form_id", affix_lengths, scope.alias("scope")
    ).distinct()
    depth = F.size("segments")
    scopes = F.array(
        F.xxhash64(depth, get_parent_folder(F.col("file_path"))), F.xxhash64(depth)
    )
    matches = (
        repartition_across_cores(files, "file_path")
        .withColumn("segments", F.split("file_path", "/"))
        .withColumn("scope", F.explode(scopes))
        .join(pattern_groups, "scope")
        .withColumn("anchor", literal_affix_hash(F.col("segments"), F.col("form")))
        .join(patterns.drop("form"), ["form_id", "anchor"])
        .filter(F.regexp_like("file_path", F.col("regex")))
        .select(pattern, *files.columns)
    )
    return searches.join(matches, "glob_pattern", "left")


def list_candidates(searches: DataFrame, statement_files: DataFrame) -> DataFrame:
    """Return one row per search and candidate, with `check_statements` results for both sides.

    The probe's columns are `probe_id`, `probe_problem` and `probe_missing_columns`. A probe
    that is not among the statements has the problem 'not_found'.
    """
    statements = check_statements(statement_files).drop("folder", "file_format")
    probes = statements.toDF(
        "probe_id", "probe_path", "probe_problem", "probe_missing_columns"
    )
    problem = F.when(F.col("probe_id").isNull(), "not_found").otherwise(
        F.col("probe_problem")
    )
    search_probes = searches.join(probes, "probe_path", "left").withColumn(
        "probe_problem", problem
    )
    return materialize(match_patterns(search_probes, statements))


def comparisons(candidates: DataFrame) -> DataFrame:
    """Filter the `list_candidates` rows to those where both sides are usable.

    The probe is `left_id`; the candidate is `right_id` as well as `file_id`.
    """
    is_usable = F.col("probe_problem").isNull() & F.col("problem").isNull()
    return candidates.filter(is_usable & F.col("file_id").isNotNull()).select(
        "search_id",
        "file_id",
        "file_path",
        F.col("probe_id").alias("left_id"),
        F.col("file_id").alias("right_id"),
    )


def searched_statements(candidates: DataFrame) -> DataFrame:
    """Return the distinct `file_id` values of all usable probes and their usable candidates."""
    usable_ids = F.array(
        "probe_id", F.when(F.col("problem").isNull(), F.col("file_id"))
    )
    usable_probe_rows = candidates.filter(F.col("probe_problem").isNull())
    return usable_probe_rows.select(F.explode(usable_ids).alias("file_id")).distinct()


def unusable_statements(candidates: DataFrame) -> DataFrame:
    """Return each search's probes and candidates that cannot be compared, with the reason."""
    probe_rows = candidates.select(
        "search_id",
        F.lit("probe"),
        "probe_path",
        "probe_problem",
        "probe_missing_columns",
    )
    candidate_rows = candidates.select(
        "search_id",
        F.lit("candidate").alias("role"),
        "file_path",
        "problem",
        "missing_columns",
    )
    return (
        candidate_rows.union(probe_rows).filter(F.col("problem").isNotNull()).distinct()
    )


def search_outcomes(candidates: DataFrame) -> DataFrame:
    """Return `candidate_count` and `outcome` per search. An unusable file fails only its search."""
    outcome = (
        F.when(F.count("probe_problem") > 0, "bad_probe")
        .when(F.count("file_id") == 0, "no_files")
        .when(F.count("problem") > 0, "bad_candidate")
        .otherwise("ok")
    )
    return candidates.groupBy("search_id").agg(
        outcome.alias("outcome"), F.count("file_id").alias("candidate_count")
    )
