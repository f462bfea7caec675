"""Infer an export's layout so that files without a sidecar can be imported.

Cell values identify candidate date columns, date formats and amount columns, but cannot
distinguish month-first from day-first dates, or a memo from a description. These ambiguities
are resolved by votes from other readable exports, in priority order: same header and ledger,
same header, then same column name.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.amounts import is_amount_text
from ledgerloom.functions.csv_text import parse_header, split_raw_fields, unquote
from ledgerloom.functions.dates import ISO_FORMAT, date_regex, match_date
from ledgerloom.operators.exports import Exports, judge_exports
from ledgerloom.operators.layouts import sidecar_json
from ledgerloom.plans.staging import broadcast_if_small, local_table, materialize

ROLE_FIELDS = ("date_field", "amount_field", "description_field")

# Date formats that are tried even if no other export uses them.
COMMON_FORMATS = (
    "%Y-%m-%d",
    "%Y/%m/%d",
    "%Y%m%d",
    "%m/%d/%Y",
    "%m/%d/%y",
    "%d/%m/%Y",
    "%d/%m/%y",
    "%d.%m.%Y",
    "%d-%m-%Y",
    "%d-%b-%Y",
    "%d %b %Y",
    "%b %d, %Y",
)

_COLUMN_KEY = ["file_id", "position"]


def infer_layouts(exports: Exports) -> DataFrame:
    """Infer three distinct header positions (`ROLE_FIELDS`) and a `date_pattern` per export.

    An export needs a well-formed header with at least three `names` and at least one record.
    Its own sidecar is excluded from inference, so mapped exports can be used to measure accuracy.
    """
    verdicts = materialize(judge_exports(exports.layouts, exports.parse()))
    headers = materialize(
        verdicts.filter(F.col("record_count") > 0)
        .select(
            "file_id", "ledger_name", parse_header(F.col("header_text")).alias("names")
        )
        .filter(F.size("names") >= 3)
    )
    columns = headers.select("*", F.posexplode("names").alias("index", "name")).select(
        "file_id",
        (F.col("index") + 1).alias("position"),
        _column_contexts().alias("contexts"),
    )
    known_roles = materialize(
        _known_column_roles(columns, verdicts.filter(F.col("bad_records") == 0))
    )
    cell_counts = materialize(_cell_counts(exports.lines, exports.lookup(headers)))
    scores = _score_column_roles(columns, cell_counts).unionByName(
        _score_date_formats(cell_counts, known_roles), allowMissingColumns=True
    )
    candidates = scores.unionByName(
        _count_context_votes(columns, known_roles), allowMissingColumns=True
    )
    return _assign_roles(candidates).join(headers.select("file_id", "names"), "file_id")


def propose_sidecars(exports: Exports, inferred_layouts: DataFrame) -> DataFrame:
    """Serialize the inferred layout of each unmapped export as sidecar `json_text`."""
    sources = [F.element_at("names", F.col(field)) for field in ROLE_FIELDS]
    unmapped = exports.layouts.filter(F.col("layout_problem").isNotNull())
    return inferred_layouts.join(
        unmapped.select("file_id", "file_path"), "file_id"
    ).select(
        "file_id",
        "file_path",
        sidecar_json(sources, F.col("date_pattern")).alias("json_text"),
    )


def _column_contexts() -> Column:
    """Build three hash keys, most specific first, that group columns likely to share a role."""
    return F.array(
        F.xxhash64("index", "names", "ledger_name"),
        F.xxhash64("index", "names"),
        F.xxhash64("name"),
    )


def _known_column_roles(columns: DataFrame, readable_exports: DataFrame) -> DataFrame:
    """Return each mapped column's `role` (an index into `ROLE_FIELDS`) and `date_pattern`."""
    role = F.array_position(F.array(*ROLE_FIELDS), F.col("position")).cast("int") - 1
    return (
        columns.join(readable_exports, "file_id")
        .withColumn("role", role)
        .filter(F.col("role") >= 0)
        .withColumn(
            "date_pattern",
            F.when(F.col("role") == 0, F.col("date_format")).otherwise(""),
        )
        .select(*_COLUMN_KEY, "contexts", "role", "date_pattern")
    )


def _count_context_votes(columns: DataFrame, known_roles: DataFrame) -> DataFrame:
    """Count role votes per column and context level (`circle`), offsetting each self-vote."""
    contexts = F.posexplode("contexts").alias("circle", "context")
    votes = known_roles.select("*", contexts)
    vote_counts = votes.groupBy("circle", "context", "role", "date_pattern").agg(
        F.count("*").alias("votes")
    )
    column_votes = columns.select("*", contexts).join(
        vote_counts, ["circle", "context"]
    )
    return column_votes.unionByName(votes.withColumn("votes", F.lit(-1))).drop(
        "contexts", "context"
    )


def _cell_counts(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Count non-empty cells per column, retaining `date_text` only for candidate dates."""
    text = F.col("text")
    is_amount = F.col("is_amount")
    is_money = is_amount & (text.contains(".") | text.contains("-"))
    is_date_candidate = ~is_money & ~text.rlike("[A-Za-z]{4}") & text.rlike("[0-9]{2}")
    return (
        lines.join(headers.select("file_id", F.size("names").alias("width")), "file_id")
        .select(
            "file_id", "width", F.posexplode_outer(split_raw_fields(F.col("line_text")))
        )
        .filter((F.col("pos") < F.col("width")) & ~F.col("col").isin("", '""'))
        .withColumns(
            {"position": F.col("pos") + 1, "text": F.trim(unquote(F.col("col")))}
        )
        .withColumn("is_amount", is_amount_text(text))
        .groupBy(*_COLUMN_KEY, F.when(is_date_candidate, text).alias("date_text"))
        .agg(
            F.count("*").alias("cells"),
            F.count_if(is_amount).alias("amounts"),
            F.count_if(is_money).alias("signed_or_with_cents"),
            F.sum(F.length(text)).alias("characters"),
        )
    )


def _score_column_roles(columns: DataFrame, cell_counts: DataFrame) -> DataFrame:
    """Score each column for each role by matching cells (`fits`) and a tiebreaker (`hint`)."""

    def build_candidate(
        role: int, date_pattern: str, match_count: Column, tiebreaker: Column
    ) -> Column:
        fields = {
            "role": role,
            "date_pattern": date_pattern,
            "fits": match_count,
            "hint": tiebreaker,
        }
        return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))

    zero = F.lit(0).cast("bigint")
    candidates = F.array(
        build_candidate(0, ISO_FORMAT, zero, -F.sum("cells")),
        build_candidate(1, "", F.sum("amounts"), F.sum("signed_or_with_cents")),
        build_candidate(2, "", zero, F.sum("characters")),
    )
    return (
        columns.join(cell_counts, _COLUMN_KEY, "left")
        .fillna(0)
        .groupBy(*_COLUMN_KEY)
        .agg(candidates.alias("options"))
        .select(*_COLUMN_KEY, F.inline("options"))
    )


def _score_date_formats(cell_counts: DataFrame, known_roles: DataFrame) -> DataFrame:
    """Score date formats by the cells they parse per column, preferring shorter date ranges.

    Each distinct value is parsed once per format, using only formats with matching separators.
    """

    def extract_separators(col_name: str, strip_pattern: str) -> Column:
        return F.regexp_replace(col_name, strip_pattern, "").alias("separators")

    common_formats = [(date_format, None) for date_format in COMMON_FORMATS]
    formats = (
        local_table(
            cell_counts.sparkSession,
            common_formats,
            "date_pattern string, file_id bigint",
        )
        .union(known_roles.filter(F.col("role") == 0).select("date_pattern", "file_id"))
        .groupBy("date_pattern")
        .agg(F.when(F.count("*") == 1, F.min("file_id")).alias("only_user"))
        .select("*", extract_separators("date_pattern", "%.|[A-Za-z0-9]"))
        .withColumn("regex", date_regex(F.col("date_pattern")))
    )
    parsed_dates = materialize(
        cell_counts.select("date_text")
        .distinct()
        .select("*", extract_separators("date_text", "[A-Za-z0-9]"))
        .join(formats, "separators")
        .withColumn("day", match_date(F.col("date_text"), F.col("regex")))
        .drop("separators", "regex")
    )
    return (
        cell_counts.join(
            broadcast_if_small(parsed_dates.filter(F.col("day").isNotNull())),
            "date_text",
        )
        .filter(~F.col("only_user").eqNullSafe(F.col("file_id")))
        .groupBy(*_COLUMN_KEY, F.lit(0).alias("role"), "date_pattern")
        .agg(
            F.sum("cells").alias("fits"),
            F.datediff(F.min("day"), F.max("day")).cast("bigint").alias("hint"),
        )
    )


def _assign_roles(candidates: DataFrame) -> DataFrame:
    """Greedily assign each role to its highest-scoring unassigned column."""

    def sum_or_zero(value: Column | str, name: str) -> Column:
        return F.coalesce(F.sum(value), F.lit(0)).alias(name)

    votes = [
        sum_or_zero(F.when(F.col("circle") == n, F.col("votes")), f"votes{n}")
        for n in range(3)
    ]
    match_count = sum_or_zero("fits", "fits")
    # Only cell values can rule out a date format; the other roles rank by votes first.
    date_matches = F.when(F.col("role") == 0, match_count).otherwise(0).alias("first")
    score = F.struct(
        date_matches,
        *votes,
        sum_or_zero("hint", "hint"),
        match_count,
        "position",
        "date_pattern",
        "role",
    )
    has_evidence = (F.count("hint") > 0) | (F.sum("votes") > 0)
    assignments = (
        candidates.groupBy(*_COLUMN_KEY, "role", "date_pattern")
        .agg(score.alias("merit"), has_evidence.alias("is_backed"))
        .filter("is_backed")
        .groupBy("file_id")
        .agg(F.collect_list("merit").alias("free"))
    )
    for role, field in enumerate(ROLE_FIELDS):
        best = F.array_max(
            F.filter("free", lambda candidate: candidate["role"] == role)
        )
        remaining = F.filter(
            "free", lambda candidate: candidate["position"] != F.col(field)["position"]
        )
        assignments = assignments.withColumn(field, best).withColumn("free", remaining)
    return assignments.select(
        "file_id",
        *(F.col(field)["position"].alias(field) for field in ROLE_FIELDS),
        F.col("date_field")["date_pattern"].alias("date_pattern"),
    )
