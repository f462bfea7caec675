"""Column expressions for matching shell glob patterns.

`*`, `?` and bracket sets never match a slash or the leading dot of a hidden name.
All other characters are literal, and matching is case-sensitive.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_BRACKET_SET = r"\[!?+\]?+[^\]]*+\]"
WILDCARD = rf"[*?]|{_BRACKET_SET}"


def glob_regex(pattern: Column) -> Column:
    """Convert a glob pattern to an equivalent regex that matches the full path."""
    segments = F.transform(F.split(pattern, "/"), _segment_regex)
    return F.concat(F.lit(r"\A"), F.array_join(segments, "/"), F.lit(r"\z"))


def literal_affix_lengths(pattern: Column) -> Column:
    """Return the lengths of the literal prefix and suffix around each segment's wildcards.

    Segments without wildcards map to null.
    """

    def get_affix_lengths(segment: Column) -> Column:
        literals = F.split(segment, WILDCARD)
        prefix_len, suffix_len = (
            F.length(F.element_at(literals, index)) for index in (1, -1)
        )
        return F.when(
            F.size(literals) > 1,
            F.struct(prefix_len.alias("head"), suffix_len.alias("tail")),
        )

    return F.transform(F.split(pattern, "/"), get_affix_lengths)


def literal_affix_hash(segments: Column, affix_lengths: Column) -> Column:
    """Hash the parts of a path that `affix_lengths` marks as literal.

    A pattern and every path it matches have the same hash, so it can be used as a join key.
    """

    def extract_literal(segment: Column, lengths: Column) -> Column:
        affixes = F.concat(
            F.left(segment, lengths["head"]), F.right(segment, lengths["tail"])
        )
        return F.when(lengths.isNull(), segment).otherwise(affixes)

    return F.xxhash64(F.zip_with(segments, affix_lengths, extract_literal))


def _segment_regex(segment: Column) -> Column:
    tokens = F.regexp_extract_all(segment, F.lit(rf"{WILDCARD}|[^*?\[]++|\["), 0)
    return F.concat(
        F.when(segment.startswith("."), "(?>").otherwise(r"(?!\.)(?>"),
        F.array_join(F.transform(tokens, _token_regex), ""),
        F.lit("(?![^/]))"),
    )


def _token_regex(token: Column) -> Column:
    # Start a new atomic group at each `*` to prevent catastrophic backtracking.
    return (
        F.when(token == "*", ")(?>[^/]*?")
        .when(token == "?", "[^/]")
        .when(
            token.startswith("[!"),
            F.concat(F.lit("[^/"), _bracket_set_to_ranges(token), F.lit("]")),
        )
        .when(
            token.like("[_%"),
            F.concat(F.lit("(?!/)[/"), _bracket_set_to_ranges(token), F.lit("]")),
        )
        .otherwise(_escape(token))
    )


def _bracket_set_to_ranges(bracket_set: Column) -> Column:
    def to_range(member: Column) -> Column:
        low = F.substring(member, 1, 1)
        high = F.substring(member, -1, 1)
        return F.when(low <= high, F.concat(_escape(low), F.lit("-"), _escape(high)))

    body = F.regexp_extract(bracket_set, r"(?s)\A\[!?+(.*)\]\z", 1)
    members = F.regexp_extract_all(body, F.lit("(?s).-.|."), 0)
    return F.array_join(F.transform(members, to_range), "")


def _escape(text: Column) -> Column:
    return F.regexp_replace(text, r"\p{Punct}", r"\\$0")
