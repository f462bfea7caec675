"""Column expressions for manipulating file paths."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_whitespace(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace, such as tabs and non-breaking spaces."""
    return F.regexp_replace(text, r"\A\p{IsWhite_Space}+|\p{IsWhite_Space}+\z", "")


def resolve_path(path: Column, base_dir: str) -> Column:
    """Resolve a path against `base_dir` and normalize empty, `.` and `..` segments."""
    absolute_path = F.when(path.startswith("/"), path).otherwise(
        F.concat(F.lit(f"{base_dir}/"), path)
    )

    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0)))
        return (
            F.when(segment.isin("", "."), acc)
            .when(segment == "..", parent)
            .otherwise(F.array_append(acc, segment))
        )

    segments = F.aggregate(
        F.split(absolute_path, "/"), F.array().cast("array<string>"), apply_segment
    )
    return F.concat(F.lit("/"), F.array_join(segments, "/"))


def get_parent_folder(path: Column) -> Column:
    """Return the path before the last slash, or an empty string if there is no slash."""
    return F.regexp_extract(path, r"(?s)\A(.*)/", 1)


def get_extension(path: Column) -> Column:
    """Return the file extension without the dot, or an empty string if there is none."""
    return F.regexp_extract(path, r"\.([^./]*)\z", 1)


def get_ledger_name(path: Column) -> Column:
    """Return the ledger name for a balance file: its file name without a trailing `.csv`."""
    return F.regexp_replace(F.substring_index(path, "/", -1), r"\.csv\z", "")
