"""Strict date parsing with strftime formats that can vary per row.

Formats are converted to regular expressions using column expressions, so a single scan can
read exports from any number of banks.
"""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_FORMAT = "%Y-%m-%d"

# English month abbreviations accepted by %b.
_MONTHS = "jan,feb,mar,apr,may,jun,jul,aug,sep,oct,nov,dec"

# Regex for each directive. "!" marks a month or day that is adjacent to another directive.
_DIRECTIVES = {
    "%m!": "(?<m>[0-9]{2})",
    "%d!": "(?<d>[0-9]{2})",
    "%m": "(?<m>[0-9]{1,2})",
    "%d": "(?<d>[0-9]{1,2})",
    "%Y": "(?!0000)(?<y>[0-9]{4})",
    "%y": "(?<y>[0-9]{2})",
    "%b": "(?<m>[A-Za-z]{3})",
}

# Two-digit years at or above this value map to the 1900s.
_CENTURY_PIVOT = "69"


def is_date_format(date_format: Column) -> Column:
    """Return whether a format has exactly one year, month and day directive, and no others."""
    directives = F.regexp_extract_all(
        F.translate(date_format, "Yb", "ym"), F.lit("(?s)%(.?)")
    )
    return F.sort_array(directives) == F.lit(["d", "m", "y"])


def date_regex(date_format: Column) -> Column:
    """Convert a valid format to a regex for `match_date`. Do this per file, not per record."""
    regex = F.regexp_replace(date_format, r"[\p{Punct}&&[^%]]", r"\\$0")
    regex = F.regexp_replace(regex, "(?<=%[Yymdb])%[md]|%[md](?=%)", "$0!")
    for directive, pattern in _DIRECTIVES.items():
        regex = F.replace(regex, F.lit(directive), F.lit(pattern))
    return F.concat(F.lit(r"(?s)\A(?:"), regex, F.lit(r"\z|.*)"))


def match_date(text: Column, regex: Column) -> Column:
    """Parse a date using a regex from `date_regex`, or return null if it is not a valid date."""
    parts = F.regexp_replace(F.trim(text), regex, F.lit("${y}-${m}-${d}"))
    year = F.substring_index(parts, "-", 1)
    day = F.substring_index(parts, "-", -1)
    month = F.substring_index(F.substring_index(parts, "-", 2), "-", -1)
    century = (
        F.when(F.length(year) != 2, "")
        .when(year >= _CENTURY_PIVOT, "19")
        .otherwise("20")
    )
    month_from_name = F.find_in_set(_ascii_lower(month), F.lit(_MONTHS)).cast("string")
    month = F.when(F.length(month) == 3, month_from_name).otherwise(month)
    return F.concat(century, year, F.lit("-"), month, F.lit("-"), day).try_cast("date")


def parse_date(text: Column, date_format: Column | str = ISO_FORMAT) -> Column:
    """Parse a date, ignoring surrounding spaces, or return null if it is invalid.

    The supported directives are `%Y %y %m %b %d`.
    """
    if isinstance(date_format, str) and date_format == ISO_FORMAT:
        is_iso = text.rlike(r"\A *+(?!0000)[0-9]{4}-[0-9]{1,2}+-[0-9]{1,2}+ *+\z")
        return F.when(is_iso, text.try_cast("date"))
    return match_date(text, date_regex(F.lit(date_format)))


def format_date(day: Column) -> Column:
    """Format a date as YYYY-MM-DD."""
    return day.cast("string")


def month_number(day: Column) -> Column:
    """Return the months since January of year 0, so that consecutive months differ by one."""
    return F.year(day) * 12 + F.month(day) - 1


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
