"""Column expressions for parsing, truncating and formatting monetary amounts.

Amounts are decimals, so sums are deterministic regardless of partitioning.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(18, 2)

_GROUPED_UNITS = r"(?:[0-9]{1,3}(?:,[0-9]{3}){1,4}|[0-9](?:,[0-9]{3}){5})"
_AMOUNT_TEXT = (
    rf"\A *+[+-]?+(?:[0-9]{{1,16}}+|{_GROUPED_UNITS})(?:\.[0-9]{{1,2}})? *+\z"
)
_GROUPED_NUMBER = rf"\A *+[+-]?+{_GROUPED_UNITS}(?:\.[0-9]+)? *+\z"
_LONG_LIMIT = 2.0**63


def is_amount_text(text: Column) -> Column:
    """Return whether `text` is an optionally signed amount of up to 16 digits and two decimals.

    Commas are accepted only as thousands separators, so `12,50` is never parsed as 1250.
    """
    return text.rlike(_AMOUNT_TEXT)


def parse_amount(text: Column) -> Column:
    """Parse a string as `MONEY`, or return null if it fails `is_amount_text`."""
    return F.when(is_amount_text(text), _remove_commas(text).try_cast(MONEY))


def parse_number(text: Column) -> Column:
    """Parse a string with optional thousands separators as a double, or return null if invalid."""
    is_grouped = text.contains(",") & text.rlike(_GROUPED_NUMBER)
    return F.when(is_grouped, _remove_commas(text)).otherwise(text).try_cast("double")


def truncate_amount(amount: Column) -> Column:
    """Truncate an amount toward zero. Returns null for NaN, infinities and bigint overflow."""
    in_range = (amount >= -_LONG_LIMIT) & (amount < _LONG_LIMIT)
    return F.when(in_range, amount.try_cast("bigint"))


def money_sum(amount: Column | str) -> Column:
    """Sum the amounts in a group, returning 0 if there are no non-null values."""
    return F.coalesce(F.sum(amount), F.lit(0))


def to_cents(amount: Column) -> Column:
    """Convert a decimal amount to integer cents."""
    return (amount * 100).cast("bigint")


def from_cents(cents: Column) -> Column:
    """Convert integer cents to a decimal amount."""
    return (cents.cast("decimal(20,0)") / 100).cast(MONEY)


def format_fixed(number: Column) -> Column:
    """Format a number with two decimal places and no thousands separators.

    Doubles are rounded half to even, based on their exact binary value.
    """
    return F.call_function("format_number", number, F.lit("0.00"))


def format_currency(amount: Column) -> Column:
    """Format an amount for display, such as `$1,204.50` or `$-7.05`."""
    return F.concat(F.lit("$"), F.format_number(amount, 2))


def _remove_commas(text: Column) -> Column:
    return F.replace(text, F.lit(","), F.lit(""))
