"""Column expressions for parsing and formatting CSV records.

Spark's CSV parser needs one schema per scan and silently repairs bad quoting. Exports
come in many layouts and must be rejected when malformed, so records are split here. All
regex quantifiers are possessive, which avoids stack overflows on long fields.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"|[^,"\r\n]*+)'


def split_raw_fields(record: Column) -> Column:
    """Split a record into fields without unescaping quotes, or return null if it is malformed."""
    is_plain = ~(record.contains('"') | record.contains("\r") | record.contains("\n"))
    is_well_formed = record.rlike(rf"\A{_FIELD}(?:,{_FIELD})*+\z")
    field_regex = F.lit(f'"?+((?<="){_QUOTED_TEXT}|[^,]*+)"?+,')
    return F.when(is_plain, F.split(record, ",")).when(
        is_well_formed, F.regexp_extract_all(F.concat(record, F.lit(",")), field_regex)
    )


def unquote(field: Column) -> Column:
    """Unescape the doubled quotes in a field from `split_raw_fields`."""
    return F.replace(field, F.lit('""'), F.lit('"'))


def get_field_value(fields: Column, position: Column | int) -> Column:
    """Return the unescaped value at a 1-based position in the output of `split_raw_fields`.

    Returns null if the field is empty or missing.
    """
    field = F.get(fields, position - 1)
    return F.when(field != "", unquote(field))


def parse_header(header: Column) -> Column:
    """Parse a header into column names, ignoring any BOM. Returns null if empty or malformed."""
    text = F.regexp_replace(header, r"\A\x{FEFF}", "")
    return F.when(text != "", F.transform(split_raw_fields(text), unquote))


def is_malformed(text: Column, parsed_value: Column) -> Column:
    """Return whether a field failed to parse despite containing non-space characters."""
    return parsed_value.isNull() & text.isNotNull() & (F.trim(text) != "")


def ends_inside_quotes(line: Column) -> Column:
    """Return whether a line could be the first line of a multiline record."""
    return line.rlike(rf'\A(?:{_FIELD},)*+"{_QUOTED_TEXT}\z')


def starts_inside_quotes(line: Column) -> Column:
    """Return whether a line could be the last line of a multiline record."""
    return line.rlike(rf'\A{_QUOTED_TEXT}"(?:,{_FIELD})*+\r?\z')


def quote(text: Column) -> Column:
    """Format a string as a CSV field, quoting only if needed. Null becomes an empty field."""
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.rlike(r'[,"\r\n]'), quoted).otherwise(
        F.coalesce(text, F.lit(""))
    )


def format_csv_record(fields: Column) -> Column:
    """Format an array of strings as one CSV record, without a line terminator."""
    return F.array_join(F.transform(fields, quote), ",")
