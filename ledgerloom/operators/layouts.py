"""Resolve bank CSV layouts: the Date, Amount and Description positions and the date format.

A layout is derived from a file's header and its sidecar, a JSON file such as

    {"columns": [{"name": "Date", "source": "Booked On", "format": "%m/%d/%Y"}, ...]}

Layouts are stored as rows, so a single query plan can read files with any number of layouts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.csv_text import parse_header
from ledgerloom.functions.dates import ISO_FORMAT, date_regex, is_date_format
from ledgerloom.operators.columns import missing_columns
from ledgerloom.plans.staging import prevent_filter_pushdown
from ledgerloom.schemas import CANONICAL_COLUMNS

_SIDECAR_SCHEMA = (
    "columns array<struct<name: variant, source: variant, format: variant>>"
)


def parse_sidecars(sidecars: DataFrame) -> DataFrame:
    """Parse each sidecar into `renames` and `date_format`, dropping invalid sidecars.

    A valid sidecar is JSON that matches the expected schema and has a valid date format.
    """

    def is_valid_entry(entry: Column) -> Column:
        name_type, source_type, format_type = (
            F.coalesce(F.schema_of_variant(entry[key]), F.lit("VOID"))
            for key in ("name", "source", "format")
        )
        return (
            (name_type == "STRING")
            & (source_type == "STRING")
            & format_type.isin("STRING", "VOID")
        )

    # Wrap the document in an array; otherwise the parser silently ignores trailing content.
    documents = F.from_json(
        F.concat(F.lit("["), F.col("json_text"), F.lit(",{}]")),
        f"array<struct<{_SIDECAR_SCHEMA}>>",
        {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"},
    )
    entries = F.when(F.size(documents) == 2, F.get(documents, 0)["columns"])
    renames = F.col("entries").cast(
        "array<struct<name: string, source: string, format: string>>"
    )
    date_entries = F.filter("renames", lambda entry: entry["name"] == "Date")
    date_format = F.coalesce(
        F.try_element_at(date_entries, F.lit(-1))["format"], F.lit(ISO_FORMAT)
    )
    return (
        prevent_filter_pushdown(
            sidecars.select("sidecar_id", entries.alias("entries")), "entries"
        )
        .filter(F.forall("entries", is_valid_entry))
        .select("sidecar_id", renames.alias("renames"))
        .withColumn("date_format", date_format)
        .filter(is_date_format(F.col("date_format")))
    )


def resolve_layouts(files: DataFrame, sidecars: DataFrame) -> DataFrame:
    """Add each file's layout from its `header_text` and sidecar (explicit, otherwise sibling).

    - `column_names`: each header field's name after renaming; null where it was overwritten.
    - `date_field`, `amount_field`, `description_field`: 1-based positions, or 0 if missing.
    - `other_fields`: the positions of the remaining columns.
    - `date_format` and its compiled `date_regex`.
    - `layout_problem`: null, 'bad_sidecar', 'bad_header' or 'missing_column' (detailed in
      `missing_columns`). A file without a layout problem is *mapped*.
    """
    layout_key = F.struct(
        F.coalesce("given_sidecar_id", "sibling_sidecar_id").alias("sidecar_id"),
        "header_text",
    )
    keyed = files.withColumn("layout", layout_key)
    layouts = _describe_layouts(
        _rename_headers(keyed.select("layout").distinct(), sidecars)
    )
    return keyed.join(layouts, "layout").drop("layout")


def sidecar_json(sources: list[Column], date_format: Column) -> Column:
    """Build the sidecar JSON that maps three source columns to Date, Amount and Description."""
    entries = [
        F.struct(
            F.lit(name).alias("name"),
            source.alias("source"),
            F.when(F.lit(name == "Date"), date_format).alias("format"),
        )
        for name, source in zip(CANONICAL_COLUMNS, sources, strict=True)
    ]
    return F.to_json(
        F.struct(F.array(*entries).alias("columns")), {"ignoreNullFields": "true"}
    )


def _rename_headers(layouts: DataFrame, sidecars: DataFrame) -> DataFrame:
    def keep_last_occurrence(name: Column, index: Column) -> Column:
        return F.when(
            ~F.array_contains(F.slice("header", index + 2, F.size("header")), name),
            name,
        )

    distinct_names = F.transform("header", keep_last_occurrence)
    renamed = F.aggregate(
        F.coalesce("renames", F.array()), distinct_names, _apply_rename
    )
    header = parse_header(F.col("layout.header_text")).alias("header")
    return (
        layouts.select("layout", "layout.sidecar_id", header)
        .join(parse_sidecars(sidecars), "sidecar_id", "left")
        .withColumn("column_names", renamed)
    )


def _describe_layouts(renamed_headers: DataFrame) -> DataFrame:
    names = F.col("column_names")
    has_invalid_sidecar = F.col("sidecar_id").isNotNull() & F.col("renames").isNull()
    missing = F.when(~has_invalid_sidecar, missing_columns(names))
    problem = F.when(has_invalid_sidecar, "bad_sidecar").when(
        names.isNull(), "bad_header"
    )
    other_fields = F.transform(
        names, lambda name, index: F.when(~name.isin(*CANONICAL_COLUMNS), index + 1)
    )
    date_format = F.coalesce("date_format", F.lit(ISO_FORMAT))
    return renamed_headers.select(
        "layout",
        names,
        *(
            F.array_position(names, name).cast("int").alias(f"{name.lower()}_field")
            for name in CANONICAL_COLUMNS
        ),
        F.array_compact(other_fields).alias("other_fields"),
        date_format.alias("date_format"),
        date_regex(date_format).alias("date_regex"),
        problem.when(missing.isNotNull(), "missing_column").alias("layout_problem"),
        missing.alias("missing_columns"),
    )


def _apply_rename(names: Column, entry: Column) -> Column:
    source, target = entry["source"], entry["name"]
    renamed = F.transform(
        names, lambda name: F.when(name == source, target).when(name != target, name)
    )
    return F.when(F.array_contains(names, source), renamed).otherwise(names)
