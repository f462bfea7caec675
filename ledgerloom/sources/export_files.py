"""Readers for bank export CSV files and their JSON sidecars."""

import posixpath
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.plans.staging import local_table
from ledgerloom.sources.csv_files import drop_header, headers, read_records
from ledgerloom.sources.files import file_ids, find_files, scan_paths

_LISTING_SCHEMA = (
    "file_id bigint, file_path string, ledger_name string, given_sidecar_id bigint, "
    "sibling_sidecar_id bigint, received_at timestamp_ntz"
)


@dataclass(frozen=True)
class ExportFile:
    """An export file, its target ledger and an optional override for its sibling sidecar."""

    path: str
    ledger_name: str = ""
    sidecar_path: str | None = None


class ExportTables(NamedTuple):
    """The `export_files`, `export_lines` and `sidecars` tables."""

    files: DataFrame
    lines: DataFrame
    sidecars: DataFrame


def sibling_sidecar(path: str) -> str:
    """Return the default sidecar path, e.g. `a/b.json` for `a/b.csv`. It may not exist."""
    return f"{posixpath.splitext(path)[0]}.json"


def read_sidecars(
    spark: SparkSession, paths: Iterable[str]
) -> tuple[DataFrame, dict[str, int]]:
    """Return the `sidecars` table and a path-to-ID mapping, skipping missing paths."""
    files = find_files(spark, paths)
    json_df = spark.read.text(scan_paths(files), wholetext=True).select(
        F.col("_metadata.file_path").alias("uri"), F.col("value").alias("json_text")
    )
    ids_df = file_ids(spark, files).withColumnRenamed("file_id", "sidecar_id")
    return json_df.join(ids_df, "uri").drop("uri"), {
        file.path: file.file_id for file in files
    }


def read_exports(spark: SparkSession, exports: Sequence[ExportFile]) -> ExportTables:
    """Read exports in a single scan, even if their layouts differ.

    `file_id` is the 1-based position in `exports`, and `received_at` is the modification time.
    Raises `FileNotFoundError` if an export or an explicitly specified sidecar is missing.
    """
    files_by_path = {
        file.path: file for file in find_files(spark, (e.path for e in exports))
    }
    explicit_sidecars = [
        str(export.sidecar_path) for export in exports if export.sidecar_path
    ]
    sidecars, sidecar_ids = read_sidecars(
        spark, [*explicit_sidecars, *map(sibling_sidecar, files_by_path)]
    )
    missing_paths = {str(export.path) for export in exports}.difference(files_by_path)
    missing_paths |= set(explicit_sidecars).difference(sidecar_ids)
    if missing_paths:
        raise FileNotFoundError(", ".join(sorted(missing_paths)))

    files = [
        replace(files_by_path[str(e.path)], file_id=n) for n, e in enumerate(exports, 1)
    ]
    listing = [
        (
            file.file_id,
            file.status.location,
            export.ledger_name,
            sidecar_ids[str(export.sidecar_path)] if export.sidecar_path else None,
            sidecar_ids.get(sibling_sidecar(file.path)),
            datetime(1970, 1, 1) + timedelta(milliseconds=file.status.modified_millis),
        )
        for file, export in zip(files, exports)
    ]
    records = read_records(spark, files)
    export_files = local_table(spark, listing, _LISTING_SCHEMA)
    return ExportTables(
        export_files.join(headers(records), "file_id", "left"),
        drop_header(records),
        sidecars,
    )
