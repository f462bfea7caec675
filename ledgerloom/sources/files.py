"""Input file discovery, and file IDs and row numbers for multi-file scans.

Spark's file sources take a list of paths, so the driver holds the paths but no rows. Large sets
of paths are listed and opened on the executors; see `listing`.
"""

import re
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from fnmatch import fnmatchcase
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.filesystem import FileStatus, FileSystem, escape_glob_path
from ledgerloom.plans.staging import (
    broadcast_if_small,
    local_table,
    materialize,
    scratch_folder,
)
from ledgerloom.sources.listing import list_folders, get_input_statuses, split_root

_LISTING_THREADS = 16


@dataclass(frozen=True)
class InputFile:
    """A readable file or folder of `parts`. `path` is the path as supplied by the caller."""

    file_id: int
    path: str
    status: FileStatus
    parts: tuple[FileStatus, ...]


def parallel_map(func: Callable, items: Iterable) -> list:
    """Apply `func` to `items` in a thread pool, since metadata calls are I/O-bound."""
    with ThreadPoolExecutor(_LISTING_THREADS) as pool:
        return list(pool.map(func, items))


def find_files(spark: SparkSession, paths: Iterable[str]) -> list[InputFile]:
    """Return the readable inputs in `paths`, deduplicated and numbered from 1 in input order.

    A folder of `part-*` files, such as a job's output, counts as a single input.
    """
    filesystem = FileSystem(spark)

    def copy_if_hidden(status: FileStatus) -> FileStatus:
        """Substitute a copy if the name starts with `.` or `_`, which Spark silently skips."""
        name = status.location.rpartition("/")[2]
        if not name.startswith((".", "_")):
            return status
        copy_path = f"{scratch_folder(spark)}/copy{name}"
        filesystem.copy(status.location, copy_path)
        return filesystem.status(copy_path)

    def get_statuses(path: str) -> list[FileStatus]:
        status = filesystem.status(path)
        parts = [status] if status else []
        if status and status.is_folder:
            names = [
                name for name in filesystem.names_in(path) if name.startswith("part-")
            ]
            parts = [filesystem.status(f"{path}/{name}") for name in names]
        if parts and all(filesystem.can_open(part.location) for part in parts):
            return [status, *map(copy_if_hidden, parts)]
        return []

    unique_paths = list(dict.fromkeys(map(str, paths)))
    results = _resolve_missing_on_driver(
        get_input_statuses(spark, unique_paths), get_statuses, unique_paths
    )
    readable = (
        (path, statuses[0], tuple(statuses[1:]))
        for path, statuses in zip(unique_paths, results)
        if statuses
    )
    return [InputFile(file_id, *fields) for file_id, fields in enumerate(readable, 1)]


def expand_glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return candidate paths for a glob pattern, listing only the folders it can match."""
    root, path = split_root(str(pattern))
    prefixes = [root]
    for segment in path.split("/"):
        if not re.search(r"[*?\[]", segment):
            prefixes = [f"{prefix}{segment}/" for prefix in prefixes]
            continue
        folders = [prefix or "." for prefix in prefixes]
        listings = _resolve_missing_on_driver(
            list_folders(spark, folders), FileSystem(spark).names_in, folders
        )
        prefixes = [
            f"{prefix}{name}/"
            for prefix, names in zip(prefixes, listings)
            for name in names
            if fnmatchcase(name, segment) and (segment[0] == "." or name[0] != ".")
        ]
    return [prefix.removesuffix("/") for prefix in prefixes]


def scan_paths(files: Sequence[InputFile]) -> list[str]:
    """Return the distinct, glob-escaped paths to pass to a Spark reader."""
    return sorted(
        {escape_glob_path(part.location) for file in files for part in file.parts}
    )


def file_ids(spark: SparkSession, files: Sequence[InputFile]) -> DataFrame:
    """Return a lookup table from `uri` (a scan's `_metadata.file_path`) to `file_id`."""
    rows = [(part.uri, file.file_id) for file in files for part in file.parts]
    return broadcast_if_small(
        local_table(spark, rows, "uri string, file_id bigint"), len(rows)
    )


def number_scanned_rows(
    scan_df: DataFrame, files: Sequence[InputFile], *columns: Column
) -> DataFrame:
    """Select `columns` from a file scan and add `file_id` and `row_no` via `number_split_rows`."""
    position_cols = {
        "uri": F.col("_metadata.file_path"),
        "split": F.col("_metadata.file_block_start"),
        "serial": F.monotonically_increasing_id(),
    }
    df = materialize(
        scan_df.select(
            *columns, *(position_cols[name].alias(name) for name in position_cols)
        )
    )
    return number_split_rows(df, "uri", file_ids(scan_df.sparkSession, files))


def number_split_rows(
    df: DataFrame, part_col: str, ids_df: DataFrame | None = None
) -> DataFrame:
    """Replace `part_col`, `split` and `serial` with `row_no`, the 1-based row number in the file.

    A large file is read in multiple splits. `serial` is consecutive within a split, and each
    split is offset by the row count of the preceding splits. A null `serial` gives a null
    `row_no`. If `df` has no `file_id`, it is looked up per split in `ids_df`.
    """
    split_keys = (
        ["file_id", part_col, "split"] if ids_df is None else [part_col, "split"]
    )
    counts = df.groupBy(*split_keys).agg(
        F.count("serial").alias("rows"), F.max("serial").alias("last_serial")
    )
    if ids_df is not None:
        counts = counts.join(ids_df, part_col)
    running_count = F.sum("rows").over(
        Window.partitionBy("file_id").orderBy(part_col, "split")
    )
    offset = (running_count - F.col("last_serial")).alias("shift")
    split_offsets = materialize(counts.select("file_id", part_col, "split", offset))
    row_no = (F.col("serial") + F.col("shift")).alias("row_no")
    value_cols = df.drop(*split_keys, "serial").columns
    return df.join(broadcast_if_small(split_offsets), split_keys).select(
        "file_id", row_no, *value_cols
    )


def _resolve_missing_on_driver(
    resolved: dict[str, list], resolver: Callable[[str], list], paths: list[str]
) -> list[list]:
    """Return a result per path, falling back to the driver for any the executors didn't resolve."""
    unresolved = [path for path in paths if path not in resolved]
    results = resolved | dict(zip(unresolved, parallel_map(resolver, unresolved)))
    return [results[path] for path in paths]
