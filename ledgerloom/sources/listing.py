"""List folders and open files on the executors using Arrow.

Each function returns results for the paths it can resolve. The rest fall back to Hadoop on the
driver: all paths if there are too few to justify a Spark job, and otherwise those on a file
system that Arrow cannot access or with a name that Hadoop treats specially.
"""

import posixpath
import re
import sys
import uuid
from collections.abc import Callable, Collection, Iterator
from functools import cache, partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerloom.filesystem import FileStatus, FileSystem
from ledgerloom.plans.staging import (
    local_table,
    scratch_folder,
    repartition_across_cores,
)
from ledgerloom.task_files import create_file, open_file, resolve

cloudpickle.register_pickle_by_value(sys.modules[__name__])

FEW_PATHS = 200

_SCHEME_AND_HOST = re.compile(r"(?:[A-Za-z][\w+.-]*:(?://[^/]*)?(?=/))?")
_ESCAPED_IN_URI = re.compile(r'[ "#%<>?\[\\\]^`{|}]')
_STATUS = pa.struct(
    {"location": "string", "modified_millis": "int64", "is_folder": "bool"}
)


def split_root(location: str) -> tuple[str, str]:
    """Split `s3a://books/a.csv` into `s3a://books` and `/a.csv`. A plain path has an empty root."""
    root = _SCHEME_AND_HOST.match(location).group()
    return root, location.removeprefix(root)


def list_folders(spark: SparkSession, folders: Collection[str]) -> dict[str, list[str]]:
    """Return each folder's sorted entry names, or an empty list if the path is not a folder."""
    return _map_paths_on_executors(spark, folders, _list_names, pa.list_(pa.string()))


def get_input_statuses(
    spark: SparkSession, paths: Collection[str]
) -> dict[str, list[FileStatus]]:
    """Return each path's status followed by those of its files to scan; empty if not an input."""

    def to_file_status(status: dict) -> FileStatus:
        uri = _ESCAPED_IN_URI.sub(lambda match: quote(match[0]), status["location"])
        return FileStatus(uri=uri, **status)

    get_statuses = partial(_inspect_input, copies=scratch_folder(spark))
    results = _map_paths_on_executors(spark, paths, get_statuses, pa.list_(_STATUS))
    return {
        path: list(map(to_file_status, statuses)) for path, statuses in results.items()
    }


def _map_paths_on_executors(
    spark: SparkSession,
    paths: Collection[str],
    func: Callable[[str], list],
    kind: pa.DataType,
) -> dict[str, list]:
    if len(paths) <= FEW_PATHS:
        return {}
    qualify = cache(FileSystem(spark).qualified)
    rows = []
    for path in paths:
        root, rest = split_root(path)
        if rest.isprintable() and ":" not in rest and not rest.startswith("//"):
            root, base = split_root(
                qualify(f"{root}/" if rest.startswith("/") else ".")
            )
            rows.append((path, root + posixpath.normpath(posixpath.join(base, rest))))

    def try_apply(location: str) -> list | None:
        try:
            return func(location)
        except (OSError, pa.ArrowException):
            return None

    schema = pa.schema({"path": pa.string(), "answer": kind})

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = pa.array(map(try_apply, batch["location"].to_pylist()), kind)
            yield pa.record_batch([batch["path"], results], schema=schema).drop_null()

    paths_df = repartition_across_cores(
        local_table(spark, rows, "path string, location string"), "path"
    )
    result_table = paths_df.mapInArrow(map_batches, from_arrow_schema(schema)).toArrow()
    return dict(zip(*result_table.to_pydict().values()))


def _list_names(location: str) -> list[str]:
    """List a folder's entry names, excluding checksum files to match Hadoop's behaviour."""
    filesystem, path = resolve(location)
    if filesystem.get_file_info(path).type != fs.FileType.Directory:
        return []
    names = (
        entry.base_name for entry in filesystem.get_file_info(fs.FileSelector(path))
    )
    return sorted(
        name for name in names if not (name[0] == "." and name.endswith(".crc"))
    )


def _status(location: str) -> dict | None:
    filesystem, path = resolve(location)
    info = filesystem.get_file_info(path)
    if info.type == fs.FileType.NotFound:
        return None
    millis = (info.mtime_ns or 0) // 10**6
    return {
        "location": location,
        "modified_millis": millis,
        "is_folder": not info.is_file,
    }


def _inspect_input(location: str, copies: str) -> list[dict]:
    def prepare_part(part: str) -> dict:
        name = part.rpartition("/")[2]
        with open_file(part) as source:
            if name.startswith((".", "_")):
                part = f"{copies}/{uuid.uuid4().hex}/copy{name}"
                with create_file(part) as target:
                    target.upload(source)
        return _status(part)

    status = _status(location)
    parts = [location] if status else []
    if status and status["is_folder"]:
        parts = [
            f"{location}/{name}"
            for name in _list_names(location)
            if name.startswith("part-")
        ]
    return [status, *map(prepare_part, parts)] if parts else []
