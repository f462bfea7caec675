"""Utilities for file metadata and small control files on any Spark-supported file system.

This module never deletes files.
"""

import re
import uuid
from dataclasses import dataclass

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class FileStatus:
    """File metadata. `uri` matches Spark's `_metadata.file_path`; `location` is not URL-encoded."""

    location: str
    uri: str
    modified_millis: int
    is_folder: bool


class FileSystem:
    """Wrapper around a session's Hadoop file systems that accepts plain path strings."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._gateway = spark.sparkContext._gateway
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._path_class = self._jvm.org.apache.hadoop.fs.Path

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at `path`."""
        fs, hadoop_path = self._open(path)
        return fs.exists(hadoop_path)

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, so that it resolves the same way on executors."""
        fs, hadoop_path = self._open(path)
        return fs.makeQualified(hadoop_path).toString()

    def status(self, path: str) -> FileStatus | None:
        """Return the metadata for `path`, or None if it does not exist."""
        fs, hadoop_path = self._open(path)
        if not fs.exists(hadoop_path):
            return None
        status = fs.getFileStatus(hadoop_path)
        location = status.getPath().toString()
        uri = self._path_class(location).toUri().toString()
        return FileStatus(
            location, uri, status.getModificationTime(), status.isDirectory()
        )

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        fs, hadoop_path = self._open(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def names_in(self, folder: str) -> list[str]:
        """Return the sorted entry names in `folder`, or an empty list if it is not a directory."""
        fs, hadoop_path = self._open(folder)
        if not fs.isDirectory(hadoop_path):
            return []
        # Fetch all paths as one string, since a Py4J round trip costs more than listing an entry.
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            fs.listStatus(hadoop_path)
        )
        entries = self._gateway.new_array(self._jvm.Object, len(paths))
        self._jvm.System.arraycopy(paths, 0, entries, 0, len(paths))
        joined = self._jvm.org.apache.commons.lang3.StringUtils.joinWith("\0", entries)
        return sorted(entry.rpartition("/")[2] for entry in joined.split("\0") if entry)

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._open(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically by renaming a temporary file. Fails if `path` exists."""
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        fs, hadoop_path = self._open(temp_path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.move(temp_path, path)

    def move(self, source: str, destination: str) -> None:
        """Rename a file or directory. Fails if `destination` exists."""
        fs, hadoop_path = self._open(destination)
        if fs.exists(hadoop_path):
            raise FileExistsError(destination)
        fs.mkdirs(hadoop_path.getParent())
        if not fs.rename(self._path_class(source), hadoop_path):
            raise OSError(f"could not move {source} to {destination}")

    def copy(self, source: str, destination: str) -> None:
        """Copy a file without deleting the source."""
        self._jvm.org.apache.hadoop.fs.FileUtil.copy(
            *self._open(source), *self._open(destination), False, self._conf
        )

    def can_open(self, path: str) -> bool:
        """Return whether the file is readable, which existence alone does not guarantee."""
        try:
            fs, hadoop_path = self._open(path)
            fs.open(hadoop_path).close()
        except (Py4JJavaError, PySparkException):
            return False
        return True

    def _open(self, path: str) -> tuple[JavaObject, JavaObject]:
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._conf), hadoop_path


def escape_glob_path(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
