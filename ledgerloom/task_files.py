"""File I/O inside Spark tasks, for formats that have no Spark reader or writer."""

import sys
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maps Hadoop URI schemes to their Arrow equivalents where they differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def resolve(location: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a location in `FileSystem.qualified` format."""
    scheme, _, rest = location.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, '/:@')}"
    )


def open_file(location: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = resolve(location)
    return filesystem.open_input_file(path)


def map_file(location: str) -> pa.Buffer | None:
    """Return a file as a lazily loaded, memory-mapped buffer, or None if it cannot be mapped."""
    filesystem, path = resolve(location)
    if not isinstance(filesystem, fs.LocalFileSystem):
        return None
    try:
        with pa.memory_map(path) as file:
            return file.read_buffer()
    except OSError:
        return None


def create_file(location: str) -> pa.NativeFile:
    """Open a new file for writing, creating its parent folder if needed."""
    filesystem, path = resolve(location)
    filesystem.create_dir(path.rpartition("/")[0])
    return filesystem.open_output_stream(path, compression=None)
