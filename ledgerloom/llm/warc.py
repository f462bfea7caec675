"""Build WARC records (ISO 28500) from pages, and read and write WARC files.

A record is stored as two binary columns. `header` is every byte before the payload: the WARC
header and, if the record contains an HTTP message, the HTTP header. `payload` is the rest of
the block. Neither is ever normalised, so together they reproduce the original bytes.
"""

import gzip
import io
import re
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.filesystem import FileSystem
from ledgerloom.plans.staging import (
    broadcast_if_small,
    materialize,
    repartition_across_cores,
)
from ledgerloom.sinks.outputs import write_table
from ledgerloom.task_files import create_file, open_file

RECORD_END = b"\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_ID_FIELD = "Page-ID"

_RECORD_SCHEMA = "header binary, payload binary"
_BATCH_BYTES = 8 << 20
_MAX_HEADER_BYTES = 16 << 20
_GZIP_MAGIC = b"\x1f\x8b"


def build_page_records(
    pages: DataFrame, revisit_from_bytes: int, date: str = "1970-01-01T00:00:00Z"
) -> DataFrame:
    """Build one record per (`page_id`, `url`, `html`) row, with the UTF-8 HTML as its payload.

    Identical payloads of at least `revisit_from_bytes` are deduplicated: the page with the largest
    ID becomes a response record and the others become revisit records without a payload. Rows tied
    for that ID are all responses, and null IDs sort lowest. Null HTML is treated as empty, a null
    URL becomes `about:blank`, and line breaks in URLs are percent-encoded.
    """
    url = F.coalesce("url", F.lit("about:blank"))
    url = F.replace(
        F.replace(url, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")
    )
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select("page_id", url.alias("url"), payload.alias("payload"))
    pages = pages.withColumn("digest", sha256_digest(F.col("payload")))
    pages = pages.withColumn(
        "record_id", _record_id(F.struct("page_id", "url", "digest"))
    )

    originals = (
        pages.filter(F.length("payload") >= revisit_from_bytes)
        .select("digest", F.struct("page_id", "record_id").alias("page"))
        .groupBy("digest")
        .agg(F.max("page").alias("original"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    pages = pages.join(broadcast_if_small(materialize(originals)), "digest", "left")
    is_revisit = F.col("copies").isNotNull() & ~F.col("page_id").eqNullSafe(
        F.col("original.page_id")
    )
    http_fields = {
        "Content-Type": F.lit("text/html; charset=utf-8"),
        "Content-Length": F.length("payload"),
    }
    pages = pages.withColumns(
        {
            "http": _build_header("HTTP/1.1 200 OK", http_fields),
            "stored": F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload")),
        }
    )
    warc_fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": F.lit(date),
        "WARC-Target-URI": F.col("url"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.sha1("payload")),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, F.col("original.record_id")),
        PAGE_ID_FIELD: F.col("page_id"),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.length("http") + F.length("stored"),
    }
    header = F.concat(_build_header("WARC/1.1", warc_fields), "http")
    return pages.select(header.alias("header"), F.col("stored").alias("payload"))


def sha256_digest(payload: Column) -> Column:
    """Return the binary SHA-256 digest. SHA-1, which WARC files use, has known collisions."""
    return F.unhex(F.sha2(payload, 256))


def get_header_field(name: str) -> Column:
    """Return the first value of a field in the WARC part of `header`, or null."""
    pattern = rf"(?id)\A(?:(?!{name}:)[^\r\n]++\r?\n)*+{name}:[ \t]*([^\r\n]*)"
    return F.nullif(
        F.regexp_extract(F.col("header").cast("string"), pattern, 1), F.lit("")
    )


def serialize_record() -> Column:
    """Serialise `header` and `payload` into the bytes of a complete WARC record."""
    return F.concat("header", "payload", F.lit(RECORD_END))


def split_records(records: DataFrame) -> DataFrame:
    """Parse the bytes in `record` into `header` and `payload`, using the WARC file parser."""
    return records.select("record").mapInArrow(_split_records, _RECORD_SCHEMA)


def write_warc_files(records: DataFrame, folder: str) -> DataFrame:
    """Write one `.warc.gz` file per partition and return a manifest with the paths in `file`.

    The manifest, `<folder>/manifest`, is written last and excludes files from failed tasks.
    """
    folder = FileSystem(records.sparkSession).qualified(folder)
    write = partial(_write_file, folder=folder)
    files = records.select(serialize_record().alias("record")).mapInArrow(
        write, "file string"
    )
    return write_table(files, f"{folder}/manifest")


def read_warc_files(files: DataFrame) -> DataFrame:
    """Read records from plain or gzipped files, adding the `file` and record index (`place`).

    Files are streamed, so they may be of any size. A malformed file raises an error with its path.
    """
    schema = f"{_RECORD_SCHEMA}, file string, place long"
    return repartition_across_cores(files.select("file").dropna(), "file").mapInArrow(
        _read_files, schema
    )


def parse_records(stream: BinaryIO) -> Iterator[dict]:
    """Yield the `header` and `payload` of each record in a stream."""
    while header := _read_header(stream, _MAX_HEADER_BYTES):
        length_match = re.search(rb"(?im)^content-length:[ \t]*(\d+)", header)
        if not header.startswith(b"WARC/") or not length_match:
            raise ValueError(f"not a WARC header: {header[:40]!r}")
        size = int(length_match[1])
        is_http = re.search(rb"(?im)^content-type:[ \t]*application/http", header)
        http_header = _read_header(stream, size) if is_http else b""
        payload = stream.read(size - len(http_header))
        if stream.read(len(RECORD_END)) != RECORD_END:
            raise ValueError(f"a WARC record does not end after its {size} bytes")
        yield {"header": header + http_header, "payload": payload}


def _build_header(first_line: str, fields: dict[str, Column]) -> Column:
    """Build a header with one line per non-null field, terminated by a blank line."""
    lines = [
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    ]
    return F.concat_ws("\r\n", F.lit(first_line), *lines, F.lit("\r\n")).cast("binary")


def _record_id(key: Column) -> Column:
    """Build a name-based UUID, so reruns and task retries write the same record."""
    pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    replacement = "<urn:uuid:$1-$2-3$3-8$4-$5>"
    return F.regexp_replace(F.md5(F.to_json(key)), pattern, replacement)


def _read_header(stream: BinaryIO, limit: int) -> bytes:
    lines = []
    while line := stream.readline(limit):
        lines.append(line)
        limit -= len(line)
        if line in (b"\r\n", b"\n"):
            break
    return b"".join(lines)


def _batch_records(records: Iterator[dict]) -> Iterator[pa.RecordBatch]:
    rows, size = [], 0
    for record in records:
        rows.append(record)
        size += len(record["header"]) + len(record["payload"])
        if size >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(rows)
            rows, size = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows)


def _iter_non_null_values(batches: Iterator[pa.RecordBatch]) -> Iterator:
    return (value.as_py() for batch in batches for value in batch.column(0).drop_null())


def _split_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    streams = map(io.BytesIO, _iter_non_null_values(batches))
    return _batch_records(chain.from_iterable(map(parse_records, streams)))


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for path in _iter_non_null_values(batches):
        with open_file(path) as file:
            stream = io.BufferedReader(file, 1 << 20)
            if stream.peek(2).startswith(_GZIP_MAGIC):
                stream = gzip.GzipFile(fileobj=stream)
            records = enumerate(parse_records(stream))
            try:
                yield from _batch_records(
                    record | {"file": path, "place": i} for i, record in records
                )
            except (ValueError, EOFError, gzip.BadGzipFile) as error:
                raise ValueError(f"{path}: {error}") from error


def _write_file(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    records = _iter_non_null_values(batches)
    if (first_record := next(records, None)) is None:
        return
    path = f"{folder}/{uuid.uuid4().hex}.warc.gz"
    with create_file(path) as file:
        # By convention, each record is a separate gzip member so readers can seek to any record.
        for record in chain([first_record], records):
            file.write(gzip.compress(record, compresslevel=6, mtime=0))
    yield pa.record_batch({"file": [path]})
