"""Exact round-trip tests for WARC records and the content-addressed archive on synthetic pages."""

import gzip
import hashlib
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from ledgerloom.llm import warc
from ledgerloom.llm.content_archive import ContentArchive, build_catalog
from ledgerloom.plans import staging
from ledgerloom.plans.staging import local_table
from tests.llm.corpora import sorted_rows

BIG, SMALL = "é" * 500, "x" * 999
EXTERNAL_WARC_RECORDS = [
    b"WARC/1.0\r\nwarc-type:warcinfo\r\nX: \xff\r\n folded\r\ncontent-length:  6\r\n\r\na\r\n\r\nb",
    b"WARC/1.1\r\nContent-Type: application/http\r\nContent-Length: 17\r\n\r\nHTTP/1.0 200\n\n\0\xfe!",
    b"WARC/1.1\r\nWARC-Type: resource\r\nContent-Length: 3\r\n\r\n\0\xfe!",
    b"WARC/1.1\r\nContent-Type: application/http\r\nContent-Length: 0\r\n\r\n",
]


def create_pages_df(spark, rows):
    pages_df = local_table(
        spark, rows, "page_id long, url string, html string"
    ).repartition(3)
    return pages_df.withColumns(
        dict.fromkeys(["payload", "digest", "header", "copies"], F.lit(1))
    )


def files(spark, *paths):
    return local_table(spark, [(f"file:{path}",) for path in paths], "file string")


@pytest.mark.parametrize("max_broadcast_rows", [1000, -1])
def test_large_duplicates_become_revisits_of_latest_page(
    spark, inbox, monkeypatch, max_broadcast_rows
):
    monkeypatch.setattr(staging, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    cases = [
        (1, "http://a.example/", BIG, 9),
        (1, "http://a.example/", BIG, 9),
        (None, "http://a.example/", BIG, 9),
        (9, "http://b.example/\r\nWARC-Type: revisit\r\n\r\n", BIG, None),
        (9, "http://é.example/\u2028", BIG, None),
        (2, None, SMALL, None),
        (3, "", SMALL, None),
        (4, None, None, None),
        (5, None, "", None),
        (6, None, "\r\n\r\nWARC/1.1\r\n" * 200_000, None),
    ]
    records_df = warc.build_page_records(
        create_pages_df(spark, [case[:3] for case in cases]), 1000
    )
    archive = ContentArchive(spark, str(inbox))
    archive.store(records_df)
    assert archive.payloads().count() == 4
    assert sorted_rows(archive.records()) == sorted_rows(records_df)

    expected = []
    for page_id, _, html, original_id in cases:
        payload = (html or "").encode()
        record_type = "revisit" if original_id else "response"
        expected.append(
            (
                page_id,
                len(payload),
                hashlib.sha1(payload).hexdigest(),
                record_type,
                original_id,
            )
        )
    parsed_df = warc.split_records(
        archive.records().select(warc.serialize_record().alias("record"))
    )
    assert sorted_rows(build_catalog(parsed_df)) == sorted_rows(expected)


def test_warc_files_round_trip_through_archive_byte_for_byte(spark, inbox):
    content = b"".join(record + warc.RECORD_END for record in EXTERNAL_WARC_RECORDS)
    (inbox / "plain.warc").write_bytes(content)
    (inbox / "packed.warc.gz").write_bytes(gzip.compress(content))
    archive = ContentArchive(spark, str(inbox / "archive"))
    archive.store(warc.read_warc_files(files(spark, *inbox.glob("*.warc*"))))
    assert archive.payloads().count() == 3

    sorted_df = archive.records().coalesce(1).sortWithinPartitions("file", "place")
    (output,) = warc.write_warc_files(sorted_df, str(inbox / "out")).collect()
    assert (
        gzip.decompress(Path(output.file.removeprefix("file:")).read_bytes())
        == content * 2
    )


def test_truncated_file_error_includes_filename(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(EXTERNAL_WARC_RECORDS[0][:-2])
    with pytest.raises(PySparkException, match="cut.warc: a WARC record does not end"):
        warc.read_warc_files(files(spark, tmp_path / "cut.warc")).collect()


def test_detects_corrupted_payload(spark, tmp_path):
    archive = ContentArchive(spark, str(tmp_path / "sound"))
    archive.store(
        local_table(
            spark, [(b"h", b"p"), (None, None)], "header binary, payload binary"
        )
    )
    assert sorted_rows(archive.records()) == [(b"", b""), (b"h", b"p")]

    corrupted_df = archive.payloads().withColumn("payload", F.lit(b"q"))
    corrupted_df.write.parquet(str(tmp_path / "altered" / "payloads"))
    (tmp_path / "altered" / "headers").symlink_to(tmp_path / "sound" / "headers")
    with pytest.raises(PySparkException, match="missing or damaged"):
        ContentArchive(spark, str(tmp_path / "altered")).records().collect()


def test_handles_empty_input(spark, tmp_path):
    archive = ContentArchive(spark, str(tmp_path))
    archive.store(warc.build_page_records(create_pages_df(spark, []), 1000))
    assert build_catalog(archive.records()).collect() == []
    assert (
        warc.write_warc_files(archive.records(), str(tmp_path / "out")).collect() == []
    )
