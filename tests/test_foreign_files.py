"""Tests for reading third-party files, corrupt files and the library's own output."""

from datetime import date

import pandas as pd
import pyarrow as pa
import pyarrow.feather

from ledgerloom.__main__ import main
from ledgerloom.filesystem import FileSystem
from ledgerloom.jobs.export_reports import download_ledger
from ledgerloom.jobs.overlap_search import find_overlap
from ledgerloom.sources import arrow_files, listing
from ledgerloom.sources.balance_files import read_manifest
from ledgerloom.sources.files import expand_glob, find_files
from ledgerloom.task_files import open_file
from tests.support import create_input_df, to_sorted_tuples


def test_feather_v1_falls_back_to_full_read_without_memory_mapping(inbox, monkeypatch):
    table = pa.table({"Amount": [1, 2, 3]})
    location = f"file:{inbox}/a.feather"
    pyarrow.feather.write_feather(table, inbox / "a.feather", version=1)
    monkeypatch.setattr(arrow_files, "map_file", lambda location: None)
    with open_file(location) as file:
        reader = arrow_files._Reader(file, location)
        assert reader.count == 1
        assert pa.Table.from_batches(reader.read(range(1), ["Amount"])) == table


def test_unreadable_manifest_entry_is_treated_as_missing(spark, inbox):
    for name in ("a.csv", "b 10:30.csv"):
        (inbox / name).write_text("Date,Amount,Account Name\n")
    (inbox / "manifest.txt").write_text("a.csv\nb 10:30.csv\n")
    manifest_df, _ = read_manifest(spark, str(inbox / "manifest.txt"))
    assert to_sorted_tuples(manifest_df, "line_no", "file_id") == [(1, 1), (2, None)]


def test_archive_conversion_is_idempotent_and_reports_invalid_files(spark, inbox):
    file_contents = {
        "sound.csv": "Date,Amount,Description\n2024-01-05,1.5,Pay\n",
        "half.csv": "Date,Amount,Description\n2024-01-05,1,Pay\nnever,2,Pay\n",
        "narrow.csv": "Date,Description\n",
        "notes.txt": "",
        # Intentionally corrupt.
        "damaged.feather": "ARROW1",
    }
    for name, text in file_contents.items():
        (inbox / name).write_text(text)
    for _ in range(2):
        main(["archive", f"{inbox}/*.*", "--output", f"{inbox}/out"])
        converted_rows = pd.read_parquet(inbox / "out/statements").values.tolist()
        assert converted_rows == [
            [f"{inbox}/sound.csv", 2, date(2024, 1, 5), 1.5, "Pay"]
        ]
    rejected_pdf = pd.read_parquet(inbox / "out/unusable_statements").sort_values(
        "file_path"
    )
    assert rejected_pdf["problem"].tolist() == [
        "unreadable",
        "values",
        "columns",
        "extension",
    ]


def test_distributed_listing_matches_driver_listing_without_per_file_calls(
    spark, inbox, monkeypatch
):
    for name in (
        "a/1.csv",
        "a/#[x]?^|;é'.csv",
        "b/all.csv/part-0",
        "b/none.csv/x",
        "b/_2.csv",
    ):
        (inbox / name).parent.mkdir(parents=True, exist_ok=True)
        (inbox / name).write_text(name)
    paths = expand_glob(spark, f"{inbox}/*/*.csv")
    requested_paths = [
        f"{inbox}/b/_2.csv",
        *paths,
        f"{inbox}/gone.csv",
        f"file://{inbox}/b/../a/1.csv",
    ]
    _, *expected = find_files(spark, requested_paths)

    monkeypatch.setattr(listing, "FEW_PATHS", 0)
    for method in ("status", "names_in", "can_open", "copy"):
        monkeypatch.setattr(FileSystem, method, None)
    assert expand_glob(spark, f"{inbox}/*/*.csv") == paths
    hidden_file, *actual = find_files(spark, requested_paths)
    assert actual == expected and len(actual) == 4
    assert open_file(hidden_file.parts[0].location).read() == b"b/_2.csv"
