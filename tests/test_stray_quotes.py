"""Tests that distant unbalanced quotes do not merge the lines between them into one CSV record."""

import pytest

from ledgerloom.operators.exports import Exports
from ledgerloom.sources import csv_files
from ledgerloom.sources.export_files import ExportFile, read_exports
from tests.support import to_sorted_tuples


@pytest.mark.parametrize(("count", "repeats"), [(100, 1), (3, 200)])
def test_lines_are_not_merged_when_quoted_span_exceeds_max_record_bytes(
    spark, tmp_path, monkeypatch, count, repeats
):
    monkeypatch.setattr(csv_files, "MAX_RECORD_BYTES", 1000)
    # Synthetic export with intentionally malformed quoting.
    middle_lines = ["2024-01-02,2.00," + "Pay" * repeats] * count
    records = [
        '2024-01-01,1.00,"Stray',
        *middle_lines,
        '2024-01-03,3.00,12"',
        '2024-01-04,4.00,"A\nB"',
    ]
    path = tmp_path / "export.csv"
    path.write_text("\n".join(["Date,Amount,Description", *records]))

    exports = Exports(*read_exports(spark, [ExportFile(str(path))]))
    assert [
        text for _, text in to_sorted_tuples(exports.lines, "line_no", "line_text")
    ] == records
    parse_errors = to_sorted_tuples(exports.malformed_lines(), "line_no", "problem")
    assert parse_errors == [(2, "quoting"), (count + 3, "quoting")]
