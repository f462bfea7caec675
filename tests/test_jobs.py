"""End-to-end job tests on small files with hand-computed results. All accounts are synthetic."""

import json
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.feather
import pyarrow.parquet
import pytest

from ledgerloom.__main__ import main
from ledgerloom.jobs.balance_report import report_from_manifest
from ledgerloom.jobs.export_reports import profile_files
from ledgerloom.jobs.overlap_search import find_overlap, search_files
from ledgerloom.queries.exports import export_csv
from ledgerloom.queries.ledgers import import_log, select_account
from ledgerloom.sources.export_files import ExportFile
from tests.awkward_books import DESCRIPTIONS
from tests.support import read_part_files, to_sorted_tuples, write_tables

BANK_SIDECAR = {
    "columns": [
        {"name": "Date", "source": "Posted", "format": "%m/%d/%Y"},
        {"name": "Amount", "source": "Value"},
        {"name": "Description", "source": "Memo"},
    ]
}


def write_lines(path: Path, *lines: str) -> str:
    path.write_text("".join(f"{line}\n" for line in lines))
    return str(path)


@pytest.fixture
def balance_books(inbox) -> tuple[str, str]:
    histories = {
        "savings": ["2023-12-19,1500.25,Rainy Day", "2023-11-30,1000.00,Rainy Day"],
        "_current": [
            '"2023-10-02","8,400.10","Everyday"',
            '"2023-10-02","7,400.10","Everyday"',
        ],
        "card": [
            "2023-12-01,-200,Old Card",
            "2023-12-15,-350.25,Card",
            ",-1,Card",
            "2024-01-01,12,50,Card",
        ],
        "shares": ['2023-12-10,500,"Shares, ""A"""'],
        "empty": [],
    }
    for name, rows in histories.items():
        write_lines(inbox / f"{name}.csv", "Date,Amount,Account Name", *rows)
    manifest_lines = [
        "savings.csv",
        "",
        "  _current.csv\r",
        "gone.csv",
        "empty.csv",
        "x/../card.csv",
        f"{inbox}/shares.csv",
    ]
    category_lines = [
        "Rainy Day,cash",
        "Everyday,cash",
        "Card,credit",
        "Card,debt",
        "Unused,loan",
    ]
    return (
        write_lines(inbox / "manifest.txt", *manifest_lines),
        write_lines(
            inbox / "categories.csv", "Account Name,account_type", *category_lines
        ),
    )


@pytest.fixture
def bank_export(inbox):
    def write_export(
        name: str, *records: str, header: str = "Posted,Value,Memo"
    ) -> ExportFile:
        (inbox / f"{name}.json").write_text(json.dumps(BANK_SIDECAR))
        return ExportFile(
            write_lines(inbox / f"{name}.csv", header, *records), "joint é%"
        )

    return write_export


def test_report_preserves_manifest_order_and_overwrites_output(
    spark, inbox, balance_books, caplog
):
    report_from_manifest(spark, *balance_books, f"{inbox}/out")
    assert read_part_files(inbox / "out/report.csv").splitlines() == [
        "Account Name,Amount,Date,Total,account_type",
        "Rainy Day,1500.25,2023-12-19,1500.25,cash",
        "Everyday,7400.10,2023-10-02,8900.35,cash",
        "Card,-350.25,2023-12-15,8550.10,credit",
        "Card,-350.25,2023-12-15,8550.10,debt",
        '"Shares, ""A""",500.00,2023-12-10,9050.10,',
    ]
    assert "gone.csv" in caplog.text and "2024-01-01,12,50,Card" in caplog.text

    main(["report", *balance_books, "--output", f"{inbox}/out", "--tabs"])
    assert read_part_files(inbox / "out/subtotals.csv").splitlines() == [
        "account_type\tAmount",
        "cash\t8900.35",
        "credit\t-350.25",
        "debt\t-350.25",
        "\t500.00",
    ]


def test_report_raises_on_missing_manifest_and_honors_fail_on_malformed(
    spark, inbox, balance_books
):
    with pytest.raises(FileNotFoundError):
        report_from_manifest(
            spark, f"{inbox}/none.txt", balance_books[1], f"{inbox}/out"
        )
    with pytest.raises(ValueError, match="malformed rows"):
        report_from_manifest(
            spark, *balance_books, f"{inbox}/out", fail_on_malformed=True
        )
    assert not (inbox / "out/report.csv").exists()


def test_exports_are_imported_in_arrival_order(spark, tmp_path):
    files = [
        (
            file_id,
            "a.csv",
            "new",
            None,
            None,
            "Date,Amount,Description",
            datetime(2024, 1, day),
        )
        for file_id, day in [(1, 9), (2, 5), (3, 5)]
    ]
    lines = [
        (1, 1, ",1,a"),
        (1, 2, ",3,c"),
        (2, 1, ",1,a"),
        (2, 2, ",1,a"),
        (3, 1, ",2,b"),
    ]
    folder = write_tables(spark, tmp_path, export_files=files, export_lines=lines)
    log = to_sorted_tuples(
        import_log(spark, folder), "file_id", "outcome", "new_rows", "ledger_size"
    )
    assert log == [(1, "merged", 1, 3), (2, "created", 1, 2), (3, "merged", 1, 2)]


def test_profiling_prefers_explicit_sidecar(spark, inbox, bank_export, caplog):
    records = [f"1/{day}/2023,{day if day < 5 else ''},x" for day in range(1, 6)]
    export = bank_export("a", *records)
    export_with_override = ExportFile(
        export.path, sidecar_path=write_lines(inbox / "b.json", '{"columns": []}')
    )
    (profile,) = profile_files(
        spark, [export, export_with_override], f"{inbox}/out"
    ).collect()
    assert (profile.date_min, profile.date_max) == (date(2023, 1, 1), date(2023, 1, 5))
    assert (profile.amount_q1, profile.amount_q2, profile.amount_q3) == (2, 3, 3)
    assert (profile.amount_nulls, profile.amount_mean) == (1, 2.5)
    assert profile.amount_std == pytest.approx(1.290994)
    assert "missing_column" in caplog.text


def test_exports_are_converted_to_canonical_csv(spark, inbox, bank_export):
    export = bank_export(
        "a", '7, é ,"1,200",1/5/2023', ',"a\nb",,', header="Code,Memo,Value,Posted"
    )
    main(["convert", export.path, "--output", f"{inbox}/out"])
    expected = 'Date,Amount,Description,Code\n2023-01-05,1200.00, é ,7\n,,"a\nb",\n'
    assert read_part_files(inbox / "out/exports/file_id=1", header=False) == expected


def test_downloaded_csv_matches_returned_lines(spark, tmp_path, inbox):
    rows = [
        ("mine", -n, None, Decimal("-0.50"), text)
        for n, text in enumerate([*DESCRIPTIONS, "a\rb"])
    ]
    folder = write_tables(spark, tmp_path, ledger_rows=rows)
    lines = to_sorted_tuples(
        select_account(spark, folder, str(inbox), "mine"), "row_no", "csv_text"
    )
    expected = "Date,Amount,Description\n" + "".join(f"{text}\n" for _, text in lines)
    assert read_part_files(inbox / "download.csv") == expected


@pytest.fixture
def probe(inbox) -> str:
    def create_statement_table(*rows: tuple) -> pa.Table:
        days, amounts, descriptions = zip(*rows)
        return pa.table(
            {
                "Date": [date(2023, 1, d) for d in days],
                "Amount": amounts,
                "Description": descriptions,
            }
        )

    pyarrow.parquet.write_table(
        create_statement_table(
            (5, -4, "coffee shop"), (6, 1200, "payment employer"), (8, -9, "Rent")
        ),
        inbox / "a.parquet",
    )
    pyarrow.feather.write_feather(
        create_statement_table((7, 0.5, "parked")), inbox / "b.feather"
    )
    write_lines(inbox / "c.csv", "Date,Amount,Description")
    write_lines(inbox / "thin.csv", "Date,Amount")
    return write_lines(
        inbox / "probe.csv",
        "Date,Amount,Description",
        "2023-01-05,-4.75,The Coffee Shops",
        "2023-01-05,-4.10,COFFEE SHOP!",
        "2023-01-06,1200.99,Payments from Employer",
        "2023-01-07,-0.99,Parking",
    )


def test_searches_return_best_match_and_fail_independently(spark, inbox, probe):
    patterns = ["?.*", "c.csv", "*.csv", "*.xlsx"]
    requests = [(probe, f"{inbox}/{pattern}") for pattern in patterns]
    requests.append((f"{inbox}/no.csv", probe))
    assert to_sorted_tuples(search_files(spark, requests, f"{inbox}/out").best) == [
        (1, "ok", 3, f"{inbox}/a.parquet", 50.0),
        (2, "ok", 1, f"{inbox}/c.csv", 0.0),
        (3, "bad_candidate", 3, None, None),
        (4, "no_files", 0, None, None),
        (5, "bad_probe", 1, None, None),
    ]
    scores = [
        line.rpartition("/")[2]
        for line in read_part_files(inbox / "out/scores.csv").splitlines()
    ]
    assert scores[1:] == [
        "a.parquet,50.00",
        "b.feather,33.33",
        "c.csv,0.00",
        "c.csv,0.00",
    ]


def test_find_overlap_error_includes_file_name_and_missing_columns(spark, inbox, probe):
    with pytest.raises(
        ValueError, match="thin.csv: required columns are missing: Description"
    ):
        find_overlap(spark, probe, f"{inbox}/*.csv", f"{inbox}/out")


def test_cli_reports_missing_file(spark, inbox, capsys):
    with pytest.raises(SystemExit, match="1"):
        main(["profile", f"{inbox}/none.csv", "--output", f"{inbox}/out"])
    assert capsys.readouterr().err.endswith(f"error: no such file: {inbox}/none.csv\n")
