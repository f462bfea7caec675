"""Tests for store commits, upserts and idempotency."""

import random
from datetime import datetime
from decimal import Decimal

import pytest
from ledgerloom.queries import accounts, ledgers
from tests.support import (
    append_part_file,
    create_input_df,
    to_sorted_tuples,
    write_tables,
)


def test_sink_ledger_is_idempotent(spark, awkward_dir, inbox):
    first_result = to_sorted_tuples(ledgers.sink_ledger(spark, awkward_dir, str(inbox)))
    assert (
        to_sorted_tuples(ledgers.sink_ledger(spark, awkward_dir, str(inbox)))
        == first_result
    )


def test_upsert_latest_balance_is_idempotent(spark, awkward_dir, inbox):
    first_result = to_sorted_tuples(
        accounts.upsert_latest_balance(spark, awkward_dir, str(inbox))
    )
    second_result = to_sorted_tuples(
        accounts.upsert_latest_balance(spark, awkward_dir, str(inbox))
    )
    assert second_result == [(*row[:-1], "kept") for row in first_result]


def test_incremental_import_loads_only_new_exports(spark, tmp_path):
    def append_export(file_id: int, line: str) -> None:
        file_row = (
            file_id,
            "a.csv",
            "l",
            None,
            None,
            "Date,Amount,Description",
            datetime(2024, 1, 1),
        )
        append_part_file(spark, tmp_path, "export_files", [file_row])
        append_part_file(spark, tmp_path, "export_lines", [(file_id, 1, line)])

    def run_import() -> list[tuple]:
        ledger_df = ledgers.import_ledger(spark, str(tmp_path), f"{tmp_path}/store")
        return to_sorted_tuples(ledger_df, "amount", "description")

    existing_rows = [("l", 1, None, Decimal(2), ""), ("l", 2, None, Decimal(2), None)]
    write_tables(spark, tmp_path, ledger_rows=existing_rows)
    append_export(1, ",1,a")
    first_result = run_import()
    assert first_result == [(1, "a"), (2, None), (2, "")]
    part_files = set(tmp_path.glob("store/data/*/*/part-*"))
    assert run_import() == first_result
    assert set(tmp_path.glob("store/data/*/*/part-*")) == part_files
    append_export(2, ",3,same path and time")
    assert run_import() == [*first_result, (3, "same path and time")]
