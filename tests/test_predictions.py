"""Tests for model accuracy on held-out rows and the absence of label leakage."""

import json
import math
import random
from datetime import date, datetime

import pytest

from ledgerloom.models.account_types import predict_account_types
from ledgerloom.models.export_layouts import infer_layouts, propose_sidecars
from ledgerloom.models.spend_categories import predict_spend_categories
from ledgerloom.operators.histories import balance_movements
from ledgerloom.operators.exports import Exports
from ledgerloom.operators.statements import normalize
from ledgerloom.queries.books import Books
from tests.support import create_input_df, to_sorted_tuples


def test_predicted_account_type_is_null_with_insufficient_training_data(
    spark, sample_dir
):
    books = Books(spark, sample_dir)
    labels_df = create_input_df(
        spark, "account_categories", books["account_categories"].take(9)
    )
    assert set(
        to_sorted_tuples(
            predict_account_types(books.history(), labels_df), "predicted_type"
        )
    ) == {(None,)}


def test_spend_category_model_trains_only_on_labels_before_cutoff(spark):
    cutoff = date(2024, 7, 1)
    input_df = create_input_df(
        spark,
        "statement_rows",
        [
            (1, 1, date(2024, 6, 30), -4.0, "Velmo Bakery 12", "food"),
            (1, 2, date(2024, 6, 30), -4.0, "Velmo Bakery 13", "food"),
            (1, 3, date(2024, 6, 30), 900.0, "Payroll", "income"),
            (1, 4, cutoff, -5.0, "THE VELMO BAKERIES", "late label"),
            (1, 5, None, 950.0, None, "undated label"),
            (1, 6, None, math.nan, "payroll", None),
            (1, 7, None, math.inf, None, None),
        ],
    )
    predictions = to_sorted_tuples(
        predict_spend_categories(input_df, cutoff), "row_no", "predicted_category"
    )
    assert predictions == [(4, "food"), (5, "income"), (6, "income"), (7, "food")]
    single_label_df = predict_spend_categories(input_df.filter("row_no > 2"), cutoff)
    assert to_sorted_tuples(single_label_df, "predicted_category") == [("income",)] * 4
    untrained_df = predict_spend_categories(input_df, date(2020, 1, 1))
    assert to_sorted_tuples(untrained_df, "predicted_category") == [(None,)] * 7


def test_layout_inference_ignores_existing_sidecar_and_proposes_valid_sidecar(spark):
    def create_exports(sidecar: str | None) -> Exports:
        file_row = (
            1,
            "a.csv",
            "a",
            sidecar and 1,
            None,
            "Memo,Sum,Day,Code",
            datetime(2024, 1, 1),
        )
        lines = [
            (1, 1, "Velmo Bakery,-4.75,13.01.2024,7"),
            (1, 2, "Pay,900.00,02.01.2024,8"),
        ]
        return Exports(
            create_input_df(spark, "export_files", [file_row]),
            create_input_df(spark, "export_lines", lines),
            create_input_df(spark, "sidecars", [(1, sidecar or "")]),
        )

    unmapped_exports = create_exports(None)
    layouts_df = infer_layouts(unmapped_exports)
    assert to_sorted_tuples(layouts_df.drop("names")) == [(1, 3, 2, 1, "%d.%m.%Y")]

    proposed_sidecar = propose_sidecars(unmapped_exports, layouts_df).first().json_text
    records_df = create_exports(proposed_sidecar).readable_records()
    assert to_sorted_tuples(records_df, "txn_date", "description")[0] == (
        date(2024, 1, 2),
        "Pay",
    )

    incorrect_sidecar = json.loads(proposed_sidecar)
    incorrect_sidecar["columns"][1]["source"] = "Code"
    assert to_sorted_tuples(
        infer_layouts(create_exports(json.dumps(incorrect_sidecar)))
    ) == to_sorted_tuples(layouts_df)


def test_sidecar_date_format_does_not_leak_when_export_has_no_dates(spark):
    sidecar = json.dumps(
        {"columns": [{"name": "Date", "source": "Date", "format": "%y~%m~%d"}]}
    )
    lines_df = create_input_df(spark, "export_lines", [(1, 1, ",-4.75,Velmo Bakery")])
    sidecars_df = create_input_df(spark, "sidecars", [(1, sidecar)])

    def run_inference(sidecar_id: int | None) -> list[tuple]:
        file_row = (
            1,
            "a.csv",
            "a",
            sidecar_id,
            None,
            "Date,Amount,Description",
            datetime(2024, 1, 1),
        )
        return to_sorted_tuples(
            infer_layouts(
                Exports(
                    create_input_df(spark, "export_files", [file_row]),
                    lines_df,
                    sidecars_df,
                )
            )
        )

    assert (
        run_inference(1)
        == run_inference(None)
        == [(1, 1, 2, 3, "%Y-%m-%d", ["Date", "Amount", "Description"])]
    )
