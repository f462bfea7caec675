"""Tests for similarity between sets that share rare members, frequent members or both."""

import random

import pytest
from ledgerloom.plans import similarity
from ledgerloom.plans.staging import materialize
from ledgerloom.queries.archive import all_pairs_overlap
from tests.support import to_sorted_tuples, write_tables
from tests.work import measure_max_shuffle_rows


def test_inverted_index_caps_posting_list_for_frequent_member(at_scale):
    members_df = materialize(
        at_scale.range(0, 5000, 1, 4).selectExpr("id AS set_id", "7 AS member")
    )
    rows, max_shuffle_rows = measure_max_shuffle_rows(
        at_scale, lambda: similarity._build_inverted_index(members_df)
    )
    assert [len(row.set_ids) for row in rows] == [similarity.MAX_RARE_FREQUENCY + 1]
    assert max_shuffle_rows == 4 * (similarity.MAX_RARE_FREQUENCY + 1)


def test_overlap_is_null_safe_and_deduplicates_rows(spark, tmp_path):
    files = [
        (n, f"/home/{n}.csv", ["Date", "Amount", "Description"]) for n in (1, 1, 2, 3)
    ]
    rows = [(1, 1, None, None, None, None)] * 2
    rows += [(2, 1, None, None, None, None), (2, 2, None, None, "", None)]
    folder = write_tables(spark, tmp_path, statement_files=files, statement_rows=rows)
    assert to_sorted_tuples(all_pairs_overlap(spark, folder)) == [(1, 2, 1, 2, 50.0)]
