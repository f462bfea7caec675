"""Tests that approximate queries stay within bounds of the exact SQL results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from ledgerloom.queries import archive, ledgers, searches
from tests.support import run_reference_sql, connect_duckdb, to_sorted_tuples


@pytest.fixture(params=["awkward_dir", "empty_dir", "sample_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_overlap_scores_are_within_tolerance(spark, folder):
    exact_scores = {
        row[:2]: row[4] for row in run_reference_sql(folder, "overlap_scores")
    }
    estimates = to_sorted_tuples(searches.approx_overlap_scores(spark, folder))
    assert [row[:2] for row in estimates] == sorted(exact_scores)
    for search_id, file_id, estimate in estimates:
        score = exact_scores[search_id, file_id]
        assert abs(estimate - score) <= (0 if score in (0, 100) else 8)


def test_finds_near_duplicates_and_excludes_dissimilar_pairs(spark, folder):
    exact_scores = {
        row[:2]: row[4] for row in run_reference_sql(folder, "all_pairs_overlap")
    }
    rows = to_sorted_tuples(archive.approx_similar_statements(spark, folder))
    estimates = {row[:2]: row[2] for row in rows}
    assert len(estimates) == len(rows)
    assert all(
        abs(estimate - exact_scores[pair]) <= 10 for pair, estimate in estimates.items()
    )
    assert {
        pair for pair, score in exact_scores.items() if score == 100
    } <= estimates.keys()
    similar_pairs = {pair for pair, score in exact_scores.items() if score >= 80}
    assert len(similar_pairs & estimates.keys()) >= int(0.95 * len(similar_pairs))


def test_approx_quartiles_are_within_rank_tolerance(spark, folder):
    amounts_by_ledger = defaultdict(list, {None: []})
    query = "SELECT ledger_name, amount::DOUBLE FROM ledger_rows ORDER BY amount"
    for name, amount in connect_duckdb(folder).execute(query).fetchall():
        for group in (name, None):
            amounts_by_ledger[group] += [] if amount is None else [amount]
    rows = to_sorted_tuples(ledgers.approx_ledger_quartiles(spark, folder))
    assert len(rows) == len(amounts_by_ledger)
    for name, count, *quartiles in rows:
        values = amounts_by_ledger[name]
        assert count == len(values)
        if not values:
            assert quartiles == [None] * 3
            continue
        for fraction, value in zip((0.25, 0.5, 0.75), quartiles):
            min_rank = bisect_left(values, value)
            max_rank = bisect_right(values, value) - 1
            tolerance = 0.01 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= (count - 1) * fraction
                <= max_rank + tolerance
            )


def test_approx_distinct_counts_are_within_five_percent(spark, folder):
    keys_by_period = defaultdict(list, {"all": []})
    for _, _, txn_date, *rest in run_reference_sql(folder, "prepare_transactions"):
        for period in ("all", f"{txn_date:%Y-%m}" if txn_date else "undated"):
            keys_by_period[period].append((txn_date, *rest))
    rows = to_sorted_tuples(archive.approx_distinct_transactions(spark, folder))
    assert [row[:2] for row in rows] == sorted(
        (period, len(keys_by_period[period])) for period in keys_by_period
    )
    for period, _, estimate in rows:
        assert estimate == pytest.approx(
            len(set(keys_by_period[period])), rel=0.05, abs=2
        )


def test_reports_all_frequent_payees_and_excludes_rare_payees(spark, folder):
    texts = (row[-1] or "" for row in run_reference_sql(folder, "prepare_transactions"))
    payees = (
        " ".join(w for w in text.split() if not set(w) & set("0123456789"))
        for text in texts
    )
    counts = Counter(filter(None, payees))
    error_bound = 0.001 * counts.total()
    estimates = dict(to_sorted_tuples(archive.approx_frequent_payees(spark, folder)))
    assert {
        payee for payee, count in counts.items() if count >= 2 * error_bound
    } <= estimates.keys()
    for payee, estimate in estimates.items():
        assert (
            counts[payee] >= error_bound
            and abs(estimate - counts[payee]) <= error_bound
        )


def test_statement_cover_is_complete_and_irredundant(spark, folder):
    folder_by_file = {
        row[0]: row[2] for row in run_reference_sql(folder, "usable_statements")
    }
    keys_by_file = defaultdict(set)
    for file_id, *_, match_key in run_reference_sql(folder, "statement_keys"):
        keys_by_file[file_id].add((folder_by_file[file_id], match_key))
    rows = to_sorted_tuples(archive.minimal_statement_cover(spark, folder))
    assert [row[:3] for row in rows] == [
        (n, folder_by_file[n], len(keys_by_file[n])) for n in sorted(folder_by_file)
    ]
    selected_ids = [file_id for file_id, *_, is_selected in rows if is_selected]
    coverage_counts = Counter(
        key for file_id in selected_ids for key in keys_by_file[file_id]
    )
    assert coverage_counts.keys() == set().union(*keys_by_file.values())
    assert all(
        any(coverage_counts[key] == 1 for key in keys_by_file[file_id])
        for file_id in selected_ids
    )
