"""Tests for category prediction when common tokens co-occur with every label."""

from datetime import date
from itertools import product

import pytest

from ledgerloom.models.spend_categories import predict_spend_categories
from ledgerloom.plans import staging
from tests.support import create_input_df
from tests.work import measure_max_shuffle_rows


@pytest.mark.parametrize("max_broadcast_rows", [60, staging.MAX_BROADCAST_ROWS])
def test_descriptions_are_not_shuffled_once_per_label(
    spark, monkeypatch, max_broadcast_rows
):
    monkeypatch.setattr(staging, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    # Generate synthetic shop and town names.
    names = ["".join(letters) for letters in product("bkvz", repeat=3)]
    shops, towns = names[:20], names[20:40]
    rows = [
        (1, n, date(2024, 1, 1), -4.0, f"Card {shop}", shop)
        for n, shop in enumerate(shops)
    ]
    shop_town_pairs = list(product(shops, towns))
    rows += [
        (2, n, None, -4.0, f"Card {s} {town}", None)
        for n, (s, town) in enumerate(shop_town_pairs)
    ]
    input_df = create_input_df(spark, "statement_rows", rows)
    predictions, max_shuffle_rows = measure_max_shuffle_rows(
        spark, lambda: predict_spend_categories(input_df, date(2024, 7, 1))
    )
    actual = sorted((row.row_no, row.predicted_category) for row in predictions)
    assert actual == [(n, shop) for n, (shop, _) in enumerate(shop_town_pairs)]
    assert max_shuffle_rows <= 4 * len(shop_town_pairs)
