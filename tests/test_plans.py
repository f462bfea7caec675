"""Tests for distributed query plans against brute-force results and on skewed data."""

import random
from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from ledgerloom.plans import running, staging
from ledgerloom.plans.components import connected_components
from ledgerloom.plans.set_cover import irredundant_cover
from ledgerloom.plans.staging import local_table, materialize
from tests.support import to_sorted_tuples


@pytest.fixture(scope="module")
def skewed_ledgers(spark) -> DataFrame:
    """Create skewed data with two ledgers large enough to be split and many small ones."""

    def random_nullable_int(seed: int, upper_bound: int):
        return F.nullif(
            F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(upper_bound)), F.lit(0)
        )

    ledger_name = F.when(F.col("id") < 70_000, "hot").when(F.col("id") < 90_000, "warm")
    return materialize(
        spark.range(100_000).select(
            ledger_name.otherwise((F.col("id") % 50).cast("string")).alias(
                "ledger_name"
            ),
            ((F.col("id") - 500) * 9_001).alias("row_no"),
            F.date_from_unix_date(random_nullable_int(1, 40).cast("int") - 20).alias(
                "txn_date"
            ),
            ((random_nullable_int(2, 90_000) - 60_000) / 100)
            .cast("decimal(18,2)")
            .alias("amount"),
            F.col("id").cast("string").alias("description"),
        )
    )


def create_set_members_df(spark, sets: dict, id_type: str = "bigint") -> DataFrame:
    rows = [(set_id, member) for set_id, members in sets.items() for member in members]
    return materialize(local_table(spark, rows, f"set_id {id_type}, member bigint"))


def generate_random_sets(seed: int, count: int) -> dict[int, set[int]]:
    """Generate sets that mix overlapping ranges of rare members with a few frequent members."""
    rng = random.Random(seed)
    starts = [rng.randrange(10, 200, 5) for _ in range(count)]
    return {
        n: {
            *range(start, start + rng.choice([0, 2, 10, 20])),
            *rng.sample(range(6), rng.randint(1, 5)),
        }
        for n, start in enumerate(starts)
    }


def test_number_by_position_assigns_consecutive_global_row_numbers(skewed_ledgers):
    numbered_df = running.number_by_position(skewed_ledgers, "place", "row_no")
    assert [
        position for _, position in to_sorted_tuples(numbered_df, "row_no", "place")
    ] == list(range(1, 100_001))


def test_connected_components_handles_long_chain_star_and_isolated_nodes(spark):
    chain = random.Random(1).sample(range(1000), 1000)
    edges = [*zip(chain, chain[1:]), *((1500, leaf) for leaf in range(1000, 2000))]
    nodes_df = spark.range(2002).toDF("node")
    components_df = connected_components(
        nodes_df, local_table(spark, edges, "a long, b long"), edges_per_task=20
    )
    expected = [(n, n // 1000 * 1000, 1000) for n in range(2000)]
    assert to_sorted_tuples(components_df) == [
        *expected,
        (2000, 2000, 1),
        (2001, 2001, 1),
    ]


def test_set_cover_of_long_overlapping_chain_is_complete_and_irredundant(spark):
    sets = {start: set(range(start, start + 4)) for start in range(600)}
    selected_ids = [
        set_id
        for (set_id,) in to_sorted_tuples(
            irredundant_cover(create_set_members_df(spark, sets))
        )
    ]
    coverage_counts = Counter(
        member for set_id in selected_ids for member in sets[set_id]
    )
    assert coverage_counts.keys() == set(range(603))
    assert all(
        any(coverage_counts[member] == 1 for member in sets[set_id])
        for set_id in selected_ids
    )


def test_broadcast_hint_respects_row_threshold(spark):
    small_df, large_df = (
        spark.range(staging.MAX_BROADCAST_ROWS + extra) for extra in (0, 1)
    )
    assert staging.broadcast_if_small(small_df) is not small_df
    assert staging.broadcast_if_small(large_df) is large_df


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        staging.shared_folder(SimpleNamespace(sparkContext=context, conf={}))
