"""Many-to-many joins in which a skewed key may produce most of the output rows.

Adaptive query execution splits a join by input size, which does not reflect output
cardinality. These joins salt each skewed key to split its row pairs into a grid of bounded tiles.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.plans.staging import (
    broadcast_if_small,
    materialize,
    repartition_across_cores,
)

TILE_ROWS = 512


def tiled_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join on `keys`, splitting skewed keys into tiles of about `TILE_ROWS` rows per side.

    The inputs may share only the join key columns. Each input is read twice, so materialize
    any that is expensive to compute.
    """
    tagged_keys = left.select(*keys, F.lit(True).alias("is_left"))
    tagged_keys = tagged_keys.union(right.select(*keys, F.lit(False)))
    grid_sizes = tagged_keys.groupBy(*keys).agg(
        F.ceil(F.count_if("is_left") / TILE_ROWS).alias("_rows"),
        F.ceil(F.count_if(~F.col("is_left")) / TILE_ROWS).alias("_columns"),
    )
    skewed_keys = broadcast_if_small(
        materialize(grid_sizes.filter(F.col("_rows") * F.col("_columns") > 1))
    )
    left, right = (df.join(skewed_keys, list(keys), "left") for df in (left, right))
    rows, columns = (F.coalesce(name, F.lit(1)) for name in ("_rows", "_columns"))
    return _join_tiles(left, right, keys, rows, columns)


def tiled_join_with_counts(
    left: DataFrame, right: DataFrame, key: str, count: str
) -> DataFrame:
    """Join like `tiled_join`, using precomputed counts to skip the counting pass.

    For each key, the `count` column must hold the same upper bound on its row count in both inputs.
    """
    tiles_per_axis = F.ceil(F.col(count) / TILE_ROWS)
    return _join_tiles(left, right, [key, count], tiles_per_axis, tiles_per_axis)


def _join_tiles(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    rows: Column,
    columns: Column,
) -> DataFrame:
    salted_keys = [*keys, "_row", "_column"]

    def salt_and_replicate(
        df: DataFrame,
        salt_col: str,
        num_salts: Column,
        replica_col: str,
        num_replicas: Column,
    ) -> DataFrame:
        salted = df.select(
            "*",
            F.pmod(F.xxhash64(*df.columns), num_salts).alias(salt_col),
            F.explode(F.sequence(F.lit(0), num_replicas - 1)).alias(replica_col),
        )
        return repartition_across_cores(salted.drop("_rows", "_columns"), *salted_keys)

    left = salt_and_replicate(left, "_row", rows, "_column", columns)
    return left.join(
        salt_and_replicate(right, "_column", columns, "_row", rows), salted_keys
    ).drop("_row", "_column")
