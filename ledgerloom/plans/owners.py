"""Skew-aware joins of rows to their *owner*, the parent record such as a statement or ledger.

A plain join sends all of an owner's rows to one partition, and Spark reuses that partitioning
for later aggregations within the owner. Here skewed keys are salted, and the partition count
is chosen so that each task processes about `staging.TASK_ROWS` rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.plans import staging
from ledgerloom.plans.staging import (
    broadcast_if_small,
    is_small,
    materialize,
    get_partition_count,
)

TASK_COLUMN = "_task"


def co_partition(
    df: DataFrame, *other_dfs: DataFrame, keys: Sequence[str], by: Sequence[str]
) -> list[DataFrame]:
    """Co-partition `df` and `other_dfs` on an added `TASK_COLUMN`, salting skewed `keys`.

    Rows of `df` with equal `keys` and `by` values go to the same partition. Rows of `other_dfs`
    are replicated to every partition used for their `keys`. Joins, aggregations and windows
    whose keys include `TASK_COLUMN` need no further shuffle. `df` is read twice.
    """
    key_counts = materialize(df.groupBy(*keys).agg(F.count("*").alias("_size")))
    is_skewed = F.col("_size") > staging.TASK_ROWS
    row_count, skewed_key_count = key_counts.agg(
        F.sum("_size"), F.count_if(is_skewed)
    ).first()
    skewed_keys = broadcast_if_small(key_counts.filter(is_skewed), skewed_key_count)
    num_tasks = get_partition_count(df.sparkSession, row_count or 0)
    num_salts = F.coalesce(F.ceil(F.col("_size") / staging.TASK_ROWS), F.lit(1))
    key_hash = F.hash(*(F.col(key).try_cast(df.schema[key].dataType) for key in keys))
    # A key never has more salt values than partitions, so no partition gets a row twice.
    task_id = (
        F.pmod(key_hash + F.col("_strip"), F.lit(num_tasks))
        .cast("int")
        .alias(TASK_COLUMN)
    )

    def repartition_with_salt(table: DataFrame, salt: Column) -> DataFrame:
        salted = table.join(skewed_keys, list(keys), "left").withColumn("_strip", salt)
        return salted.select(*table.columns, task_id).repartitionById(
            num_tasks, TASK_COLUMN
        )

    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    replicated_dfs = [repartition_with_salt(table, all_salts) for table in other_dfs]
    return [
        repartition_with_salt(df, F.pmod(F.xxhash64(*by), num_salts)),
        *replicated_dfs,
    ]


def join_owners(
    df: DataFrame,
    owners: DataFrame,
    key: str,
    how: str = "inner",
    *,
    by: Sequence[str],
    count: int | None = None,
) -> DataFrame:
    """Join `df` to `owners`, using a broadcast if `owners` is small and `co_partition` otherwise.

    Supports inner joins and all left join types. `co_partition` adds `TASK_COLUMN`, which the
    caller can group by or drop. `owners` is counted unless `count` gives an upper bound.
    """
    if is_small(owners.count() if count is None else count):
        return df.join(F.broadcast(owners), key, how)
    df, owners = co_partition(df, owners, keys=[key], by=by)
    return df.join(owners, [key, TASK_COLUMN], how)
