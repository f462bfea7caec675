"""Running sums and row numbers over groups of any size.

A plain window sorts each group in a single task. Here large groups are range-partitioned into
blocks: each block gets its own window, offset by the total of the preceding blocks. The rows
are still shuffled only once, because the offsets are computed from block totals.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.plans.staging import required_shuffle_partitions

BLOCK_BITS = 14
SPLIT_ABOVE_ROWS = 1 << BLOCK_BITS

# Limits the broadcast size. A group outside the largest N has less than 1/N of all rows, and
# falls back to a plain window, which gives the same result.
MAX_SPLIT_GROUPS = 100_000


def position_blocks(position: Column) -> list[Column]:
    """Return coarse and fine block IDs for an integer that is unique within its group."""
    return [F.shiftright(position, 2 * BLOCK_BITS), F.shiftright(position, BLOCK_BITS)]


def fraction_block(fraction: Column) -> Column:
    """Return the block ID for a uniform value from 0 to 1. Larger groups get more blocks."""
    return F.floor(fraction * F.ceil(F.col("_rows") / (SPLIT_ABOVE_ROWS << 2)))


def running_sum(
    df: DataFrame,
    value: Column,
    name: str,
    *,
    group: Sequence[str] = (),
    order: Sequence[Column | str],
    blocks: Sequence[Column],
    row_count: int = 0,
    starts: DataFrame | None = None,
) -> DataFrame:
    """Add column `name` with the cumulative sum of `value` per `group`, sorted by `order`.

    `blocks` are integer block IDs, coarse to fine, used to split large groups. As a tuple they
    must be non-decreasing along `order`. `blocks` and the `group` columns must not be null.
    A null `value` counts as 0. `df` is read more than once, so materialize an expensive input.
    If given, `row_count` is used to choose the number of shuffle partitions for the sort.
    A group with a row in `starts` continues from that row's `start` instead of 0.
    """
    levels = [f"_block{depth}" for depth in range(len(blocks))]
    values = df.withColumn("_value", F.coalesce(value, F.lit(0)))
    if group:
        skewed = F.broadcast(_largest_groups(df, group))
        block_ids = [
            F.when(F.col("_rows").isNotNull(), block).otherwise(0) for block in blocks
        ]
        split_rows = values.join(skewed, list(group)).withColumns(
            dict(zip(levels, blocks))
        )
        blocked = values.join(skewed, list(group), "left").withColumns(
            dict(zip(levels, block_ids))
        )
    else:
        blocked = split_rows = values.withColumns(dict(zip(levels, blocks)))

    offsets = _block_offsets(split_rows, group, levels)
    if starts is not None:
        offsets = _add_start_offsets(offsets, starts, group, levels)

    keys = [*group, *levels]
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    total = F.col("_within") + F.coalesce("_offset", F.lit(0))
    num_tasks = required_shuffle_partitions(df.sparkSession, row_count)
    # Repartition explicitly: the window's own shuffle would include the computed `order` values.
    partitioned = (
        blocked.repartition(num_tasks, *keys)
        if num_tasks
        else blocked.repartition(*keys)
    )
    return (
        partitioned.withColumn("_within", F.sum("_value").over(running_window))
        .join(offsets, keys, "left")
        .select(*df.columns, total.alias(name))
    )


def number_rows(
    df: DataFrame,
    name: str,
    *,
    group: Sequence[str] = (),
    order: Sequence[Column | str],
    blocks: Sequence[Column],
    row_count: int = 0,
    starts: DataFrame | None = None,
) -> DataFrame:
    """Add column `name` with the 1-based row number within each group. See `running_sum`."""
    return running_sum(
        df,
        F.lit(1),
        name,
        group=group,
        order=order,
        blocks=blocks,
        row_count=row_count,
        starts=starts,
    )


def number_by_position(
    df: DataFrame, name: str, position: str, group: Sequence[str] = ()
) -> DataFrame:
    """Add column `name` with consecutive 1-based row numbers per group, ordered by `position`."""
    blocks = position_blocks(F.col(position))
    return number_rows(df, name, group=group, order=[position], blocks=blocks)


def _largest_groups(df: DataFrame, group: Sequence[str]) -> DataFrame:
    return (
        df.groupBy(*group)
        .agg(F.count("*").alias("_rows"))
        .filter(F.col("_rows") > SPLIT_ABOVE_ROWS)
        .orderBy(F.desc("_rows"), *group)
        .limit(MAX_SPLIT_GROUPS)
    )


def _add_start_offsets(
    offsets: DataFrame, starts: DataFrame, group: Sequence[str], levels: Sequence[str]
) -> DataFrame:
    """Add each group's `start` to its offsets. An unsplit group gets one offset, for block 0."""
    joined = offsets.join(starts, list(group), "full").fillna(
        0, [*levels, "_offset", "start"]
    )
    return joined.select(
        *group, *levels, (F.col("_offset") + F.col("start")).alias("_offset")
    )


def _block_offsets(
    df: DataFrame, group: Sequence[str], levels: Sequence[str]
) -> DataFrame:
    """For each block, sum the group's preceding blocks. Each window spans one parent block."""
    *outer_levels, inner_level = levels
    parent_keys = [*group, *outer_levels]
    totals = df.groupBy(*parent_keys, inner_level).agg(F.sum("_value").alias("_value"))
    parent_window = Window.partitionBy(*parent_keys).orderBy(inner_level)
    offset = F.sum("_value").over(parent_window) - F.col("_value")
    offsets = totals.select(*parent_keys, inner_level, offset.alias("_offset"))
    if not outer_levels:
        return offsets
    base_offsets = _block_offsets(totals, group, outer_levels).withColumnRenamed(
        "_offset", "_base"
    )
    return offsets.join(base_offsets, parent_keys).select(
        *parent_keys, inner_level, (F.col("_offset") + F.col("_base")).alias("_offset")
    )
