"""Payee analysis. A payee is a normalised description without branch and booking numbers."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.text import extract_payee
from ledgerloom.plans.components import connected_components
from ledgerloom.plans.staging import prevent_filter_pushdown, materialize

_MERGE_GROUPS = 512


def with_payee(transactions: DataFrame) -> DataFrame:
    """Add a `payee` column to normalised transactions and drop rows without a payee."""
    payee_rows = transactions.withColumn("payee", extract_payee(F.col("norm_text")))
    return prevent_filter_pushdown(payee_rows, "payee").filter(F.col("payee") != "")


def alias_groups(
    usable_files: DataFrame, transactions: DataFrame, min_cooccurrences: int
) -> DataFrame:
    """Group aliases of the same payee, such as a full name and a truncated one.

    Two payees co-occur when they are the only two for a folder, date and amount. Pairs that
    co-occur at least `min_cooccurrences` times form edges; each connected component is a group.
    """
    group_cols = ["folder", "txn_date", "amount"]
    occurrences = materialize(
        with_payee(transactions)
        .join(usable_files, "file_id")
        .select(*group_cols, "payee")
        .distinct()
    )
    edges = (
        occurrences.filter(F.col("txn_date").isNotNull() & (F.abs("amount") < math.inf))
        .groupBy(*group_cols)
        .agg(
            F.min("payee").alias("a"),
            F.max("payee").alias("b"),
            F.count("*").alias("payees"),
        )
        .filter(F.col("payees") == 2)
        .groupBy("a", "b")
        .count()
        .filter(F.col("count") >= min_cooccurrences)
    )
    nodes = occurrences.select(F.col("payee").alias("node")).distinct()
    return connected_components(nodes, edges).select(
        F.col("node").alias("payee"),
        F.col("component").alias("group_payee"),
        F.col("component_size").alias("group_size"),
    )


def frequent_payees(transactions: DataFrame, min_share: float) -> DataFrame:
    """Return every payee with at least `min_share` of the rows, and none with under half that.

    Each task emits one frequent-items sketch, so the payee rows are never shuffled, and the
    sketches are merged in two stages. They are sized to keep the estimation error below a
    quarter of `min_share`.
    """
    top_k, max_tracked = (F.lit(math.ceil(factor / min_share)) for factor in (2, 20))
    sketch = F.call_function("approx_top_k_accumulate", "payee", max_tracked)
    merged_sketch = F.call_function("approx_top_k_combine", "sketch", max_tracked)
    heavy_hitters = F.call_function("approx_top_k_estimate", merged_sketch, top_k)
    return (
        with_payee(transactions)
        .groupBy((F.spark_partition_id() % _MERGE_GROUPS).alias("merge_group"))
        .agg(sketch.alias("sketch"), F.count("*").alias("rows"))
        .groupBy(F.lit(True).alias("any_rows"))
        .agg(heavy_hitters.alias("heaviest"), F.sum("rows").alias("rows"))
        .select("rows", F.inline("heaviest"))
        .filter(F.col("count") >= F.col("rows") * 0.75 * min_share)
        .select(F.col("item").alias("payee"), F.col("count").alias("estimated_rows"))
    )
