"""Test helpers for measuring partition skew and shuffle volume."""

from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def get_max_task_row_fraction(df: DataFrame) -> float:
    """Return the largest fraction of rows produced by a single task."""
    partition_ids = [row[0] for row in df.select(F.spark_partition_id(), "*").collect()]
    return max(map(partition_ids.count, set(partition_ids))) / len(partition_ids)


def measure_max_shuffle_rows(spark, job: Callable[[], DataFrame]) -> tuple[list, int]:
    """Run the job and return its rows and largest shuffle row count, including checkpoint plans."""
    rows, nodes = collect_executed_plan_nodes(spark, job)
    return rows, max(get_node_row_counts(nodes, "Exchange"), default=0)


def collect_executed_plan_nodes(
    spark, job: Callable[[], DataFrame]
) -> tuple[list, list]:
    """Run the job and return its rows and the executed plan nodes of its result and checkpoints."""
    captured_dfs = []
    df_class = type(spark.range(0))
    original_checkpoint = df_class.checkpoint
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            df_class,
            "checkpoint",
            lambda df: captured_dfs.append(df) or original_checkpoint(df),
        )
        captured_dfs.append(job())
    rows = captured_dfs[-1].collect()
    plans = [df._jdf.queryExecution().executedPlan() for df in captured_dfs]
    return rows, [node for plan in plans for node in _flatten_plan(plan)]


def get_node_row_counts(nodes: list, node_name: str) -> list[int]:
    """Return each matching node's output row count, or shuffle records written for `Exchange`."""
    metric = "shuffleRecordsWritten" if node_name == "Exchange" else "numOutputRows"
    return [
        node.metrics().apply(metric).value()
        for node in nodes
        if node.nodeName() == node_name
    ]


def _flatten_plan(plan) -> list:
    node_name = plan.nodeName()
    if node_name == "AdaptiveSparkPlan":
        return _flatten_plan(plan.executedPlan())
    if node_name.endswith("QueryStage"):
        return _flatten_plan(plan.plan())
    children = plan.children()
    return [
        plan,
        *(
            node
            for i in range(children.size())
            for node in _flatten_plan(children.apply(i))
        ),
    ]
