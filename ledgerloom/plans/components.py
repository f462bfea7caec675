"""Connected components by randomised contraction.

Based on Boegeholz, Brand and Todor, "In-database connected component analysis" (2020). Each
iteration merges every node into the neighbour with the smallest hash. This shrinks the graph
by a constant factor regardless of its shape, so long chains converge in O(log n) iterations.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerloom.plans.staging import materialize

EDGES_PER_TASK = 200_000


def connected_components(
    nodes: DataFrame, edges: DataFrame, edges_per_task: int | None = None
) -> DataFrame:
    """Add `component` (the component's smallest node) and `component_size` to `nodes`.

    `nodes` has a unique `node` column, and `edges` has the endpoint columns `a` and `b`.
    The graph is contracted until at most `edges_per_task` edges remain, then a single task
    runs union-find on the remaining edges.
    """
    edges_per_task = EDGES_PER_TASK if edges_per_task is None else edges_per_task
    edges = _deduplicate_edges(edges)
    root_maps = []
    while edges.count() > edges_per_task:
        root_map = materialize(_select_roots(edges, seed=len(root_maps)))
        edges = _deduplicate_edges(
            _relabel(_relabel(edges, "a", root_map), "b", root_map)
        )
        root_maps.append(root_map)

    roots = _run_union_find(edges)
    for root_map in reversed(root_maps):
        roots = materialize(_relabel(root_map, "root", roots))

    labelled = materialize(
        _relabel(nodes.withColumn("root", F.col("node")), "root", roots)
    )
    components = labelled.groupBy("root").agg(
        F.min("node").alias("component"), F.count("*").alias("component_size")
    )
    return labelled.join(components, "root").drop("root")


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return materialize(ordered.filter(F.col("a") != F.col("b")).distinct())


def _select_roots(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = [
        F.struct(
            F.xxhash64(F.lit(seed), column).alias("rank"), F.col(column).alias("node")
        )
        for column in ("a", "b")
    ]
    return (
        edges.select(
            F.explode(F.array("a", "b")).alias("node"), F.least(*endpoints).alias("end")
        )
        .groupBy("node")
        .agg(F.min("end")["node"].alias("root"))
    )


def _relabel(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace the nodes in `column` with their roots, leaving unmapped nodes unchanged."""
    lookup = roots.select(F.col("node").alias(column), F.col("root").alias("_new"))
    return (
        df.join(lookup, column, "left")
        .withColumn(column, F.coalesce("_new", column))
        .drop("_new")
    )


def _run_union_find(edges: DataFrame) -> DataFrame:
    def union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parent = {}

        def find(node):
            while parent.setdefault(node, node) != node:
                parent[node] = parent[parent[node]]
                node = parent[node]
            return node

        for batch in batches:
            node_type = batch["a"].type
            for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
                parent[find(a)] = find(b)
        if parent:
            columns = {"node": list(parent), "root": [find(node) for node in parent]}
            yield pa.record_batch(
                {key: pa.array(columns[key], node_type) for key in columns}
            )

    spark_type = edges.schema["a"].dataType
    schema = StructType().add("node", spark_type).add("root", spark_type)
    return edges.coalesce(1).mapInArrow(union_find, schema)
