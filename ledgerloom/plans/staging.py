"""Helpers for checkpointing, broadcasting and partitioning intermediate results."""

import math
import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerloom.filesystem import escape_glob_path

MAX_BROADCAST_ROWS = 250_000
TASK_ROWS = 1 << 16

# Sorting or hashing this many transactions takes about 100 MB of memory per task.
MAX_HELD_ROWS = 1 << 19

_CHECKPOINT_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`, which every executor sees.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(_CHECKPOINT_SETTING, None)
        if checkpoint_dir is None and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {_CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="ledgerloom-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession) -> str:
    """Return a unique path in the checkpoint directory, for outputs with no explicit location."""
    return f"{shared_folder(spark)}/output-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory, so it survives executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame) -> DataFrame:
    """Like `materialize`, but for wide or large data: uses Parquet, a compact columnar format."""
    path = scratch_folder(df.sparkSession)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob_path(path))


def is_small(count: int) -> bool:
    """Return whether a narrow DataFrame with `count` rows is small enough to broadcast."""
    return count <= MAX_BROADCAST_ROWS


def broadcast_if_small(df: DataFrame, count: int | None = None) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if it is small; otherwise joins shuffle as usual.

    Spark cannot estimate the size of a materialized join, and would shuffle the other side
    without the hint. `df` is counted unless `count` is given.
    """
    count = df.count() if count is None else count
    return F.broadcast(df) if is_small(count) else df


def get_partition_count(spark: SparkSession, row_count: int = 0) -> int:
    """Return a partition count that uses all cores and averages at most `TASK_ROWS` rows each."""
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(
        configured,
        spark.sparkContext.defaultParallelism,
        math.ceil(row_count / TASK_ROWS),
    )


def required_shuffle_partitions(spark: SparkSession, row_count: int) -> int | None:
    """Return the partition count for shuffling `row_count` rows, or None if the session's suffices.

    Spark coalesces small shuffle partitions, but does not add more when all are too large.
    """
    num_tasks = math.ceil(row_count / MAX_HELD_ROWS)
    return (
        num_tasks
        if num_tasks > int(spark.conf.get("spark.sql.shuffle.partitions"))
        else None
    )


def repartition_across_cores(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by `keys` across all cores, ahead of a step with a high per-row cost.

    Spark sizes tasks by input volume, and would otherwise run that step in only a few tasks.
    """
    return df.repartition(get_partition_count(df.sparkSession), *keys)


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently, since small sequential steps underuse the cluster."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def local_table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame of job arguments, such as paths, via Arrow so Spark knows its size."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def prevent_filter_pushdown(df: DataFrame, *cols: str) -> DataFrame:
    """Prevent downstream filters on `cols` from recomputing those columns.

    Catalyst pushes a filter below a projection by inlining the projected expressions, which
    would parse or stem every row again. A generator acts as an optimization barrier.
    """
    other_cols = [name for name in df.columns if name not in cols]
    return df.select(*other_cols, F.inline(F.array(F.struct(*cols))))
