"""Spark session configuration required by the jobs."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

_PLAN_SETTINGS = {
    # Rows are often joined and then grouped on the same file key. By default, AQE does not
    # split skewed join partitions in that case, to avoid an extra shuffle for the aggregation.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join to avoid sorting when every partition of one side is this small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Parsing and stemming cost far more than reading, so even a small table is worth splitting.
    "spark.sql.files.openCostInBytes": "1m",
    # Spark sizes partitions by compressed bytes, and transactions are about 20x larger in
    # memory than in Parquet. With the defaults, a single task would hold gigabytes.
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}

_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the library's defaults, overridden by `settings`."""
    builder = SparkSession.builder.appName("ledgerloom")
    return tune_plans(
        builder.config(map={**_DEFAULTS, **(settings or {})}).getOrCreate()
    )


def tune_plans(spark: SparkSession) -> SparkSession:
    """Apply the partitioning and join settings, without overriding user-configured values."""
    for key, value in _PLAN_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def temporary_setting(
    spark: SparkSession, key: str, value: str | int
) -> Iterator[None]:
    """Override a session setting within the context and restore it on exit."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


def halve_partition_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that halves the advisory shuffle partition size."""
    key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    parse_bytes = (
        spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    )
    return temporary_setting(spark, key, (parse_bytes(spark.conf.get(key)) + 1) // 2)
