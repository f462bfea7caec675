"""Tests that larger inputs increase the partition count rather than the partition size."""

from pyspark.sql import functions as F

from ledgerloom.session import tune_plans
from ledgerloom.sources.tables import Tables


def generate_incompressible_rows(session):
    """Generate about 60 MB of synthetic, incompressible descriptions."""
    random_text = F.concat(
        *(F.sha2(F.concat(F.lit(f"{n}:"), "id"), 512) for n in range(8))
    )
    return session.range(0, 60_000, 1, 8).select(random_text.alias("description"))


def test_large_scan_uses_multiple_partitions_on_single_core(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", 1)
    generate_incompressible_rows(session).write.parquet(
        str(tmp_path / "ledger_rows.parquet")
    )
    assert Tables(session, tmp_path)["ledger_rows"].rdd.getNumPartitions() >= 4


def test_large_shuffle_is_not_coalesced_into_single_partition(spark):
    session = tune_plans(spark.newSession())
    session.conf.set("spark.sql.adaptive.coalescePartitions.parallelismFirst", False)
    assert generate_incompressible_rows(session).distinct().rdd.getNumPartitions() >= 4
