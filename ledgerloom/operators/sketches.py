"""Approximate overlap and distinct counts of match keys using bounded-size sketches.

Every sketch is a mergeable aggregate that ignores duplicates, so the rows are read once and
only the sketches are shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.statements import key_digest
from ledgerloom.plans.copies import expand_copies, originals
from ledgerloom.plans.set_joins import PAIR, rename_for_side, join_to_both_sides
from ledgerloom.plans.staging import materialize
from ledgerloom.plans.tiles import tiled_join

HOT_BUCKET_THRESHOLD = 16

# A theta sketch retains 2^10 hashes (8 KB), so the overlap is exact for small statements
# and has a standard error of at most 1.6 percentage points for large ones.
_THETA_BITS = 10

# 2^14 HyperLogLog registers give a standard error of 0.8 percent.
_HLL_BITS = 14


def build_statement_sketches(transactions: DataFrame) -> DataFrame:
    """Build a theta `sketch` of the match keys of each non-empty statement."""
    key_hashes = transactions.select("file_id", _key_hash())
    return key_hashes.groupBy("file_id").agg(_theta_sketch().alias("sketch"))


def estimate_scores(candidate_pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """Compute each comparison's `estimated_pct` using only `build_statement_sketches` output."""
    pairs = candidate_pairs.select(*PAIR).distinct()
    pair_sketches = join_to_both_sides(
        pairs, sketches.withColumnRenamed("file_id", "set_id")
    )
    estimates = pair_sketches.select(*PAIR, _estimated_percent().alias("estimated_pct"))
    return candidate_pairs.join(estimates, PAIR).select(
        "search_id", "file_id", "estimated_pct"
    )


def find_near_duplicates(
    transactions: DataFrame,
    min_percent: float = 65,
    band_count: int = 12,
    band_width: int = 4,
) -> DataFrame:
    """Find nearly all pairs of statements that overlap by 80 percent or more.

    MinHash LSH generates candidate pairs. Default recall is 99.8 percent at 80 percent overlap,
    even in hot buckets. Larger archives need more and wider bands. Pairs estimated below
    `min_percent` are dropped. Statements with identical sketches share one representative in
    the band join.
    """
    seeds = range((band_count + _extra_band_count(band_count, band_width)) * band_width)
    min_hashes = [F.min(F.xxhash64(F.lit(seed), "key_hash")) for seed in seeds]
    extra_start = band_count * band_width
    hash_groups = [
        min_hashes[band:extra_start:band_count] for band in range(band_count)
    ]
    hash_groups += [
        min_hashes[seed : seed + band_width] for seed in seeds[extra_start::band_width]
    ]
    bands = F.array(*(F.xxhash64(*group) for group in hash_groups))
    sketches = materialize(
        transactions.select(F.col("file_id").alias("set_id"), _key_hash())
        .groupBy("set_id")
        .agg(bands.alias("bands"), _theta_sketch().alias("sketch"))
        .withColumn("print", F.md5("sketch"))
    )
    canonical_ids = sketches.groupBy("print").agg(F.min("set_id").alias("original_id"))
    id_mapping = materialize(
        sketches.join(canonical_ids, "print").select("set_id", "original_id")
    )

    pairs = find_band_collisions(
        sketches.join(originals(id_mapping), "set_id")
    ).distinct()
    similar_pairs = (
        join_to_both_sides(pairs, sketches.select("set_id", "sketch"))
        .select(*PAIR, _estimated_percent().alias("estimated_pct"))
        .filter(F.col("estimated_pct") >= min_percent)
    )
    self_pairs = originals(id_mapping).select("set_id", "set_id", F.lit(100.0))
    return expand_copies(similar_pairs.union(self_pairs), id_mapping).select(
        F.col("low_id").alias("file_a"),
        F.col("high_id").alias("file_b"),
        "estimated_pct",
    )


def find_band_collisions(signatures: DataFrame) -> DataFrame:
    """Return a pair of sets for each LSH bucket collision between their `bands`.

    Common fees make unrelated statements collide in a band. When more than
    `HOT_BUCKET_THRESHOLD` sets share one, a second band must also match.
    `find_near_duplicates` adds extra bands to compensate for the lost recall.
    """
    band_rows = signatures.select("set_id", "bands", F.explode("bands").alias("band"))
    collisions = band_rows.groupBy("band").count().filter(F.col("count") > 1)
    band = F.col("band")
    sub_buckets = F.transform(
        F.array_remove("bands", band), lambda other: F.xxhash64(band, other)
    )
    buckets = F.when(F.col("count") > HOT_BUCKET_THRESHOLD, sub_buckets).otherwise(
        F.array(band)
    )
    entries = band_rows.join(collisions, "band").select(
        "set_id", F.explode(buckets).alias("bucket")
    )
    entries = materialize(entries)
    left, right = (
        rename_for_side(entries, side, "bucket") for side in ("left", "right")
    )
    return (
        tiled_join(left, right, ["bucket"]).filter("left_id < right_id").select(*PAIR)
    )


def distinct_keys_by_month(transactions: DataFrame) -> DataFrame:
    """Count rows exactly and estimate distinct match keys per month, for 'undated' and for 'all'.

    Each key belongs to one month, so the monthly estimates sum to the overall estimate.
    """
    monthly_counts = materialize(
        transactions.select(F.trunc("txn_date", "month").alias("month"), _key_hash())
        .groupBy("month")
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_estimate(F.hll_sketch_agg("key_hash", _HLL_BITS)).alias(
                "distinct_keys"
            ),
        )
    )
    label = F.coalesce(F.date_format("month", "yyyy-MM"), F.lit("undated"))
    count_cols = ["row_count", "distinct_keys"]
    totals = monthly_counts.select(
        F.lit("all"), *(F.coalesce(F.sum(name), F.lit(0)) for name in count_cols)
    )
    return monthly_counts.select(label.alias("month_label"), *count_cols).union(totals)


def _extra_band_count(band_count: int, band_width: int) -> int:
    """Count the extra bands needed to keep recall at 80 percent overlap when two must match."""
    p_match = 0.8**band_width
    p_miss, total = 1 - p_match, band_count + 1
    while p_miss**total + total * p_match * p_miss ** (total - 1) > p_miss**band_count:
        total += 1
    return total - band_count


def _key_hash() -> Column:
    return F.xxhash64(key_digest()).alias("key_hash")


def _theta_sketch() -> Column:
    return F.theta_sketch_agg("key_hash", _THETA_BITS)


def _estimated_percent() -> Column:
    # Size the union to hold both sketches, so both estimates are based on the same sample.
    union = F.theta_union("left_sketch", "right_sketch", _THETA_BITS + 2)
    intersection = F.theta_intersection("left_sketch", "right_sketch")
    jaccard = F.try_divide(
        F.theta_sketch_estimate(intersection), F.theta_sketch_estimate(union)
    )
    return F.coalesce(jaccard * 100, F.lit(0.0))
