"""A content-addressed archive of WARC records.

`payloads` stores deduplicated payloads keyed by SHA-256. `headers` stores every record's exact
header bytes and its payload digest. Joining the two tables reconstructs the original records.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.filesystem import escape_glob_path
from ledgerloom.llm.warc import PAGE_ID_FIELD, get_header_field, sha256_digest
from ledgerloom.plans import staging


class ContentArchive:
    """An archive rooted at `folder`, which need not exist until records are stored."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def store(self, records_df: DataFrame) -> None:
        """Create the archive from rows with `header` and `payload`. Fail if it already exists.

        All rows are kept, including duplicates, along with any extra columns. Null headers and
        payloads are stored as empty bytes. Payloads sharing a digest are compared, and a hash
        collision raises an error. `headers` is written last, so its presence means the archive
        is complete.
        """
        extras_df = records_df.drop("header", "payload")
        header = F.coalesce("header", F.lit(b"")).alias("header")
        payload = F.coalesce("payload", F.lit(b"")).alias("payload")
        fields = F.struct(
            header, *(extras_df[index] for index in range(len(extras_df.columns)))
        )
        archive_df = records_df.select(fields.alias("fields"), payload)
        archive_df = archive_df.withColumn("digest", sha256_digest(F.col("payload")))
        self._write(
            _deduplicate_payloads(archive_df.select("digest", "payload")), "payloads"
        )
        self._write(archive_df.select("digest", "fields"), "headers")

    def payloads(self) -> DataFrame:
        """Return each distinct `payload` with its `digest`."""
        return self._read("payloads")

    def records(self) -> DataFrame:
        """Reconstruct the stored records. Reading a missing or corrupt payload raises an error."""
        joined_df = self._read("headers").join(self.payloads(), "digest", "left")
        digest_matches = sha256_digest(F.col("payload")) == F.col("digest")
        return joined_df.select(
            "fields.*", _validate_payload(digest_matches, "is missing or damaged")
        )

    def _write(self, df: DataFrame, table: str) -> None:
        df.write.parquet(f"{self._folder}/{table}", compression="zstd")

    def _read(self, table: str) -> DataFrame:
        return self._spark.read.parquet(escape_glob_path(f"{self._folder}/{table}"))


def build_catalog(records_df: DataFrame) -> DataFrame:
    """Build a catalog with one row per record.

    The columns are `page_id`, `payload_bytes`, `payload_digest`, `record_type` and `refers_to`.
    A revisit record takes its payload size and SHA-1 from the referenced record, and `refers_to`
    is that record's page id. All three are null if the referenced record is missing.
    """
    metadata_df = staging.stage(
        records_df.select(
            get_header_field("WARC-Record-ID").alias("record_id"),
            get_header_field("WARC-Refers-To").alias("original_id"),
            get_header_field("WARC-Type").alias("record_type"),
            F.struct(
                get_header_field(PAGE_ID_FIELD).try_cast("long").alias("page_id"),
                F.length("payload").cast("long").alias("payload_bytes"),
                F.sha1("payload").alias("payload_digest"),
            ).alias("own"),
        )
    )
    originals_df = metadata_df.groupBy(F.col("record_id").alias("original_id")).agg(
        F.max("own").alias("original")
    )
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    revisits_df = metadata_df.filter(is_revisit).join(
        originals_df, "original_id", "left"
    )
    resolved_df = revisits_df.select(
        "own.page_id",
        "original.payload_bytes",
        "original.payload_digest",
        "record_type",
        F.col("original.page_id").alias("refers_to"),
    )
    non_revisits_df = metadata_df.filter(~is_revisit).select("own.*", "record_type")
    return resolved_df.unionByName(non_revisits_df, allowMissingColumns=True)


def _deduplicate_payloads(payloads_df: DataFrame) -> DataFrame:
    """Deduplicate by digest. If few digests are duplicated, unique payloads are not shuffled."""
    duplicate_keys_df = (
        payloads_df.groupBy("digest")
        .count()
        .filter(F.col("count") > 1)
        .select("digest")
    )
    duplicate_keys_df = staging.materialize(duplicate_keys_df)
    if duplicate_keys_df.count() > staging.MAX_BROADCAST_ROWS:
        return _merge_duplicates(payloads_df)
    duplicates_df = payloads_df.join(
        F.broadcast(duplicate_keys_df), "digest", "left_semi"
    )
    return payloads_df.join(
        F.broadcast(duplicate_keys_df), "digest", "left_anti"
    ).union(_merge_duplicates(duplicates_df))


def _merge_duplicates(payloads_df: DataFrame) -> DataFrame:
    min_max_df = payloads_df.groupBy("digest").agg(
        F.min("payload").alias("payload"), F.max("payload").alias("greatest")
    )
    all_equal = F.col("payload") == F.col("greatest")
    return min_max_df.select(
        "digest", _validate_payload(all_equal, "stands for different bytes")
    )


def _validate_payload(condition: Column, error_reason: str) -> Column:
    message = F.concat(
        F.lit("payload "), F.lower(F.hex("digest")), F.lit(f" {error_reason}")
    )
    return (
        F.when(condition, F.col("payload"))
        .otherwise(F.raise_error(message))
        .alias("payload")
    )
