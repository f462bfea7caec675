"""Readers for the input tables, which are stored as Parquet in a single folder."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.filesystem import escape_glob_path
from ledgerloom.schemas import TABLE_SCHEMAS
from ledgerloom.session import tune_plans

MAX_STOP_WORDS = 100_000


class Tables:
    """Reads `<folder>/<name>.parquet` (a file or folder of part files) with its declared schema."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = tune_plans(spark)
        self._folder = escape_glob_path(str(folder))

    def __getitem__(self, name: str) -> DataFrame:
        reader = self._spark.read.schema(TABLE_SCHEMAS[name])
        return reader.parquet(f"{self._folder}/{name}.parquet")

    def stream(self, name: str, bytes_per_batch: int = 64 << 30) -> DataFrame:
        """Read the table as a stream that picks up new part files."""
        reader = self._spark.readStream.schema(TABLE_SCHEMAS[name])
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
        # The streaming file source only accepts a single file if its path is a glob pattern.
        return reader.parquet(f"{self._folder}/{{{name}}}.parquet")

    @cached_property
    def stop_words(self) -> frozenset[str]:
        """The stop words. Their count is limited because they are embedded in the query plan."""
        rows = self["stop_words"].limit(MAX_STOP_WORDS + 1).collect()
        if len(rows) > MAX_STOP_WORDS:
            raise ValueError(f"a stop list may hold at most {MAX_STOP_WORDS} words")
        return frozenset(row.word for row in rows)
