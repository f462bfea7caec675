"""Corpus tables, stored as Parquet in a single folder.

documents       doc_id, text, source
labels          doc_id, quality, toxic
benchmark       item_id, text
embeddings      vec_id, embedding
pages           page_id, url, html
conversations   conv_id, turn, role, text
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.filesystem import escape_glob_path
from ledgerloom.session import tune_plans


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read `<folder>/<name>.parquet`, either a single file or a directory of part files."""
    return tune_plans(spark).read.parquet(escape_glob_path(f"{folder}/{name}.parquet"))


@dataclass(frozen=True)
class HoldOut:
    """A split of documents into `folds` folds, holding out `fold` to evaluate a `label` model."""

    label: str
    folds: int
    fold: int

    def is_held_out(self) -> Column:
        """Check whether the CRC-32 of `doc_id` as a string maps to `fold`. False for null ids."""
        return (F.crc32(F.col("doc_id").cast("string")) % self.folds).eqNullSafe(
            self.fold
        )

    def training_labels(self, spark: SparkSession, folder: str) -> DataFrame:
        """Return `doc_id` and `label` for the labelled documents in the training folds."""
        labels = read_table(spark, folder, "labels").filter(~self.is_held_out())
        return labels.select("doc_id", F.col(self.label).alias("label"))
