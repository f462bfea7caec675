"""Synthetic test documents: random words, near-duplicates and edge cases."""

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.plans.staging import local_table

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "address carried digest draw fields findings key label plan row runs set size tie token"
).split()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(rng: random.Random, count: int, vocabulary: int = 5000) -> list[str]:
    """Generate synthetic words of varying length, some with non-ASCII characters."""
    templates = ("w{}", "W{}", "é{}中", "longer-than-sixteen-bytes-{}")
    return [templates[n % 4].format(n) for n in rng.choices(range(vocabulary), k=count)]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of `words` with random substitutions, insertions and deletions."""
    words = list(words)
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = random_words(rng, rng.randint(0, 1))
    return words


def edge_case_documents() -> list[tuple]:
    """Return rows covering nulls, blanks, duplicate rows/IDs, special characters and long texts."""
    rng = random.Random(0)
    passage = " ".join(random_words(rng, 60))
    long_doc_words = random_words(rng, 120_000)
    return [
        (-1, None),
        (-2, ""),
        (-3, " \t\r\n\v\f"),
        (None, None),
        (None, passage),
        (None, "no id"),
        (-4, passage),
        (-4, passage),
        (-5, "one id"),
        (-5, "for two different texts"),
        (-6, "one"),
        (-7, " ONE\n"),
        (-8, "no\u00a0break nul\x00 \x1c É é 😀 " + "x" * 70 + " " + "x" * 69 + "y"),
        (-9, " ".join(long_doc_words)),
        (-10, "\n".join(long_doc_words[:-500])),
    ]


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Build a multi-partition DataFrame with extra columns to test for name collisions."""
    df = local_table(
        spark, rows, f"doc_id long, text string{extra_schema}"
    ).repartition(3)
    return df.withColumns(
        {name: F.lit(f"my {name}") for name in CONFLICTING_COLUMN_NAMES}
    )


def sorted_rows(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )


def assert_keeps_extra_columns(result: DataFrame) -> None:
    extra_columns_df = result.select(*CONFLICTING_COLUMN_NAMES).distinct()
    assert sorted_rows(extra_columns_df) == [
        tuple(f"my {name}" for name in CONFLICTING_COLUMN_NAMES)
    ]
