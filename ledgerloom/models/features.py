"""String feature tokens for count-based models."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def tagged_feature(tag: str, *values: Column) -> Column:
    """Build a token like `size:-1:4` that cannot collide with a word; null if any value is null."""
    parts = [
        part
        for value in values
        for part in (F.lit(":"), value.cast("int").cast("string"))
    ]
    return F.concat(F.lit(tag), *parts)
