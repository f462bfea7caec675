"""A cheap lower bound on the number of a set's shingles that occur in no candidate match.

Each set emits postings only for its lowest-hash shingles, and larger sets emit a smaller fraction.
A set *claims* a shingle only if every set of a compatible size would also have emitted it, so the
absence of other postings proves that no candidate contains it. A posting is a 64-bit integer that
packs the low bits of the shingle's token (the high bits select its bucket) with the tag of the
claiming set.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.arrays import to_list_array, from_list_array, slice_texts
from ledgerloom.llm.shingles import ShingleSets

# Each set samples the fraction of its shingles that a match may lack, plus this extra fraction
# and a fixed number that helps short texts. Smaller values would only loosen the bound.
_EXTRA_FRACTION = 0.12
_EXTRA_SHINGLES = 16

MAX_TAG_BITS = 38
_TOKEN_BITS_IN_BUCKET = 24
_TAG_FIELD = MAX_TAG_BITS + 1
_UNCLAIMED = 1 << MAX_TAG_BITS


def count_unshared(
    docs: DataFrame, width: int, min_percent: int, token_bits: int, tag_bits: int
) -> DataFrame:
    """Count the claimed shingles unique to each `tag` (truncated to `tag_bits`) as `unshared`.

    Shingles are identified by `token_bits` bits of their hash; collisions only lower the count.
    """
    sample = partial(
        _sample_postings, width=width, percent=min_percent, bits=(token_bits, tag_bits)
    )

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in (batch["text"] for batch in batches if len(batch)):
            samples = [sample(texts[chunk]) for chunk in slice_texts(texts)]
            yield _bucket_postings(
                *_merge_postings(*map(np.concatenate, zip(*samples)))
            )

    return (
        docs.select("text")
        .mapInArrow(emit_postings, "bucket long, postings array<long>")
        .groupBy("bucket")
        .applyInArrow(_count_unshared_in_bucket, "tag long, unshared long")
        .groupBy("tag")
        .agg(F.sum("unshared").alias("unshared"))
    )


def _sample_postings(
    texts: pa.Array, width: int, percent: int, bits: tuple[int, int]
) -> tuple[np.ndarray, np.ndarray]:
    def sample_fraction(sizes: np.ndarray) -> np.ndarray:
        return (
            1 - percent / 100 + _EXTRA_FRACTION + _EXTRA_SHINGLES / np.maximum(sizes, 1)
        )

    token_bits, tag_bits = bits
    sets = ShingleSets(texts, width)
    scaled_hashes = sets.shingles * 2.0**-64
    sampled = np.flatnonzero(
        scaled_hashes
        <= np.repeat(sample_fraction(sets.sizes * percent // 100), sets.sizes)
    )
    set_ids = sets.owners()[sampled]
    is_claimed = scaled_hashes[sampled] <= sample_fraction(sets.sizes)[set_ids]
    tags = sets.summaries().field("tag").to_numpy() % (1 << tag_bits)
    return sets.tokens(token_bits)[sampled], np.where(
        is_claimed, tags[set_ids], _UNCLAIMED
    )


def _merge_postings(
    tokens: np.ndarray, tags: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct tokens and their tags, with `_UNCLAIMED` where tags conflict."""
    order = np.argsort(tokens)
    tokens, tags = tokens[order], tags[order]
    starts = np.flatnonzero(np.diff(tokens, prepend=-1))
    min_tags, max_tags = (
        ufunc.reduceat(tags, starts) for ufunc in (np.minimum, np.maximum)
    )
    return tokens[starts], np.where(min_tags == max_tags, min_tags, _UNCLAIMED)


def _bucket_postings(tokens: np.ndarray, tags: np.ndarray) -> pa.RecordBatch:
    buckets, low_bits = np.divmod(tokens, 1 << _TOKEN_BITS_IN_BUCKET)
    starts = np.flatnonzero(np.diff(buckets, prepend=-1))
    postings = to_list_array(
        np.append(starts, len(tokens)), low_bits << _TAG_FIELD | tags
    )
    return pa.record_batch({"bucket": buckets[starts], "postings": postings})


def _count_unshared_in_bucket(bucket: pa.Table) -> pa.Table:
    _, tags = _merge_postings(
        *np.divmod(from_list_array(bucket["postings"])[1], 1 << _TAG_FIELD)
    )
    return pa.table(
        np.unique(tags[tags != _UNCLAIMED], return_counts=True), ["tag", "unshared"]
    )
