"""A distributed count-min sketch that scales with the data and is never collected to one node.

Based on Cormode and Muthukrishnan, "An improved data stream summary" (2005). An item's hash
selects one of many small shards and one counter in each row of that shard. Each partition builds
a sparse sketch holding only the counters it increments, split into one partial sketch per shard.
A shard's partial sketches are shuffled to a single task, which sums them and computes estimates.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ledgerloom.llm.arrays import to_list_array, from_list_array
from ledgerloom.llm.words import splitmix64_finalize

# Four counters per item in each of three rows gives a 1% false positive rate for unique items.
_COUNTERS_PER_ITEM = 4

_CELL_BITS = 16


@dataclass(frozen=True)
class CountMin:
    """A sketch of `shards` shards, each `depth` rows (max 4) by `width` counters (max 65,536)."""

    shards: int
    depth: int = 3
    width: int = 1 << _CELL_BITS

    def __post_init__(self):
        if (
            self.shards < 1
            or not 1 <= self.depth <= 4
            or not 1 <= self.width <= 1 << _CELL_BITS
        ):
            raise ValueError(f"no such sketch: {self}")

    @classmethod
    def sized_for(cls, expected_items: float) -> "CountMin":
        """Create a sketch sized for the expected number of items."""
        return cls(max(1, math.ceil(expected_items * _COUNTERS_PER_ITEM / cls.width)))

    @staticmethod
    def piece_schema(location_type: str) -> str:
        """Return the schema of the partial sketches built by `pieces`."""
        return f"shard long, cells array<short>, counts array<byte>, places array<{location_type}>"

    def pieces(self, hashes: np.ndarray, locations: pa.StructArray) -> pa.RecordBatch:
        """Build per-shard partial sketches from the hash and location of each item occurrence.

        Counts are capped at 2. Only an item's first occurrence is routed to the item's shard.
        Later occurrences are known duplicates, so they get a count of 0 and are salted across
        shards to prevent skew from frequent items.
        """
        _, first_indices, frequencies = np.unique(
            hashes, return_index=True, return_counts=True
        )
        counts = np.zeros(len(hashes), np.int8)
        counts[first_indices] = np.minimum(frequencies, 2)
        salts = np.where(counts, 0, np.arange(len(hashes))).astype(np.uint64)
        shard_ids = (
            splitmix64_finalize(hashes + salts) % np.uint64(self.shards)
        ).astype(np.int64)

        order = np.argsort(shard_ids, kind="stable")
        unique_shard_ids, starts = np.unique(shard_ids[order], return_index=True)
        offsets = np.append(starts, len(order))
        cells = hashes[order].view(np.int16).reshape(-1, 4)[:, : self.depth]
        return pa.record_batch(
            {
                "shard": unique_shard_ids,
                "cells": to_list_array(offsets * self.depth, cells.ravel()),
                "counts": to_list_array(offsets, counts[order]),
                "places": to_list_array(offsets, locations.take(order)),
            }
        )

    def repeated_places(self, partial_sketches_df: DataFrame) -> DataFrame:
        """Merge partial sketches and return the locations of items estimated to occur 2+ times.

        The sketch never underestimates, so the result includes every occurrence of every
        duplicated item.
        """

        def merge_shard(shard: pa.Table) -> pa.Table:
            counts = from_list_array(shard["counts"])[1]
            cells = (
                from_list_array(shard["cells"])[1].view(np.uint16).astype(np.int64)
                % self.width
            )
            rows = cells.reshape(-1, self.depth).T
            estimates = np.min([np.bincount(row, counts)[row] for row in rows], axis=0)
            locations = pc.list_flatten(shard["places"]).combine_chunks()
            return pa.Table.from_struct_array(
                locations.filter((estimates >= 2) | (counts == 0))
            )

        location_type = partial_sketches_df.schema["places"].dataType.elementType
        return partial_sketches_df.groupBy("shard").applyInArrow(
            merge_shard, location_type
        )
