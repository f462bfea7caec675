"""Mix sources to target weights with capped water-filling, using only DataFrame operations.

Each source is allocated a share of the budget proportional to its weight, up to an epoch cap.
The excess from capped sources is redistributed until no source exceeds its cap. All documents in
a source are then repeated once per full epoch. For the fractional epoch, documents are sampled in
a seeded order until the word count is closest to the target.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.documents import unique_column_name
from ledgerloom.plans.running import fraction_block, number_rows, running_sum
from ledgerloom.plans.staging import broadcast_if_small, local_table, materialize, stage

WeightFunction = Callable[[DataFrame], DataFrame]


def fixed_weights(weights: Mapping[str | None, float]) -> WeightFunction:
    """Assign the given weights by source name. Unlisted sources are treated as weight 0."""

    def add_weights(sources: DataFrame) -> DataFrame:
        lookup = local_table(
            sources.sparkSession, weights.items(), "name string, weight double"
        )
        return sources.join(
            lookup, F.col("source").eqNullSafe(F.col("name")), "left"
        ).drop("name")

    return add_weights


def round_robin_weights(weights: Sequence[float]) -> WeightFunction:
    """Assign weights round-robin to the sources, sorted by code point with nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        order = F.asc_nulls_last("source")
        partitioned = sources.repartitionByRange(order).withColumn(
            "range", F.spark_partition_id()
        )
        ranked = number_rows(
            materialize(partitioned), "rank", order=[order], blocks=[F.col("range")]
        )
        index = ((F.col("rank") - 1) % len(weights)).cast("int")
        return ranked.select(
            *sources.columns, F.lit(list(map(float, weights)))[index].alias("weight")
        )

    return add_weights


class SourceMix:
    """Resamples documents by `source` to a total of `budget` times the input word count.

    `weights` adds a `weight` column to a DataFrame of sources. Null is a valid source, and sources
    without a positive weight are not sampled. Each document appears at most ceil(`max_epochs`)
    times. If the caps make the budget unreachable, every source is sampled up to its cap.

    A document's size is its word count, split on ASCII whitespace, or 0 for null text. Its sampling
    hash depends only on `seed`, `doc_id` and `text`, so runs are deterministic and duplicate rows
    are sampled together. A source misses its target by at most half the size of one document,
    including its duplicates.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: WeightFunction,
        max_epochs: float,
        budget: float = 1.0,
        seed: int = 0,
    ):
        if max_epochs <= 0 or budget < 0:
            raise ValueError("max_epochs must be positive, and budget not negative")
        self._docs = docs
        self._draw = F.xxhash64(F.lit(seed), "doc_id", "text")
        size = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0))
        sampling_cols = size.cast("long").alias("size"), self._draw.alias("draw")
        self._sized = stage(docs.select("doc_id", "source", *sampling_cols))
        sources = self._sized.groupBy("source").agg(F.sum("size").alias("source_size"))
        targets = water_fill(materialize(weights(sources)), budget, max_epochs)
        self._plan = materialize(_plan_repetitions(self._sized, targets))

    def targets(self) -> DataFrame:
        """Return `source_size`, `weight` and `target` per `source`. Sizes are in words."""
        return self._plan.select("source", "source_size", "weight", "target")

    def allocation(self) -> DataFrame:
        """Return each row's `doc_id`, `size` and `copies`, with its source's size and target."""
        joined = self._with_plan(self._sized, "plan")
        copies = _num_copies(F.col("plan"), F.col("draw")).alias("copies")
        return joined.select(
            "doc_id", "source", "size", "plan.source_size", "plan.target", copies
        )

    def documents(self) -> DataFrame:
        """Return the mixed corpus with one row per sampled copy, preserving all columns."""
        plan_col = unique_column_name(self._docs, "plan")
        repeats = F.array_repeat(
            F.lit(0), _num_copies(F.col(plan_col), self._draw).cast("int")
        )
        return (
            self._with_plan(self._docs, plan_col)
            .withColumn(plan_col, F.explode(repeats))
            .drop(plan_col)
        )

    def _with_plan(self, df: DataFrame, plan_col: str) -> DataFrame:
        plan = broadcast_if_small(self._plan.select(F.struct("*").alias(plan_col)))
        return df.join(plan, F.col("source").eqNullSafe(F.col(plan_col)["source"]))


def water_fill(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add a `target` column based on `source_size` and `weight`. Runs one aggregation per pass."""
    weight = F.greatest(F.nanvl(F.col("weight").cast("double"), F.lit(0.0)), F.lit(0.0))
    cap = F.col("source_size") * float(max_epochs)
    level, prev_num_capped = 0.0, -1
    while True:
        is_capped = weight * level > cap
        total_words, num_capped, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, F.col("source_size")).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return sources.withColumns(
                {"weight": weight, "target": F.least(weight * level, cap)}
            )
        level = (budget * total_words - max_epochs * capped_words) / uncapped_weight
        prev_num_capped = num_capped


def _plan_repetitions(doc_sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Add each source's full `epochs` and `last_draw`, the hash cutoff for its fractional epoch."""
    key = F.struct("source")
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    targets = targets.withColumns({"key": key, "epochs": epochs})
    hash_sizes = doc_sizes.groupBy(key.alias("key"), "draw").agg(
        F.sum("size").alias("size")
    )
    blocks = [fraction_block(F.col("draw") / 2.0**64 + 0.5)]
    cumulative = running_sum(
        hash_sizes, F.col("size"), "end", group=["key"], order=["draw"], blocks=blocks
    )
    remainder = F.col("target") - F.col("epochs") * F.col("source_size")
    cutoffs = (
        cumulative.join(broadcast_if_small(targets), "key")
        .filter(F.col("end") - F.col("size") / 2 < remainder)
        .groupBy("key")
        .agg(F.max("draw").alias("last_draw"))
    )
    return targets.join(cutoffs, "key", "left").drop("key")


def _num_copies(plan: Column, sampling_hash: Column) -> Column:
    return plan["epochs"] + F.when(sampling_hash <= plan["last_draw"], 1).otherwise(0)
