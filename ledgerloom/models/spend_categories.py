"""Classify transactions into spending categories by description and amount.

The naive Bayes model is stored as a table of counts so that it scales to any number of labels
and words. Each distinct term set is scored once by joining against that table.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.text import (
    ENGLISH_STOP_WORDS,
    normalize_description,
    extract_payee,
    split_words,
)
from ledgerloom.models.features import tagged_feature
from ledgerloom.plans import staging
from ledgerloom.plans.staging import (
    broadcast_if_small,
    materialize,
    stage,
    get_partition_count,
)

# Additive smoothing: the pseudocount per label and word, and the assumed vocabulary size.
_SMOOTHING = 0.01
_VOCABULARY_SIZE = 1 << 16


def predict_spend_categories(
    statement_rows: DataFrame,
    cut_off: date,
    stop_words: Collection[str] = ENGLISH_STOP_WORDS,
) -> DataFrame:
    """Train on labelled rows before `cut_off` and return the rest with a `predicted_category`.

    Predicts the most likely label among those seen with at least one of the row's terms,
    falling back to the most frequent label.
    """
    features = stage(_with_terms(statement_rows, stop_words))
    is_training = F.col("spend_category").isNotNull() & (F.col("txn_date") < cut_off)
    scoring_rows = features.filter(~F.coalesce(is_training, F.lit(False)))
    label = F.col("spend_category").alias("label")
    examples = materialize(features.filter(is_training).groupBy(label, "terms").count())
    label_stats = examples.groupBy("label").agg(
        F.sum("count").alias("rows"),
        F.sum(F.col("count") * F.size(_words())).alias("words"),
    )
    label_stats = materialize(label_stats)
    majority_class = label_stats.orderBy(F.desc("rows"), "label").first()
    predictions = _predict_labels(
        stage(scoring_rows.select("terms").distinct()), examples, label_stats
    )
    predicted_label = F.coalesce(
        "label", F.lit(majority_class.label if majority_class else None)
    )
    return scoring_rows.join(predictions, "terms", "left").select(
        *statement_rows.columns, predicted_label.alias("predicted_category")
    )


def _predict_labels(
    term_sets: DataFrame, examples: DataFrame, label_stats: DataFrame
) -> DataFrame:
    label_count = label_stats.count()
    unseen_word_log_prob = -F.log(F.col("words") / _SMOOTHING + _VOCABULARY_SIZE)
    score = F.round(
        F.log("rows") + F.size(_words()) * unseen_word_log_prob + F.col("gain"), 9
    )
    return (
        _compute_label_gains(term_sets, examples, label_count)
        .groupBy("terms", "label")
        .agg(F.sum("gain").alias("gain"))
        .join(broadcast_if_small(label_stats, label_count), "label")
        .groupBy("terms")
        .agg(F.min(F.struct(-score, "label"))["label"].alias("label"))
    )


def _compute_label_gains(
    term_sets: DataFrame, examples: DataFrame, label_count: int
) -> DataFrame:
    """Compute the log-likelihood `gain` per `label` for each word, partitioned by `terms`.

    Common words occur with every label, so the words with the most labels are broadcast to
    defer row fan-out until after the last shuffle. The remaining words are joined before it.
    """
    word = F.explode(_words()).alias("word")
    model = materialize(
        examples.select("label", word, "count")
        .groupBy("label", "word")
        .agg(F.log1p(F.sum("count") / _SMOOTHING).alias("gain"))
        .groupBy("word")
        .agg(F.collect_list(F.struct("label", "gain")).alias("gains"))
    )
    max_broadcast_words = staging.MAX_BROADCAST_ROWS // max(label_count, 1)
    common_words = F.broadcast(
        materialize(
            model.orderBy(F.size("gains").desc(), "word").limit(max_broadcast_words)
        )
    )
    term_words = term_sets.select("terms", word)
    rare_word_gains = term_words.join(common_words, "word", "left_anti").join(
        model, "word"
    )
    return (
        term_words.join(common_words, "word", "left_semi")
        .unionByName(rare_word_gains, allowMissingColumns=True)
        .repartition(
            get_partition_count(term_words.sparkSession, term_sets.count()), "terms"
        )
        .join(common_words.withColumnRenamed("gains", "common_gains"), "word", "left")
        .select("terms", F.inline(F.coalesce("gains", "common_gains")))
    )


def _with_terms(df: DataFrame, stop_words: Collection[str]) -> DataFrame:
    """Add `terms`: the payee's words plus a token for the amount's sign and log2 magnitude."""
    amount = F.nanvl("amount", F.lit(None))
    magnitude = F.least(F.log2(F.abs(amount) + 1), F.lit(64))
    payee = extract_payee(normalize_description(F.col("description"), stop_words))
    return df.withColumn(
        "terms",
        F.concat_ws(" ", payee, tagged_feature("amount", F.signum(amount), magnitude)),
    )


def _words() -> Column:
    return F.array_distinct(split_words(F.col("terms")))
