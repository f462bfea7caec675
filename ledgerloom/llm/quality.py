"""A quality classifier using regularized quadratic discriminant analysis on text statistics.

Based on Friedman, "Regularized discriminant analysis" (1989). Good and poor documents are each
modeled as a Gaussian. Good text clusters tightly while poor text varies in many directions, which
per-class covariances capture and a linear decision boundary cannot.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.arrays import (
    to_list_array,
    from_list_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    segment_sums,
)
from ledgerloom.llm.documents import get_consistent_labels, apply_text_udf
from ledgerloom.llm.logistic import sigmoid
from ledgerloom.llm.words import Words, deduplicate_segments, window_hashes

# Character classes whose relative frequencies are used as features.
CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "punctuation": ".,;:'\"-()",
    "exclamations": "!?",
    "symbols": "#$%&*+/<=>@[\\]^_`{}~",
    "bars": "|",
    "line_breaks": "\n",
}
STATISTICS = (
    "length",
    "word_length",
    "short_words",
    "repeated_words",
    "stutters",
    "repeated_phrases",
    *CHARACTER_CLASSES,
)

# Ratios are smoothed as if each text were padded with this much clean text, so that a few unusual
# characters do not dominate a short text's score.
_PADDING_WORDS = 10
_PADDING_BYTES = 60

_BYTE_TO_CLASS = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(CHARACTER_CLASSES.values(), 1)
            if char in chars
        ),
        0,
    )
    for char in map(chr, range(256))
)


@dataclass(frozen=True)
class Gaussian:
    """A class distribution. `whitener` is the covariance's precomputed inverse Cholesky factor."""

    mean: np.ndarray
    whitener: np.ndarray
    log_weight: float

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray, prior: float) -> "Gaussian":
        factor = np.linalg.cholesky(covariance)
        return cls(
            mean, np.linalg.inv(factor), np.log(prior) - np.log(factor.diagonal()).sum()
        )

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return log(prior * density), up to a constant shared by all classes."""
        mahalanobis = np.square((features - self.mean) @ self.whitener.T).sum(axis=1)
        return self.log_weight - mahalanobis / 2


@dataclass(frozen=True)
class QualityModel:
    """A binary quality classifier fitted by `fit_quality_model`."""

    poor: Gaussian
    good: Gaussian

    def probabilities(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is good quality."""
        features = compute_text_statistics(texts)
        return pa.array(
            sigmoid(self.good.log_density(features) - self.poor.log_density(features))
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a `score` column in [0, 1]. Null text is scored as an empty string."""
        return docs.withColumn(
            "score", apply_text_udf(self.probabilities, "double", "text")
        )


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, pooling: float = 0.1, shrinkage: float = 0.1
) -> QualityModel:
    """Fit the model on `docs` joined to `labels` by `doc_id`. `label` is 1 (good) or 0 (poor).

    Each class covariance is shrunk by `pooling` toward the mean of the two, then by `shrinkage`
    toward the diagonal of overall variances, which keeps it invertible at any sample size.

    Null and conflicting labels are ignored. Labels are deduplicated, but documents are not. If
    either class has no documents, every text is scored with the smoothed prior of the good class.
    """
    if not (0 <= pooling <= 1 and 0 < shrinkage <= 1):
        raise ValueError(
            "pooling must be from 0 to 1, and shrinkage above 0 and up to 1"
        )
    features = docs.select(
        "doc_id",
        apply_text_udf(_to_feature_vectors, "array<double>", "text").alias("point"),
    )
    labeled = features.join(get_consistent_labels(labels), "doc_id").select(
        "label", "point"
    )
    partial_sums = labeled.mapInArrow(
        _partial_moments, "cell long, value double"
    ).groupBy("cell")
    size = len(STATISTICS) + 1
    moments = np.zeros((2, size, size))
    for flat_index, value in partial_sums.agg(F.sum("value")).collect():
        moments.flat[flat_index] = value

    counts = moments[:, 0, 0]
    priors = (counts + 1) / (counts.sum() + 2)
    total_moments = moments.sum(axis=0)
    means, covariances = zip(
        *map(_mean_and_covariance, moments if counts.all() else [total_moments] * 2)
    )
    pooled = np.mean(covariances, axis=0)
    target = np.diag(
        np.maximum(_mean_and_covariance(total_moments)[1].diagonal(), 1e-4)
    )
    regularized = [
        (1 - shrinkage) * ((1 - pooling) * covariance + pooling * pooled)
        + shrinkage * target
        for covariance in covariances
    ]
    return QualityModel(*map(Gaussian.of, means, regularized, priors))


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute `STATISTICS` for each full text, as log lengths and arcsine-square-root ratios."""
    words = Words(texts)
    hashes = words.hashes()
    lengths = words.ends - words.starts
    padded_words = words.counts + _PADDING_WORDS

    def count_duplicate_ngrams(width: int) -> np.ndarray:
        offsets = lengths_to_offsets(np.maximum(words.counts - width + 1, 0))
        ngrams = window_hashes(hashes, width)[words.window_starts(width)]
        return np.diff(offsets - deduplicate_segments(offsets, ngrams)[0])

    bigram_starts = words.window_starts(2)
    repeat_text_ids = words.owners[
        bigram_starts[hashes[bigram_starts] == hashes[bigram_starts + 1]]
    ]
    word_counts = [
        segment_sums(lengths <= 3, words.offsets) + 0.4 * _PADDING_WORDS,
        count_duplicate_ngrams(1),
        np.bincount(repeat_text_ids, minlength=len(texts)),
        count_duplicate_ngrams(3),
    ]

    num_classes = len(CHARACTER_CLASSES) + 1
    byte_classes = np.frombuffer(words.data.translate(_BYTE_TO_CLASS), np.uint8)
    bins = offsets_to_segment_ids(words.text_offsets) * num_classes + byte_classes
    byte_counts = (
        np.bincount(bins, minlength=len(texts) * num_classes)
        .reshape(-1, num_classes)
        .T[1:]
    )
    padded_bytes = np.diff(words.text_offsets) + _PADDING_BYTES

    mean_word_length = (
        segment_sums(lengths, words.offsets) + 5 * _PADDING_WORDS
    ) / padded_words
    ratios = np.vstack([word_counts / padded_words, byte_counts / padded_bytes])
    return np.vstack(
        [np.log(padded_words), np.log(mean_word_length), np.arcsin(np.sqrt(ratios))]
    ).T


def _to_feature_vectors(texts: pa.Array) -> pa.ListArray:
    return to_list_array(
        np.arange(len(texts) + 1) * len(STATISTICS),
        compute_text_statistics(texts).ravel(),
    )


def _partial_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum outer products of (1, features) to get each class's count, sums and second moments."""
    size = len(STATISTICS) + 1
    moments = np.zeros((2, size, size))
    for batch in batches:
        features = from_list_array(batch["point"])[1].reshape(-1, size - 1)
        features = np.column_stack([np.ones(len(features)), features])
        for label in (0, 1):
            class_features = features[batch["label"].to_numpy() == label]
            moments[label] += class_features.T @ class_features
    yield pa.record_batch({"cell": np.arange(moments.size), "value": moments.ravel()})


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    moments = moments / max(moments[0, 0], 1)
    mean = moments[0, 1:]
    return mean, moments[1:, 1:] - np.outer(mean, mean)
