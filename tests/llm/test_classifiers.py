"""Tests for the quality and toxicity classifiers: holdout accuracy, model math and edge cases."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerloom.llm import queries
from ledgerloom.llm.label_model import fit_label_model
from ledgerloom.llm.quality import fit_quality_model, compute_text_statistics
from ledgerloom.llm.tables import read_table
from ledgerloom.llm.toxicity import fit_toxicity_model
from ledgerloom.llm.voters import LEXICONS
from ledgerloom.plans.staging import local_table
from tests.llm.corpora import (
    assert_keeps_extra_columns,
    documents,
    sorted_rows,
    edge_case_documents,
    random_words,
)

LABELS_SCHEMA = "doc_id long, label int"
CLASSIFIERS = [
    (queries.quality_scores, queries.QUALITY_HOLDOUT),
    (queries.toxicity_scores, queries.TOXICITY_HOLDOUT),
]


@pytest.mark.parametrize(("query", "hold_out"), CLASSIFIERS)
def test_holdout_recall_is_high_for_both_classes(spark, data_root, query, hold_out):
    data_dir = str(data_root / "sf0.1")
    labels_df = read_table(spark, data_dir, "labels")
    holdout_df = query(spark, data_dir).filter("held_out").join(labels_df, "doc_id")
    is_correct = (F.col("predicted") == F.col(hold_out.label)).cast("int")
    recalls = [
        row[1]
        for row in holdout_df.groupBy(hold_out.label).agg(F.avg(is_correct)).collect()
    ]
    assert len(recalls) == 2
    assert min(recalls) > 0.9
    assert max(recalls) > 0.99


@pytest.mark.parametrize(("query", "hold_out"), CLASSIFIERS)
def test_holdout_labels_do_not_leak_into_scores(
    spark, data_root, tmp_path, query, hold_out
):
    data_dir = data_root / "sf0.001"
    label = F.col(hold_out.label)
    flipped = F.when(hold_out.is_held_out(), 1 - label).otherwise(label)
    labels_df = read_table(spark, str(data_dir), "labels").withColumn(
        hold_out.label, flipped
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(data_dir / "documents.parquet")
    before, after = (
        sorted_rows(query(spark, str(path)).select("doc_id", F.round("score", 6)))
        for path in (data_dir, tmp_path)
    )
    assert before == after


@pytest.mark.parametrize("fit", [fit_quality_model, fit_toxicity_model])
@pytest.mark.parametrize(
    "labels",
    [
        [],
        [(-4, 1)],
        [(-1, 0), (-4, 1), (-4, 1), (-5, 0), (-5, 1), (-6, None), (None, 1)],
    ],
)
def test_scores_all_edge_case_documents(spark, fit, labels):
    docs_df = documents(spark, edge_case_documents())
    scored_df = fit(docs_df, local_table(spark, labels, LABELS_SCHEMA)).score(docs_df)
    scores = scored_df.select("doc_id", "score").collect()
    assert len(scores) == len(edge_case_documents())
    assert all(0 <= row.score <= 1 for row in scores)
    assert dict(scores)[-1] == dict(scores)[-2]
    assert_keeps_extra_columns(scored_df)


@pytest.mark.parametrize("fit", [fit_quality_model, fit_toxicity_model])
def test_handles_empty_input(spark, fit):
    docs_df = documents(spark, [])
    assert (
        fit(docs_df, local_table(spark, [(1, 1)], LABELS_SCHEMA))
        .score(docs_df)
        .collect()
        == []
    )


def test_quality_scores_match_regularized_gaussian_posteriors(spark):
    rng = random.Random(5)
    texts = [
        " ".join(random_words(rng, rng.randint(5, 80), 40 + 20 * (n % 2)))
        for n in range(90)
    ]
    classes = np.arange(90) % 2
    labels_df = local_table(spark, enumerate(classes.tolist()), LABELS_SCHEMA)
    docs_df = documents(spark, enumerate(texts))
    model = fit_quality_model(docs_df, labels_df, pooling=0.3, shrinkage=0.2)

    features = compute_text_statistics(pa.array(texts))
    class_covs = [np.cov(features[classes == label].T, bias=True) for label in (0, 1)]
    target = np.diag(np.maximum(features.var(axis=0), 1e-4))
    densities = []
    for label in (0, 1):
        cov = (
            0.8 * (0.7 * class_covs[label] + 0.3 * np.mean(class_covs, axis=0))
            + 0.2 * target
        )
        centered = features - features[classes == label].mean(axis=0)
        sq_distances = (centered @ np.linalg.inv(cov) * centered).sum(axis=1)
        densities.append(np.exp(-sq_distances / 2) / np.sqrt(np.linalg.det(cov)))
    expected = densities[1] / sum(densities)
    np.testing.assert_allclose(
        model.probabilities(pa.array(texts)), expected, atol=1e-6
    )


def test_label_model_recovers_accuracies_and_correlated_voters_without_labels():
    rng = np.random.default_rng(6)
    y_true = rng.random(100_000) < 0.2
    rates = np.where(
        y_true[:, None], [0.8, 0.7, 0.6, 0.5, 0.5], [0.01, 0.02, 0.05, 0.02, 0.15]
    )
    votes = rng.random(rates.shape) < rates
    correlated_votes = votes[:, 4] ^ (rng.random(len(y_true)) < 0.02)
    votes = np.column_stack([votes, correlated_votes])
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(patterns, counts, np.full(len(counts), np.nan))

    assert model.prior == pytest.approx(0.2, abs=0.01)
    accuracies = [y_true[vote_mask].mean() for vote_mask in votes.T]
    np.testing.assert_allclose(model.accuracies, accuracies, atol=0.03)
    assert model.parents[5] == 4 or model.parents[4] == 5
    assert model.correlations[4, 5] > 0.8 > 10 * abs(model.correlations[0, 1])
    assert model.posterior(np.array([[0, 0, 0, 0, 1, 1]], bool))[0] < 0.1


def test_toxicity_model_learns_word_missing_from_lexicons(spark):
    # Synthetic toxic texts: random words, a few insults from the lexicons, and an invented one.
    rng = random.Random(7)
    insults = " ".join(LEXICONS.values()).split()
    texts = [random_words(rng, 50) for _ in range(600)]
    for words in texts[:100]:
        words += [*rng.sample(insults, 4), "zorblat", "zorblat"]
    docs_df = documents(spark, enumerate(map(" ".join, texts)))
    model = fit_toxicity_model(
        docs_df, local_table(spark, [], LABELS_SCHEMA), max_examples=400
    )
    scores = model.probabilities(
        pa.array(["w4 zorblat w8 Zorblat!", "w4 w8 w12"])
    ).to_pylist()
    assert scores[0] > 0.7 > 10 * scores[1]
    assert sorted(row.doc_id for row in model.drop_toxic(docs_df, 0.7).collect()) == [
        *range(100, 600)
    ]
