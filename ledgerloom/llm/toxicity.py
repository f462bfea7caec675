"""A toxicity classifier trained with weak supervision.

1. Additional lexicons are mined from manual labels, if any, to cover languages and slang that
   the built-in labeling functions (voters) miss.
2. All voters are applied to every document, and a label model estimates their accuracies and
   correlations from the vote patterns.
3. A linear classifier over terms is trained on the label model's probabilities. It generalises
   to terms that co-occur with lexicon terms, and is the only model used for scoring.
"""

from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.documents import get_consistent_labels, apply_text_udf
from ledgerloom.llm.label_model import LabelModel, fit_label_model
from ledgerloom.llm.logistic import SparseRows, fit_logistic, sigmoid
from ledgerloom.llm.terms import (
    TermOccurrences,
    collect_features,
    stem_lengths,
    select_predictive_terms,
)
from ledgerloom.llm.voters import Lexicon, Voters
from ledgerloom.plans.staging import stage

# Each mined lexicon yields two voters, one per threshold on the total term strength in a text.
MINED_LEXICON_THRESHOLDS = {"faint": 0.5, "clear": 1.0}

# Terms are selected until every toxic example reaches this strength, or no term's gain exceeds
# the maximum contribution of a single text.
_TARGET_STRENGTH = 2.5


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier over `vocabulary`, with the voters and label model used to train it."""

    vocabulary: np.ndarray
    weights: np.ndarray
    bias: float
    voters: Voters
    label_model: LabelModel

    def probabilities(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic."""
        features = TermOccurrences(texts).strengths(self.vocabulary)
        return pa.array(sigmoid(features.dot(self.weights) + self.bias), pa.float64())

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a `score` column from 0 to 1. Null and empty texts get the model's minimum score."""
        return docs.withColumn(
            "score", apply_text_udf(self.probabilities, "double", "text")
        )

    def drop_toxic(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Return the documents that score below `threshold`, unchanged."""
        return docs.filter(
            apply_text_udf(self.probabilities, "double", "text") < threshold
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    voters: Voters | None = None,
    max_examples: int = 30_000,
    max_terms: int = 2_000,
) -> ToxicityModel:
    """Fit a model on the full texts of `docs`, using `labels` (`doc_id`, `label`; 1 is toxic).

    The label model uses every document and label. The lexicons and the classifier are each
    fitted on a sample of at most `max_examples` distinct texts and `max_terms` terms.

    Null and conflicting labels are ignored, and duplicates count once. With no labels only the
    given voters are used, and with no documents every text gets the same low score.
    """
    docs = docs.select("doc_id", "text")
    labels = stage(get_consistent_labels(labels))
    voters = voters or Voters.from_words()

    seed_labels = F.broadcast(_sample(labels, max_examples).limit(max_examples))
    examples = stage(
        docs.join(seed_labels, "doc_id").select("text", "label").distinct()
    )
    vocabulary = select_predictive_terms(examples, max_terms)
    mined = _mine_lexicons(
        vocabulary, *collect_features(examples, vocabulary, max_examples)
    )
    voters = replace(voters, lexicons={**voters.lexicons, **mined})

    label_model = _fit_label_model_from_docs(docs, labels, voters)

    posterior_fn = partial(_compute_posteriors, voters=voters, label_model=label_model)
    texts = _sample(docs, max_examples).select("text").distinct()
    examples = stage(
        texts.withColumn("label", apply_text_udf(posterior_fn, "double", "text"))
    )
    vocabulary = select_predictive_terms(examples, max_terms)
    features, targets = collect_features(examples, vocabulary, max_examples)
    weights, bias = fit_logistic(features, len(vocabulary), targets)
    return ToxicityModel(
        vocabulary[weights > 0], weights[weights > 0], bias, voters, label_model
    )


def _sample(df: DataFrame, limit: int) -> DataFrame:
    """Return all rows if within `limit`, otherwise a deterministic sample of slightly fewer."""
    row_count = df.count()
    if row_count <= limit:
        return df
    return df.filter(F.pmod(F.xxhash64(*df.columns), F.lit(row_count)) < 0.95 * limit)


def _mine_lexicons(
    vocabulary: np.ndarray, strengths: SparseRows, labels: np.ndarray
) -> dict[str, Lexicon]:
    """Mine lexicon voters separately for whole words and for each stem length."""
    lengths = stem_lengths(vocabulary)
    lexicons = {}
    for length in np.unique(lengths):
        terms = vocabulary[
            _select_covering_terms(strengths, labels, allowed=lengths == length)
        ]
        kind = f"stems_of_{length}" if length else "words"
        lexicons |= {
            f"{name}_{kind}": Lexicon(terms, threshold)
            for name, threshold in MINED_LEXICON_THRESHOLDS.items()
        }
    return lexicons


def _select_covering_terms(
    strengths: SparseRows, labels: np.ndarray, allowed: np.ndarray
) -> list[int]:
    """Greedily select allowed columns to cover the toxic examples, penalising false positives.

    Covered examples add no further gain, which avoids selecting all the benign words that occur
    only in one toxic text and its near-duplicates.
    """
    rows, columns, values = (
        array[allowed[strengths.columns]] for array in strengths[1:]
    )
    deficits = np.full(len(labels), _TARGET_STRENGTH)
    capped = np.minimum(values, 1)
    is_toxic = labels[rows] == 1
    selected = []
    while True:
        contributions = np.where(is_toxic, np.minimum(capped, deficits[rows]), -capped)
        gains = np.bincount(columns, contributions, len(allowed)).round(6)
        gains[selected] = 0
        if gains.max() <= 1:
            return selected
        selected.append(int(gains.argmax()))
        term_mask = columns == selected[-1]
        deficits[rows[term_mask]] = np.maximum(
            deficits[rows[term_mask]] - values[term_mask], 0
        )


def _fit_label_model_from_docs(
    docs: DataFrame, labels: DataFrame, voters: Voters
) -> LabelModel:
    pattern = apply_text_udf(
        partial(_encode_vote_patterns, voters=voters), "long", "text"
    )
    doc_votes = docs.select("doc_id", pattern.alias("pattern")).join(
        labels, "doc_id", "left"
    )
    table = doc_votes.groupBy("pattern", "label").count().toArrow()
    table = table.sort_by([("pattern", "ascending"), ("label", "ascending")])
    patterns, known_labels, counts = (column.to_numpy() for column in table.columns)
    votes = (patterns[:, None] >> np.arange(len(voters.names)) & 1).astype(bool)
    return fit_label_model(votes, counts, known_labels)


def _encode_vote_patterns(texts: pa.Array, voters: Voters) -> pa.Array:
    return pa.array(voters.votes(texts) @ (1 << np.arange(len(voters.names))))


def _compute_posteriors(
    texts: pa.Array, voters: Voters, label_model: LabelModel
) -> pa.Array:
    return pa.array(label_model.posterior(voters.votes(texts)))
