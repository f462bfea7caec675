"""Term extraction and selection of the terms that predict a label.

A term is a lowercase word or a word prefix, which serves as a language-independent stem.
Each is encoded as a 64-bit integer: a negative hash for a word, or the raw bytes for a prefix.

A term's *strength* in a text is its count divided by a significance threshold: two, or one per
hundred words in a long text. This keeps incidental terms in long texts from carrying much weight.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.arrays import to_list_array, from_list_array, offsets_to_segment_ids
from ledgerloom.llm.documents import flat_map_texts, apply_text_udf
from ledgerloom.llm.logistic import SparseRows
from ledgerloom.llm.words import NOT_ALPHANUMERIC, Words

STEM_BYTES = (4, 5, 6, 7)

# To be selected, a term needs more than this fraction of its strength in texts with the label.
MIN_PRECISION = 0.4

_MIN_HITS = 2
_WORDS_PER_HIT = 100

# Strengths are summed as integer percentages so the result is independent of summation order.
_PERCENT = 100


class TermOccurrences:
    """All term occurrences in a batch of texts: terms in `values`, text indices in `owners`."""

    def __init__(self, texts: pa.Array):
        words = Words(pc.utf8_lower(texts), NOT_ALPHANUMERIC)
        stemmed_words, stems = zip(*map(words.beginnings, STEM_BYTES))
        self.values = np.concatenate(
            [words.hashes() | np.uint64(1 << 63), *stems]
        ).view(np.int64)
        self.owners = np.concatenate(
            [words.owners, *(words.owners[idx] for idx in stemmed_words)]
        )
        self._needed = np.maximum(words.counts / _WORDS_PER_HIT, _MIN_HITS)

    def strengths(self, vocabulary: np.ndarray) -> SparseRows:
        """Return the document-term matrix of strengths for a `vocabulary` of distinct terms."""
        vocab_indices = pc.index_in(self.values, pa.array(vocabulary, pa.int64()))
        in_vocab = vocab_indices.is_valid().to_numpy(zero_copy_only=False)
        cell_keys = self.owners[in_vocab] << 32 | vocab_indices.drop_null().to_numpy()
        cell_keys, counts = np.unique(cell_keys, return_counts=True)
        rows, columns = np.divmod(cell_keys, 1 << 32)
        return SparseRows(len(self._needed), rows, columns, counts / self._needed[rows])


def stem_lengths(terms: np.ndarray) -> np.ndarray:
    """Return the byte length of each prefix term, or 0 for a whole-word term."""
    return np.array(
        [(max(term, 0).bit_length() + 7) // 8 for term in terms.tolist()], np.int64
    )


def extract_whole_word_terms(text: str) -> np.ndarray:
    """Return the distinct whole-word terms in `text`."""
    terms = TermOccurrences(pa.array([text])).values
    return np.unique(terms[terms < 0])


def select_predictive_terms(examples: DataFrame, limit: int) -> np.ndarray:
    """Return up to `limit` terms that predict a high `label` (0 to 1), most predictive first."""
    term_stats = flat_map_texts(
        examples, _aggregate_term_stats, "term long, strength long, labelled long"
    )
    totals = (
        term_stats.groupBy("term").sum("strength", "labelled").toDF(*term_stats.columns)
    )
    precision = F.col("labelled") / (F.col("strength") + _PERCENT)
    ranked_terms = totals.filter(precision > MIN_PRECISION).orderBy(
        F.desc(F.col("labelled") * precision), "term"
    )
    return np.array([row.term for row in ranked_terms.limit(limit).collect()], np.int64)


def collect_features(
    examples: DataFrame, vocabulary: np.ndarray, limit: int
) -> tuple[SparseRows, np.ndarray]:
    """Collect the term strengths and labels of up to `limit` examples to the driver."""
    featurize = partial(_extract_features, vocabulary=vocabulary)
    features_col = apply_text_udf(
        featurize, "columns array<int>, values array<float>", "text"
    )
    table = examples.select("label", features_col.alias("row")).select("label", "row.*")
    table = table.limit(limit).toArrow()
    (offsets, columns), (_, values) = from_list_array(
        table["columns"]
    ), from_list_array(table["values"])
    return (
        SparseRows(len(table), offsets_to_segment_ids(offsets), columns, values),
        table["label"].to_numpy(),
    )


def _aggregate_term_stats(batch: pa.RecordBatch) -> pa.RecordBatch:
    terms = TermOccurrences(batch["text"])
    vocabulary = pc.unique(terms.values).to_numpy()
    strengths = terms.strengths(vocabulary)
    strengths = strengths._replace(values=np.minimum(strengths.values, 1) * _PERCENT)
    weights = {"strength": np.ones(len(batch)), "labelled": batch["label"].to_numpy()}
    sums = {
        name: np.bincount(
            strengths.columns, np.rint(strengths.values * row_weights[strengths.rows])
        ).astype(np.int64)
        for name, row_weights in weights.items()
    }
    return pa.record_batch({"term": vocabulary, **sums})


def _extract_features(texts: pa.Array, vocabulary: np.ndarray) -> pa.StructArray:
    features = TermOccurrences(texts).strengths(vocabulary)
    offsets = np.searchsorted(features.rows, np.arange(len(texts) + 1))
    fields = {
        "columns": to_list_array(offsets, features.columns.astype(np.int32)),
        "values": to_list_array(offsets, features.values.astype(np.float32)),
    }
    return pa.record_batch(fields).to_struct_array()
