"""Text normalization for matching transaction descriptions across banks."""

from collections.abc import Collection, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ledgerloom.functions import stemmer

cloudpickle.register_pickle_by_value(stemmer)

# English function words, plus the fragments produced by tokenizing contractions.
ENGLISH_STOP_WORDS = frozenset("""
    a about above after again against ain all am an and any are aren as at be because been
    before being below between both but by can couldn d did didn do does doesn doing don
    down during each few for from further had hadn has hasn have haven having he her here
    hers herself him himself his how i if in into is isn it its itself just ll m ma me
    mightn more most mustn my myself needn no nor not now o of off on once only or other
    our ours ourselves out over own re s same shan she should shouldn so some such t than
    that the their theirs them themselves then there these they this those through to too
    under until up ve very was wasn we were weren what when where which while who whom why
    will with won wouldn y you your yours yourself yourselves
    """.split())


def tokenize(text: Column) -> Column:
    """Split text into lowercase tokens of Unicode letters, numbers and underscores."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}_]+"), 0)


def remove_stop_words(
    tokens: Column, stop_words: Collection[str] = ENGLISH_STOP_WORDS
) -> Column:
    """Remove stop words, preserving order and duplicates in the remaining tokens."""
    return F.filter(tokens, lambda token: ~token.isin(sorted(stop_words)))


def stem_tokens(tokens: Column) -> Column:
    """Replace each token from `tokenize` with its stem."""
    return split_words(normalize_description(F.array_join(tokens, " "), stop_words=()))


def normalize_description(
    description: Column, stop_words: Collection[str] = ENGLISH_STOP_WORDS
) -> Column:
    """Normalize a description to space-separated stems without stop words. Nulls are preserved.

    `The Velmo Bakeries #12` and `VELMO BAKERY 12` both become `velmo bakeri 12`.

    Combines `tokenize`, `remove_stop_words` and `stem_tokens` in one step. Spark has no stemmer,
    so an Arrow UDF is needed anyway, and running all three steps in it is twice as fast.
    """
    stop_word_set = frozenset(stop_words)

    @F.arrow_udf(StringType())
    def stem_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return stemmer.stem_texts(batches, stop_word_set)

    return stem_batches(description)


def split_words(text: Column) -> Column:
    """Split text on spaces, dropping empty tokens."""
    return F.array_remove(F.split(text, " "), "")


def extract_payee(words: Column) -> Column:
    """Remove words containing a digit, such as branch numbers, from a space-separated string."""
    return F.rtrim(F.regexp_replace(words, "(?<![^ ])[^ 0-9]*+[0-9][^ ]*+ ?", ""))
