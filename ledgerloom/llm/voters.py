"""Cheap, noisy labeling functions (voters) that each flag a text as toxic or abstain."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerloom.llm.terms import TermOccurrences, extract_whole_word_terms

# Common abusive English words, by category.
LEXICONS = {
    "name_calling": "clown clowns creep fool fools freak jerk loser losers twit",
    "intellect": "brainless cretin dumb idiot idiotic idiots imbecile moron morons stupid",
    "dehumanising": "filth garbage parasite parasites scum subhuman trash vermin",
    "contempt": "despicable disgusting pathetic repulsive useless vile worthless",
    "profanity": "asshole bastard bitch bullshit crap damn fuck fucking shit",
    "violence": "kill murder punch shoot slaughter stab strangle",
}

# Regular expressions for hostile English phrases, in RE2 syntax.
PATTERNS = {
    "accusation": r"(?i)\byou(?:'re| are) (?:such an?|nothing but|a complete|a total|so)\b",
    "threat": r"(?i)\bi(?:'ll| will) (?:beat|destroy|find|hurt|kill) you\b",
    "dismissal": r"(?i)\b(?:drop dead|get lost|go to hell|nobody likes you|shut up)\b",
    "masked_profanity": r"(?i)\b[a-z][a-z]?[*#]+[a-z][a-z]?[a-z]?\b",
    "shouting": r"[A-Z]{4}!!",
}

# Texts are aggregated by vote pattern, and n voters can produce 2**n distinct patterns.
MAX_VOTERS = 22


class Lexicon(NamedTuple):
    """Flags a text when the total strength of `terms` in it reaches the threshold `bar`."""

    terms: np.ndarray
    bar: float = 0.1


@dataclass(frozen=True)
class Voters:
    """Labeling functions defined by named lexicons and named regular expressions."""

    lexicons: Mapping[str, Lexicon]
    patterns: Mapping[str, str]

    def __post_init__(self):
        if not 1 <= len(self.names) <= MAX_VOTERS:
            raise ValueError(f"there must be from 1 to {MAX_VOTERS} voters")

    @classmethod
    def from_words(
        cls,
        lexicons: Mapping[str, str] = LEXICONS,
        patterns: Mapping[str, str] = PATTERNS,
    ) -> "Voters":
        """Build voters from lexicons given as space-separated words."""
        parsed = {
            name: Lexicon(extract_whole_word_terms(words))
            for name, words in lexicons.items()
        }
        return cls(parsed, patterns)

    @property
    def names(self) -> list[str]:
        return [*self.lexicons, *self.patterns]

    def votes(self, texts: pa.Array) -> np.ndarray:
        """Return a boolean matrix with one row per text and columns in the order of `names`."""
        lexicons = self.lexicons.values()
        vocabulary = np.unique([term for lexicon in lexicons for term in lexicon.terms])
        strengths = TermOccurrences(texts).strengths(vocabulary)
        lexicon_votes = [
            strengths.dot(np.isin(vocabulary, terms)) >= threshold
            for terms, threshold in lexicons
        ]
        regex_votes = [
            pc.match_substring_regex(texts, pattern)
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
            for pattern in self.patterns.values()
        ]
        return np.column_stack(lexicon_votes + regex_votes)
