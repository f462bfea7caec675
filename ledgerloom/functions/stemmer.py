"""English stemmer based on M. F. Porter, "An algorithm for suffix stripping" (1980).

Includes the common later refinements: very short and irregular words are special-cased,
`ties` and `died` keep their `ie`, and a final `y` becomes `i` only after a consonant.
This module is pickled by value for Python workers, so it must not import the rest of the package.
"""

import re
import string
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc

_WORD = re.compile(r"\w+")
_PUNCTUATION = string.punctuation.replace("_", "")

# Words that the rules would stem incorrectly.
_IRREGULAR = {
    "canning": "canning",
    "cannings": "canning",
    "dying": "die",
    "exceed": "exceed",
    "howe": "howe",
    "inning": "inning",
    "innings": "inning",
    "lying": "lie",
    "news": "news",
    "outing": "outing",
    "outings": "outing",
    "proceed": "proceed",
    "skies": "sky",
    "sky": "sky",
    "succeed": "succeed",
    "tying": "tie",
}

# Porter's step 2: maps double suffixes to single suffixes.
_DOUBLE_SUFFIXES = {
    "ational": "ate",
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "izer": "ize",
    "bli": "ble",
    "entli": "ent",
    "eli": "e",
    "ousli": "ous",
    "ization": "ize",
    "ation": "ate",
    "ator": "ate",
    "alism": "al",
    "iveness": "ive",
    "fulness": "ful",
    "ousness": "ous",
    "aliti": "al",
    "iviti": "ive",
    "biliti": "ble",
    "fulli": "ful",
}

# Porter's step 3: suffixes that are shortened or dropped.
_SINGLE_SUFFIXES = {
    "icate": "ic",
    "ative": "",
    "alize": "al",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
}

# Porter's step 4: endings that are dropped from long stems.
_ENDINGS = dict.fromkeys(
    "al ance ence er ic able ible ant ement ment ent ou ism ate iti ous ive ize".split(),
    "",
)


def stem(word: str) -> str:
    """Return the stem of a lowercase word. Characters outside a-z count as consonants."""
    if word in _IRREGULAR or len(word) <= 2:
        return _IRREGULAR.get(word, word)
    word = _strip_participle(_strip_plural(word))
    if (
        word.endswith("y")
        and len(word) > 2
        and _consonant_vowel_pattern(word)[-2] == "c"
    ):
        word = word[:-1] + "i"
    return _normalize_ending(_strip_suffixes(word))


def stem_texts(
    batches: Iterator[pa.Array], stop_words: frozenset[str]
) -> Iterator[pa.Array]:
    """Lowercase each text, remove stop words and stem the remaining words.

    Splitting on spaces and rejoining both run in Arrow. Python processes each distinct token
    once and skips plain numbers, which account for most distinct tokens.
    """

    @lru_cache(maxsize=1 << 17)
    def stem_token(token: str) -> str | None:
        words = _WORD.findall(token.lower())
        return " ".join(stem(word) for word in words if word not in stop_words) or None

    stop_list = pa.array(stop_words, pa.string())
    for batch in batches:
        token_lists = pc.split_pattern(batch.cast(pa.string()), " ")
        encoded = pc.ascii_trim(token_lists.values, _PUNCTUATION).dictionary_encode()
        vocab = encoded.dictionary
        needs_stemming = pc.or_(
            pc.invert(pc.ascii_is_decimal(vocab)), pc.is_in(vocab, stop_list)
        )
        stemmed = [
            *map(
                stem_token, vocab.filter(needs_stemming).to_numpy(zero_copy_only=False)
            )
        ]
        vocab = pc.replace_with_mask(
            vocab, needs_stemming, pa.array(stemmed, pa.string())
        )
        padded = (
            pc.binary_join_element_wise(vocab, "", " ")
            .fill_null("")
            .take(encoded.indices)
        )
        token_lists = pa.ListArray.from_arrays(
            token_lists.offsets, padded, mask=batch.is_null()
        )
        yield pc.ascii_rtrim(pc.binary_join(token_lists, ""), " ").cast(batch.type)


def _consonant_vowel_pattern(word: str) -> str:
    """Map each vowel to `v` and each consonant to `c`. A `y` after a consonant is a vowel."""
    pattern = ""
    for letter in word:
        is_vowel = letter in "aeiou" or (letter == "y" and pattern.endswith("c"))
        pattern += "v" if is_vowel else "c"
    return pattern


def _measure(word: str) -> int:
    return _consonant_vowel_pattern(word).count("vc")


def _is_one_short_syllable(word: str) -> bool:
    pattern = _consonant_vowel_pattern(word)
    ends_in_short_syllable = pattern == "vc" or (
        pattern.endswith("cvc") and word[-1] not in "wxy"
    )
    return ends_in_short_syllable and pattern.count("vc") == 1


def _strip_plural(word: str) -> str:
    if word.endswith("sses") or (word.endswith("ies") and len(word) != 4):
        return word[:-2]
    return word if word.endswith("ss") else word.removesuffix("s")


def _strip_participle(word: str) -> str:
    if word.endswith("ied"):
        return word[:-1] if len(word) == 4 else word[:-2]
    if word.endswith("eed"):
        return word[:-1] if _measure(word[:-3]) else word
    base = word[:-2] if word.endswith("ed") else word.removesuffix("ing")
    if base == word or "v" not in _consonant_vowel_pattern(base):
        return word
    if base.endswith(("at", "bl", "iz")) or _is_one_short_syllable(base):
        return base + "e"
    is_doubled = base.endswith(base[-1] * 2) and _consonant_vowel_pattern(
        base
    ).endswith("c")
    return base[:-1] if is_doubled and base[-1] not in "lsz" else base


def _strip_suffixes(word: str) -> str:
    word = _replace_longest_suffix(word, {"alli": "al"}, min_measure=1)
    if word.endswith("logi") and _measure(word[:-3]):
        word = word[:-1]
    word = _replace_longest_suffix(word, _DOUBLE_SUFFIXES, min_measure=1)
    word = _replace_longest_suffix(word, _SINGLE_SUFFIXES, min_measure=1)
    endings = {"ion": ""} if word.endswith(("sion", "tion")) else _ENDINGS
    return _replace_longest_suffix(word, endings, min_measure=2)


def _replace_longest_suffix(
    word: str, replacements: dict[str, str], min_measure: int
) -> str:
    suffix = max(filter(word.endswith, replacements), key=len, default="")
    base = word.removesuffix(suffix)
    return (
        base + replacements[suffix]
        if suffix and _measure(base) >= min_measure
        else word
    )


def _normalize_ending(word: str) -> str:
    if (
        word.endswith("e")
        and _measure(word[:-1])
        and not _is_one_short_syllable(word[:-1])
    ):
        word = word[:-1]
    return word[:-1] if word.endswith("ll") and _measure(word) > 1 else word
