"""Unicode-aware text normalization and comparison."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskgraph.functions.core import ColumnOrName, as_column, let

WHITESPACE_PATTERN = r"\p{IsWhite_Space}"
WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"


def normalize_whitespace(text: ColumnOrName) -> Column:
    """Collapse consecutive whitespace into a single space and trim both ends."""
    return F.trim(F.regexp_replace(text, f"{WHITESPACE_PATTERN}+", " "))


def null_if_empty(text: ColumnOrName) -> Column:
    return F.nullif(text, F.lit(""))


def present(text: ColumnOrName) -> Column:
    """Normalize whitespace in a raw value, returning null if it is blank."""
    return null_if_empty(normalize_whitespace(text))


def all_present(texts: ColumnOrName) -> Column:
    """Normalize whitespace in an array of raw values and drop blanks, preserving order."""
    return F.coalesce(F.array_compact(F.transform(texts, present)), F.array())


def words(text: ColumnOrName) -> Column:
    """Tokenize text into lowercase words made of letters, combining marks and digits."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD_PATTERN), 0)


def join_words(text: ColumnOrName, separator: str) -> Column:
    return F.array_join(words(text), separator)


def slugify(text: ColumnOrName) -> Column:
    """Join the lowercased words with hyphens, returning null if there are none."""
    return null_if_empty(join_words(text, "-"))


def name_key(text: ColumnOrName) -> Column:
    """Build a match key that ignores case, punctuation and word order, or null if no words remain."""
    return null_if_empty(F.array_join(F.sort_array(F.array_distinct(words(text))), " "))


def join_non_null(separator: str, *parts: ColumnOrName) -> Column:
    """Join the non-null parts, returning null if the result is empty."""
    return null_if_empty(F.concat_ws(separator, *parts))


def nfc(text: ColumnOrName) -> Column:
    """Normalize to Unicode NFC using Spark's bundled ICU library. ASCII text skips the call."""
    return _normalize_unicode(as_column(text), "compose")


def normalize_nfd(text: ColumnOrName) -> Column:
    """Normalize to Unicode NFD, which decomposes accents into separate combining characters."""
    return let(text, lambda bound: _normalize_unicode(bound, "decompose"))


def _normalize_unicode(text: Column, method: str) -> Column:
    normalized = F.java_method(
        F.lit("com.ibm.icu.text.Normalizer"), F.lit(method), text, F.lit(False)
    )
    return F.when(F.octet_length(text) > F.length(text), normalized).otherwise(text)


def has_letter(text: ColumnOrName) -> Column:
    return F.rlike(text, F.lit(r"\p{L}"))


def remove_bracketed(text: ColumnOrName) -> Column:
    """Remove everything from the first opening to the last closing parenthesis."""
    return F.regexp_replace(text, r"(?s)\(.*\)", "")


def split_on(text: ColumnOrName, separators: Sequence[str]) -> Column:
    """Split on any of the literal separators, normalizing whitespace and dropping blank parts."""
    return all_present(F.split(text, "|".join(map(re.escape, separators))))


def trigrams(text: ColumnOrName) -> Column:
    """Return the distinct character trigrams of each word, padded with a space on both sides."""
    padded = F.concat(F.lit(" "), text, F.lit(" "))
    return F.array_distinct(F.regexp_extract_all(padded, F.lit(r"(?=(.\S.))."), 1))


def grams(text: ColumnOrName, length: int) -> Column:
    """Return the distinct character n-grams of the given length."""
    return F.array_distinct(
        F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{length}}}))."))
    )


def similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Compute Levenshtein similarity (1 - distance / max length), rounded to six decimals."""
    max_length = F.greatest(F.length(left), F.length(right), F.lit(1))
    return F.round(1 - F.levenshtein(left, right) / max_length, 6)


def max_similarity(
    lefts: ColumnOrName, rights: ColumnOrName, threshold: float = 0.0
) -> Column:
    """Return the highest pairwise similarity between two string arrays, or 0 if below `threshold`.

    Each comparison exits early once it cannot beat the threshold or the best score so far.
    """

    def update_best(best: Column, left: Column, right: Column) -> Column:
        max_length = F.greatest(F.length(left), F.length(right), F.lit(1))
        max_edits = F.ceil((1 - F.greatest(best, F.lit(threshold))) * max_length).cast(
            "int"
        )
        # levenshtein returns -1 when the distance exceeds max_edits; pmod maps that to max_length.
        edits = F.pmod(
            F.call_function("levenshtein", left, right, max_edits), max_length + 1
        )
        return F.greatest(best, 1 - edits / max_length)

    best = F.aggregate(
        lefts,
        F.lit(0.0),
        lambda initial, left: F.aggregate(
            rights, initial, lambda acc, right: update_best(acc, left, right)
        ),
    )
    thresholded = let(
        F.round(best, 6), lambda score: F.when(score >= threshold, score).otherwise(0.0)
    )
    return F.when(F.arrays_overlap(lefts, rights), 1.0).otherwise(thresholded)
