"""Normalization and tokenization of review text for the text models."""

from __future__ import annotations

from string import ascii_lowercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

# A URL ends at the next Unicode whitespace. Java's \s only matches ASCII, hence the explicit character class.
URL_PATTERN = r"(?:https?://|www\.)[^\t-\r\x1c-\x1f\x85\p{Z}]+"

# A tag ends at the next '>' on the same line. Text after an unclosed '<' is captured and
# restored, so that a line full of '<' is scanned once rather than once per bracket.
TAG_PATTERN = r"<(?:[^>\n]*+>|([^>\n]*+))"

# Java regex uses a lookup table for explicitly listed characters, but checks ranges sequentially.
_NON_WORD_CHAR = f"[^{ascii_lowercase}{digits}]"

# Match a run of characters outside a-z and 0-9, except a single space, which needs no replacement.
SEPARATOR_PATTERN = f"{_NON_WORD_CHAR}(?:{_NON_WORD_CHAR}++|(?<! ))"


def normalize_text(text: Column) -> Column:
    """Strip URLs and tags and return lowercase ASCII words separated by single spaces. Null becomes ''."""
    lowered = F.lower(text)
    may_have_markup = (
        text.contains("<") | text.contains("://") | lowered.contains("www.")
    )
    without_markup = F.regexp_replace(
        F.regexp_replace(lowered, URL_PATTERN, " "), TAG_PATTERN, " $1"
    )
    plain_text = F.when(may_have_markup, without_markup).otherwise(lowered)
    return F.coalesce(
        F.trim(F.regexp_replace(plain_text, SEPARATOR_PATTERN, " ")), F.lit("")
    )


def word_count(normalized: Column) -> Column:
    """Count the words in a normalized text, including single-character words."""
    n_spaces = F.octet_length(normalized) - F.octet_length(
        F.replace(normalized, F.lit(" "))
    )
    return F.when(normalized == "", 0).otherwise(n_spaces + 1)


def tokens(normalized: Column) -> Column:
    """Return the words with at least two characters, in text order."""
    return F.filter(F.split(normalized, " "), lambda word: F.octet_length(word) > 1)


def bigrams(words: Column) -> Column:
    """Return each pair of adjacent words in the array, joined by a space."""
    n_bigrams = F.greatest(F.size(words) - 1, F.lit(0))
    return F.zip_with(
        F.slice(words, 1, n_bigrams),
        F.slice(words, 2, n_bigrams),
        lambda first, second: F.concat(first, F.lit(" "), second),
    )
