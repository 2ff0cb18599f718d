"""Description text to tokens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The streaming job's fixed stop words; they replace any default list.
STOP_WORDS = ["http", "https", "amp", "rt", "t", "c", "the"]

# A token is a maximal run of ASCII letters, digits and underscore; every other
# character separates tokens, as a split on non-word characters does.
TOKEN_PATTERN = "[a-z0-9_]+"


def tokenize(text: Column) -> Column:
    """Lower-case word tokens of ``text``; null text gives no tokens."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(TOKEN_PATTERN), 0)


def remove_stop_words(tokens: Column, stop_words: list[str] | None = None) -> Column:
    """``tokens`` without the stop words, order and repeats kept."""
    words = STOP_WORDS if stop_words is None else stop_words
    return F.filter(tokens, lambda t: ~t.isin(words))


def description_terms(text: Column) -> Column:
    """Tokens of a description with the stop words removed."""
    return remove_stop_words(tokenize(text))
