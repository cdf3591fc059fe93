"""Tokenisation and n-grams for keyword reports and text models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from curbsignal.functions.expressions import let

_TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}+"


def tokenize(text: Column | str, stop_words: Sequence[str]) -> Column:
    """Extract lowercase tokens of two or more letters, numbers or underscores, excluding stop words.

    Order and duplicates are preserved. Null text returns an empty array.
    """
    tokens = F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(_TOKEN_PATTERN), 0
    )
    return F.filter(tokens, lambda token: ~token.isin(list(stop_words)))


def bigrams(tokens: Column) -> Column:
    """Return each pair of adjacent tokens, joined by a space."""
    return let(tokens, _build_bigrams)


def unigrams_and_bigrams(tokens: Column) -> Column:
    """Return the tokens followed by their bigrams."""
    return let(tokens, lambda words: F.concat(words, _build_bigrams(words)))


def _build_bigrams(words: Column) -> Column:
    next_words = F.slice(words, 2, F.size(words))
    return F.transform(
        next_words, lambda next_word, index: F.concat_ws(" ", words[index], next_word)
    )
