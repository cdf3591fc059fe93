"""Lexicon-based sentiment scoring, following the VADER rules (Hutto and Gilbert, ICWSM 2014).

The score is a single column expression over the words of a text. It needs no explode or shuffle, so
scoring is a narrow transformation and is stateless in streaming queries.
"""

from __future__ import annotations

import re
import string
import zlib
from collections.abc import Callable, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from curbsignal.functions.expressions import nested_literal, let

# Decay factors for a booster one, two and three words before the valence word.
BOOSTER_DECAY = (1.0, 0.95, 0.9)
# Weights for the words before and after the first "but".
BEFORE_CONTRAST, AFTER_CONTRAST = 0.5, 1.5
# Emphasis per exclamation mark (capped at four), and by question mark count (zero to four or more).
EXCLAMATION_EMPHASIS, MAX_EXCLAMATIONS = 0.292, 4
QUESTION_EMPHASIS = (0.0, 0.0, 0.36, 0.54, 0.96)
# A sum s is normalised to s / sqrt(s * s + NORMALIZATION_ALPHA); |score| < NEUTRAL_THRESHOLD is neutral.
NORMALIZATION_ALPHA = 15
NEUTRAL_THRESHOLD = 0.05

_EPSILON = 1e-9

_PUNCTUATION = re.escape(string.punctuation)
# Matches a whitespace-delimited token; group 1 excludes leading and trailing ASCII punctuation.
BARE_WORD_PATTERN = rf"(?U)(?=\S)[{_PUNCTUATION}]*+(\S*[^\s{_PUNCTUATION}])?\S*+"


class LexiconEntry(NamedTuple):
    """A word's kind and weight: a ``valence`` score, a ``booster`` increment or a ``negator`` multiplier."""

    kind: str
    weight: float


Lexicon = Mapping[str, LexiconEntry]


def sentiment_score(text: Column, lexicon: Lexicon) -> Column:
    """Score lowercase ``text`` from -1 to 1, rounded to four decimals; 0 if it has no valence words.

    Each valence word is boosted or negated by the three preceding words and weighted by whether it comes
    before or after the first "but". Exclamation and question marks amplify the sum.
    """

    def sum_valences(words: Column) -> Column:
        entries = let(
            build_lexicon_lookup(lexicon),
            lambda table: F.transform(words, partial(look_up, table)),
        )
        return sum_with_contrast(let(entries, _contextual_valences), words)

    return compound_score(
        let(F.regexp_extract_all(text, F.lit(BARE_WORD_PATTERN), 1), sum_valences), text
    )


def sentiment_label(score: Column) -> Column:
    """Label a score as ``positive``, ``negative`` or, if it is near zero, ``neutral``."""
    return (
        F.when(score >= NEUTRAL_THRESHOLD, "positive")
        .when(score <= -NEUTRAL_THRESHOLD, "negative")
        .otherwise("neutral")
    )


def build_lexicon_lookup(lexicon: Lexicon) -> Column:
    """Build a literal hash table from the lexicon for use with :func:`look_up`.

    Spark map lookups are linear scans, so the entries are bucketed into small maps by CRC32.
    """
    buckets: list[dict] = [{} for _ in range(len(lexicon) + 1)]
    for word, entry in lexicon.items():
        buckets[zlib.crc32(word.encode()) % len(buckets)][word] = entry._asdict()
    return nested_literal(
        buckets, "array<map<string, struct<kind: string, weight: double>>>"
    )


def look_up(table: Column, word: Column) -> Column:
    """Return a word's ``kind`` and ``weight`` from a :func:`build_lexicon_lookup` table, or null if absent."""
    bucket = (F.crc32(word.cast("binary")) % F.size(table)).cast("int")
    return F.try_element_at(table[bucket], word)


def boost_magnitude(value: Column, amount: Column | float) -> Column:
    """Increase the magnitude of ``value`` by ``amount``, whether ``value`` is positive or negative."""
    return F.when(value < 0, value - amount).otherwise(value + amount)


def apply_context(
    value: Column, step: Callable[[Column, Column, Column], Column]
) -> Column:
    """Fold ``step(value, distance, decay)`` over the preceding words, nearest first."""
    decay = nested_literal(list(BOOSTER_DECAY), "array<double>")
    distances = F.sequence(F.lit(1), F.lit(len(BOOSTER_DECAY)))
    return F.aggregate(
        distances, value, lambda acc, distance: step(acc, distance, decay[distance - 1])
    )


def sum_with_contrast(values: Column, words: Column) -> Column:
    """Sum the per-word values, skipping nulls and giving more weight to words after the first "but"."""

    def weighted_sum(contrast_index: Column) -> Column:
        def apply_weight(value: Column, index: Column) -> Column:
            return (
                F.when(index < contrast_index, value * BEFORE_CONTRAST)
                .when(index > contrast_index, value * AFTER_CONTRAST)
                .otherwise(value)
            )

        weighted = F.transform(values, apply_weight)
        return F.aggregate(
            weighted, F.lit(0.0), lambda acc, x: F.coalesce(acc + x, acc)
        )

    return let(F.nullif(F.array_position(words, "but"), F.lit(0)) - 1, weighted_sum)


def compound_score(valence_sum: Column, text: Column) -> Column:
    """Add the punctuation emphasis of ``text`` to a valence sum and normalise the result to (-1, 1)."""
    exclamations = F.least(F.regexp_count(text, F.lit("!")), F.lit(MAX_EXCLAMATIONS))
    questions = F.least(
        F.regexp_count(text, F.lit(r"\?")), F.lit(len(QUESTION_EMPHASIS) - 1)
    )
    emphasis = (
        exclamations * EXCLAMATION_EMPHASIS
        + nested_literal(list(QUESTION_EMPHASIS), "array<double>")[questions]
    )

    def normalize(raw_score: Column) -> Column:
        boosted = F.when(
            F.abs(raw_score) > _EPSILON, boost_magnitude(raw_score, emphasis)
        ).otherwise(0.0)
        return let(
            boosted, lambda value: value / F.sqrt(value * value + NORMALIZATION_ALPHA)
        )

    return F.round(let(valence_sum, normalize), 4)


def _contextual_valences(entries: Column) -> Column:
    def compute_valence(entry: Column, index: Column) -> Column:
        def apply_modifier(value: Column, distance: Column, decay: Column) -> Column:
            preceding = F.get(entries, index - distance)
            return (
                F.when(
                    preceding["kind"] == "booster",
                    boost_magnitude(value, preceding["weight"] * decay),
                )
                .when(preceding["kind"] == "negator", value * preceding["weight"])
                .otherwise(value)
            )

        return F.when(
            entry["kind"] == "valence", apply_context(entry["weight"], apply_modifier)
        )

    return F.transform(entries, compute_valence)
