"""Keyword-based text labelling.

A rule table maps labels to lowercase substrings, which match anywhere, including inside words. Priority
follows the order of the rules, not the position of the match in the text.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

Rules = Mapping[str, Sequence[str]]


def contains_any(text: Column, substrings: Sequence[str]) -> Column:
    """Return whether ``text`` contains at least one of ``substrings``."""
    return reduce(operator.or_, (text.contains(substring) for substring in substrings))


def first_match(text: Column, rules: Rules, default: str) -> Column:
    """Return the first label matching lowercase ``text``, or ``default`` if none does or the text is null."""
    return F.coalesce(*_matching_labels(text, rules), F.lit(default))


def all_matches(text: Column, rules: Rules, default: str) -> Column:
    """Return all labels matching lowercase ``text`` in rule order, or ``[default]`` if none does."""
    labels = F.array_compact(F.array(*_matching_labels(text, rules)))
    return F.when(F.size(labels) > 0, labels).otherwise(F.array(F.lit(default)))


def _matching_labels(text: Column, rules: Rules) -> list[Column]:
    return [
        F.when(contains_any(text, substrings), label)
        for label, substrings in rules.items()
    ]
