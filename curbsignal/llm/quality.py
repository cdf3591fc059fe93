"""Threshold-based text quality rules, compiled into a single projection of built-in functions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbsignal.functions.expressions import let
from curbsignal.llm.rows import WORD_PATTERN, sanitized_text, expand_struct

# The most common function words in English, German, French and Spanish, one language per line.
STOP_WORDS = """
    the of and to a in is that it for with as be have was on
    der die und den von zu das mit sich des auf für ist im dem nicht
    de la le et les en un une du que est pour dans qui pas
    el y los se del las por con no una para lo
""".split()


class QualityRule(NamedTuple):
    """A document passes if the metric named by ``measure`` is between ``low`` and ``high``, inclusive."""

    measure: str
    low: float = float("-inf")
    high: float = float("inf")


# Thresholds adapted from Rae et al. (2021), "Scaling Language Models", appendix A.1.
DEFAULT_RULES = (
    QualityRule("words", low=50),
    QualityRule("mean_word_length", low=3, high=10),
    QualityRule("symbols_per_word", high=0.1),
    QualityRule("exclamations_per_word", high=0.2),
    QualityRule("lettered_word_share", low=0.8),
    QualityRule("stop_word_share", low=0.02),
    QualityRule("repeated_word_share", high=0.5),
    QualityRule("repeated_line_share", high=0.3),
    QualityRule("bullet_line_share", high=0.9),
    QualityRule("ellipsis_line_share", high=0.3),
)


def _ratio(numerator: str, denominator: str) -> Callable[[Column], Column]:
    return lambda counts: counts[numerator] / F.greatest(counts[denominator], F.lit(1))


METRICS: dict[str, Callable[[Column], Column]] = {
    "words": lambda counts: counts.n_words,
    "lines": lambda counts: counts.n_lines,
    "mean_word_length": _ratio("word_chars", "n_words"),
    "symbols_per_word": _ratio("n_symbols", "n_words"),
    "exclamations_per_word": _ratio("n_exclamations", "n_words"),
    "lettered_word_share": _ratio("n_lettered_words", "n_words"),
    "stop_word_share": _ratio("n_stop_words", "n_words"),
    "repeated_word_share": _ratio("n_repeat_words", "n_words"),
    "repeated_line_share": _ratio("n_dup_lines", "n_lines"),
    "bullet_line_share": _ratio("n_bullet_lines", "n_lines"),
    "ellipsis_line_share": _ratio("n_ellipsis_lines", "n_lines"),
}


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    stop_words: Iterable[str] = STOP_WORDS,
) -> DataFrame:
    """Add per-document counts, ``failed_rules`` (the metrics that are out of bounds) and a ``kept`` flag.

    Words are split on ASCII whitespace, and blank lines are ignored. ``n_dup_lines`` counts lines that
    duplicate an earlier line; ``n_repeat_words`` counts words covered by a trigram that occurs more than once.
    All counts and ratios are 0 for null or empty text. Rows are evaluated independently, without a shuffle.
    """
    if unknown_metrics := sorted({rule.measure for rule in rules} - set(METRICS)):
        raise ValueError(f"Unknown measures: {', '.join(unknown_metrics)}")

    def evaluate_rules(counts: Column) -> Column:
        violations = [
            F.when(~METRICS[name](counts).between(low, high), name)
            for name, low, high in rules
        ]
        failed_rules = F.array_compact(F.array(*violations).cast("array<string>"))
        return counts.withField("failed_rules", failed_rules).withField(
            "kept", F.size(failed_rules) == 0
        )

    counts = let(
        sanitized_text(),
        lambda text: let(
            _split_words_and_lines(text), lambda parts: _counts(text, parts, stop_words)
        ),
    )
    return expand_struct(docs, let(counts, evaluate_rules))


def _split_words_and_lines(text: Column) -> Column:
    words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return F.struct(words.alias("words"), lines.alias("lines"))


def _counts(text: Column, parts: Column, stop_words: Iterable[str]) -> Column:
    words, lines = parts.words, parts.lines
    stop_word_variants = sorted(
        {
            variant
            for word in stop_words
            for variant in (word, word.capitalize(), word.upper())
        }
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_exclamations": F.octet_length(text)
        - F.octet_length(F.replace(text, F.lit("!"))),
        "n_lettered_words": F.regexp_count(text, F.lit(r"\p{L}[^\x20\x09-\x0D]*")),
        "n_stop_words": F.size(
            F.filter(words, lambda word: word.isin(stop_word_variants))
        ),
        "n_repeat_words": _count_repeated_ngram_words(words),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_bullet_lines": F.size(
            F.filter(lines, lambda line: line.rlike(r"^\s*[-*•‣◦▪]"))
        ),
        "n_ellipsis_lines": F.size(F.filter(lines, _ends_in_ellipsis)),
    }
    return F.struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _ends_in_ellipsis(line: Column) -> Column:
    trimmed = F.rtrim(line, F.lit(" \t\r"))
    return trimmed.endswith("...") | trimmed.endswith("…")


def _count_repeated_ngram_words(words: Column) -> Column:
    """Count the words covered by a repeated trigram. Sorting makes duplicates adjacent, so this is O(n log n)."""

    def build_trigram(start: Column) -> Column:
        text = F.concat_ws(" ", words[start], words[start + 1], words[start + 2])
        return F.struct(text.alias("text"), start.alias("start"))

    def count_covered_words(sorted_trigrams: Column) -> Column:
        def is_duplicate(trigram: Column, index: Column) -> Column:
            return (trigram.text == F.get(sorted_trigrams, index - 1).text) | (
                trigram.text == F.get(sorted_trigrams, index + 1).text
            )

        duplicates = F.filter(sorted_trigrams, is_duplicate)
        word_positions = F.transform(
            duplicates,
            lambda trigram: F.array(
                trigram.start, trigram.start + 1, trigram.start + 2
            ),
        )
        return F.size(F.array_distinct(F.flatten(word_positions)))

    trigrams = F.transform(F.sequence(F.lit(0), F.size(words) - 3), build_trigram)
    return F.when(
        F.size(words) > 3, let(F.sort_array(trigrams), count_covered_words)
    ).otherwise(0)
