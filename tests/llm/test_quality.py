"""Test text statistics against a pure Python reference, and each quality rule on a text that violates it."""

from collections import Counter

import pytest

from curbsignal.llm.quality import DEFAULT_RULES, QualityRule, apply_quality_rules
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, split_words
from tests.support import get_executed_plan


def compute_expected_counts(text: str) -> tuple:
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_brute_force(spark):
    repetitive_texts = [
        generate_text(n, n, ["a", "b", "ab", "\n", "|"]) for n in range(60)
    ]
    texts = [*EDGE_CASE_TEXTS, "a b c", "a b c d a b c", *repetitive_texts]
    result_df = apply_quality_rules(documents(spark, texts)).orderBy("doc_id")
    counts = result_df.select(
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    ).collect()
    assert counts == [compute_expected_counts(text or "") for text in texts]


def test_each_rule_rejects_violating_text_and_keeps_clean_text(spark):
    clean_text = generate_text(1, 120)
    lines = [generate_text(n, 12) for n in range(10)]
    violations = {
        "words": generate_text(1, 49),
        "mean_word_length": clean_text.replace("a", "a" * 40),
        "symbols_per_word": clean_text.replace(" ", "# "),
        "exclamations_per_word": clean_text.replace(" ", "!! "),
        "lettered_word_share": clean_text.replace(" ", " 2024 "),
        "stop_word_share": clean_text.replace(" ", "x "),
        "repeated_word_share": f"{clean_text} {clean_text}",
        "repeated_line_share": clean_text + "\nmenu" * 5,
        "bullet_line_share": "\n".join(f" • {line}" for line in lines),
        "ellipsis_line_share": "\n".join(f"{line}... " for line in lines),
    }
    assert list(violations) == [rule.measure for rule in DEFAULT_RULES]
    clean_row, *violating_rows = (
        apply_quality_rules(documents(spark, [clean_text, *violations.values()]))
        .orderBy("doc_id")
        .collect()
    )
    assert clean_row.kept and clean_row.failed_rules == []
    assert all(
        rule in row.failed_rules and not row.kept
        for rule, row in zip(violations, violating_rows)
    )


def test_thresholds_are_inclusive_and_rules_are_validated(spark):
    docs_df = documents(spark, ["a", "a b", "a b c", "a b c d"])
    filtered_df = apply_quality_rules(
        docs_df, [QualityRule("words", 2, 3)], stop_words=[]
    ).filter("kept")
    assert sorted(row.doc_id for row in filtered_df.collect()) == [1, 2]
    assert apply_quality_rules(docs_df, []).filter("kept").count() == 4
    with pytest.raises(ValueError, match="beauty"):
        apply_quality_rules(docs_df, [QualityRule("beauty", low=1)])


def test_quality_filter_evaluates_text_once_without_shuffle_or_python_udf(spark):
    plan = get_executed_plan(
        apply_quality_rules(spark.range(3).selectExpr("string(id) AS text")).filter(
            "kept"
        )
    )
    assert plan.count("sort_array") == 1
    assert "Exchange" not in plan and "Python" not in plan
