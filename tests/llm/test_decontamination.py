"""Test retrieval against brute-force BM25 and detection of injected leaks, using synthetic benchmark items."""

import math
from collections import Counter

import numpy as np
import pytest

from curbsignal.llm.bm25 import K1, B, Bm25Index
from curbsignal.llm.decontamination import find_leaks, split_question_answer
from curbsignal.llm.words import hash_columns
from tests.llm.corpus import documents, generate_text
from tests.support import create_df

BENCHMARK_ITEM_SCHEMA = "item_id long, question string, answer string"


def compute_brute_force_scores(
    items: list[list[int]], query: set[int]
) -> dict[int, float]:
    doc_freqs = Counter(term for item in items for term in set(item))
    mean_length = np.mean([*map(len, items)])

    def score(item: list[int], terms: set[int]) -> float:
        return sum(
            math.log(1 + (len(items) - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5))
            * (item.count(term) * (K1 + 1))
            / (item.count(term) + K1 * (1 - B + B * len(item) / mean_length))
            for term in terms
        )

    return {
        n: score(item, query & set(item)) / score(item, set(item))
        for n, item in enumerate(items)
    }


@pytest.mark.parametrize("block_items", [1, 7, 1_000])
def test_block_max_wand_matches_brute_force_scoring(block_items):
    rng = np.random.default_rng(block_items)

    def sample_terms(count: int) -> np.ndarray:
        return hash_columns([rng.zipf(1.3, count).astype(np.uint64) % 150])

    items = [sample_terms(rng.integers(1, 25)) for _ in range(150)]
    index = Bm25Index(items, block_items)
    hit_count = 0
    for threshold in (0.11, 0.31, 0.61, 0.99) * 5:
        query = sample_terms(rng.integers(0, 200))
        scores = compute_brute_force_scores(
            [item.tolist() for item in items], set(query.tolist())
        )
        actual = dict(index.search(index.find_terms(query)[1], threshold))
        assert actual == pytest.approx(
            {item: score for item, score in scores.items() if score >= threshold}
        )
        hit_count += len(actual)
    assert hit_count > 100


@pytest.mark.parametrize(
    "max_index_bytes", [2**24, 2_500], ids=["one index", "several"]
)
def test_detects_leaks_at_every_offset_without_false_positives(spark, max_index_bytes):
    items = [
        (n, generate_text(1_000 + n, 10 + 2 * n), generate_text(2_000 + n, 1 + n))
        for n in range(20)
    ]
    item_texts = [f"{question} {answer}" for _, question, answer in items]
    contaminated = [
        f"{generate_text(n, n)} {item_texts[n % 20]} {generate_text(-n - 1, n % 3 * 150)}"
        for n in range(300)
    ]
    texts = [
        *contaminated,
        f"{generate_text(7, 50_000)} {item_texts[0]}",
        *(generate_text(n, 400) for n in range(100)),
    ]
    leaks_df = find_leaks(
        documents(spark, texts),
        create_df(spark, BENCHMARK_ITEM_SCHEMA, items),
        max_index_bytes=max_index_bytes,
    )
    assert sorted(leaks_df.select("doc_id", "item_id").collect()) == [
        (n, n % 20) for n in range(301)
    ]


def test_question_and_answer_are_both_verified(spark):
    long_question = "a farmer has seventeen goats and buys four more each spring for three years how many now"
    items = [
        (1, "Which river flows through Großdorf?", "The Lunne"),
        (2, long_question, "29"),
        (3, "東京是哪国的首都", "日本"),
    ]
    cases = {
        "WHICH RIVER—FLOWS\nTHROUGH GROSSDORF!! Answer: the lunne.": 1,
        "Which river flows through Großdorf? Nobody knows.": None,
        "The Lunne is a river.": None,
        long_question.replace("spring", "summer") + " 29": 2,
        long_question: 2,
        " ".join(long_question.split()[:7]) + " 29": None,
        " ".join(reversed(long_question.split())) + " 29": None,
        "请问東京是哪国的首都？答：日本。": 3,
    }
    leaks_df = find_leaks(
        documents(spark, cases), create_df(spark, BENCHMARK_ITEM_SCHEMA, items)
    )
    item_id_by_doc = dict(leaks_df.select("doc_id", "item_id").collect())
    assert [item_id_by_doc.get(n) for n in range(len(cases))] == list(cases.values())


def test_splits_text_into_question_and_answer(spark):
    texts = ["Why? Really?\nYes.", "2 + 2 ANSWER: 4", "a b c d e f g h", None]
    items_df = split_question_answer(
        create_df(spark, "item_id long, text string", enumerate(texts))
    )
    expected = [
        ("Why? Really", "\nYes."),
        ("2 + 2 ", " 4"),
        ("a b c d e f", "g h"),
        ("", ""),
    ]
    assert [row[1:] for row in sorted(items_df.collect())] == expected


def test_long_item_does_not_cause_false_positives_for_short_items(spark):
    question = "which river flows through the old town"
    answer = "the lazy lunne"
    essay = generate_text(5, 4_000)
    items = [(1, question, answer), (2, essay, "the end")]
    fragmented_text = f" {generate_text(6, 400)} ".join(
        ["which river flows", "through the old town", answer]
    )
    texts = [
        fragmented_text,
        f"{generate_text(7, 900)} {question} {answer}",
        f"{generate_text(8, 7_000)} {essay} the end",
    ]
    leaks_df = find_leaks(
        documents(spark, texts), create_df(spark, BENCHMARK_ITEM_SCHEMA, items)
    )
    assert sorted(leaks_df.select("doc_id", "item_id").collect()) == [(1, 1), (2, 2)]
