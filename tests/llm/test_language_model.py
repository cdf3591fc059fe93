"""Test the language model against a dict-based modified Kneser-Ney reference, and test its storage."""

import math
import shutil
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pytest

from curbsignal.llm import gram_counts
from curbsignal.llm.array_files import read_arrays
from curbsignal.llm.hash_tables import HashTable, by_hash, group_by_key, write_shard
from curbsignal.llm.language_model import (
    FALLBACK_DISCOUNTS,
    estimate_discounts,
    load_language_model,
    score_texts,
    train_language_model,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, split_words

START, END = "start", "end"


def reference_tokenize(text: str | None) -> list:
    return [*(word.encode().lower() for word in split_words(text)), END]


class ReferenceLanguageModel:
    def __init__(self, texts: list[str | None], order: int) -> None:
        self.order = order
        self.followers = defaultdict(dict)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        for context_length in reversed(range(order)):
            count_of_counts = Counter(counts.values())
            self.discounts[context_length] = (
                0,
                *estimate_discounts([count_of_counts[count] for count in (1, 2, 3, 4)]),
            )
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)
        self.sums = {
            context: (
                sum(token_counts.values()),
                sum(
                    self.discounts[len(context)][min(n, 3)]
                    for n in token_counts.values()
                ),
            )
            for context, token_counts in self.followers.items()
        }

    def grams(self, text: str | None) -> list[tuple]:
        padded = [START] * (self.order - 1) + reference_tokenize(text)
        return list(zip(*(padded[shift:] for shift in range(self.order))))

    def probability(self, context: tuple, token) -> float:
        backoff_prob = (
            self.probability(context[1:], token)
            if context
            else 1 / (len(self.followers[()]) + 1)
        )
        if context not in self.sums:
            return backoff_prob
        (total, discount_mass), count = self.sums[context], self.followers[context].get(
            token, 0
        )
        return (
            count
            - self.discounts[len(context)][min(count, 3)]
            + discount_mass * backoff_prob
        ) / total

    def score(self, text: str | None) -> float:
        return sum(
            math.log10(self.probability(ngram[:-1], ngram[-1]))
            for ngram in self.grams(text)
        )


def test_discounts_match_hand_computed_values():
    assert estimate_discounts([100, 50, 20, 10]) == pytest.approx((0.5, 1.4, 2.0))
    assert (
        estimate_discounts([5, 0, 0, 0])
        == estimate_discounts([9, 1, 50, 1])
        == FALLBACK_DISCOUNTS
    )


def test_reference_model_probabilities_sum_to_one():
    model = ReferenceLanguageModel([generate_text(n, 90) for n in range(30)], 3)
    for context in [
        (START, START),
        (b"the", b"of"),
        (b"new", b"the"),
        (b"new", b"new"),
    ]:
        total = sum(
            model.probability(context, token)
            for token in [*model.followers[()], b"unknown"]
        )
        assert total == pytest.approx(1)


@pytest.mark.parametrize(
    ("order", "shard_bytes"), [(1, 2**23), (2, 2**23), (3, 2**14), (5, 2**23)]
)
def test_scores_match_reference_model(spark, monkeypatch, order, shard_bytes):
    monkeypatch.setattr(gram_counts, "TEXT_BYTES_PER_SHARD", shard_bytes)
    monkeypatch.setattr(gram_counts, "MAX_FAN_OUT", 3)
    train_texts = [
        *EDGE_CASE_TEXTS[:-2],
        *(generate_text(n % 25, 70) for n in range(30)),
    ]
    texts = [
        *train_texts,
        *EDGE_CASE_TEXTS[-2:],
        "never SEEN the of",
        generate_text(99, 200),
    ]
    docs_df = documents(spark, texts)
    model = train_language_model(docs_df.filter(f"doc_id < {len(train_texts)}"), order)
    assert model.orders[0].shards > 3 or shard_bytes == 2**23

    reference_model = ReferenceLanguageModel(train_texts, order)
    counts = Counter(
        token for text in train_texts for token in reference_tokenize(text)
    )
    for text, row in zip(
        texts, score_texts(docs_df, model).orderBy("doc_id").collect(), strict=True
    ):
        tokens = reference_tokenize(text)
        unigram_score = sum(
            math.log10((counts[token] + 1) / (counts.total() + len(counts) + 1))
            for token in tokens
        )
        assert (row.n_tokens, row.n_known) == (
            len(tokens),
            sum(token in counts for token in tokens),
        )
        assert (row.base_score, row.score) == pytest.approx(
            (unigram_score, reference_model.score(text)), rel=1e-9
        )
        assert row.perplexity == pytest.approx(10 ** (-row.score / len(tokens)))


def test_model_loaded_from_copied_directory_gives_same_scores(spark, tmp_path):
    docs_df = documents(spark, [generate_text(n, 50) for n in range(9)])
    model = train_language_model(docs_df, path=f"{tmp_path}/model")
    loaded_model = load_language_model(
        spark, shutil.copytree(f"{tmp_path}/model", f"{tmp_path}/copy")
    )
    assert sorted(score_texts(docs_df, loaded_model).collect()) == sorted(
        score_texts(docs_df, model).collect()
    )


def test_model_trained_on_empty_corpus_has_no_known_tokens(spark):
    docs_df = documents(spark, ["some words"])
    row = score_texts(docs_df, train_language_model(docs_df.limit(0))).first()
    assert (row.n_tokens, row.n_known, row.score) == (3, 0, 0)


@pytest.mark.parametrize("largest", [0, 5, 2**31, 2**64 - 1])
def test_group_by_key_sorts_keys_of_any_bit_width(largest):
    rng = np.random.default_rng(1)
    keys = rng.choice(rng.integers(0, largest, 9, np.uint64, endpoint=True), (3, 2_000))
    sort_order, group_starts = group_by_key(keys)
    assert keys[:, sort_order].T.tolist() == sorted(keys.T.tolist())
    assert np.array_equal(keys[:, sort_order[group_starts]], np.unique(keys, axis=1))


@pytest.mark.parametrize("count", [1, 300, 70_000])
def test_memory_mapped_shard_finds_only_stored_keys(tmp_path, count):
    keys = np.arange(2 * count, dtype=np.uint64)[None]
    values = np.vstack([keys[0] + 1, keys[0] % 3 << 40])
    write_shard(f"file://{tmp_path}/shard", keys[:, :count], values[:, :count])
    values[:, count:] = 0
    assert np.array_equal(
        HashTable(str(tmp_path), {0: "shard"}, 1, 2, by_hash).lookup(keys), values
    )
    assert not read_arrays(f"{tmp_path}/shard")["remainders"].flags.owndata


def test_lookup_does_not_load_table_into_memory(tmp_path):
    keys = np.arange(1, 400_001, dtype=np.uint64)[None]
    num_shards = 4
    for shard in range(num_shards):
        shard_keys = keys[:, by_hash(keys, num_shards) == shard]
        write_shard(
            f"{tmp_path}/{shard}", shard_keys, np.vstack([shard_keys, 2 * shard_keys])
        )
    table = HashTable(
        str(tmp_path),
        {shard: str(shard) for shard in range(num_shards)},
        num_shards,
        2,
        by_hash,
    )

    tracemalloc.start()
    actual = table.lookup(np.arange(100, dtype=np.uint64)[None])
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert actual.tolist() == [list(range(100)), list(range(0, 200, 2))]
    assert peak_bytes < keys.nbytes / 10
