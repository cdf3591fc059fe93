"""Toxicity scoring with two Kneser-Ney bigram models, one for toxic and one for non-toxic text.

If trained independently, the models would differ by chance on every rare n-gram, and that noise would
outweigh the few words that make a text toxic. Both therefore use shared counts: discounted bigram counts
and the continuation counts they back off to. Every count is split between the classes. An n-gram is split
by its per-class document frequency, weighted by the probability that it is a toxicity indicator; otherwise
a bigram falls back to its words, a word to its stem, and a stem to the whole training corpus. For class c,

    P(w | v) = ((count(v, w) - D) rate(v, w) + D followers(v) P(w)) / (the same summed over w)
    P(w)     = predecessors(w) rate(w)                              / (the same summed over w)

where a rate is the class's fraction of the n-gram divided by its fraction of the context, and an
out-of-vocabulary word is treated as one extra word with D predecessors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbsignal.functions.expressions import deterministic_rand
from curbsignal.llm.gram_counts import (
    NgramCounts,
    TableSpec,
    build_count_tables,
    estimate_shard_count,
    sum_by_key,
)
from curbsignal.llm.hash_tables import HashTable
from curbsignal.llm.rows import sanitized_text, expand_struct
from curbsignal.llm.words import (
    TokenizedTexts,
    hash_columns,
    apply_text_udf,
    ranges,
    split_terms,
)
from curbsignal.operators.splits import bounded_sample
from curbsignal.scratch import materialize, scratch_folder

DISCOUNT = 0.75
STEM_LETTERS = 5

# Prior: one n-gram in a thousand is a toxicity indicator, about 25 times as frequent in toxic text.
INDICATOR_MIN_ODDS = 1e-3
INDICATOR_MIN_LIFT = 25.0

# Number of MinHash values per training text, and number of words per shingle.
_SKETCH_SIZE, _RUN_WORDS = 8, 5

# Fractional counts are summed as fixed-point integers, so the result is independent of summation order.
_FIXED_POINT_SCALE = 2.0**24


@dataclass(frozen=True)
class _ClassProportions:
    """Splits the shared counts between classes. Two-row arrays hold the non-toxic class, then the toxic one."""

    words: HashTable
    overall: float

    def of_words(self, hashes: np.ndarray) -> np.ndarray:
        stem_fractions = _estimate_toxic_fraction(
            *self.words.lookup(_stem_keys(hashes)[None]), self.overall
        )
        return _estimate_toxic_fraction(
            *self.words.lookup(hashes[None]), stem_fractions
        )

    def word_counts(
        self, predecessors: np.ndarray, toxic_fraction: np.ndarray
    ) -> np.ndarray:
        return np.maximum(predecessors, DISCOUNT) * _class_rates(
            toxic_fraction, self.overall
        )

    def pair_counts(
        self,
        values: np.ndarray,
        context_fraction: np.ndarray,
        word_fraction: np.ndarray,
    ) -> np.ndarray:
        occurrences, doc_freq, toxic = values
        odds = _odds(context_fraction) * _odds(word_fraction) / _odds(self.overall)
        toxic_fraction = _estimate_toxic_fraction(doc_freq, toxic, odds / (1 + odds))
        return np.maximum(occurrences - DISCOUNT, 0) * _class_rates(
            toxic_fraction, context_fraction
        )

    def backoff_counts(self, bigrams: NgramCounts) -> Iterator[NgramCounts]:
        """Yield each word's distinct predecessor and follower counts, and its per-class counts as a context."""
        class_counts = self.pair_counts(
            bigrams.values, *map(self.of_words, bigrams.keys)
        )
        ones = np.ones_like(bigrams.keys[0])
        zeros = np.zeros_like(bigrams.keys[0])
        yield NgramCounts(bigrams.keys[1:], np.vstack([ones, zeros, zeros, zeros]))
        yield NgramCounts(
            bigrams.keys[:1],
            np.vstack(
                [
                    zeros,
                    ones,
                    np.rint(class_counts * _FIXED_POINT_SCALE).astype(np.uint64),
                ]
            ),
        )

    def backoff_totals(self, words: NgramCounts) -> np.ndarray:
        return self.word_counts(words.values[0], self.of_words(words.keys[0])).sum(
            axis=1
        )


@dataclass(frozen=True)
class ToxicityModel:
    """The two fitted bigram models. Counts are stored in files that the workers memory-map."""

    parts: _ClassProportions
    pairs: HashTable
    backoff: HashTable
    word_totals: tuple[float, float]
    documents: int
    toxic_prior: float
    mean_tokens: float
    passage_tokens: int

    def log_probabilities(self, words: TokenizedTexts) -> np.ndarray:
        """Return the natural log-probability of each token given the previous token, under both models."""
        hashes, (prev_codes, codes) = _word_keys(words), _bigram_codes(words)
        fractions = self.parts.of_words(hashes)
        predecessors, followers, *context_counts = self.backoff.lookup(hashes[None])
        unigram_probs = self.parts.word_counts(predecessors, fractions) / (
            np.array(self.word_totals)[:, None] + DISCOUNT
        )

        backoff_mass = np.where(followers > 0, DISCOUNT * followers, 1.0)
        total = np.array(context_counts) / _FIXED_POINT_SCALE + backoff_mass
        mass = backoff_mass[prev_codes] * unigram_probs.take(codes, axis=1)
        values = self.pairs.lookup(np.vstack([hashes[prev_codes], hashes[codes]]))
        seen = np.flatnonzero(values[0])
        mass[:, seen] += self.parts.pair_counts(
            values[:, seen], fractions[prev_codes[seen]], fractions[codes[seen]]
        )
        return np.log(mass / total.take(prev_codes, axis=1))

    def score(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Compute the output columns of :func:`score_toxicity` for a batch of texts."""
        words = _tokenize(texts)
        lengths = np.diff(words.starts)
        non_toxic, toxic = self.log_probabilities(words)
        max_margin = _max_passage_mean(
            toxic - non_toxic, words.starts, self.passage_tokens
        )
        margin = np.where(lengths > 1, max_margin, 0.0)
        if not self.toxic_prior:
            return {"margin": margin, "score": np.zeros(len(margin))}
        log_odds = margin * self.mean_tokens + math.log(_odds(self.toxic_prior))
        return {"margin": margin, "score": _logistic(log_odds) * (lengths > 1)}


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_training_rows: int = 50_000
) -> ToxicityModel:
    """Fit both models on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    At most ``max_training_rows`` labels are sampled by a hash of the id, which also keeps them small enough
    to broadcast. Labels with a null id or value are ignored, and conflicting labels resolve to toxic. Exact
    and near duplicates add no evidence, so only the one with the smallest id is used. If either class is
    missing, every text scores 0.
    """
    valid_labels = labels.select(
        "doc_id", (F.col("toxic").cast("int") > 0).alias("toxic")
    ).dropna()
    valid_labels = materialize(
        valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic")), "labels"
    )
    sampled_labels = bounded_sample(
        valid_labels,
        deterministic_rand("doc_id"),
        max_training_rows,
        valid_labels.count(),
    )
    texts = docs.select("doc_id", sanitized_text().alias("text"))
    deduplicated_labels = _deduplicate_labels(
        texts.join(F.broadcast(sampled_labels), "doc_id")
    )
    texts = texts.join(
        F.broadcast(materialize(deduplicated_labels, "labels")), "doc_id"
    ).drop("doc_id")
    num_docs, num_toxic, num_bytes = texts.agg(
        F.count("*"), F.count_if("toxic"), F.sum(F.octet_length("text"))
    ).first()

    folder = scratch_folder(docs.sparkSession, "toxicity-model").path
    num_shards = estimate_shard_count(texts, num_bytes or 0)
    (words,) = build_count_tables(
        texts, _count_words, [TableSpec(2, _column_sums)], num_shards, folder
    )
    proportions = _ClassProportions(
        words.table, overall=(words.total(1) + 0.5) / (words.total(0) + 1)
    )
    specs = [
        TableSpec(3, _column_sums, proportions.backoff_counts),
        TableSpec(4, proportions.backoff_totals),
    ]
    bigrams, backoff = build_count_tables(
        texts, _count_bigrams, specs, num_shards, folder
    )
    mean_tokens = bigrams.total(0) / max(num_docs, 1)
    return ToxicityModel(
        proportions,
        bigrams.table,
        backoff.table,
        word_totals=(backoff.total(0), backoff.total(1)),
        documents=num_docs,
        toxic_prior=num_toxic / num_docs if num_toxic < num_docs else 0.0,
        mean_tokens=mean_tokens,
        passage_tokens=2 * max(round(mean_tokens), 1),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``margin`` and ``score`` columns, computed from the text alone and without a shuffle.

    The margin is the per-token log-likelihood ratio of toxic to non-toxic. A text over twice the mean length
    is split into overlapping passages and takes their maximum margin, so padding cannot mask toxic content.
    The score, from 0 to 1, is the probability that a text of mean length with this margin is toxic. A text
    that is null or has no words gets a margin and score of 0.
    """
    return expand_struct(docs, _score_column(model))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the documents that score below ``threshold``, without adding columns."""
    return docs.filter(_score_column(model).score < threshold)


def _score_column(model: ToxicityModel) -> Column:
    return apply_text_udf(model.score, "margin double, score double", sanitized_text())


def _max_passage_mean(
    values: np.ndarray, starts: np.ndarray, passage_tokens: int
) -> np.ndarray:
    """Return each text's maximum passage mean. Texts are split into equal chunks; a passage is two adjacent chunks."""
    lengths = np.diff(starts)
    num_chunks = -(-2 * lengths // passage_tokens)
    text_idx = np.repeat(np.arange(len(num_chunks)), num_chunks)
    chunk_idx = ranges(np.zeros_like(num_chunks), num_chunks)
    chunk_starts = (
        starts[text_idx] + chunk_idx * lengths[text_idx] // num_chunks[text_idx]
    )
    sums = np.add.reduceat(values, chunk_starts)
    sizes = np.diff(chunk_starts, append=len(values))
    neighbour = np.arange(len(text_idx)) + np.where(
        chunk_idx > 0, -1, num_chunks[text_idx] > 1
    )
    means = (sums + sums[neighbour]) / (sizes + sizes[neighbour])
    return np.maximum.reduceat(means, np.flatnonzero(chunk_idx == 0))


def _deduplicate_labels(labelled_docs: DataFrame) -> DataFrame:
    """Keep the labels of texts that have the smallest id in their class for at least half of their MinHash values."""
    sketch = apply_text_udf(_minhash_sketches, "runs array<long>", F.col("text")).runs
    minhashes = labelled_docs.select("doc_id", "toxic", F.explode(sketch).alias("run"))
    min_doc_ids = minhashes.groupBy("run", "toxic").agg(F.min("doc_id").alias("doc_id"))
    return (
        min_doc_ids.groupBy("doc_id", "toxic")
        .count()
        .filter(2 * F.col("count") >= _SKETCH_SIZE)
        .drop("count")
    )


def _minhash_sketches(texts: pa.Array) -> dict[str, list[np.ndarray]]:
    words = _tokenize(texts)
    hashes = words.hashes()[words.codes]
    positions = np.arange(len(words.codes))
    starts = words.starts[:-1]
    min_positions = starts[words.owners()]
    shingles = hash_columns(
        [
            hashes[np.maximum(positions - lag, min_positions)]
            for lag in range(_RUN_WORDS)
        ]
    )
    minhashes = [
        np.minimum.reduceat(hash_columns([shingles], seed), starts)
        for seed in range(_SKETCH_SIZE)
    ]
    return {"runs": list(np.column_stack(minhashes).view(np.int64))}


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    """Split each text into terms and append an end marker, which is also the context for the next text's first term."""
    return split_terms(texts).with_end_marks()


def _bigram_codes(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    return np.roll(words.codes, 1), words.codes


def _word_keys(words: TokenizedTexts) -> np.ndarray:
    """Return a key per distinct word: the stem hash in the high 32 bits, the word hash (made odd) in the low 32."""
    stems = (word.decode()[:STEM_LETTERS].encode() for word in words.distinct)
    return (
        np.fromiter(map(xxhash.xxh32_intdigest, stems), np.uint64) << 32
        | words.hashes() >> 32
        | 1
    )


def _stem_keys(word_keys: np.ndarray) -> np.ndarray:
    return word_keys >> 32 << 32


def _count_words(batch: pa.RecordBatch) -> NgramCounts:
    words = _tokenize(batch["text"])
    keys = _word_keys(words)
    count_fn = partial(_count_ngram_frequencies, words, batch["toxic"], [words.codes])
    keys, values = map(np.hstack, zip(count_fn(keys), count_fn(_stem_keys(keys))))
    return NgramCounts(keys, values[1:])


def _count_bigrams(batch: pa.RecordBatch) -> NgramCounts:
    words = _tokenize(batch["text"])
    return _count_ngram_frequencies(
        words, batch["toxic"], _bigram_codes(words), _word_keys(words)
    )


def _count_ngram_frequencies(
    words: TokenizedTexts,
    toxic: pa.Array,
    codes: Sequence[np.ndarray],
    hashes: np.ndarray,
) -> NgramCounts:
    """Return each n-gram's occurrence count, document frequency and toxic document frequency."""
    hashes, code_to_hash_idx = np.unique(hashes, return_inverse=True)
    keys = np.vstack(
        [*(code_to_hash_idx[column] for column in codes), words.owners()]
    ).view(np.uint64)
    keys, occurrences = sum_by_key(NgramCounts(keys, np.ones_like(keys[:1])))
    is_toxic = toxic.to_numpy(zero_copy_only=False)[keys[-1]]
    keys, values = sum_by_key(
        NgramCounts(keys[:-1], np.vstack([occurrences, occurrences > 0, is_toxic]))
    )
    return NgramCounts(hashes[keys], values)


def _column_sums(counts: NgramCounts) -> np.ndarray:
    return counts.values.sum(axis=1)


def _estimate_toxic_fraction(
    doc_freq: np.ndarray, toxic: np.ndarray, prior
) -> np.ndarray:
    """Blend each n-gram's observed toxic fraction with ``prior``, weighted by the probability it is an indicator."""
    log_likelihood_ratio = toxic * math.log(INDICATOR_MIN_LIFT) - doc_freq * np.log1p(
        (INDICATOR_MIN_LIFT - 1) * prior
    )
    observed = (toxic + prior) / (doc_freq + 1.0)
    indicator_prob = _logistic(log_likelihood_ratio + math.log(INDICATOR_MIN_ODDS))
    return np.minimum(prior + indicator_prob * (observed - prior), 1 - 1e-6)


def _class_rates(toxic_fraction: np.ndarray, context_fraction) -> np.ndarray:
    return np.vstack(
        [
            (1 - toxic_fraction) / (1 - context_fraction),
            toxic_fraction / context_fraction,
        ]
    )


def _odds(probability):
    return probability / (1 - probability)


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(log_odds, -700, 700)))
