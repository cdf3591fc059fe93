"""An interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1998) with perplexity scoring.

A text is tokenized into words, with A-Z lowercased, followed by one end token. It is left-padded with
``order - 1`` start tokens. Every n-gram in the training texts is counted and stored, without pruning.

Each order has a table of n-gram counts: raw occurrences at the highest order, and continuation counts
(distinct preceding tokens) at lower orders. Lower orders also store each n-gram's statistics as a context:
the total count of its successors, and the number of successors with a count of 1, 2, and 3 or more.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbsignal.filesystem import Location
from curbsignal.llm.gram_counts import (
    NgramCounts,
    TableSpec,
    build_count_tables,
    estimate_shard_count,
)
from curbsignal.llm.hash_tables import HashTable, by_hash
from curbsignal.llm.rows import sanitized_text, expand_struct
from curbsignal.llm.words import (
    TokenizedTexts,
    hash_columns,
    apply_text_udf,
    split_words,
)
from curbsignal.scratch import scratch_folder

MANIFEST = "model.json"
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

# ID 0 is reserved for out-of-vocabulary words. The end token is counted as the empty string.
_START, _FIRST_WORD_ID = 1, 2
_NGRAM_SHARDS_PER_WORD_SHARD = 4


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. ``orders`` and ``discounts`` start with unigrams; the arrays are file-backed."""

    vocabulary: HashTable
    orders: list[HashTable]
    discounts: list[list[float]]
    empty_context: list[float]
    tokens: int
    distinct_tokens: int

    def score(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Compute the output columns of :func:`score_texts` for a batch of texts."""
        words = _tokenize(texts)
        ids, occurrences = self.vocabulary.lookup(words.hashes()[None])
        unigram_log_probs = np.log10(
            (occurrences + 1) / (self.tokens + self.distinct_tokens + 1)
        )
        sum_per_text = partial(np.add.reduceat, indices=words.starts[:-1])
        score = sum_per_text(np.log10(self._probabilities(words, ids)))
        lengths = np.diff(words.starts)
        return {
            "n_tokens": lengths,
            "n_known": sum_per_text((occurrences > 0).astype(np.int64)[words.codes]),
            "base_score": sum_per_text(unigram_log_probs[words.codes]),
            "score": score,
            "perplexity": 10 ** (-score / lengths),
        }

    def _probabilities(self, words: TokenizedTexts, ids: np.ndarray) -> np.ndarray:
        """Compute each token's probability, interpolating from the uniform distribution up to the highest order."""
        codes, is_token = _pad_with_start_tokens(words, len(self.orders))
        ids = np.append(ids, np.uint64(_START))
        stats = self.orders[0].lookup(ids[None])
        uniform_prob = 1 / (self.distinct_tokens + 1)
        context_stats = np.array(self.empty_context)[:, None]
        probability = _interpolate(
            stats[0], context_stats, self.discounts[0], uniform_prob
        )[codes]
        stats = stats.take(codes, axis=1)
        token_ids = ids[codes]
        for order in range(2, len(self.orders) + 1):
            context_stats = stats[1:, :-1]
            stats = self.orders[order - 1].lookup(_ngram_windows(token_ids, order))
            probability = _interpolate(
                stats[0], context_stats, self.discounts[order - 1], probability[1:]
            )
        return probability[is_token]


def train_language_model(
    docs: DataFrame, order: int = 3, path: str | None = None
) -> LanguageModel:
    """Train a model on all texts in ``docs`` and save it to ``path`` (the scratch folder by default).

    A null or empty text counts as a single end token, and rows are not deduplicated. A model trained on
    no documents has an empty vocabulary and assigns probability 1 to every text.
    """
    if order < 1:
        raise ValueError("order must be at least 1.")
    texts_df = docs.select(sanitized_text().alias("text"))
    model_dir = path or scratch_folder(docs.sparkSession, "language-model").path
    shards = estimate_shard_count(
        texts_df, texts_df.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    )

    word_shards = -(-shards // _NGRAM_SHARDS_PER_WORD_SHARD)
    vocabulary_spec = TableSpec(
        2, _count_tokens_and_types, stored=partial(_assign_word_ids, word_shards)
    )
    (word_counts,) = build_count_tables(
        texts_df, _count_words, [vocabulary_spec], word_shards, model_dir
    )

    widths = [1] + [5] * (order - 1)
    specs = [
        TableSpec(
            width,
            _counts_of_counts,
            _derive_lower_order_counts,
            route=_partition_by_context,
        )
        for width in widths
    ]
    ngram_counts = build_count_tables(
        texts_df,
        partial(_count_ngrams, word_counts.table, order),
        specs,
        shards,
        model_dir,
    )[::-1]
    total, num_distinct, n1, n2 = (ngram_counts[0].total(index) for index in range(4))
    manifest = {
        "tables": [
            {
                "files": list(table.files.items()),
                "shards": table.shards,
                "width": table.width,
            }
            for table, _ in [word_counts, *ngram_counts]
        ],
        "discounts": [
            estimate_discounts([counts.total(index) for index in range(2, 6)])
            for counts in ngram_counts
        ],
        "empty_context": [total, n1, n2, num_distinct - n1 - n2],
        "tokens": int(word_counts.total(0)),
        "distinct_tokens": int(word_counts.total(1)),
    }
    (Location(docs.sparkSession, model_dir) / MANIFEST).write_text(json.dumps(manifest))
    return load_language_model(docs.sparkSession, model_dir)


def load_language_model(spark: SparkSession, path: str) -> LanguageModel:
    """Load a saved model, for example to score a corpus other than the one it was trained on."""
    manifest = json.loads((Location(spark, path) / MANIFEST).read_text())
    tables = []
    for table_meta in manifest.pop("tables"):
        partitioner = _partition_by_context if tables else by_hash
        tables.append(
            HashTable(
                path,
                dict(table_meta["files"]),
                table_meta["shards"],
                table_meta["width"],
                partitioner,
            )
        )
        tables[-1].share(spark)
    return LanguageModel(tables[0], tables[1:], **manifest)


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add each text's ``score`` (its log10 probability) and ``perplexity``, without a shuffle.

    ``n_tokens`` includes the end token, so it is 1 for a null or empty text; ``n_known`` counts the tokens
    seen in training. ``base_score`` is a baseline: the log10 probability under a unigram model with
    add-one smoothing. Out-of-vocabulary words are all scored as one additional vocabulary entry.
    """
    schema = "n_tokens long, n_known long, base_score double, score double, perplexity double"
    return expand_struct(docs, apply_text_udf(model.score, schema, sanitized_text()))


def estimate_discounts(counts_of_counts: Sequence[float]) -> tuple[float, float, float]:
    """Estimate the discounts for counts of 1, 2 and 3+ from the numbers of n-grams with counts 1 to 4.

    Returns ``FALLBACK_DISCOUNTS`` if the corpus is too small or too repetitive for a usable estimate.
    """
    n = counts_of_counts
    if not all(n[:3]):
        return FALLBACK_DISCOUNTS
    scale = n[0] / (n[0] + 2 * n[1])
    discounts = tuple(
        count - (count + 1) * scale * n[count] / n[count - 1] for count in (1, 2, 3)
    )
    return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS


def _interpolate(
    count: np.ndarray,
    context_stats: np.ndarray,
    discounts: Sequence[float],
    lower_order_prob,
) -> np.ndarray:
    total, *successor_counts = context_stats
    backoff_mass = sum(
        discount * n for discount, n in zip(discounts, successor_counts)
    ) + (total == 0)
    discounted_count = (
        count - np.array([0.0, *discounts])[np.minimum(count, 3).view(np.int64)]
    )
    return (discounted_count + backoff_mass * lower_order_prob) / np.maximum(total, 1)


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    return split_words(pc.ascii_lower(texts)).with_end_marks()


def _pad_with_start_tokens(
    words: TokenizedTexts, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the codes with start tokens before each text, and a mask of the n-grams that end in a real token."""
    start_code = len(words.distinct)
    codes = np.insert(words.codes, np.repeat(words.starts[:-1], order - 1), start_code)
    return codes, codes[order - 1 :] != start_code


def _ngram_windows(token_ids: np.ndarray, order: int) -> np.ndarray:
    return sliding_window_view(token_ids, order).T


def _count_words(batch: pa.RecordBatch) -> NgramCounts:
    words = _tokenize(batch["text"])
    return NgramCounts(
        words.hashes()[None], np.bincount(words.codes).astype(np.uint64)[None]
    )


def _count_tokens_and_types(counts: NgramCounts) -> list[float]:
    return [counts.values.sum(), counts.values.size]


def _assign_word_ids(shards: int, counts: NgramCounts, shard: int) -> np.ndarray:
    """Assign IDs that approximate global frequency rank by interleaving the per-shard ranks."""
    ranks = np.argsort(np.argsort(~counts.values[0], kind="stable")).astype(np.uint64)
    return np.vstack([ranks * shards + shard + _FIRST_WORD_ID, counts.values[0]])


def _count_ngrams(
    vocabulary: HashTable, order: int, batch: pa.RecordBatch
) -> NgramCounts:
    words = _tokenize(batch["text"])
    codes, is_token = _pad_with_start_tokens(words, order)
    ids = np.append(vocabulary.lookup(words.hashes()[None])[0], np.uint64(_START))
    grams = _ngram_windows(ids[codes], order).compress(is_token, axis=1)
    return NgramCounts(grams, np.ones((1, grams.shape[1]), np.uint64))


def _partition_by_context(grams: np.ndarray, shards: int) -> np.ndarray:
    """Co-locate the n-grams of a rare context, and salt frequent contexts across shards to limit skew.

    A context with a word of rank r makes up at most 1 / r of the corpus, so 4 / r of the shards suffice.
    """
    rank = grams[:-1].max(axis=0, initial=1)
    salt = hash_columns(grams[-1:], seed=2) % np.minimum(4 * shards // rank + 1, shards)
    return (hash_columns(grams[:-1], seed=1) + salt) % np.uint64(shards)


def _counts_of_counts(counts: NgramCounts) -> list[float]:
    """Return the total count, the number of n-grams, and the numbers with a count of 1, 2, 3 and 4."""
    count = counts.values[0]
    return [
        count.sum(),
        np.count_nonzero(count),
        *((count == value).sum() for value in (1, 2, 3, 4)),
    ]


def _derive_lower_order_counts(counts: NgramCounts) -> Iterator[NgramCounts]:
    """Yield a continuation count for each distinct n-gram's suffix and context statistics for its prefix."""
    if len(counts.keys) > 1:
        count = counts.values[0]
        zeros = np.zeros_like(count)
        yield NgramCounts(counts.keys[1:], np.vstack([count > 0, *[zeros] * 4]))
        yield NgramCounts(
            counts.keys[:-1],
            np.vstack([zeros, count, count == 1, count == 2, count > 2]),
        )
