"""Detect benchmark items in training text: retrieve candidates with BM25, then verify question and answer.

Items are indexed by word bigrams, which are far more selective than unigrams. Each text is split into
overlapping passages, sized so that any item fits entirely within one, and each passage is used as a query.
Items are bucketed by length and indexed separately, so that long items do not inflate the passage size
used to search for short ones.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from curbsignal.llm.bm25 import Bm25Index
from curbsignal.llm.rows import WORD_PATTERN, sanitized_text
from curbsignal.llm.words import hash_columns, ranges, slices, split_terms
from curbsignal.operators.joins import join_with_lookup
from curbsignal.scratch import materialize

_OVERLAP_NGRAM_SIZE = 3
_MIN_STRIDE = 128
_LEAK_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("doc_id", "text_hash", "item_id")]
    + [(name, pa.float64()) for name in ("question_overlap", "answer_overlap", "bm25")]
)


class LeakThresholds(NamedTuple):
    """Thresholds that determine whether a passage leaks a benchmark item.

    The passage must score at least ``min_bm25`` relative to the item's own score, and its trigram overlap
    with both question and answer must be at least ``min_overlap``. For questions of ``telling_words`` or
    more words, a question overlap of at least ``telling_overlap`` is sufficient, regardless of the answer.
    """

    min_bm25: float = 0.3
    min_overlap: float = 0.6
    telling_words: int = 13
    telling_overlap: float = 0.8


def split_question_answer(items: DataFrame) -> DataFrame:
    """Split each item's ``text``, returning ``item_id``, ``question`` and ``answer`` columns.

    The answer is the text after the last question mark or ``Answer:``. A text with neither is treated as a
    completion task, with the last quarter of its words as the answer.
    """
    text = sanitized_text()
    question, answer = (
        F.regexp_extract(text, r"(?is)^(.*)(?:\?|\banswer:)(.*)$", group)
        for group in (1, 2)
    )
    words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    split_index = F.size(words) - F.floor(F.size(words) / 4).cast("int")
    head = F.slice(words, 1, split_index)
    tail = F.slice(words, split_index + 1, F.size(words))
    return items.select(
        "item_id",
        F.when(question != "", question)
        .otherwise(F.array_join(head, " "))
        .alias("question"),
        F.when(question != "", answer)
        .otherwise(F.array_join(tail, " "))
        .alias("answer"),
    )


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    thresholds: LeakThresholds = LeakThresholds(),
    max_index_bytes: int = 2**24,
) -> DataFrame:
    """Return one materialized row per document and leaked item (``item_id``, ``question``, ``answer``).

    The output columns are ``doc_id``, ``text_hash``, ``item_id``, and the ``bm25``, ``question_overlap`` and
    ``answer_overlap`` of the best passage. Matching ignores case, punctuation and whitespace. A null or
    empty question or answer counts as fully matched. Items shorter than three words are indistinguishable
    from ordinary text and are never reported. Null and empty texts never match. Duplicate rows in either
    input are reported once.

    The texts are not shuffled. To bound the broadcast size, items are indexed in partitions of about
    ``max_index_bytes``, each with its own term statistics and its own pass over the corpus.
    """
    if thresholds.min_bm25 <= 0:
        raise ValueError("min_bm25 must be above 0.")
    text_cols = [sanitized_text(name).alias(name) for name in ("question", "answer")]
    items = items.select(F.col("item_id").cast("long"), *text_cols).distinct()
    total_bytes = (
        items.agg(
            F.sum(F.octet_length("question") + F.octet_length("answer") + 8)
        ).first()[0]
        or 1
    )
    texts = docs.select(
        _text_key().alias("key"), sanitized_text().alias("text")
    ).select("key.*", "text")

    leak_dfs = []
    num_passes = math.ceil(total_bytes / max_index_bytes)
    for pass_index in range(num_passes):
        pass_items = items.where(
            F.pmod(F.xxhash64(*items.columns), F.lit(num_passes)) == pass_index
        ).toArrow()
        finder = _LeakFinder(
            pass_items.sort_by(
                [(name, "ascending") for name in pass_items.column_names]
            ),
            thresholds,
        )
        leak_dfs.append(
            materialize(
                texts.mapInArrow(finder, from_arrow_schema(_LEAK_SCHEMA)).distinct(),
                "leaks",
            )
        )
    return reduce(DataFrame.union, leak_dfs)


def flag_leaks(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, the ``leaked_items`` count and the max ``bm25`` per row of ``docs``."""
    leak_stats = leaks.groupBy(F.struct("doc_id", "text_hash").alias("key")).agg(
        F.count("*").alias("leaked_items"), F.max("bm25").alias("bm25")
    )
    flagged = join_with_lookup(
        docs.select(_text_key().alias("key")), leak_stats, ["key"]
    ).fillna(0)
    contaminated = (F.col("leaked_items") > 0).alias("contaminated")
    return flagged.select("key.doc_id", contaminated, "leaked_items", "bm25")


def drop_leaks(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return uncontaminated documents unchanged. If rows share an id, only those with leaking text are dropped."""
    leaked_keys = leaks.select(F.struct("doc_id", "text_hash").alias("key"))
    keyed_docs = docs.select(_text_key().alias("key"), F.struct("*").alias("row"))
    return keyed_docs.join(leaked_keys, "key", "left_anti").select("row.*")


def ngram_overlap(item_words: np.ndarray, passage: np.ndarray) -> float:
    """Return the fraction of ``item_words`` covered by a trigram that also occurs in ``passage``."""
    n = min(_OVERLAP_NGRAM_SIZE, len(item_words))
    if n == 0 or len(passage) < n:
        return float(n == 0)
    item_ngrams, passage_ngrams = (
        hash_columns(sliding_window_view(words, n).T).tolist()
        for words in (item_words, passage)
    )
    shared_ngrams = set(item_ngrams).intersection(passage_ngrams)
    return float(
        (
            np.convolve([ngram in shared_ngrams for ngram in item_ngrams], np.ones(n))
            > 0
        ).mean()
    )


def _text_key() -> Column:
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = split_terms(texts)
    return words.hashes()[words.codes], words.starts


def _bigram_hashes(words: np.ndarray) -> np.ndarray:
    return hash_columns([words[:-1], words[1:]])


class _BenchmarkItem(NamedTuple):
    """A benchmark item with its question and answer stored as word hashes."""

    item_id: int | None
    question: np.ndarray
    answer: np.ndarray

    @property
    def length(self) -> int:
        return len(self.question) + len(self.answer)

    @property
    def reach(self) -> int:
        """The maximum span of a match in words: the item length plus 25% to allow for insertions."""
        return math.ceil(1.25 * self.length)

    @property
    def length_class(self) -> int:
        """The length bucket: 0 for items that fit the shortest passages, plus one per factor of four."""
        return (((self.reach - 1) // _MIN_STRIDE).bit_length() + 1) // 2


class _LeakFinder:
    """Searches batches of texts for a size-bounded set of benchmark items."""

    def __init__(self, items: pa.Table, thresholds: LeakThresholds) -> None:
        hashed_columns = [
            _word_hashes(items[name].combine_chunks())
            for name in ("question", "answer")
        ]
        per_item_hashes = (
            np.split(words, offsets[1:-1]) for words, offsets in hashed_columns
        )
        length_buckets = defaultdict(list)
        for item in map(_BenchmarkItem, items["item_id"].to_pylist(), *per_item_hashes):
            if item.length >= _OVERLAP_NGRAM_SIZE:
                length_buckets[item.length_class].append(item)
        self.searches = [
            _PassageSearch(bucket, thresholds) for bucket in length_buckets.values()
        ]

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches if self.searches else ():
            for chunk in slices(batch["text"]):
                doc_keys = batch[chunk].select(["doc_id", "text_hash"]).to_pylist()
                words, offsets = _word_hashes(batch["text"][chunk])
                leaks = [
                    dict(
                        zip(
                            _LEAK_SCHEMA.names,
                            (
                                *doc_keys[row].values(),
                                search.items[item_index].item_id,
                                *scores,
                            ),
                        )
                    )
                    for search in self.searches
                    for (row, item_index), scores in search.leaks(
                        words, offsets
                    ).items()
                ]
                yield pa.RecordBatch.from_pylist(leaks, _LEAK_SCHEMA)


class _PassageSearch:
    """A BM25 index over items of similar length, queried with passages sized for that length."""

    def __init__(self, items: list[_BenchmarkItem], thresholds: LeakThresholds) -> None:
        self.items, self.rules = items, thresholds
        self.index = Bm25Index(
            [
                _bigram_hashes(np.concatenate([item.question, item.answer]))
                for item in items
            ]
        )
        self.reach = max(item.reach for item in items)

    def leaks(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> dict[tuple[int, int], tuple[float, ...]]:
        """Return the overlaps and BM25 score of the best verified passage, keyed by (text index, item index)."""
        positions, terms = self.index.find_terms(_bigram_hashes(words))
        rows, starts, ends = self._passages(offsets)
        low = np.searchsorted(positions, starts)
        high = np.searchsorted(positions, ends - 1)
        # Skip passages whose posting list upper bounds sum to less than the threshold, as they have no pivot.
        cumulative_bounds = np.concatenate(
            [[0.0], np.cumsum(self.index.list_maxima[terms])]
        )
        best_matches = {}
        for i in np.flatnonzero(
            cumulative_bounds[high] - cumulative_bounds[low]
            >= self.rules.min_bm25 * 0.999
        ):
            for item_index, score in self.index.search(
                terms[low[i] : high[i]], self.rules.min_bm25
            ):
                if overlaps := self._verify(item_index, words[starts[i] : ends[i]]):
                    key = int(rows[i]), item_index
                    best_matches[key] = max(
                        best_matches.get(key, ()), (*overlaps, score)
                    )
        return best_matches

    def _passages(
        self, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, start offset and exclusive end offset of every passage."""
        stride = max(_MIN_STRIDE, self.reach)
        passage_counts = -(-np.diff(offsets) // stride)
        rows = np.repeat(np.arange(len(passage_counts)), passage_counts)
        starts = offsets[rows] + stride * ranges(
            np.zeros_like(passage_counts), passage_counts
        )
        return rows, starts, np.minimum(starts + stride + self.reach, offsets[rows + 1])

    def _verify(
        self, item_index: int, passage: np.ndarray
    ) -> tuple[float, float] | None:
        _, question, answer = self.items[item_index]
        question_overlap = ngram_overlap(question, passage)
        answer_overlap = ngram_overlap(answer, passage)
        is_long_question_match = (
            len(question) >= self.rules.telling_words
            and question_overlap >= self.rules.telling_overlap
        )
        return (
            (question_overlap, answer_overlap)
            if is_long_question_match
            or min(question_overlap, answer_overlap) >= self.rules.min_overlap
            else None
        )
