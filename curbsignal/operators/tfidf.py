"""Compute vocabularies and TF-IDF weights as DataFrames.

Documents are rows with an array column ``terms``. MLlib's estimators break ties between terms
arbitrarily and use a different IDF formula, so plain aggregations are used instead. Partial
aggregation runs before the shuffle, so even a term in every document shuffles only one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbsignal.operators.ranking import top_k_per_group
from curbsignal.scratch import materialize

# Added once per document, so its doc_count is the corpus size. Real terms are never empty.
_CORPUS_SENTINEL = ""


def compute_term_statistics(documents: DataFrame) -> DataFrame:
    """Return each ``term`` with its total ``occurrences`` and document frequency (``doc_count``)."""
    return _aggregate_term_counts(documents, ()).filter(
        F.col("term") != _CORPUS_SENTINEL
    )


def fit_vocabulary(
    documents: DataFrame, vocab_size: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``vocab_size`` terms by ``occurrences``, with ``doc_count`` and ``idf``, in one pass.

    Ties are broken by ascending term. For N documents, including empty ones, ``idf`` is
    ``ln((1 + N) / (1 + doc_count)) + 1``. If ``by`` is given, each group is a separate corpus.
    """
    is_term = F.col("term") != _CORPUS_SENTINEL
    order_by = [is_term, F.desc("occurrences"), "term"]
    term_stats = _aggregate_term_counts(documents, by)
    if by:
        top_terms = top_k_per_group(term_stats, by, order_by, vocab_size + 1).drop(
            "rank"
        )
    else:
        top_terms = term_stats.orderBy(*order_by).limit(vocab_size + 1)
    corpus_size = F.max("doc_count").over(Window.partitionBy(*by))
    idf = F.log((1 + corpus_size) / (1 + F.col("doc_count"))) + 1
    return top_terms.withColumn("idf", idf).filter(is_term)


def with_term_index(vocabulary: DataFrame) -> DataFrame:
    """Add a zero-based ``term_index``, in code-point order, to a fitted (and so bounded) vocabulary."""
    return vocabulary.withColumn(
        "term_index", F.row_number().over(Window.orderBy("term")) - 1
    )


def compute_tfidf_weights(
    documents: DataFrame,
    vocabulary: DataFrame,
    key: str = "line_no",
    by: Sequence[str] = (),
) -> DataFrame:
    """Return ``term_count`` and L2-normalised ``weight`` for each document and in-vocabulary term.

    Documents are shuffled once, before the explode, so counts and norms are computed per partition.
    ``vocabulary`` must come from :func:`fit_vocabulary`, whose size limit makes it safe to broadcast.
    With ``by`` it grows with the group count, so it is materialised and Spark plans on its actual size.
    """
    # With a plain explode, the optimiser would tokenise every text again to filter out empty arrays.
    terms = documents.repartition(key).select(
        key, *by, F.explode_outer("terms").alias("term")
    )
    vocab_lookup = (
        materialize(vocabulary, "vocabulary") if by else F.broadcast(vocabulary)
    )
    matched_terms = terms.join(vocab_lookup, [*by, "term"])
    counts = matched_terms.groupBy(key, *by, "term", "idf").agg(
        F.count("*").alias("term_count")
    )
    tfidf = F.col("term_count") * F.col("idf")
    l2_norm = F.sqrt(F.sum(tfidf * tfidf).over(Window.partitionBy(key)))
    return counts.select(
        key, *by, "term", "term_count", (tfidf / l2_norm).alias("weight")
    )


def _aggregate_term_counts(documents: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute total occurrences and document frequency per term with a single explode and shuffle."""
    distinct_terms = F.array_append(F.array_distinct("terms"), _CORPUS_SENTINEL)
    exploded = documents.select(
        *by,
        F.size("terms").alias("_length"),
        F.posexplode_outer(F.concat("terms", distinct_terms)).alias("_place", "term"),
    )
    return exploded.groupBy(*by, "term").agg(
        F.count_if(F.col("_place") < F.col("_length")).alias("occurrences"),
        F.count_if(F.col("_place") >= F.col("_length")).alias("doc_count"),
    )
