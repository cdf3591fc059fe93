"""Extract complaint topics, keywords and phrases from low-star reviews."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbsignal.functions.rules import Rules, first_match
from curbsignal.functions.tokens import tokenize, bigrams, unigrams_and_bigrams
from curbsignal.operators.sketches import find_frequent_values
from curbsignal.operators.tfidf import (
    fit_vocabulary,
    compute_term_statistics,
    compute_tfidf_weights,
)
from curbsignal.plans.reviews import MAX_COMPLAINT_STARS, is_complaint

# Complaint topics mapped to the substrings that match them, in priority order.
TOPIC_RULES: Rules = {
    "Service": ("service",),
    "Staff Behavior": ("staff", "employee"),
    "Wait Time": ("wait",),
    "Food Quality": ("food",),
    "Cleanliness": ("dirty", "clean", "filthy"),
    "Price": ("price", "expensive"),
    "Order Accuracy": ("order",),
    "Environment": ("atmosphere", "environment"),
}
OTHER_TOPIC = "Other"

KEYWORD_COUNT = 50
MIN_COMPLAINTS_PER_PHRASE = 20
VOCABULARY_SIZE = 2_000


def filter_complaints(
    reviews: DataFrame, max_stars: float = MAX_COMPLAINT_STARS
) -> DataFrame:
    """Return the reviews rated ``max_stars`` or lower."""
    return reviews.filter(is_complaint(max_stars))


def label_topics(
    df: DataFrame, text_col: str = "text", rules: Rules = TOPIC_RULES
) -> DataFrame:
    """Add a ``category`` to each complaint or phrase using keyword rules. Supports streaming."""
    lowercased = df.withColumn("_lower", F.lower(text_col))
    labelled = lowercased.withColumn(
        "category", first_match(F.col("_lower"), rules, OTHER_TOPIC)
    )
    return labelled.drop("_lower")


def with_tokens(complaints: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    """Add the ``tokens`` column required by the keyword and phrase plans."""
    return complaints.withColumn("tokens", tokenize("text", stop_words))


def with_terms(complaints: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    """Add a ``terms`` column of unigrams and bigrams for use as model input."""
    return complaints.withColumn(
        "terms", unigrams_and_bigrams(tokenize("text", stop_words))
    )


def compute_keyword_importance(
    tokenized: DataFrame, num_keywords: int = KEYWORD_COUNT, by: Sequence[str] = ()
) -> DataFrame:
    """Return the most frequent tokens, with their summed TF-IDF weights as ``importance``.

    If ``by`` is given, each group is processed independently. ``tokenized`` is read twice.
    """
    documents = tokenized.withColumnRenamed("tokens", "terms")
    weights = compute_tfidf_weights(
        documents, fit_vocabulary(documents, num_keywords, by), by=by
    )
    return weights.groupBy(*by, F.col("term").alias("keyword")).agg(
        F.sum("term_count").alias("occurrences"), F.sum("weight").alias("importance")
    )


def find_recurring_phrases(
    tokenized: DataFrame, min_complaints: int = MIN_COMPLAINTS_PER_PHRASE
) -> DataFrame:
    """Return the bigrams that appear in at least ``min_complaints`` complaints."""
    term_stats = compute_term_statistics(
        tokenized.select(bigrams(F.col("tokens")).alias("terms"))
    )
    return term_stats.filter(F.col("doc_count") >= min_complaints).withColumnsRenamed(
        {"term": "phrase", "doc_count": "complaint_count"}
    )


def find_frequent_phrases(tokenized: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return the phrases that make up at least ``min_share`` of all bigrams, counted with a sketch."""
    phrases = tokenized.select(F.explode(bigrams(F.col("tokens"))).alias("phrase"))
    return find_frequent_values(phrases, "phrase", min_share).withColumnRenamed(
        "total", "total_pairs"
    )
