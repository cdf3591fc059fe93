"""Clean reviews and score their sentiment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbsignal.functions.expressions import with_pushdown_barrier
from curbsignal.functions.sentiment import Lexicon, sentiment_label, sentiment_score
from curbsignal.functions.sentiment_extended import extended_sentiment_score
from curbsignal.functions.strings import normalize_text, word_count
from curbsignal.operators.columns import standardize_columns
from curbsignal.operators.evaluation import classification_report
from curbsignal.operators.joins import join_with_lookup
from curbsignal.operators.ranking import keep_first
from curbsignal.plans.businesses import BUSINESS_KEY

REVIEW_KEY = ("review_id",)

# Inclusive star thresholds for classifying a review as a complaint or as positive.
MAX_COMPLAINT_STARS = 2
MIN_POSITIVE_STARS = 4


def is_complete() -> Column:
    """Return whether a review has non-null text (possibly empty) and a non-null, non-NaN rating."""
    return F.col("text").isNotNull() & F.col("stars").isNotNull() & ~F.isnan("stars")


def is_complaint(max_stars: float = MAX_COMPLAINT_STARS) -> Column:
    """Return whether a review's rating is low enough to count as a complaint."""
    return F.col("stars") <= max_stars


def clean_reviews(raw: DataFrame, businesses: DataFrame) -> DataFrame:
    """Return the valid reviews with normalised text, text length and word count."""
    return normalize_reviews(filter_valid_reviews(raw, businesses))


def filter_valid_reviews(raw: DataFrame, businesses: DataFrame) -> DataFrame:
    """Keep the first complete row per review ID, restricted to ``businesses``. Text is left unchanged."""
    deduplicated = keep_first(
        standardize_columns(raw).filter(is_complete()), REVIEW_KEY
    )
    return filter_by_businesses(deduplicated, businesses)


def filter_by_businesses(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Keep the reviews whose business is in ``businesses``. Supports streaming."""
    return join_with_lookup(
        reviews, businesses.select(*BUSINESS_KEY), BUSINESS_KEY, "left_semi"
    )


def normalize_reviews(reviews: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Select the output columns, with trimmed lower-case text and its length in code points and words."""
    return reviews.withColumn("text", normalize_text("text")).select(
        *passthrough_cols,
        "line_no",
        "review_id",
        "business_id",
        "stars",
        "text",
        F.length("text").cast("long").alias("review_length"),
        word_count("text").alias("word_count"),
        "date",
    )


def score_reviews(
    reviews: DataFrame, lexicon: Lexicon, extended: bool = False
) -> DataFrame:
    """Add ``sentiment_score`` and ``sentiment_label``. Supports streaming.

    The ``extended`` rules take capitalisation into account, so they work best on unnormalised text.
    """
    score_fn = extended_sentiment_score if extended else sentiment_score
    scored = reviews.withColumn(
        "sentiment_score", with_pushdown_barrier(score_fn(F.col("text"), lexicon))
    )
    return scored.withColumn(
        "sentiment_label", sentiment_label(F.col("sentiment_score"))
    )


def evaluate_sentiment_against_stars(scored: DataFrame) -> DataFrame:
    """Return a classification report for the sentiment labels, using star ratings as ground truth."""
    true_label = (
        F.when(is_complaint(), "negative")
        .when(F.col("stars") >= MIN_POSITIVE_STARS, "positive")
        .otherwise("neutral")
    )
    report = classification_report(
        scored.withColumn("label", true_label), "label", "sentiment_label"
    )
    label = F.coalesce("label", "kind").alias("label")
    return report.select(label, "support", "precision", "recall", "f1", "accuracy")
