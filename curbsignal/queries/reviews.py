"""Review cleaning and sentiment scoring queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbsignal.jobs import cleaning, text_mining
from curbsignal.plans import reviews
from curbsignal.queries.city_data import CityData
from curbsignal.sources.folders import OutputFolder
from curbsignal.sources.schemas import APP_REVIEWS, REVIEWS, SENTIMENT_EXPRESSIONS

_SCORED = (
    "line_no",
    "review_id",
    "business_id",
    "stars",
    "sentiment_score",
    "sentiment_label",
)


def clean_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the review-cleaning job and return complete, deduplicated reviews of the city's businesses."""
    data = CityData(spark, data_dir)
    outputs = OutputFolder.in_scratch(spark)
    return cleaning.clean_reviews(data.read(REVIEWS), data.clean_businesses(), outputs)


def rejected_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rejected reviews with the reason and, for duplicates, the retained row's line number."""
    data = CityData(spark, data_dir)
    outputs = OutputFolder.in_scratch(spark)
    rejected_df = cleaning.quarantine_reviews(
        data.read(REVIEWS), data.clean_businesses(), outputs
    )
    return rejected_df.select(
        "line_no", "review_id", "business_id", "reason", "first_line_no"
    )


def score_review_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning and sentiment jobs and return each review's score (-1 to 1) and label."""
    data = CityData(spark, data_dir)
    outputs = OutputFolder.in_scratch(spark)
    cleaning.clean_reviews(data.read(REVIEWS), data.clean_businesses(), outputs)
    reviews_path = outputs.table_path("clean_reviews")
    return text_mining.score_sentiment(reviews_path, data.lexicon(), outputs).select(
        *_SCORED
    )


def sentiment_full_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score valid reviews' raw text with the extended rules for capitalization, idioms, emoticons and emoji."""
    data = CityData(spark, data_dir)
    valid_df = reviews.filter_valid_reviews(data.read(REVIEWS), data.clean_businesses())
    return reviews.score_reviews(valid_df, data.lexicon(), extended=True).select(
        *_SCORED
    )


def app_review_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score mobile app reviews with the extended rules and the supplied idiom, emoticon and emoji lexicon."""
    data = CityData(spark, data_dir)
    valid_df = reviews.filter_valid_reviews(
        data.read(APP_REVIEWS), data.clean_businesses()
    )
    lexicon = {**data.lexicon(), **data.lexicon(SENTIMENT_EXPRESSIONS)}
    return reviews.score_reviews(valid_df, lexicon, extended=True).select(*_SCORED)


def sentiment_star_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 of the sentiment labels, using star ratings as ground truth."""
    return reviews.evaluate_sentiment_against_stars(
        CityData(spark, data_dir).scored_reviews()
    )
