"""Build business, category and ZIP code profiles from multiple cleaned sources.

Each source is aggregated before joining, so a business or ZIP code with a large share of the rows
does not skew the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbsignal.operators.counting import most_frequent, zero_filled_counts
from curbsignal.operators.statistics import fit_linear_regression
from curbsignal.plans.businesses import explode_distinct_visits, with_primary_category
from curbsignal.plans.complaints import label_topics
from curbsignal.plans.matching import NEAREST_ID
from curbsignal.plans.reviews import is_complaint

_SENTIMENT_LABELS = ("positive", "neutral", "negative")


def business_scorecard(
    businesses: DataFrame,
    scored_reviews: DataFrame,
    checkins: DataFrame,
    matches: DataFrame,
) -> DataFrame:
    """Return review, sentiment, complaint, check-in and request metrics per normalised business."""
    topic = F.when(is_complaint(), F.col("category")).alias("topic")
    per_topic = (
        label_topics(scored_reviews)
        .groupBy("business_id", topic)
        .agg(F.count("*").alias("reviews"), F.sum("sentiment_score").alias("sentiment"))
    )
    review_stats = per_topic.groupBy("business_id").agg(
        F.sum("reviews").alias("review_total"),
        (F.sum("sentiment") / F.sum("reviews")).alias("mean_sentiment"),
        F.sum(F.when(F.col("topic").isNotNull(), F.col("reviews"))).alias(
            "complaint_reviews"
        ),
        most_frequent("topic", "reviews").alias("top_topic"),
    )
    checkin_counts = (
        explode_distinct_visits(checkins)
        .groupBy("business_id")
        .agg(F.count("*").alias("checkin_count"))
    )
    return (
        businesses.select("business_id", "primary_category")
        .join(review_stats, "business_id", "left")
        .join(checkin_counts, "business_id", "left")
        .join(_count_matched_requests(matches), "business_id", "left")
        .fillna(
            0,
            ["review_total", "complaint_reviews", "checkin_count", "matched_requests"],
        )
    )


def count_topics_by_category(labelled: DataFrame, businesses: DataFrame) -> DataFrame:
    """Return each topic's complaint count and share per business category, including zero counts."""
    counts = with_primary_category(
        labelled.groupBy("business_id", "category").count(), businesses
    )
    return zero_filled_counts(counts, "primary_category", "category").select(
        "primary_category",
        F.col("category").alias("topic"),
        F.col("count").alias("complaint_count"),
        (F.col("count") / F.col("row_total")).alias("share"),
    )


def summarize_sentiment_by_category(
    scored_reviews: DataFrame, businesses: DataFrame
) -> DataFrame:
    """Return review counts by sentiment label, mean sentiment and mean stars per business category."""
    label_conditions = {
        f"{label}_count": F.col("sentiment_label") == label
        for label in _SENTIMENT_LABELS
    }
    per_business = scored_reviews.groupBy("business_id").agg(
        F.count("*").alias("reviews"),
        F.sum("sentiment_score").alias("sentiment"),
        F.sum("stars").alias("stars"),
        *(
            F.count_if(has_label).alias(name)
            for name, has_label in label_conditions.items()
        ),
    )
    return (
        with_primary_category(per_business, businesses)
        .groupBy("primary_category")
        .agg(
            F.sum("reviews").alias("review_total"),
            F.count("*").alias("businesses"),
            *(F.sum(name).alias(name) for name in label_conditions),
            (F.sum("sentiment") / F.sum("reviews")).alias("mean_sentiment"),
            (F.sum("stars") / F.sum("reviews")).alias("mean_stars"),
        )
    )


def regress_sentiment_on_requests(
    scored_reviews: DataFrame, matches: DataFrame, businesses: DataFrame
) -> DataFrame:
    """Regress mean business sentiment on the log of the matched request count, per category.

    Means are rounded so that equal values stay equal regardless of floating-point summation order.
    """
    mean_sentiment = scored_reviews.groupBy("business_id").agg(
        F.round(F.avg("sentiment_score"), 9).alias("sentiment")
    )
    points = with_primary_category(
        mean_sentiment.join(_count_matched_requests(matches), "business_id"), businesses
    )
    regressions = points.groupBy("primary_category").agg(
        fit_linear_regression(F.log1p("matched_requests"), "sentiment").alias("line")
    )
    return regressions.select(
        "primary_category",
        F.col("line.count").alias("businesses"),
        "line.slope",
        "line.intercept",
        "line.correlation",
    )


def build_zip_profile(requests: DataFrame, businesses: DataFrame) -> DataFrame:
    """Return request counts, top service and business count for each ZIP code in either source."""
    count_conditions = {
        "request_count": F.lit(True),
        "open_count": F.col("status") == "open",
        "high_count": F.col("severity") == "high",
        "imputed_count": F.col("latlon_imputed"),
    }
    per_service = requests.groupBy("zip_code", "service_name").agg(
        *(
            F.count_if(condition).alias(name)
            for name, condition in count_conditions.items()
        )
    )
    per_zip = per_service.groupBy("zip_code").agg(
        *(F.sum(name).alias(name) for name in count_conditions),
        most_frequent("service_name", "request_count").alias("top_service"),
    )
    business_counts = businesses.groupBy(F.col("postal_code").alias("zip_code")).agg(
        F.count("*").alias("business_count")
    )
    profile = per_zip.join(business_counts, "zip_code", "full").dropna(
        subset="zip_code"
    )
    return profile.fillna(0, [*count_conditions, "business_count"])


def _count_matched_requests(matches: DataFrame) -> DataFrame:
    by_business = matches.groupBy(F.col(NEAREST_ID).alias("business_id"))
    return by_business.agg(F.count("*").alias("matched_requests"))
