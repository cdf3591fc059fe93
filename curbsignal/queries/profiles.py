"""Reporting queries that combine multiple sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbsignal.plans import audits, profiles, requests
from curbsignal.plans.businesses import clean_checkins
from curbsignal.plans.complaints import label_topics
from curbsignal.plans.matching import NEAREST_ID
from curbsignal.queries.city_data import CityData
from curbsignal.sources.schemas import BUSINESSES, CHECKINS, REVIEWS, SERVICE_REQUESTS


def cleaning_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows kept and removed at each cleaning stage for all four sources."""
    data = CityData(spark, data_dir)
    return audits.count_rows_by_stage(
        *map(data.read, (SERVICE_REQUESTS, BUSINESSES, CHECKINS, REVIEWS))
    )


def business_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each business's category, reviews, sentiment, complaints, check-ins and matched requests."""
    data = CityData(spark, data_dir)
    return profiles.business_scorecard(
        data.normalized_businesses(),
        data.scored_reviews(),
        clean_checkins(data.read(CHECKINS)),
        data.matches(NEAREST_ID),
    )


def complaint_topics_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and share of each complaint topic per business category."""
    data = CityData(spark, data_dir)
    return profiles.count_topics_by_category(
        label_topics(data.complaints()), data.normalized_businesses()
    )


def sentiment_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate review sentiment and star ratings by business category."""
    data = CityData(spark, data_dir)
    return profiles.summarize_sentiment_by_category(
        data.scored_reviews(), data.normalized_businesses()
    )


def sentiment_vs_nearby_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress businesses' mean review sentiment on their log matched-request count, per category."""
    data = CityData(spark, data_dir)
    return profiles.regress_sentiment_on_requests(
        data.scored_reviews(), data.matches(NEAREST_ID), data.normalized_businesses()
    )


def zip_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize request volume, backlog, severity, top service and business count per ZIP code."""
    data = CityData(spark, data_dir)
    imputed_df = requests.impute_locations(data.standardized_requests())
    enriched_df = requests.with_text_and_severity(requests.dedup_requests(imputed_df))
    return profiles.build_zip_profile(enriched_df, data.clean_businesses())
