"""Queries that replay stored tables through the streaming jobs and run them to completion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbsignal.plans.hotspots import DENSITY_CELL_KEY
from curbsignal.plans.matching import NEAREST_CATEGORY, NEAREST_ID
from curbsignal.queries.city_data import CityData
from curbsignal.scratch import scratch_folder
from curbsignal.sources.schemas import (
    REQUEST_EXPORTS,
    REVIEWS,
    REVIEW_FEED,
    SERVICE_REQUESTS,
    SourceSchema,
)
from curbsignal.streaming import requests, reviews
from curbsignal.streaming.folders import await_all
from curbsignal.streaming.replay import TableReplay, replay_table


def stream_ingest_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest reviews in micro-batches and return the cleaned table."""
    data = CityData(spark, data_dir)
    stream, folder = _replay_source(data, REVIEWS)
    await_all(reviews.ingest_reviews(stream, data.clean_businesses(), folder))
    return folder.appended_table(reviews.CLEAN_REVIEWS)


def stream_feed_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the sentiment of reviews streamed from the raw JSON Lines feed."""
    data = CityData(spark, data_dir)
    stream, folder = _replay_source(data, REVIEW_FEED)
    await_all(
        reviews.score_feed(stream, data.clean_businesses(), data.lexicon(), folder)
    )
    return folder.appended_table(reviews.SCORED_REVIEWS).drop(
        "text", "review_length", "word_count"
    )


def stream_complaint_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate complaint counts and mean star ratings by month and topic."""
    data = CityData(spark, data_dir)
    stream, folder = _replay_source(data, REVIEWS)
    await_all(reviews.count_complaint_topics(stream, data.clean_businesses(), folder))
    return folder.incremental_table(
        reviews.MONTHLY_TOPICS, reviews.MONTHLY_TOPICS_KEY
    ).read()


def stream_clean_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and deduplicate streaming requests and assign each a severity for triage."""
    stream, folder = _replay_source(CityData(spark, data_dir), SERVICE_REQUESTS)
    await_all(requests.clean_requests(stream, folder))
    return folder.appended_table(requests.CLEAN_REQUESTS).select(
        "line_no",
        "service_request_id",
        "service_name",
        "status",
        "created_date",
        "address",
        "zip_code",
        "full_text",
        "severity",
    )


def stream_match_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each geolocated streaming request to its nearest business in range, keeping unmatched rows."""
    data = CityData(spark, data_dir)
    stream, folder = _replay_source(data, SERVICE_REQUESTS)
    await_all(requests.match_arrivals(stream, data.business_index(), folder))
    matched_df = folder.incremental_table(requests.MATCHED_REQUESTS).read()
    return matched_df.select(
        "line_no", "service_request_id", NEAREST_ID, NEAREST_CATEGORY, "distance_miles"
    )


def stream_cell_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally count complaints and distinct matched businesses per density grid cell."""
    data = CityData(spark, data_dir)
    stream, folder = _replay_source(data, SERVICE_REQUESTS)
    await_all(requests.track_cell_density(stream, data.business_index(), folder))
    return folder.incremental_table(requests.CELLS, DENSITY_CELL_KEY).read()


def stream_classify_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the service for each request in the export stream, using a model trained once."""
    data = CityData(spark, data_dir)
    stream, folder = _replay_source(data, REQUEST_EXPORTS)
    await_all(requests.classify_exports(stream, data.service_classifier, folder))
    return folder.appended_table(requests.PREDICTIONS).select(
        "line_no",
        "service_request_id",
        "service_name",
        "full_text",
        "predicted_service_name",
    )


def _replay_source(data: CityData, source: SourceSchema) -> TableReplay:
    return replay_table(
        data.read(source), source, scratch_folder(data.spark, "stream").path
    )
