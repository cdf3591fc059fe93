"""Queries that parse daily request exports and the review feed and merge them into stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbsignal.execution import ensure_min_parallelism
from curbsignal.jobs import loads
from curbsignal.operators.tfidf import fit_vocabulary, compute_tfidf_weights
from curbsignal.plans.classification import REQUEST_VOCABULARY_SIZE, with_request_terms
from curbsignal.plans.matching import match_requests
from curbsignal.plans.requests import with_text_and_severity, standardize_requests
from curbsignal.queries.city_data import CityData
from curbsignal.scratch import scratch_folder
from curbsignal.sources.folders import OutputFolder
from curbsignal.sources.request_exports import (
    REQUEST_FIELDS,
    parse_exports,
    filter_valid_requests,
)
from curbsignal.sources.review_feed import REVIEW_FIELDS
from curbsignal.sources.schemas import REQUEST_EXPORTS, REVIEW_FEED, SERVICE_REQUESTS


def read_request_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse CSV records with differing headers into one schema, quarantining malformed records."""
    exports = CityData(spark, data_dir).read(REQUEST_EXPORTS)
    parsed = loads.load_request_exports(exports, OutputFolder.in_scratch(spark))
    return parsed.select("line_no", "file_name", "is_valid", *REQUEST_FIELDS)


def read_review_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw JSON review lines with an explicit schema, quarantining malformed lines."""
    feed = CityData(spark, data_dir).read(REVIEW_FEED)
    parsed = loads.load_review_feed(feed, OutputFolder.in_scratch(spark))
    return parsed.select("line_no", "file_name", "is_valid", *REVIEW_FIELDS)


def upsert_request_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the backlog, then the latest export, and return the current version of each case."""
    data = CityData(spark, data_dir)
    table = loads.RequestTable(spark, scratch_folder(spark, "request-table").path)
    table.start(data.read(SERVICE_REQUESTS))
    for batch in _split_backlog_and_latest(data.read(REQUEST_EXPORTS)):
        table.merge(batch)
    return table.read().select(
        "service_request_id",
        "outcome",
        "service_name",
        "status",
        "status_notes",
        "agency_responsible",
        "created_date",
        "closed_date",
        "zip_code",
    )


def merge_export_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge matches for newly exported requests into the stored match table and return it."""
    data = CityData(spark, data_dir)
    requests, index = data.sides_to_match("service_request_id", "service_name")
    table = loads.MatchTable(spark, scratch_folder(spark, "match-table").path)
    table.start(match_requests(requests, index))
    table.merge(data.read(REQUEST_EXPORTS), data.read(SERVICE_REQUESTS), index)
    return table.read()


def export_request_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF weights for exported requests with a vocabulary fitted on historical requests."""
    data = CityData(spark, data_dir)
    history = with_request_terms(data.unique_requests(), data.stop_words())
    export_records = filter_valid_requests(
        parse_exports(ensure_min_parallelism(data.read(REQUEST_EXPORTS)))
    )
    documents = with_request_terms(
        with_text_and_severity(standardize_requests(export_records))
    )
    return compute_tfidf_weights(
        documents, fit_vocabulary(history, REQUEST_VOCABULARY_SIZE)
    )


def _split_backlog_and_latest(exports: DataFrame) -> list[DataFrame]:
    """Split export records into two batches by file name: all earlier files, then the latest file."""
    latest_file = F.lit(exports.agg(F.max("file_name")).first()[0])
    return [
        exports.filter(F.col("file_name") < latest_file),
        exports.filter(F.col("file_name") == latest_file),
    ]
