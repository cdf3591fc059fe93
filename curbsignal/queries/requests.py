"""Queries for the service request cleaning pipeline and its individual stages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbsignal.functions.geo import COORDINATES
from curbsignal.jobs import cleaning
from curbsignal.plans import activity, audits, requests
from curbsignal.queries.city_data import CityData
from curbsignal.scratch import materialize
from curbsignal.sources.folders import OutputFolder
from curbsignal.sources.schemas import SERVICE_REQUESTS


def clean_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the request-cleaning job and return typed, imputed, deduplicated and tagged requests."""
    data = CityData(spark, data_dir)
    outputs = OutputFolder.in_scratch(spark)
    return cleaning.clean_requests(
        data.read(SERVICE_REQUESTS), data.stop_words(), outputs
    )


def standardize_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw request's timestamps, ZIP code and coordinates, and normalize its text fields."""
    return CityData(spark, data_dir).standardized_requests().drop("service_code")


def impute_request_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing ZIP codes and coordinates from requests with the same ZIP code or agency."""
    imputed_df = requests.impute_locations(
        CityData(spark, data_dir).standardized_requests()
    )
    return imputed_df.select("line_no", "zip_code", *COORDINATES, "latlon_imputed")


def dedup_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate requests by ID, then by address, service name and creation time."""
    deduped_df = requests.dedup_requests(
        CityData(spark, data_dir).standardized_requests()
    )
    return deduped_df.select(
        "line_no",
        "service_request_id",
        "subject",
        "status",
        "status_notes",
        "service_name",
        "created_date",
        "address",
        "zip_code",
        *COORDINATES,
    )


def request_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each deduplicated request's full text and keyword-based severity."""
    deduped_df = CityData(spark, data_dir).unique_requests()
    return deduped_df.select("line_no", "service_name", "full_text", "severity")


def request_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each deduplicated request with the frequent citywide unigrams and bigrams it contains."""
    data = CityData(spark, data_dir)
    texts_df = data.unique_requests().select("line_no", "service_name", "full_text")
    tagged_df = requests.tag_keywords(
        materialize(texts_df, "request-texts"), data.stop_words()
    )
    return tagged_df.select("line_no", "top_keywords")


def requests_newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the deduplicated requests with row numbers, sorted by creation time descending."""
    deduped_df = requests.dedup_requests(
        CityData(spark, data_dir).standardized_requests()
    )
    numbered_df = cleaning.export_newest_first(
        deduped_df, OutputFolder.in_scratch(spark)
    )
    return numbered_df.select(
        "line_no", "service_request_id", "created_date", "sort_position"
    )


def zip_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact median coordinates per ZIP code and count requests with and without coordinates."""
    locations_df = (
        CityData(spark, data_dir)
        .standardized_requests()
        .select("zip_code", *COORDINATES)
    )
    return requests.compute_zip_centroids(
        materialize(locations_df, "request-locations")
    )


def approx_zip_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate median coordinates per ZIP code in a single pass."""
    return requests.approx_zip_centroids(
        CityData(spark, data_dir).standardized_requests()
    )


def request_field_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and unparseable raw timestamps, ZIP codes and coordinates per agency."""
    return audits.profile_request_fields(
        CityData(spark, data_dir).read(SERVICE_REQUESTS)
    )


def agency_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute opened, closed and backlog request counts and resolution times per agency and month."""
    return activity.compute_agency_backlog(CityData(spark, data_dir).unique_requests())
