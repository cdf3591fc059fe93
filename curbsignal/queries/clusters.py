"""Clustering queries over the matched requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbsignal.functions.geo import COORDINATES
from curbsignal.jobs import spatial
from curbsignal.plans import clusters
from curbsignal.plans.matching import NEAREST_CATEGORY, NEAREST_BUSINESS_COLUMNS
from curbsignal.queries.city_data import CityData
from curbsignal.scratch import materialize
from curbsignal.sources.folders import OutputFolder

_TEXT_COLUMNS = ("line_no", "service_name", "full_text", NEAREST_CATEGORY)
_NUMERIC_COLUMNS = (
    "line_no",
    *COORDINATES,
    *NEAREST_BUSINESS_COLUMNS,
    "distance_miles",
)


def cluster_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the complaint-pattern job and return the five text clusters by business category."""
    data = CityData(spark, data_dir)
    outputs = OutputFolder.in_scratch(spark)
    return spatial.cluster_report(
        data.matches(*_TEXT_COLUMNS), data.stop_words(), outputs
    )


def cluster_request_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each matched request's text cluster and its squared distance to the centroid."""
    clustered = _build_text_clusters(CityData(spark, data_dir))
    return clustered.select("line_no", "service_name", "cluster_id", "squared_distance")


def cluster_top_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and the five most frequent services of each text cluster."""
    clustered = _build_text_clusters(CityData(spark, data_dir)).select(
        "cluster_id", "service_name"
    )
    return clusters.cluster_top_services(materialize(clustered, "text-clusters"))


def name_cluster_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text cluster's best-matching theme, size, fit and most frequent service."""
    return clusters.summarize_themes(
        _materialize_text_clusters(CityData(spark, data_dir))
    )


def category_theme_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per business category, pivoted by theme for a stacked bar chart."""
    return clusters.build_theme_crosstab(
        clusters.with_themes(_materialize_text_clusters(CityData(spark, data_dir)))
    )


def standardize_match_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute z-scores of each match's coordinates, distance, business rating and review count."""
    matches = CityData(spark, data_dir).stored_matches(*_NUMERIC_COLUMNS)
    return clusters.standardize_match_features(matches).select(
        "line_no", *clusters.MATCH_FEATURES
    )


def cluster_match_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster matches into five segments by standardized features, with segment sizes and means."""
    return clusters.segment_matches(
        CityData(spark, data_dir).stored_matches(*_NUMERIC_COLUMNS)
    )


def cluster_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each matched request to one of five geographic clusters."""
    matches = CityData(spark, data_dir).stored_matches("line_no", *COORDINATES)
    return clusters.cluster_by_location(matches).select(
        *matches.columns, "cluster_id", "cluster_size", "center_lat", "center_lon"
    )


def cluster_elbow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return geographic clusters and their inertia for k = 2 to 7, to choose k by the elbow method."""
    return clusters.compute_location_elbow(
        CityData(spark, data_dir).stored_matches("line_no", *COORDINATES)
    )


def _build_text_clusters(data: CityData) -> DataFrame:
    return clusters.cluster_by_text(data.matches(*_TEXT_COLUMNS), data.stop_words())


def _materialize_text_clusters(data: CityData) -> DataFrame:
    return materialize(_build_text_clusters(data), "text-clusters")
