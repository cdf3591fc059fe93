"""Queries for hotspots, trends and category rankings of the matched requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbsignal.functions.geo import COORDINATES
from curbsignal.jobs import spatial
from curbsignal.operators.binning import Extent
from curbsignal.plans import hotspots
from curbsignal.plans.matching import (
    NEAREST_CATEGORY,
    NEAREST_ID,
    NEAREST_BUSINESS_COLUMNS,
)
from curbsignal.queries.city_data import CityData
from curbsignal.scratch import materialize
from curbsignal.sources.folders import OutputFolder


def hotspot_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the spatial analysis job and return its summary metrics."""
    columns = (
        "service_request_id",
        *COORDINATES,
        *NEAREST_BUSINESS_COLUMNS,
        "distance_miles",
    )
    matches = CityData(spark, data_dir).stored_matches(*columns)
    return spatial.hotspot_report(matches, OutputFolder.in_scratch(spark))


def hotspot_grid_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matched requests per cell of a 20x20 grid over their bounding box."""
    matches = CityData(spark, data_dir).stored_matches(*COORDINATES)
    return hotspots.grid_counts(matches, Extent.of(matches))


def top_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten busiest grid cells."""
    return hotspots.top_hotspots(hotspot_grid_counts(spark, data_dir))


def hexbin_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matched requests per hexagonal bin, for a heat map."""
    matches = CityData(spark, data_dir).stored_matches(*COORDINATES)
    return hotspots.hexbin_counts(matches, Extent.of(matches))


def hotspot_top_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent services in each grid cell."""
    matches = CityData(spark, data_dir).stored_matches(*COORDINATES, "service_name")
    return hotspots.get_top_services_per_cell(matches, Extent.of(matches))


def approx_hotspot_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of businesses and addresses per grid cell."""
    matches = CityData(spark, data_dir).stored_matches(
        *COORDINATES, NEAREST_ID, "address"
    )
    return hotspots.approx_distinct_per_cell(matches, Extent.of(matches))


def complaints_per_business(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each business's matched request count, rating and review count."""
    matches = CityData(spark, data_dir).stored_matches(*NEAREST_BUSINESS_COLUMNS)
    return hotspots.complaints_per_business(
        hotspots.impute_business_attributes(matches)
    )


def popularity_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a log-log regression of requests on reviews per business, with a confidence band."""
    return hotspots.popularity_trend(
        _materialize_business_counts(CityData(spark, data_dir))
    )


def popularity_bootstrap_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the popularity trend at 100 points, with a 95% band from 1,000 business resamples."""
    return hotspots.popularity_bootstrap_band(
        _materialize_business_counts(CityData(spark, data_dir))
    )


def cell_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count complaints and distinct matched businesses per 0.001-degree cell."""
    matches = CityData(spark, data_dir).matches(
        "service_request_id", *COORDINATES, NEAREST_ID
    )
    return hotspots.cell_density(matches)


def density_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a log-log regression of complaints on businesses per cell, with its correlation."""
    return hotspots.density_trend(
        materialize(cell_density(spark, data_dir), "cell-density")
    )


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten business categories with the most matched requests."""
    return hotspots.top_categories(CityData(spark, data_dir).matches(NEAREST_CATEGORY))


def mean_distance_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matched request count and mean match distance per business category."""
    return hotspots.compute_category_distances(
        _load_match_distances(CityData(spark, data_dir))
    )


def closest_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten business categories with the lowest mean match distance."""
    return hotspots.closest_categories(_load_match_distances(CityData(spark, data_dir)))


def approx_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median, 90th and 99th percentile of match distance per category."""
    return hotspots.approx_distance_quantiles(
        _load_match_distances(CityData(spark, data_dir))
    )


def category_severity_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matched requests per business category, pivoted by severity."""
    return hotspots.build_severity_crosstab(
        CityData(spark, data_dir).matches(NEAREST_CATEGORY, "severity")
    )


def _materialize_business_counts(data: CityData) -> DataFrame:
    business_counts = hotspots.complaints_per_business(
        data.matches(*NEAREST_BUSINESS_COLUMNS)
    )
    return materialize(business_counts, "complaints-per-business")


def _load_match_distances(data: CityData) -> DataFrame:
    return data.matches(NEAREST_CATEGORY, "distance_miles")
