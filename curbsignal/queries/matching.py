"""Spatial matching queries between service requests and nearby businesses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbsignal.functions.geo import COORDINATES
from curbsignal.jobs import spatial
from curbsignal.plans import matching
from curbsignal.plans.matching import NEAREST_CATEGORY, NEAREST_ID
from curbsignal.queries.city_data import CityData
from curbsignal.scratch import materialize
from curbsignal.sources.folders import OutputFolder

TOLERANCE_MILES = 0.02


def match_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the matching job, joining each geolocated request to its nearest business within 0.5 miles."""
    data = CityData(spark, data_dir)
    requests_df = materialize(
        matching.located_requests(data.unique_requests()), "located-requests"
    )
    outputs = OutputFolder.in_scratch(spark)
    return spatial.match_requests(
        requests_df, data.normalized_businesses(), outputs
    ).select(
        "line_no",
        "service_request_id",
        "service_name",
        "created_date",
        *COORDINATES,
        "geometry",
        NEAREST_ID,
        NEAREST_CATEGORY,
        "nearest_name",
        "nearest_address",
        "nearest_stars",
        "nearest_review_count",
        "distance_miles",
    )


def nearest_business_any_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each geolocated request's nearest business at any distance, to identify underserved areas."""
    nearest_df = matching.join_nearest_at_any_distance(
        *CityData(spark, data_dir).sides_to_match()
    )
    return nearest_df.select("line_no", NEAREST_ID, "distance_miles", "is_matched")


def approx_nearest_business(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match requests with an approximate nearest-neighbour search, which is cheaper in dense areas.

    The matched business is at most 0.02 miles farther away than the true nearest one.
    """
    data = CityData(spark, data_dir)
    join_inputs = data.sides_to_match(
        "service_request_id", tolerance_miles=TOLERANCE_MILES
    )
    return matching.match_requests(*join_inputs).select(
        "line_no", "service_request_id", NEAREST_ID, NEAREST_CATEGORY, "distance_miles"
    )


def match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of geolocated requests that have a business within 0.5 miles."""
    return matching.compute_match_rate(
        matching.join_nearest_business(*CityData(spark, data_dir).sides_to_match())
    )


def match_rate_by_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the match rate and mean distance for each search radius."""
    return matching.compute_match_rate_by_radius(
        *CityData(spark, data_dir).sides_to_match()
    )


def requests_around_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all requests within 0.5 miles of each business, even those closer to another business."""
    data = CityData(spark, data_dir)
    return matching.requests_around_businesses(
        data.unique_requests(), data.clean_businesses()
    )
