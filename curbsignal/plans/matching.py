"""Match requests to businesses by distance, since the two datasets share no join key."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbsignal.functions.geo import COORDINATES, has_coordinates, point_wkt
from curbsignal.operators.cube_index import CubeIndex
from curbsignal.operators.ranking import keep_first
from curbsignal.operators.spatial_joins import (
    TOTALS_LEAF_SIZE,
    join_nearest,
    downsample_places,
    sum_within_radius,
)

RADIUS_MILES = 0.5
CANDIDATE_RADII_MILES = (0.05, 0.1, 0.25, 0.5, 1.0)

NEAREST_ID = "nearest_business_id"
NEAREST_CATEGORY = "nearest_primary_category"
NEAREST_BUSINESS_COLUMNS = (
    NEAREST_ID,
    NEAREST_CATEGORY,
    "nearest_stars",
    "nearest_review_count",
)

# Business columns copied to each match, with the default SQL expression used if a column is missing.
_BUSINESS_ATTRIBUTE_DEFAULTS = {
    "primary_category": "'unknown'",
    "name": "'unknown'",
    "address": "'unknown'",
    "stars": "CAST(NULL AS double)",
    "review_count": "CAST(NULL AS bigint)",
}


def business_index(businesses: DataFrame, tolerance_miles: float = 0.0) -> CubeIndex:
    """Build a spatial index of businesses, deduplicating by coordinates and keeping the smallest ID.

    A non-zero tolerance also merges nearby businesses. A match can then be up to ``tolerance_miles``
    farther than the true nearest business, but matching cost stops growing with business density.
    """
    attribute_cols = [
        (F.col(name) if name in businesses.columns else F.expr(default_sql)).alias(
            f"nearest_{name}"
        )
        for name, default_sql in _BUSINESS_ATTRIBUTE_DEFAULTS.items()
    ]
    places = businesses.select(
        *COORDINATES, F.col("business_id").alias(NEAREST_ID), *attribute_cols
    )
    if tolerance_miles:
        return CubeIndex.build(downsample_places(places, tolerance_miles, NEAREST_ID))
    return CubeIndex.build(keep_first(places, COORDINATES, [NEAREST_ID]))


def located_requests(requests: DataFrame) -> DataFrame:
    """Return requests with non-imputed coordinates. Imputed ones are too imprecise for matching."""
    if "latlon_imputed" in requests.columns:
        requests = requests.filter(~F.col("latlon_imputed"))
    return requests.filter(has_coordinates())


def join_nearest_business(
    requests: DataFrame, index: CubeIndex, radius_miles: float = RADIUS_MILES
) -> DataFrame:
    """Left join each located request to its nearest business within the radius."""
    return join_nearest(located_requests(requests), index, NEAREST_ID, radius_miles)


def match_requests(
    requests: DataFrame, index: CubeIndex, radius_miles: float = RADIUS_MILES
) -> DataFrame:
    """Join each located request to its nearest business within the radius, dropping unmatched requests."""
    matched = join_nearest_business(requests, index, radius_miles).dropna(
        subset=NEAREST_ID
    )
    return matched.withColumn("geometry", point_wkt("longitude", "latitude"))


def join_nearest_at_any_distance(
    requests: DataFrame, index: CubeIndex, radius_miles: float = RADIUS_MILES
) -> DataFrame:
    """Join each located request to its nearest business, setting ``is_matched`` if within the radius."""
    is_matched = F.coalesce(F.col("distance_miles") <= radius_miles, F.lit(False))
    return join_nearest_business(requests, index, math.inf).withColumn(
        "is_matched", is_matched
    )


def compute_match_rate(joined: DataFrame) -> DataFrame:
    """Return a single row with the match rate of the output of :func:`join_nearest_business`."""
    counts = joined.agg(
        F.count("*").alias("located"), F.count(NEAREST_ID).alias("matched")
    )
    return counts.withColumn("match_percent", _match_percent())


def compute_match_rate_by_radius(
    requests: DataFrame,
    index: CubeIndex,
    radii_miles: Sequence[float] = CANDIDATE_RADII_MILES,
) -> DataFrame:
    """Compute the match rate, matched business count and mean distance per radius in one spatial join."""
    joined = join_nearest_business(requests, index, max(radii_miles))
    distance = F.col("distance_miles")
    business_aggs = [F.count("*").alias("located")]
    radius_aggs = []
    for i, radius in enumerate(radii_miles):
        distance_in_range = F.when(distance <= radius, distance)
        matched_col = f"matched_{i}"
        miles_col = f"miles_{i}"
        business_aggs += [
            F.count(distance_in_range).alias(matched_col),
            F.sum(distance_in_range).alias(miles_col),
        ]
        radius_aggs.append(
            F.struct(
                F.lit(float(radius)).alias("radius_miles"),
                F.zeroifnull(F.sum("located")).alias("located"),
                F.zeroifnull(F.sum(matched_col)).alias("matched"),
                F.count_if(F.col(matched_col) > 0).alias("businesses"),
                F.try_divide(F.sum(miles_col), F.sum(matched_col)).alias("mean_miles"),
            )
        )
    totals = (
        joined.groupBy(NEAREST_ID)
        .agg(*business_aggs)
        .agg(F.array(*radius_aggs).alias("radii"))
    )
    return totals.select(F.inline("radii")).select(
        "radius_miles",
        "located",
        "matched",
        "businesses",
        _match_percent(),
        "mean_miles",
    )


def requests_around_businesses(
    requests: DataFrame, businesses: DataFrame, radius_miles: float = RADIUS_MILES
) -> DataFrame:
    """Count total and open requests within the radius of each business."""
    points = (
        located_requests(requests)
        .groupBy(*COORDINATES)
        .agg(
            F.count("*").alias("request_count"),
            F.count_if(F.col("status") == "open").alias("open_count"),
        )
    )
    count_cols = ["request_count", "open_count"]
    index = CubeIndex.build(points, TOTALS_LEAF_SIZE)
    totals = sum_within_radius(businesses, index, count_cols, radius_miles)
    return totals.select("business_id", *count_cols)


def _match_percent() -> Column:
    return F.try_divide(100.0 * F.col("matched"), F.col("located")).alias(
        "match_percent"
    )
