"""Hotspot analysis of matched requests by location and nearest business category.

Each plan takes the output of :func:`.matching.match_requests` or of another plan in this module.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbsignal.functions.geo import COORDINATES, snap_coordinate
from curbsignal.functions.parsing import nan_to_null, parse_number
from curbsignal.functions.strings import is_blank, title_case
from curbsignal.operators.binning import (
    Extent,
    bin_centre,
    hexagon_counts,
    with_grid_cell,
)
from curbsignal.operators.counting import top_values_per_group, value_counts
from curbsignal.operators.impute import impute_median
from curbsignal.operators.joins import overall
from curbsignal.operators.ranking import top_k_rows
from curbsignal.operators.statistics import (
    confidence_band_margin,
    bootstrap_confidence_band,
    fitted_value,
    fit_linear_regression,
)
from curbsignal.plans.matching import NEAREST_CATEGORY, NEAREST_ID
from curbsignal.plans.requests import SEVERITY_RULES, UNKNOWN_SEVERITY

GRID_BINS = 20
HEXBIN_GRID_SIZE = 60
TOP_COUNT = 10
TOP_SERVICES = 5
UNKNOWN_CATEGORY = "unknown"

GRID_CELL_KEY = ("lat_bin", "lon_bin")
DENSITY_CELL_KEY = ("lat_cell", "lon_cell")

_NUMERIC_COLUMNS = (
    *COORDINATES,
    "nearest_stars",
    "nearest_review_count",
    "distance_miles",
)


def prepare_matches(matches: DataFrame) -> DataFrame:
    """Prepare stored matches for analysis, parsing any numeric columns read from CSV as strings.

    Rows without numeric coordinates are dropped, and missing business attributes are imputed.
    """
    parsers = {"string": parse_number, "double": nan_to_null}
    parsed_cols = {
        name: parsers[dtype](name)
        for name, dtype in matches.dtypes
        if name in _NUMERIC_COLUMNS and dtype in parsers
    }
    return impute_business_attributes(
        matches.withColumns(parsed_cols).dropna(subset=list(COORDINATES))
    )


def impute_business_attributes(matches: DataFrame) -> DataFrame:
    """Fill missing categories, review counts (with 0) and stars (with the median over matches)."""
    defaults = {NEAREST_CATEGORY: UNKNOWN_CATEGORY, "nearest_review_count": 0}
    return impute_median(matches, "nearest_stars").fillna(defaults)


def grid_counts(matches: DataFrame, extent: Extent, bins: int = GRID_BINS) -> DataFrame:
    """Return the centre and request count of each non-empty grid cell."""
    cells = with_grid_cell(matches, extent, bins).groupBy(*GRID_CELL_KEY).count()
    return cells.select(
        *GRID_CELL_KEY,
        bin_centre(F.col("lat_bin"), extent.latitude, bins).alias("center_lat"),
        bin_centre(F.col("lon_bin"), extent.longitude, bins).alias("center_lon"),
        F.col("count").alias("request_count"),
    )


def top_hotspots(grid: DataFrame, k: int = TOP_COUNT) -> DataFrame:
    """Return the top ``k`` cells of :func:`grid_counts` by request count, labelled with their centres."""
    top_cells = top_k_rows(grid, [F.desc("request_count"), *GRID_CELL_KEY], k)
    area = F.format_string("%.3f, %.3f", "center_lat", "center_lon")
    return top_cells.select("rank", *GRID_CELL_KEY, area.alias("area"), "request_count")


def hexbin_counts(
    matches: DataFrame, extent: Extent, grid_size: int = HEXBIN_GRID_SIZE
) -> DataFrame:
    """Return the centre and request count of each hexagon, for plotting as a heat map."""
    return hexagon_counts(matches, extent, grid_size).withColumnRenamed(
        "count", "request_count"
    )


def get_top_services_per_cell(
    matches: DataFrame, extent: Extent, bins: int = GRID_BINS, k: int = TOP_SERVICES
) -> DataFrame:
    """Return the ``k`` most frequent services per grid cell, with their share of the cell's requests."""
    top_services = top_values_per_group(
        with_grid_cell(matches, extent, bins), GRID_CELL_KEY, "service_name", k
    )
    return top_services.select(
        *GRID_CELL_KEY,
        "rank",
        "service_name",
        F.col("count").alias("request_count"),
        (F.col("count") / F.col("group_size")).alias("cell_share"),
    )


def approx_distinct_per_cell(
    matches: DataFrame, extent: Extent, bins: int = GRID_BINS, sketch_bits: int = 14
) -> DataFrame:
    """Estimate the number of distinct businesses and addresses per grid cell with HyperLogLog.

    The default sketch has a standard error below 1% and takes at most 16 KB per cell.
    """
    source_cols = {"approx_businesses": NEAREST_ID, "approx_addresses": "address"}
    # The sketch ignores empty strings as well as nulls, so prefix every value to count them.
    estimates = [
        F.hll_sketch_estimate(
            F.hll_sketch_agg(F.concat(F.lit("="), column), sketch_bits)
        ).alias(name)
        for name, column in source_cols.items()
    ]
    cells = with_grid_cell(matches, extent, bins).groupBy(*GRID_CELL_KEY)
    return cells.agg(F.count("*").alias("request_count"), *estimates)


def complaints_per_business(matches: DataFrame) -> DataFrame:
    """Return each business's matched request count, star rating and review count."""
    return matches.groupBy(F.col(NEAREST_ID).alias("business_id")).agg(
        F.count("*").alias("complaint_count"),
        F.max("nearest_stars").alias("stars"),
        F.zeroifnull(F.max("nearest_review_count")).cast("long").alias("review_count"),
    )


def popularity_trend(per_business: DataFrame) -> DataFrame:
    """Fit a log-log regression of complaints on reviews, with a 95% confidence band at each business."""
    points = _build_popularity_points(per_business)
    regression = F.col("_line")
    x = F.col("log_reviews")
    fitted = fitted_value(regression, x)
    margin = confidence_band_margin(regression, x)
    return points.withColumn(
        "_line", overall(points, fit_linear_regression(x, "log_complaints"))
    ).select(
        *points.columns,
        "_line.slope",
        "_line.intercept",
        fitted.alias("fitted"),
        (fitted - margin).alias("band_low"),
        (fitted + margin).alias("band_high"),
    )


def popularity_bootstrap_band(per_business: DataFrame) -> DataFrame:
    """Fit the :func:`popularity_trend` regression with a bootstrap confidence band.

    The bootstrap band does not assume equal variance.
    """
    points = _build_popularity_points(per_business)
    return bootstrap_confidence_band(
        points, "business_id", "log_reviews", "log_complaints"
    )


def density_cell_columns() -> list[Column]:
    """Return the ``lat_cell`` and ``lon_cell`` columns identifying a row's 0.001-degree density cell."""
    return [
        snap_coordinate(F.col(axis)).alias(name)
        for name, axis in zip(DENSITY_CELL_KEY, COORDINATES)
    ]


def cell_business_counts(matches: DataFrame) -> DataFrame:
    """Count requests with a non-null request ID per density cell and nearest business."""
    grouped = matches.groupBy(*density_cell_columns(), NEAREST_ID)
    return grouped.agg(F.count("service_request_id").alias("complaint_count"))


def aggregate_cell_totals(counts: DataFrame) -> DataFrame:
    """Roll up :func:`cell_business_counts` to complaint and distinct business counts per density cell."""
    cells = counts.groupBy(*DENSITY_CELL_KEY).agg(
        F.sum("complaint_count").alias("complaint_count"),
        F.count_distinct(NEAREST_ID).alias("business_count"),
    )
    return cells.filter(F.col("business_count") > 0)


def cell_density(matches: DataFrame) -> DataFrame:
    """Count complaints and distinct nearest businesses per density cell."""
    return aggregate_cell_totals(cell_business_counts(matches))


def density_trend(cells: DataFrame) -> DataFrame:
    """Return the log-log regression and correlation of complaints on businesses per density cell."""
    x = F.log1p("business_count")
    regression = overall(cells, fit_linear_regression(x, F.log1p("complaint_count")))
    densities = cells.groupBy("business_count").agg(F.count("*").alias("cells"))
    return densities.withColumn("_line", regression).select(
        "business_count",
        "cells",
        "_line.slope",
        "_line.intercept",
        fitted_value(F.col("_line"), x).alias("fitted"),
        F.round("_line.correlation", 3).alias("correlation"),
    )


def top_categories(matches: DataFrame, k: int = TOP_COUNT) -> DataFrame:
    """Return the top ``k`` business categories by matched requests, excluding blank and unknown ones."""
    category = F.col(NEAREST_CATEGORY)
    counts = value_counts(matches, NEAREST_CATEGORY, "request_count")
    known_counts = counts.filter(~is_blank(category) & (category != UNKNOWN_CATEGORY))
    ranked = top_k_rows(known_counts, [F.desc("request_count"), category], k)
    return ranked.select(
        "rank", title_case(category).alias("category"), "request_count"
    )


def compute_category_distances(matches: DataFrame) -> DataFrame:
    """Return the request count and mean match distance per business category."""
    return matches.groupBy(F.col(NEAREST_CATEGORY).alias("category")).agg(
        F.count("*").alias("request_count"), F.avg("distance_miles").alias("mean_miles")
    )


def closest_categories(matches: DataFrame, k: int = TOP_COUNT) -> DataFrame:
    """Return the ``k`` categories with the smallest mean match distance.

    Means are rounded for ranking so that floating-point summation order does not affect the ranks.
    """
    order = [F.asc_nulls_last(F.round("mean_miles", 9)), "category"]
    return top_k_rows(compute_category_distances(matches), order, k)


def approx_distance_quantiles(matches: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate p50, p90 and p99 match distance per category, with relative rank error ``1 / accuracy``."""
    quantiles = {"p50_miles": 0.5, "p90_miles": 0.9, "p99_miles": 0.99}
    estimates = F.percentile_approx(
        "distance_miles", list(quantiles.values()), accuracy
    )
    return matches.groupBy(F.col(NEAREST_CATEGORY).alias("category")).agg(
        F.count("*").alias("request_count"),
        *(estimates[i].alias(name) for i, name in enumerate(quantiles)),
    )


def build_severity_crosstab(matches: DataFrame) -> DataFrame:
    """Count matched requests per business category, by severity and in total."""
    severity_counts = [
        F.count_if(F.col("severity") == tier).alias(f"{tier}_count")
        for tier in (*SEVERITY_RULES, UNKNOWN_SEVERITY)
    ]
    by_category = matches.groupBy(F.col(NEAREST_CATEGORY).alias("category"))
    return by_category.agg(*severity_counts, F.count("*").alias("request_count"))


def _build_popularity_points(per_business: DataFrame) -> DataFrame:
    return per_business.filter(F.col("review_count") >= 0).select(
        "business_id",
        F.log1p("review_count").alias("log_reviews"),
        F.log1p("complaint_count").alias("log_complaints"),
    )
