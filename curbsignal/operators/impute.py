"""Impute missing values from statistics of the observed values.

Every statistic is computed from the original input, so one imputed value never affects another.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbsignal.functions.geo import COORDINATES, has_coordinates
from curbsignal.operators.counting import most_frequent
from curbsignal.operators.joins import join_with_lookup
from curbsignal.operators.quantiles import compute_exact_quantiles


def median_points(df: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Compute the exact median coordinates of geocoded rows for each ``level`` and non-null ``key``.

    ``levels`` are the string columns to group by, one at a time.
    """
    geocoded_df = df.filter(has_coordinates())
    long_df = geocoded_df.unpivot(
        list(COORDINATES), list(levels), "level", "key"
    ).dropna(subset="key")
    return compute_exact_quantiles(long_df, ["level", "key"], COORDINATES)


def impute_coordinates(
    df: DataFrame, medians_df: DataFrame, levels: Sequence[str]
) -> DataFrame:
    """Impute missing coordinates from the first of ``levels`` with a match in :func:`median_points`.

    Both coordinates are replaced if either is missing. Rows with no match at any level are unchanged.
    """
    point = F.struct(*COORDINATES)
    median_cols = [f"_median_by_{level}" for level in levels]
    for level, median_col in zip(levels, median_cols):
        level_df = medians_df.filter(F.col("level") == level)
        df = join_with_lookup(
            df,
            level_df.select(F.col("key").alias(level), point.alias(median_col)),
            [level],
        )
    imputed_point = F.coalesce(F.when(has_coordinates(), point), *median_cols, point)
    return df.withColumns({name: imputed_point[name] for name in COORDINATES}).drop(
        *median_cols
    )


def group_modes(df: DataFrame, group_col: str, column: str) -> DataFrame:
    """Return the non-null mode of each group that has a geocoded row. Ties go to the smallest value."""
    counts_df = df.groupBy(group_col, column).agg(
        F.count("*").alias("count"), F.bool_or(has_coordinates()).alias("located")
    )
    modes_df = counts_df.groupBy(group_col).agg(
        most_frequent(column, "count").alias(column),
        F.bool_or("located").alias("located"),
    )
    return modes_df.filter("located").drop("located")


def fill_from_lookup(
    df: DataFrame, lookup_df: DataFrame, key: str, column: str
) -> DataFrame:
    """Fill nulls in ``column`` with the value from ``lookup_df``, joined on ``key``."""
    joined_df = join_with_lookup(
        df, lookup_df.select(key, F.col(column).alias("_fill")), [key]
    )
    return joined_df.withColumn(column, F.coalesce(column, "_fill")).drop("_fill")


def impute_median(df: DataFrame, column: str) -> DataFrame:
    """Fill nulls in ``column`` with its exact median over all rows."""
    return df.withColumn(
        column, F.coalesce(column, compute_exact_quantiles(df, [], [column]).scalar())
    )
