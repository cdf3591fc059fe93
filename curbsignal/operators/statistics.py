"""Linear regression, confidence bands and z-scores, computed from mergeable aggregates.

Undefined statistics, such as the slope when x is constant, are null.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbsignal.execution import repartition_by_keys
from curbsignal.functions.expressions import SEED, deterministic_rand
from curbsignal.operators.joins import overall

# Critical z-value for a two-sided 95% confidence interval, and the corresponding quantiles.
Z_95 = 1.96
CONFIDENCE_BAND_QUANTILES = (0.025, 0.975)

# CDF of the Poisson(1) distribution, truncated where it reaches 1 to nine decimal places.
_POISSON_CDF = list(accumulate(math.exp(-1) / math.factorial(n) for n in range(12)))


def fit_linear_regression(x: Column | str, y: Column | str) -> Column:
    """Return an aggregate expression for the least-squares regression of ``y`` on ``x``, as a struct.

    It holds ``slope``, ``intercept``, Pearson ``correlation`` and the :func:`confidence_band_margin` inputs.
    Constant columns are detected by min and max, because rounding error can make their variance non-zero.
    """
    x_varies, y_varies = (F.min(column) < F.max(column) for column in (x, y))
    sxx = F.when(x_varies, F.regr_sxx(y, x))
    sxy = F.when(y_varies, F.regr_sxy(y, x)).otherwise(0.0)
    syy = F.when(y_varies, F.regr_syy(y, x)).otherwise(0.0)
    slope = F.try_divide(sxy, sxx)
    count = F.count("*")
    residual_variance = F.when(count > 2, F.abs(syy - slope * sxy) / (count - 2))
    return F.struct(
        slope.alias("slope"),
        (F.avg(y) - slope * F.avg(x)).alias("intercept"),
        F.try_divide(sxy, F.sqrt(sxx * syy)).alias("correlation"),
        count.alias("count"),
        F.avg(x).alias("mean_x"),
        sxx.alias("sxx"),
        residual_variance.alias("residual_variance"),
    )


def fitted_value(fit: Column, x: Column) -> Column:
    """Return the value predicted by a regression fit at ``x``."""
    return fit["intercept"] + fit["slope"] * x


def confidence_band_margin(fit: Column, x: Column) -> Column:
    """Return the half-width of the 95% confidence band of a :func:`fit_linear_regression` fit at ``x``."""
    leverage = 1 / fit["count"] + F.try_divide((x - fit["mean_x"]) ** 2, fit["sxx"])
    return Z_95 * F.sqrt(fit["residual_variance"] * leverage)


def bootstrap_confidence_band(
    points: DataFrame,
    key: str,
    x: str,
    y: str,
    num_resamples: int = 1_000,
    grid_size: int = 100,
    seed: int = SEED,
) -> DataFrame:
    """Evaluate the regression of ``y`` on ``x`` on an evenly spaced grid, with a 95% bootstrap band.

    Uses the Poisson bootstrap: each point gets an independent Poisson(1) weight in each resample,
    so every task can reduce its partition to a few partial sums per resample.
    """
    replicated = repartition_by_keys(points.select(key, x, y), key).select(
        x,
        y,
        F.xxhash64(key).alias("_point"),
        _explode_range(num_resamples).alias("_resample"),
    )
    weighted = (
        replicated.withColumn(
            "_draw", deterministic_rand("_point", "_resample", seed=seed)
        )
        .filter(F.col("_draw") >= _POISSON_CDF[0])
        .withColumn(
            "_times",
            sum(
                (F.col("_draw") >= threshold).cast("int") for threshold in _POISSON_CDF
            ),
        )
    )
    bootstrap_fits = weighted.groupBy("_resample").agg(
        _fit_weighted_regression(F.col(x), F.col(y), F.col("_times")).alias("_line")
    )

    full_fit = points.agg(
        fit_linear_regression(x, y).alias("_line"),
        F.min(x).alias("_low"),
        F.max(x).alias("_high"),
    )
    x_min, x_max = F.col("_low"), F.col("_high")
    grid = (
        full_fit.filter(x_min < x_max)
        .withColumn("_resampled", overall(bootstrap_fits, F.collect_list("_line")))
        .withColumn("grid_index", _explode_range(grid_size))
        .withColumn(x, x_min + F.col("grid_index") * (x_max - x_min) / (grid_size - 1))
    )
    predictions = grid.withColumn("_other", F.explode("_resampled")).select(
        "grid_index",
        x,
        fitted_value(F.col("_line"), F.col(x)).alias("fitted"),
        fitted_value(F.col("_other"), F.col(x)).alias("_height"),
    )
    band = F.percentile("_height", list(CONFIDENCE_BAND_QUANTILES))
    by_grid_point = predictions.groupBy("grid_index", x, "fitted")
    return by_grid_point.agg(band[0].alias("band_low"), band[1].alias("band_high"))


def with_z_scores(df: DataFrame, features: Mapping[str, str]) -> DataFrame:
    """Add a z-score column for each ``{output column: input column}`` entry in ``features``.

    Uses the population standard deviation. Constant columns score 0, and nulls are preserved.
    """
    moments = [
        F.struct(
            F.avg(column).alias("mean"),
            F.when(F.min(column) < F.max(column), F.stddev_pop(column)).alias(
                "deviation"
            ),
        ).alias(name)
        for name, column in features.items()
    ]

    def z_score(name: str, value: Column) -> Column:
        stats = F.col("_moments")[name]
        scaled = F.try_divide(value - stats["mean"], stats["deviation"])
        return F.when(value.isNotNull(), F.coalesce(scaled, F.lit(0.0)))

    scores = {name: z_score(name, F.col(column)) for name, column in features.items()}
    with_moments = df.withColumn("_moments", overall(df, F.struct(*moments)))
    return with_moments.withColumns(scores).drop("_moments")


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))


def _fit_weighted_regression(x: Column, y: Column, weight: Column) -> Column:
    mean_x, mean_y, mean_xx, mean_xy = (
        F.sum(weight * value) / F.sum(weight) for value in (x, y, x * x, x * y)
    )
    slope = F.try_divide(mean_xy - mean_x * mean_y, mean_xx - mean_x * mean_x)
    fit = F.struct(slope.alias("slope"), (mean_y - slope * mean_x).alias("intercept"))
    return F.when(F.min(x) < F.max(x), fit)
