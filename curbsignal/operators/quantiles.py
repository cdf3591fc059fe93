"""Exact quantiles for groups of any size.

Spark's exact ``percentile`` holds all distinct values of a group in one task, which is fine for small
groups. For large groups, quantile sketches first find narrow bounds that must contain the result.
Clamping the group's values to those bounds preserves the quantile while leaving only a few distinct
values in memory. The input rows themselves are never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbsignal.operators.joins import join_with_lookup
from curbsignal.scratch import materialize

MAX_VALUES_PER_GROUP = 100_000

# Each pass splits the bounded interval into this many grid steps, with a rank error of a tenth of a step.
_QUANTILE_GRID_STEPS = 500
_SKETCH_ACCURACY = 10 * _QUANTILE_GRID_STEPS


def compute_exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    quantile: float = 0.5,
    max_values: int = MAX_VALUES_PER_GROUP,
) -> DataFrame:
    """Return one row per group with the interpolated ``quantile`` of each of ``columns``.

    Nulls are ignored, and all-null groups are omitted. With no ``keys``, the result has exactly
    one row. ``df`` is scanned twice if no group exceeds ``max_values``; otherwise three times, plus
    once more for each factor of 100 by which the largest group exceeds it.
    """
    group_cols = [*keys, "_column"]
    values_df = df.unpivot(list(keys), list(columns), "_column", "_value").dropna(
        subset="_value"
    )
    bounds_df = _find_quantile_bounds(values_df, group_cols, quantile, max_values)
    if bounds_df is not None:
        values_df = join_with_lookup(
            values_df, bounds_df, group_cols, nulls_match=True
        ).withColumn("_value", F.least(F.greatest("_value", "_low"), "_high"))
    quantiles_df = values_df.groupBy(*group_cols).agg(
        F.percentile("_value", quantile).alias("_value")
    )
    return quantiles_df.groupBy(*keys).agg(
        *(
            F.max(F.when(F.col("_column") == name, F.col("_value"))).alias(name)
            for name in columns
        )
    )


def _find_quantile_bounds(
    values_df: DataFrame, group_cols: Sequence[str], quantile: float, max_values: int
) -> DataFrame | None:
    """Return ``_low`` and ``_high`` for each group larger than ``max_values``, or None if there are none."""
    large_groups_df = (
        values_df.groupBy(*group_cols).count().filter(F.col("count") > max_values)
    )
    max_count = large_groups_df.agg(F.max("count")).first()[0]
    if max_count is None:
        return None
    bounds_df = large_groups_df.select(
        *group_cols,
        F.lit(float("-inf")).alias("_low"),
        F.lit(float("inf")).alias("_high"),
    )
    while max_count > max_values:
        with_bounds_df = join_with_lookup(
            values_df,
            materialize(bounds_df, "brackets"),
            group_cols,
            "inner",
            nulls_match=True,
        )
        bounds_df = _refine_bounds(with_bounds_df, group_cols, quantile)
        max_count //= _QUANTILE_GRID_STEPS // 5
    return materialize(bounds_df, "brackets")


def _refine_bounds(
    with_bounds_df: DataFrame, group_cols: Sequence[str], quantile: float
) -> DataFrame:
    """Narrow the bounds to the grid steps around the target rank, with a one-step margin on each side."""
    value = F.col("_value")
    interior_value = F.when((value > F.col("_low")) & (value < F.col("_high")), value)
    probabilities = [
        step / _QUANTILE_GRID_STEPS for step in range(_QUANTILE_GRID_STEPS + 1)
    ]
    sketch_df = with_bounds_df.groupBy(*group_cols, "_low", "_high").agg(
        ((F.count("*") - 1) * quantile - F.count_if(value <= F.col("_low"))).alias(
            "_rank"
        ),
        F.count(interior_value).alias("_inner"),
        F.percentile_approx(interior_value, probabilities, _SKETCH_ACCURACY).alias(
            "_cuts"
        ),
    )

    def rank_to_step(rank: Column) -> Column:
        return F.try_divide(rank * _QUANTILE_GRID_STEPS, F.col("_inner"))

    lower_index = F.least(
        F.floor(rank_to_step(F.floor("_rank"))) - 1, F.lit(_QUANTILE_GRID_STEPS)
    )
    upper_index = F.greatest(F.ceil(rank_to_step(F.ceil("_rank") + 1)) + 1, F.lit(0))
    return sketch_df.select(
        *group_cols,
        F.coalesce(F.get("_cuts", lower_index.try_cast("int")), "_low").alias("_low"),
        F.coalesce(F.get("_cuts", upper_index.try_cast("int")), "_high").alias("_high"),
    )
