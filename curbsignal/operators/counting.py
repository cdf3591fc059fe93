"""Frequency counts. Values are aggregated before ranking, which reduces skewed groups early."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbsignal.operators.joins import join_with_lookup, overall
from curbsignal.operators.ranking import top_k_per_group
from curbsignal.scratch import materialize


def value_counts(df: DataFrame, column: str, count_col: str = "count") -> DataFrame:
    """Count each non-null value, ordered by descending frequency."""
    counts = df.dropna(subset=column).groupBy(column).agg(F.count("*").alias(count_col))
    return counts.orderBy(F.desc(count_col), column)


def most_frequent(value_col: str, count_col: str) -> Column:
    """Return an aggregate for the mode of pre-counted values, ignoring nulls and taking the smallest on ties.

    Spark's ``mode`` gives the same result, but holds all of a group's distinct values in memory.
    """
    candidate = F.struct(
        (-F.col(count_col)).alias("rarity"), F.col(value_col).alias("value")
    )
    return F.min(F.when(F.col(value_col).isNotNull(), candidate))["value"]


def top_values_per_group(
    df: DataFrame, keys: Sequence[str], column: str, k: int
) -> DataFrame:
    """Return each group's ``k`` most frequent non-null values, with ``rank``, ``count`` and ``group_size``.

    Ties are broken by ascending value. ``group_size`` includes rows whose value is null.
    """
    counts = df.groupBy(*keys, column).count()
    group_sizes = counts.groupBy(*keys).agg(F.sum("count").alias("group_size"))
    top_values = top_k_per_group(
        counts.dropna(subset=column), keys, [F.desc("count"), column], k
    )
    return join_with_lookup(top_values, group_sizes, keys, "inner", nulls_match=True)


def zero_filled_counts(df: DataFrame, row_key: str, column_key: str) -> DataFrame:
    """Build a zero-filled, long-format crosstab with ``count`` and ``row_total`` for all observed keys.

    ``df`` must be pre-aggregated, with a ``count`` column. ``column_key`` must be non-null and have a
    small, fixed set of values, such as topics or clusters.
    """
    counts = df.groupBy(row_key, column_key).agg(F.sum("count").alias("count"))
    counts = materialize(counts, "cross-table")
    counts_by_row = counts.groupBy(row_key).agg(
        F.map_from_entries(F.collect_list(F.struct(column_key, "count"))).alias(
            "_counts"
        ),
        F.sum("count").alias("row_total"),
    )
    cells = counts_by_row.withColumn(
        "_columns", overall(counts, F.collect_set(column_key))
    ).withColumn(column_key, F.explode("_columns"))
    count = F.coalesce(F.try_element_at("_counts", F.col(column_key)), F.lit(0))
    return cells.select(row_key, column_key, count.alias("count"), "row_total")
