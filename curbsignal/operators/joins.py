"""Skew-tolerant lookup joins and scalar subqueries for large tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_KEY = "_lookup_key"


def join_with_lookup(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Join a possibly skewed ``fact_df`` to a lookup table with one row per join key.

    No broadcast hint is set: Spark broadcasts ``lookup_df`` if it is small enough, and otherwise
    shuffles both sides and splits skewed partitions across tasks. Adaptive query execution splits them
    only if no adjacent operator relies on the join's partitioning. The key is therefore wrapped in a
    struct with a join-specific tag, so that no other operator is partitioned by it.
    """
    if not nulls_match:
        lookup_df = lookup_df.dropna(subset=list(on))
    join_key = F.struct(*on, F.hash(F.lit(f"{how} {lookup_df.columns}")).alias("_join"))
    return fact_df.join(
        lookup_df.withColumn(_KEY, join_key).drop(*on), join_key == F.col(_KEY), how
    ).drop(_KEY)


def overall(df: DataFrame, aggregate: Column) -> Column:
    """Return an aggregate over all of ``df`` as a scalar subquery, usable in any row without a join."""
    return df.agg(aggregate).scalar()
