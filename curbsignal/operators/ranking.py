"""Deduplication, top-k and global row numbering without shuffling a whole group to one task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbsignal.functions.expressions import nested_literal
from curbsignal.scratch import materialize

Order = Sequence[Column | str]

# monotonically_increasing_id stores the row's index within its partition in the lower 33 bits.
ROW_BITS = 33


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Order, k: int, rank: str = "rank"
) -> DataFrame:
    """Return the top ``k`` rows of each group, ranked from 1. Null keys compare equal.

    Spark optimizes this pattern into a window group limit that also runs before the shuffle (for ``k``
    below 1,000), so a skewed group shuffles at most ``k`` rows from each input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank, row_number).filter(F.col(rank) <= k)


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Order = ("line_no",)
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order_by`` (input order by default)."""
    return top_k_per_group(df, keys, order_by, 1, rank="_copy").drop("_copy")


def top_k_rows(df: DataFrame, order_by: Order, k: int, rank: str = "rank") -> DataFrame:
    """Return the top ``k`` rows, ranked from 1. Only these rows reach the unpartitioned window."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(k).select(row_number.alias(rank), "*")


def row_index_in_partition() -> Column:
    """Return the row's 0-based index within its partition."""
    return F.monotonically_increasing_id().bitwiseAND(2**ROW_BITS - 1)


def with_global_row_number(
    df: DataFrame, order_by: Order, output_col: str
) -> DataFrame:
    """Add consecutive row numbers starting at 1. ``order_by`` must define a total order with no ties.

    Rows are range-partitioned, sorted and materialized once with their index within the partition. The
    row number is that index offset by the sizes of the preceding partitions. Materializing pins the sampled
    range bounds, so the sizes stay valid if a task is retried. Only one count per partition is collected.
    """
    sorted_df = df.orderBy(*order_by).withColumns(
        {"_range": F.spark_partition_id(), output_col: row_index_in_partition()}
    )
    sorted_df = materialize(sorted_df, "sorted")
    partition_sizes = dict(sorted_df.groupBy("_range").count().collect())
    ordered_sizes = (
        partition_sizes.get(index, 0)
        for index in range(max(partition_sizes, default=0))
    )
    offsets = nested_literal(
        list(accumulate(ordered_sizes, initial=1)), "array<bigint>"
    )
    return sorted_df.withColumn(
        output_col, offsets[F.col("_range")] + F.col(output_col)
    ).drop("_range")
