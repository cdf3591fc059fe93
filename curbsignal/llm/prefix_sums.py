"""Global prefix sums from per-partition totals."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbsignal.functions.expressions import nested_literal
from curbsignal.operators.ranking import row_index_in_partition
from curbsignal.scratch import materialize


def with_prefix_sums(df: DataFrame, order_by: Sequence[str]) -> tuple[DataFrame, int]:
    """Add a zero-based ``position`` and ``offset`` (the exclusive prefix sum of ``size``); also return the total size.

    Rows are range-partitioned with a tiebreaker, so even equal rows can be split across partitions, and
    materialised so that partition boundaries are stable across task retries. Each partition computes its
    own running sum; only the partition totals are collected.
    ``df`` is read twice and should be a narrow, materialised table.
    """
    sorted_df = df.withColumn("tie", F.monotonically_increasing_id()).orderBy(
        *order_by, "tie"
    )
    indexed_df = sorted_df.withColumns(
        {"range": F.spark_partition_id(), "position": row_index_in_partition()}
    )
    indexed_df = materialize(indexed_df.drop("tie"), "ranges")

    partition_totals = {
        row[0]: row[1:]
        for row in indexed_df.groupBy("range")
        .agg(F.count("*"), F.sum("size"))
        .collect()
    }
    num_partitions = max(partition_totals, default=0) + 1
    counts, sizes = zip(
        *(partition_totals.get(index, (0, 0)) for index in range(num_partitions))
    )

    def sum_preceding_partitions(totals: Sequence[int]) -> Column:
        return nested_literal(list(accumulate(totals, initial=0)), "array<bigint>")[
            F.col("range")
        ]

    running_window = (
        Window.partitionBy("range")
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offset = (
        sum_preceding_partitions(sizes)
        + F.sum("size").over(running_window)
        - F.col("size")
    )
    offsets_df = indexed_df.repartitionById(num_partitions, "range").withColumn(
        "offset", offset
    )
    result_df = offsets_df.withColumn(
        "position", sum_preceding_partitions(counts) + F.col("position")
    )
    return result_df.drop("range"), sum(sizes)
