"""Heavy-hitter detection using fixed-size sketches, which avoids counting every distinct value."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A frequent-items sketch tracking m values has a count error of at most _ERROR_FACTOR * total / m.
_ERROR_FACTOR = 3.5
# Per-partition sketches are first merged into this many groups, so no single task merges them all.
_MERGE_GROUPS = 256


def find_frequent_values(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Return the non-null values with a frequency of at least ``min_share``, with their ``approx_count``.

    The count error is at most ``min_share / 4`` times the exact ``total``, so values with a frequency
    below ``min_share / 2`` are never returned. The input is scanned once and only sketches are shuffled.
    """
    max_error = min_share / 4
    max_tracked = F.lit(math.ceil(_ERROR_FACTOR / max_error))
    top_k = F.lit(math.ceil(2 / min_share))
    values = df.dropna(subset=column).withColumn(
        "_group", F.spark_partition_id() % _MERGE_GROUPS
    )
    sketches = values.groupBy("_group").agg(
        F.call_function("approx_top_k_accumulate", F.col(column), max_tracked).alias(
            "_sketch"
        ),
        F.count("*").alias("total"),
    )
    # Without a grouping key, an empty partition would emit a sketch that Spark cannot serialise.
    merged = sketches.groupBy(F.lit(True)).agg(
        F.call_function("approx_top_k_combine", F.col("_sketch"), max_tracked).alias(
            "_sketch"
        ),
        F.sum("total").alias("total"),
    )
    top_values = F.call_function("approx_top_k_estimate", F.col("_sketch"), top_k)
    estimates = merged.select(
        F.inline(top_values).alias(column, "approx_count"), "total"
    )
    return estimates.filter(
        F.col("approx_count") >= (min_share - max_error) * F.col("total")
    )
