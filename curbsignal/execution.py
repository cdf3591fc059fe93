"""Spark execution helpers for concurrent actions, partition sizing, bounded collects and caching."""

from __future__ import annotations

import math
import sys
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

T = TypeVar("T")

MAX_CONCURRENT_ACTIONS = 10


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent actions concurrently to make use of otherwise idle cores.

    Results are returned in the order of ``actions``. If one fails, its exception is raised after the
    others finish.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def repartition_by_keys(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition by high-cardinality ``keys`` across all cores before expensive per-row work.

    Adaptive query execution (AQE) would coalesce small inputs into a few tasks. This uses one partition
    per estimated megabyte, capped at ``spark.sql.shuffle.partitions``, but always at least one per core.
    """
    spark = rows.sparkSession
    size_mb = (
        int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) // 2**20
    )
    target_partitions = min(
        size_mb, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    return rows.repartition(
        max(target_partitions, spark.sparkContext.defaultParallelism), *keys
    )


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a freshly read DataFrame by ``line_no`` if it has fewer file splits than cores."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores, "line_no") if df.rdd.getNumPartitions() < cores else df


def choose_partition_count(
    spark: SparkSession, rows: int, min_rows: int, max_rows: int
) -> int:
    """Choose a partition count that uses all cores, subject to ``min_rows`` to ``max_rows`` per partition.

    Intended for work that AQE cannot resize, such as model fitting and streaming state.
    """
    parallelism = min(spark.sparkContext.defaultParallelism, rows // min_rows)
    return max(1, parallelism, math.ceil(rows / max_rows))


def collect_bounded(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect ``rows`` to the driver, raising ``ValueError`` rather than truncating above ``limit``."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise ValueError(f"Expected at most {limit:,} {description}, but found more.")
    return collected


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the block. Lost partitions are recomputed from their lineage.

    Spark keys its cache by logical plan. The plan is made unique so that concurrent blocks over the
    same DataFrame do not unpersist each other's data.
    """
    cached_df = (
        rows.withColumn("_owner", F.lit(uuid.uuid4().hex)).drop("_owner").persist()
    )
    try:
        yield cached_df
    finally:
        cached_df.unpersist()


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value so that they ship with the tasks that call them.

    Executors then need NumPy and PyArrow, but not an installed copy of this package.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
