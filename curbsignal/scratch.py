"""Intermediate tables stored in the cluster's shared directory."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from curbsignal.filesystem import Location

SHARED_FOLDER_CONFIG_KEY = "spark.checkpoint.dir"

_SCOPE_PROPERTY = "curbsignal.scratchScope"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless running in local mode."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(SHARED_FOLDER_CONFIG_KEY, None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if sc.master.partition("[")[0] == "local":
        return f"file://{tempfile.gettempdir()}"
    raise RuntimeError(
        f"Set {SHARED_FOLDER_CONFIG_KEY} to a folder that all executors share."
    )


def scratch_folder(spark: SparkSession, label: str) -> Location:
    """Return a unique temporary path, cleaned up when its :func:`scratch_scope` or the application exits."""
    sc = spark.sparkContext
    scope_root = sc.getLocalProperty(_SCOPE_PROPERTY)
    folder = Location(
        spark,
        scope_root
        or _get_application_folder(get_shared_folder(spark), sc.applicationId),
    )
    if not folder.exists():
        folder.create_until_exit()
    return folder / f"{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Use a dedicated scratch directory within the block and delete it on exit.

    The scope applies to the current thread and any concurrent actions it launches. Results used
    after the block must not depend on tables materialized inside it.
    """
    sc = spark.sparkContext
    scope_dir = scratch_folder(spark, "scope")
    previous_scope = sc.getLocalProperty(_SCOPE_PROPERTY)
    sc.setLocalProperty(_SCOPE_PROPERTY, scope_dir.path)
    try:
        yield
    finally:
        sc.setLocalProperty(_SCOPE_PROPERTY, previous_scope)
        scope_dir.remove()


@cache
def _get_application_folder(shared: str, application_id: str) -> str:
    return f"{shared.rstrip('/')}/curbsignal-{application_id}-{uuid.uuid4().hex[:12]}"


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and return a DataFrame that reads from it.

    Unlike a cache, the table survives executor loss, supports column pruning, and gives the
    optimizer accurate size statistics, which determine whether a join can broadcast it.
    """
    spark = rows.sparkSession
    path = scratch_folder(spark, label).path
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def checkpointed(rows: DataFrame) -> Iterator[DataFrame]:
    """Yield ``rows`` with its lineage truncated, preserving partitioning and row order.

    Use this for data that is scanned many times: even when cached, every task reports metrics for
    each operator in the original plan. The checkpoint survives executor loss and is deleted on exit.
    If no checkpoint directory is set, ``rows`` is yielded unchanged.
    """
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        yield rows
        return
    checkpointed_df = rows.checkpoint()
    checkpoint_path = Location(
        spark, checkpointed_df._jdf.logicalPlan().rdd().getCheckpointFile().get()
    )
    try:
        yield checkpointed_df
    finally:
        checkpoint_path.remove()
