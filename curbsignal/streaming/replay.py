"""Replay a stored table through a streaming job to backfill it before switching to live files."""

from __future__ import annotations

import math
import time
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from curbsignal.execution import choose_partition_count
from curbsignal.filesystem import Location
from curbsignal.sources.schemas import SourceSchema
from curbsignal.streaming.folders import StreamingJobStore, read_stream

MIN_BATCHES = 3

_ROWS_PER_FILE_RANGE = (50_000, 1_000_000)
_KEYS_PER_STATE_PARTITION_RANGE = (15_000, 20_000_000)


class TableReplay(NamedTuple):
    """A stream of a table's rows and a job store with state partitions sized for that table."""

    stream: DataFrame
    folder: StreamingJobStore


def replay_table(
    df: DataFrame, source: SourceSchema, path: str, min_batches: int = MIN_BATCHES
) -> TableReplay:
    """Replay all rows of ``df``, unchanged, through ``<path>/inbox`` in batches of ascending ``line_no``.

    Each batch has at most one file per core, so larger tables need more batches. All files are written
    up front, so the table is scanned three times regardless of the number of batches.
    """
    spark = df.sparkSession
    row_count = df.count()
    rows_per_batch = spark.sparkContext.defaultParallelism * _ROWS_PER_FILE_RANGE[1]
    num_batches = max(min_batches, math.ceil(row_count / rows_per_batch))
    files_per_batch = compute_file_count(spark, row_count // num_batches)
    staging_dir = Location(spark, path) / "staged"
    inbox_dir = Location(spark, path) / "inbox"
    write_ordered_files(df, num_batches * files_per_batch, staging_dir)
    hand_over(staging_dir, inbox_dir)

    state_partitions = choose_partition_count(
        spark, row_count, *_KEYS_PER_STATE_PARTITION_RANGE
    )
    return TableReplay(
        read_stream(spark, source, inbox_dir.path, files_per_batch=files_per_batch),
        StreamingJobStore(spark, path, state_partitions=state_partitions),
    )


def compute_file_count(spark: SparkSession, row_count: int) -> int:
    """Return the number of files to write for a batch of ``row_count`` rows."""
    return choose_partition_count(spark, row_count, *_ROWS_PER_FILE_RANGE)


def write_ordered_files(df: DataFrame, num_files: int, output_dir: Location) -> None:
    """Write Parquet files range-partitioned by ``line_no``, so file name order matches ``line_no`` order."""
    df.repartitionByRange(num_files, "line_no").write.parquet(
        output_dir.path, mode="overwrite"
    )


def hand_over(staging_dir: Location, inbox_dir: Location) -> None:
    """Move :func:`write_ordered_files` output to a stream's input directory, with increasing modification times."""
    inbox_dir.create()
    part_files = [name for name in staging_dir.names() if name.startswith("part-")]
    modified_ms = 0
    for name in sorted(part_files, key=lambda name: int(name.split("-")[1])):
        modified_ms = max(modified_ms + 1, time.time_ns() // 10**6)
        (staging_dir / name).move_to(inbox_dir / name, modified_ms)
