"""Number records within their file and source, regardless of how the scan is partitioned."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from curbsignal.operators.joins import join_with_lookup
from curbsignal.operators.ranking import row_index_in_partition
from curbsignal.scratch import materialize

SOURCE_POSITION_COLUMN = "_place"


def with_source_position(
    scanned_df: DataFrame, oldest_first: bool = False, root: str | None = None
) -> DataFrame:
    """Add a struct of ``file_name``, ``position`` within that file, and ``line_no`` to a file scan.

    Both numbers are 1-based and consecutive. ``line_no`` spans all files, ordered by path, or by
    modification time if ``oldest_first`` is set. An extra scan counts the records in each file split,
    so the cumulative sum runs over only one row per split.

    If ``root``, a fully qualified path, is given, each of its subdirectories is treated as one logical
    file made up of its part files. The struct's ``in_folder`` field flags those records.
    """
    metadata = F.col("_metadata")
    sort_key = metadata.file_modification_time if oldest_first else F.lit(0)
    file_key, name, in_folder = metadata.file_path, metadata.file_name, F.lit(False)
    if root:
        segments = F.split(metadata.file_path, "/+")
        root_depth = len(re.findall("[^/]+", root))
        file_key, name, in_folder = (
            segments[root_depth],
            segments[root_depth],
            F.size(segments) > root_depth + 1,
        )
    split_key = F.struct(
        sort_key.alias("age"),
        metadata.file_path.alias("path"),
        metadata.file_block_start.alias("start"),
        file_key.alias("file"),
        in_folder.alias("in_folder"),
    )
    file_name = F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))
    indexed_df = scanned_df.withColumns(
        {"_split": split_key, "_file": file_name, "_row": row_index_in_partition()}
    )

    def compute_offset(window: WindowSpec) -> Column:
        return (
            F.sum("records").over(window.orderBy("_split"))
            - F.col("records")
            - F.col("first_row")
            + 1
        )

    splits_df = indexed_df.groupBy("_split").agg(
        F.count("*").alias("records"), F.min("_row").alias("first_row")
    )
    windows = {
        "_in_file": Window.partitionBy("_split.file"),
        "_in_source": Window.partitionBy(),
    }
    offsets_df = splits_df.select(
        "_split",
        *(compute_offset(window).alias(name) for name, window in windows.items()),
    )
    source_position = F.struct(
        F.col("_file").alias("file_name"),
        (F.col("_row") + F.col("_in_file")).alias("position"),
        (F.col("_row") + F.col("_in_source")).alias("line_no"),
        F.col("_split.in_folder").alias("in_folder"),
    )
    numbered_df = join_with_lookup(
        indexed_df, materialize(offsets_df, "splits"), ["_split"]
    ).withColumn(SOURCE_POSITION_COLUMN, source_position)
    return numbered_df.drop("_split", "_file", "_row", "_in_file", "_in_source")
