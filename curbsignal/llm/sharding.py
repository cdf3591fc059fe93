"""Split documents into contiguous, size-balanced shards using global prefix sums of their byte sizes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbsignal.llm.prefix_sums import with_prefix_sums
from curbsignal.llm.rows import fetch_rows_by_key, row_key
from curbsignal.scratch import materialize


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    order_by: Sequence[Column | str] = (),
    record_bytes: int = 8,
) -> DataFrame:
    """Add each document's ``size``, ``shard`` and ``slot`` (its consecutive, zero-based index in the shard).

    Documents are sorted by ``order_by``, then by ``doc_id`` (nulls last), and split at evenly spaced byte
    offsets. Each goes to the shard containing its midpoint, so a shard deviates from the mean size by at most
    the largest document's size. ``size`` is the text's UTF-8 byte length (0 for null) plus ``record_bytes``.

    Duplicate rows each get their own slot. A shard can be empty if there are too few documents, or if one
    document spans it entirely. Only keys and sizes are sorted; the text is shuffled once.
    """
    if num_shards < 1 or record_bytes < 1:
        raise ValueError("shards and record_bytes must be at least 1.")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + record_bytes
    sort_cols = [*(f"order_{index}" for index in range(len(order_by))), "key"]
    doc_sizes = materialize(
        docs.select(*order_by, row_key(docs), size).toDF(*sort_cols, "size"), "sizes"
    )
    prefix_sums, total_bytes = with_prefix_sums(doc_sizes, sort_cols)

    shard = F.expr(
        f"cast(2 * offset + size as decimal(20)) * {num_shards} div {2 * max(total_bytes, 1)}"
    )
    assignments = prefix_sums.select(
        "key", "size", "position", shard.cast("int").alias("shard")
    )
    assignments = materialize(assignments, "cuts")
    shard_starts = F.broadcast(
        assignments.groupBy("shard").agg(F.min("position").alias("first"))
    )
    slot = (F.col("position") - F.col("first")).alias("slot")
    return fetch_rows_by_key(
        assignments.join(shard_starts, "shard").select("key", "size", "shard", slot),
        docs,
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the result of :func:`assign_shards` to a new directory, partitioned into ``shard=N`` subdirectories.

    A large shard is written by multiple tasks; reading its files in name order yields rows in slot order.
    """
    sharded.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)
