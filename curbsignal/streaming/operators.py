"""Streaming equivalents of the batch operators that rely on window functions or adaptive query execution."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbsignal.scratch import materialize

MAX_BROADCAST_KEYS = 1_000_000

_NUM_SALT_BUCKETS = 64


def deduplicate_stream(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the row with the smallest ``line_no`` for each key, across micro-batches and restarts.

    ``dropDuplicates`` tracks keys in Spark's state store, so the cost per batch does not grow with
    history. However, it keeps an arbitrary duplicate within a batch, and streams cannot be sorted.
    Each batch is therefore deduplicated first: once per partition, which reduces hot keys before the
    shuffle, and again after repartitioning by key. Only the keys and line numbers are sent to Python.
    There is no watermark because a duplicate may arrive years late.
    """
    keys = list(keys)

    @F.arrow_udf("boolean")
    def flag_first_occurrences(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        if record_batches := [
            pa.RecordBatch.from_struct_array(batch) for batch in batches
        ]:
            table = pa.Table.from_batches(record_batches)
            min_line_numbers = table.group_by(keys, use_threads=False).aggregate(
                [("line_no", "min")]
            )
            yield from pc.is_in(
                table["line_no"], min_line_numbers["line_no_min"]
            ).chunks

    # Each flag depends on the other rows in the partition, so the optimizer must not reorder this filter.
    is_first_in_partition = flag_first_occurrences.asNondeterministic()
    locally_deduped_df = stream_df.filter(
        is_first_in_partition(F.struct(*keys, "line_no"))
    )
    return (
        locally_deduped_df.repartition(*keys)
        .filter(is_first_in_partition(F.struct(*keys, "line_no")))
        .dropDuplicates(keys)
    )


def keep_known(
    stream_df: DataFrame,
    keys_df: DataFrame,
    max_broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Semi-join ``stream_df`` with ``keys_df``, a static table of distinct keys.

    Small key sets are broadcast. Larger ones use a salted join to spread hot keys across partitions.
    """
    join_keys = keys_df.columns
    keys_df = materialize(keys_df, "known-keys")
    if keys_df.count() <= max_broadcast_keys:
        return stream_df.join(F.broadcast(keys_df), join_keys, "left_semi")
    salted_keys_df = keys_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(_NUM_SALT_BUCKETS - 1)))
    )
    salted_stream_df = stream_df.withColumn(
        "_salt", F.pmod(F.hash("line_no"), F.lit(_NUM_SALT_BUCKETS))
    )
    return salted_stream_df.join(
        salted_keys_df.hint("merge"), [*join_keys, "_salt"], "left_semi"
    ).drop("_salt")
