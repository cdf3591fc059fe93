"""Compute exact n-gram counts over a corpus and write them to hash tables in a single Spark job.

A corpus has almost as many distinct trigrams as words, so shuffling one row per trigram would move several
times the corpus size. Instead, each task pre-aggregates its counts and emits sorted, compressed blocks, at
about four bytes per n-gram. The task that receives a shard's blocks aggregates them, writes the shard, and
may derive the counts for the next table, as smoothing does from one n-gram order to the next lower one.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from curbsignal.execution import choose_partition_count
from curbsignal.llm.hash_tables import (
    HashTable,
    Partitioner,
    by_hash,
    group_by_key,
    write_shard,
)
from curbsignal.llm.words import slices

TEXT_BYTES_PER_SHARD = 2**23

# Maximum destinations per task. Higher shard counts use intermediate shuffle stages with partial aggregation.
MAX_FAN_OUT = 256

# A message is either a shuffle block of counts addressed to a shard, or the metadata of a written shard.
_COLUMNS = pa.list_(pa.list_(pa.binary()))
_MESSAGE = pa.schema(
    {
        "shard": pa.int32(),
        "keys": _COLUMNS,
        "values": _COLUMNS,
        "table": pa.int32(),
        "file": pa.string(),
        "totals": pa.list_(pa.float64()),
    }
)


class NgramCounts(NamedTuple):
    """N-gram keys and the values to sum, as unsigned 64-bit matrices with one column per n-gram."""

    keys: np.ndarray
    values: np.ndarray


BatchCounter = Callable[[pa.RecordBatch], NgramCounts]

# Takes counts and the current task's partition id, and yields messages for the next stage.
_ShardHandler = Callable[[NgramCounts, int], Iterator[pa.RecordBatch]]


class TableSpec(NamedTuple):
    """Specifies how each shard of aggregated counts is processed.

    ``stored`` returns the ``width`` values to persist per key, ``totals`` returns statistics to sum across
    all shards, and ``derived`` returns the input counts for the next table.
    """

    width: int
    totals: Callable[[NgramCounts], Sequence[float]]
    derived: Callable[[NgramCounts], Iterable[NgramCounts]] = lambda counts: ()
    stored: Callable[[NgramCounts, int], np.ndarray] = (
        lambda counts, shard: counts.values
    )
    route: Partitioner = by_hash


class CountTable(NamedTuple):
    """A persisted hash table and its per-shard totals."""

    table: HashTable
    shard_totals: list[list[float]]

    def total(self, index: int) -> float:
        """Sum the total at ``index`` across all shards."""
        return sum(totals[index] for totals in self.shard_totals)


def estimate_shard_count(texts: DataFrame, text_bytes: int) -> int:
    """Choose a shard count for ``text_bytes`` of text so that each n-gram shard fits in one task's memory."""
    return choose_partition_count(
        texts.sparkSession, text_bytes, TEXT_BYTES_PER_SHARD // 8, TEXT_BYTES_PER_SHARD
    )


def build_count_tables(
    texts: DataFrame,
    count: BatchCounter,
    specs: Sequence[TableSpec],
    shards: int,
    folder: str,
) -> list[CountTable]:
    """Aggregate the output of ``count`` over slices of ``texts`` into the first table, then derive the rest.

    Each task attempt writes a uniquely named file, and a table includes only the files reported by
    successful tasks.
    """
    schema = from_arrow_schema(_MESSAGE)
    num_stages = max(1, math.ceil(math.log(shards, MAX_FAN_OUT)))
    spans = [
        math.ceil(shards ** (1 / num_stages)) ** remaining
        for remaining in reversed(range(num_stages))
    ]
    emitters = [
        [partial(_emit_shuffle_blocks, spec.route, shards, span) for span in spans]
        for spec in specs
    ]

    messages = texts.mapInArrow(partial(_count_texts, count, emitters[0][0]), schema)
    for table_index, spec in enumerate(specs):
        next_emitter = (
            emitters[table_index + 1][0] if table_index + 1 < len(specs) else None
        )
        for handler in [
            *emitters[table_index][1:],
            partial(_store_shard, folder, table_index, spec, next_emitter),
        ]:
            messages = messages.repartitionById(shards, "shard").mapInArrow(
                partial(_receive_shuffle_blocks, handler), schema
            )

    shard_metadata = sorted(
        messages.select("table", "shard", "file", "totals").collect()
    )
    count_tables = []
    for table_index, spec in enumerate(specs):
        table_shards = [row for row in shard_metadata if row.table == table_index]
        table = HashTable(
            folder,
            {row.shard: row.file for row in table_shards},
            shards,
            spec.width,
            spec.route,
        )
        table.share(texts.sparkSession)
        count_tables.append(CountTable(table, [row.totals for row in table_shards]))
    return count_tables


def sum_by_key(counts: NgramCounts) -> NgramCounts:
    """Sum the values for each distinct key and return the result sorted by key."""
    order, group_starts = group_by_key(counts.keys)
    prefix_sums = np.zeros((len(counts.values), len(order) + 1), np.uint64)
    np.cumsum(counts.values.take(order, axis=1), axis=1, out=prefix_sums[:, 1:])
    sums = np.diff(prefix_sums.take(np.append(group_starts, len(order)), axis=1))
    return NgramCounts(counts.keys.take(order[group_starts], axis=1), sums)


def _count_texts(
    count: BatchCounter, send: _ShardHandler, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in slices(batch["text"], TEXT_BYTES_PER_SHARD):
            yield from send(count(batch[chunk]), TaskContext.get().partitionId())


def _emit_shuffle_blocks(
    route: Partitioner, shards: int, span: int, counts: NgramCounts, sender: int
) -> Iterator[pa.RecordBatch]:
    """Emit one block per group of ``span`` consecutive shards; ``sender`` selects the target within the group."""
    routed_keys = np.vstack([route(counts.keys, shards) // span, counts.keys])
    keys, values = sum_by_key(NgramCounts(routed_keys, counts.values))
    bounds = np.searchsorted(
        keys[0], np.arange(-(-shards // span) + 1, dtype=np.uint64)
    )
    compressor = zstandard.ZstdCompressor(level=1)
    blocks = [
        {
            "shard": first_shard + sender % min(span, shards - first_shard),
            "keys": _compress(_delta_encode(keys[1:, start:end]), compressor),
            "values": _compress(values[:, start:end], compressor),
        }
        for first_shard, start, end in zip(range(0, shards, span), bounds, bounds[1:])
        if start < end
    ]
    yield pa.RecordBatch.from_pylist(blocks, _MESSAGE)


def _receive_shuffle_blocks(
    receive: _ShardHandler, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Decode this shard's blocks and pass them to ``receive``; forward earlier tables' metadata unchanged."""
    keys = []
    values = []
    decompressor = zstandard.ZstdDecompressor()
    for batch in batches:
        yield batch.filter(batch["file"].is_valid())
        for block in batch.filter(batch["file"].is_null()).to_pylist():
            keys.append(_delta_decode(_decompress(block["keys"], decompressor)))
            values.append(_decompress(block["values"], decompressor))
    if keys:
        keys, values = np.hstack(keys), np.hstack(values)
        yield from receive(NgramCounts(keys, values), TaskContext.get().partitionId())


def _store_shard(
    folder: str,
    number: int,
    spec: TableSpec,
    send: _ShardHandler | None,
    counts: NgramCounts,
    shard: int,
) -> Iterator[pa.RecordBatch]:
    counts = sum_by_key(counts)
    filename = f"counts-{shard:05d}-{uuid.uuid4().hex}.arrow"
    write_shard(f"{folder}/{filename}", counts.keys, spec.stored(counts, shard))
    metadata = {
        "shard": shard,
        "table": number,
        "file": filename,
        "totals": list(map(float, spec.totals(counts))),
    }
    yield pa.RecordBatch.from_pylist([metadata], _MESSAGE)
    for derived_counts in spec.derived(counts):
        yield from send(derived_counts, shard)


def _delta_encode(keys: np.ndarray) -> np.ndarray:
    return np.vstack([np.diff(keys[0], prepend=np.uint64(0)), keys[1:]])


def _delta_decode(keys: np.ndarray) -> np.ndarray:
    np.cumsum(keys[0], out=keys[0])
    return keys


def _compress(
    matrix: np.ndarray, compressor: zstandard.ZstdCompressor
) -> list[list[bytes]]:
    """Compress each row as byte planes, least significant first, omitting all-zero high-order planes."""
    planes = (
        np.ascontiguousarray(matrix, "<u8").view(np.uint8).reshape(len(matrix), -1, 8)
    )
    byte_widths = [
        max(1, -(-int(row_max).bit_length() // 8)) for row_max in matrix.max(axis=1)
    ]
    return [
        [compressor.compress(row[:, i].tobytes()) for i in range(n)]
        for row, n in zip(planes, byte_widths)
    ]


def _decompress(
    rows: list[list[bytes]], decompressor: zstandard.ZstdDecompressor
) -> np.ndarray:
    planes = np.zeros(
        (len(rows), zstandard.frame_content_size(rows[0][0]), 8), np.uint8
    )
    for row, frames in zip(planes, rows):
        for i, frame in enumerate(frames):
            row[:, i] = np.frombuffer(decompressor.decompress(frame), np.uint8)
    return planes.view("<u8")[:, :, 0]
