"""Read-only n-gram count tables, stored as sorted hash arrays that workers memory-map.

A table is split into shards, one file each, with keys sorted by hash. The leading bits of a hash select a
small bucket through a directory and are not stored; the next 32 bits are. This gives about one false
positive per 500 million lookups, regardless of table size. Value rows are highly repetitive, so they are
dictionary-encoded: a shard stores each distinct row once, plus a short code per key.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from curbsignal.llm.array_files import is_local_path, read_arrays, write_arrays
from curbsignal.llm.words import hash_columns

Partitioner = Callable[[np.ndarray, int], np.ndarray]

_KEYS_PER_RANGE = 8
_MAX_MAPPED_SHARDS = 8192


def by_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """Assign each key to a shard, using a hash independent of the one that sorts keys within a shard."""
    return hash_columns(keys, seed=1) % np.uint64(shards)


def group_by_key(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order of an unsigned matrix's columns and the start offset of each group of equal columns.

    NumPy's ``sort`` is several times faster than ``argsort``, so this uses a radix sort that packs each digit
    together with its column index into a single 64-bit integer.
    """
    positions = np.arange(keys.shape[1], dtype=np.uint64)
    position_bits = _max_bit_length(positions) + 1
    order = positions.view(np.int64)
    digits = list(_radix_digits(keys, 64 - position_bits))
    for digit in digits:
        order = order[
            (
                np.sort(digit[order] << position_bits | positions)
                & (2**position_bits - 1)
            ).view(np.int64)
        ]
    is_group_start = positions == 0
    for digit in digits:
        is_group_start[1:] |= np.diff(digit[order]) != 0
    return order, np.flatnonzero(is_group_start)


def write_shard(path: str, keys: np.ndarray, values: np.ndarray) -> None:
    """Write distinct ``keys`` and their ``values``, both unsigned matrices with one column per entry."""
    hashes = hash_columns(keys)
    order, _ = group_by_key(hashes[None])
    directory_bits = max(1, (len(order) // _KEYS_PER_RANGE).bit_length())
    buckets, remainders = _split(hashes[order], directory_bits)
    value_order, group_starts = group_by_key(values)
    codes = np.empty(len(order), np.min_scalar_type(len(group_starts)))
    codes[value_order] = np.repeat(
        np.arange(len(group_starts)), np.diff(group_starts, append=len(order))
    )
    arrays = {
        "directory": np.searchsorted(
            buckets, np.arange(2**directory_bits + 1)
        ).astype(np.int32),
        "remainders": remainders,
        "codes": codes[order],
        "rows": values.take(value_order[group_starts], axis=1).ravel(),
    }
    write_arrays(path, arrays)


@dataclass
class HashTable:
    """A sharded on-disk hash table. Each shard is memory-mapped lazily on first lookup."""

    folder: str
    files: dict[int, str]
    shards: int
    width: int
    route: Partitioner
    _mapped: dict[int, dict[str, np.ndarray]] = field(default_factory=dict, repr=False)

    def share(self, spark: SparkSession) -> None:
        """Distribute shard files in remote storage to every executor so that workers can memory-map them."""
        for filename in () if is_local_path(self.folder) else self.files.values():
            spark.sparkContext.addFile(f"{self.folder}/{filename}")

    def lookup(self, keys: np.ndarray) -> np.ndarray:
        """Return the ``width`` values for each key, or zeros if it is missing. Only requested values are copied."""
        shard_ids = self.route(keys, self.shards).astype(
            np.min_scalar_type(self.shards)
        )
        order = np.argsort(shard_ids, kind="stable")
        hashes = hash_columns(keys)[order]
        key_counts = np.bincount(shard_ids)
        ends = np.cumsum(key_counts)

        values = np.zeros((self.width, len(order)), np.uint64)
        for shard in self.files.keys() & np.flatnonzero(key_counts).tolist():
            arrays = self._arrays(shard)
            shard_slice = slice(ends[shard] - key_counts[shard], ends[shard])
            positions, found = _search(
                arrays["directory"], arrays["remainders"], hashes[shard_slice]
            )
            rows = (
                arrays["rows"]
                .reshape(self.width, -1)
                .take(arrays["codes"][positions], axis=1)
            )
            np.multiply(rows, found, out=values[:, shard_slice])
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        return values.take(inverse_order, axis=1)

    def _arrays(self, shard: int) -> dict[str, np.ndarray]:
        if shard not in self._mapped:
            if len(self._mapped) == _MAX_MAPPED_SHARDS:
                self._mapped.popitem()
            filename = self.files[shard]
            path = (
                f"{self.folder}/{filename}"
                if is_local_path(self.folder)
                else SparkFiles.get(filename)
            )
            self._mapped[shard] = read_arrays(path)
        return self._mapped[shard]


def _search(
    directory: np.ndarray, remainders: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run a vectorized binary search for each hash within its bucket, returning positions and a found mask."""
    buckets, targets = _split(hashes, (len(directory) - 1).bit_length() - 1)
    first = directory[buckets].astype(np.intp)
    last = directory[buckets + 1].astype(np.intp) - 1
    positions = np.minimum(first, last)
    for bit in reversed(range(_max_bit_length(last - positions))):
        candidates = np.minimum(positions + (1 << bit), last)
        positions += (candidates - positions) * (remainders[candidates] <= targets)
    return positions, (remainders[positions] == targets) & (first <= last)


def _split(hashes: np.ndarray, directory_bits: int) -> tuple[np.ndarray, np.ndarray]:
    leading_bits = hashes >> np.uint64(32 - directory_bits)
    return (leading_bits >> np.uint64(32)).view(np.int64), leading_bits.astype(
        np.uint32
    )


def _max_bit_length(values: np.ndarray) -> int:
    return int(values.max(initial=0)).bit_length()


def _radix_digits(keys: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """Yield the significant bits of all rows of ``keys`` as ``width``-bit digits, starting from the last row."""
    digit = np.zeros(keys.shape[1], np.uint64)
    used_bits = 0
    for row in keys[::-1]:
        remaining_bits = _max_bit_length(row)
        while used_bits + remaining_bits > width:
            yield (digit | row << used_bits) & (2**width - 1)
            row = row >> (width - used_bits)
            remaining_bits = remaining_bits - (width - used_bits)
            digit, used_bits = np.zeros_like(digit), 0
        digit = digit | row << used_bits
        used_bits = used_bits + remaining_bits
    yield digit
