"""Training rows cached as NumPy blocks, for models that are fitted in repeated passes.

Each pass maps a function over the blocks and tree-aggregates the results on the executors. Regardless of
the task count, the driver receives one fixed-size aggregate, or only the result the final task derives from
it. The rows stay on the executors and are recomputed from a checkpoint if an executor is lost.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack, contextmanager
from functools import partial, reduce
from typing import Any, NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbsignal.execution import (
    cached,
    choose_partition_count,
    register_pickle_by_value,
)
from curbsignal.scratch import checkpointed

register_pickle_by_value(__name__)

_ROWS_PER_TASK = (10_000, 1_000_000)
# Maximum number of partial aggregates merged by a single task.
_FAN_IN = 32
_MAX_DENSE_CELLS = 2**21
_PACKED = "packed binary"


class FeatureBlock(NamedTuple):
    """A block of sparse matrix rows in coordinate (COO) format, with a weight and optional label per row."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    weights: np.ndarray
    labels: np.ndarray | None = None

    @classmethod
    def from_arrow(
        cls,
        features: pa.StructArray,
        weight: pa.Array | None = None,
        label: pa.Array | None = None,
    ) -> FeatureBlock:
        """Build a block from sparse vectors stored as structs of ``indices`` and ``values``."""
        indices = features.field("indices")
        values = features.field("values")
        return cls(
            np.repeat(np.arange(len(features)), indices.value_lengths().to_numpy()),
            indices.flatten().to_numpy().astype(np.intp),
            values.flatten().to_numpy(),
            (
                np.ones(len(features))
                if weight is None
                else weight.to_numpy().astype(float)
            ),
            None if label is None else label.to_numpy(),
        )

    def dot(self, vectors: np.ndarray) -> np.ndarray:
        """Return the dot product of each dense vector with each row, with shape (vectors, rows)."""
        if self._is_full(vectors.shape[1]):
            return vectors @ self.values.reshape(-1, vectors.shape[1]).T
        return np.stack(
            [self.row_sums(self.values * vector[self.columns]) for vector in vectors]
        )

    def row_sums(self, entry_values: np.ndarray) -> np.ndarray:
        """Sum ``entry_values`` by row, given one value per stored entry."""
        return np.bincount(self.rows, entry_values, minlength=len(self.weights))

    def combine_rows(self, factors: np.ndarray, width: int) -> np.ndarray:
        """Return a linear combination of the rows for each vector of per-row ``factors``."""
        if self._is_full(width):
            return factors @ self.values.reshape(-1, width)
        scaled = (self.values * row_factors[self.rows] for row_factors in factors)
        return np.stack(
            [np.bincount(self.columns, entries, minlength=width) for entries in scaled]
        )

    def slices(self, num_vectors: int) -> Iterator[FeatureBlock]:
        """Split the block by rows to bound the size of a dense (``num_vectors``, rows) array."""
        step = max(1, _MAX_DENSE_CELLS // num_vectors)
        for start in range(0, len(self.weights), step):
            span = slice(start, start + step)
            entries = slice(*self.rows.searchsorted([start, start + step]))
            labels = None if self.labels is None else self.labels[span]
            rows = self.rows[entries] - start
            yield FeatureBlock(
                rows,
                self.columns[entries],
                self.values[entries],
                self.weights[span],
                labels,
            )

    def _is_full(self, width: int) -> bool:
        return len(self.values) == len(self.weights) * width


MapFn = Callable[[FeatureBlock], np.ndarray]
CombineFn = Callable[[np.ndarray, np.ndarray], np.ndarray]
FinalizeFn = Callable[[np.ndarray], Any]
Task = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def _run_task(parts: DataFrame, task: Task) -> DataFrame:
    return parts.mapInArrow(task, _PACKED)


class TaskRunner(NamedTuple):
    """Hooks to run a pass's first-stage and final tasks, which may need more than their ``packed`` rows."""

    first: Callable[[DataFrame, Task], DataFrame] = _run_task
    last: Callable[[DataFrame, Task], DataFrame] = _run_task


DIRECT = TaskRunner()


class BlockAggregation(Protocol):
    """A single pass that maps ``measure`` over all blocks and reduces with ``combine``, in any order.

    The final task applies ``finish`` to the full aggregate, and only that result is collected.
    """

    def __call__(
        self,
        measure: MapFn,
        combine: CombineFn = np.add,
        finish: FinalizeFn = np.asarray,
        relay: TaskRunner = DIRECT,
    ) -> Any: ...


def sparse_features(vector: Column | str) -> Column:
    """Convert an MLlib sparse vector to the struct that :class:`FeatureBlock` expects."""
    return F.unwrap_udt(vector).dropFields("type", "size")


def dense_features(*columns: str) -> Column:
    """Assemble non-null numeric columns into the struct that :class:`FeatureBlock` expects."""
    indices = F.sequence(F.lit(0), F.lit(len(columns) - 1))
    values = F.array(*columns).cast("array<double>")
    return F.struct(indices.alias("indices"), values.alias("values"))


@contextmanager
def passes_over(examples: DataFrame, row_count: int) -> Iterator[BlockAggregation]:
    """Cache ``examples`` as blocks and yield a function that aggregates over them.

    ``examples`` has roughly ``row_count`` rows with ``features``, ``weight`` and, optionally, ``label``.
    Rows are partitioned and sorted by content hash, so a rerun sums the same values in the same blocks.
    """
    num_partitions = choose_partition_count(
        examples.sparkSession, row_count, *_ROWS_PER_TASK
    )
    row_hash = F.xxhash64(*examples.columns)
    partitioned_df = examples.repartition(
        num_partitions, row_hash
    ).sortWithinPartitions(row_hash)
    # With a shuffle in the cached plan, adaptive query execution would also add a stage to every pass.
    with checkpointed(partitioned_df) as df, cached(
        df.mapInArrow(_pack_blocks, _PACKED)
    ) as blocks:
        yield partial(_sum_over, blocks, num_partitions)


def _sum_over(
    blocks: DataFrame,
    tasks: int,
    measure: MapFn,
    combine: CombineFn = np.add,
    finish: FinalizeFn = np.asarray,
    relay: TaskRunner = DIRECT,
) -> Any:
    input_df = blocks
    run_task = relay.first
    map_fn = lambda fields: measure(FeatureBlock(*fields))
    with ExitStack() as stack:
        while tasks > 1:
            sums_df = run_task(input_df, _make_aggregation_task(map_fn, combine))
            # Cache instead of shuffling: the cache is freed after each pass, but shuffle files accumulate.
            cached_df = stack.enter_context(
                cached(sums_df.withColumn("task", F.spark_partition_id()))
            )
            # Materialize the cache first, or the few coalesced tasks would also do all the map-side work.
            cached_df.write.format("noop").mode("overwrite").save()
            tasks = math.ceil(tasks / _FAN_IN)
            input_df = cached_df.coalesce(tasks).sortWithinPartitions("task")
            run_task, map_fn = _run_task, np.asarray
        result_df = relay.last(
            input_df, _make_aggregation_task(map_fn, combine, finish)
        )
        (result,) = _deserialize_batches(result_df.toArrow().to_batches())
        return result


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield _serialize_to_batch(
            tuple(
                FeatureBlock.from_arrow(**dict(zip(batch.column_names, batch.columns)))
            )
        )


def _make_aggregation_task(
    measure: Callable, combine: CombineFn, finish: FinalizeFn = np.asarray
) -> Task:
    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partials = map(measure, _deserialize_batches(batches))
        if (first := next(partials, None)) is not None:
            yield _serialize_to_batch(finish(reduce(combine, partials, first)))

    return aggregate_partition


def _serialize_to_batch(item: object) -> pa.RecordBatch:
    return pa.record_batch({"packed": [pickle.dumps(item)]})


def _deserialize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator:
    return (
        pickle.loads(item.as_buffer()) for batch in batches for item in batch["packed"]
    )
