"""Share model-sized NumPy arrays between the tasks of successive passes via the shared directory."""

from __future__ import annotations

import logging
import pickle
import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from functools import partial

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbsignal.execution import register_pickle_by_value
from curbsignal.filesystem import Location
from curbsignal.operators.feature_blocks import (
    DIRECT,
    TaskRunner,
    BlockAggregation,
    Task,
)
from curbsignal.scratch import scratch_folder

register_pickle_by_value(__name__)

log = logging.getLogger(__name__)

# Unique identifier of a stored array.
Handle = str

_MARKER_FILE = "_SHARED"
_STORAGE_SCHEMA = "content binary, handle string"


class SharedArrayStore:
    """File-backed array store keyed by handle. Files are write-once, so task retries are safe."""

    def __init__(self, folder: str) -> None:
        self.folder = folder
        self._loaded: dict[str, np.ndarray] = {}
        self._in_use: set[str] = set()

    def put(self, array: np.ndarray) -> Handle:
        """Store an array for later tasks and return its handle."""
        filesystem, path = _resolve_filesystem(self.folder)
        handle = f"{uuid.uuid4().hex}.npy"
        with filesystem.open_output_stream(f"{path}/{handle}") as file:
            np.save(file, array)
        return handle

    def get(self, handle: Handle) -> np.ndarray:
        """Load a stored array. The result is cached per task and must not be mutated."""
        if handle not in self._loaded:
            filesystem, path = _resolve_filesystem(self.folder)
            with filesystem.open_input_file(f"{path}/{handle}") as file:
                self._loaded[handle] = np.load(file)
        return self._loaded[handle]

    def keep_only(self, handles: Collection[Handle]) -> None:
        """Retain ``handles`` and delete any other arrays retained by the previous call."""
        for handle in self._in_use.difference(handles):
            self._remove(handle)
        self._in_use = set(handles)

    def relay(self, handle: Handle) -> TaskRunner:
        """Return a runner that lets every task read this array, and the final task read and write any."""
        return DIRECT

    def _remove(self, handle: Handle) -> None:
        filesystem, path = _resolve_filesystem(self.folder)
        filesystem.delete_file(f"{path}/{handle}")


class SparkArrayStore(SharedArrayStore):
    """Fallback store for paths only Spark can access. Arrays pass to and from tasks as DataFrame rows."""

    def __init__(self, table: Location) -> None:
        super().__init__(table.path)
        self._table = table
        self._unsaved: list[pa.RecordBatch] = []

    def __getstate__(self) -> dict:
        """Exclude the storage path from pickling, since its SparkSession cannot be sent to executors."""
        return vars(self) | {"_table": None}

    def put(self, array: np.ndarray) -> Handle:
        """Store an array for the current task and later passes, and return its handle."""
        handle = uuid.uuid4().hex
        self._loaded[handle] = array
        self._unsaved.append(
            pa.record_batch({"content": [pickle.dumps(array)], "handle": [handle]})
        )
        return handle

    def get(self, handle: Handle) -> np.ndarray:
        """Return an array that this task received or stored. The result must not be mutated."""
        return self._loaded[handle]

    def relay(self, handle: Handle) -> TaskRunner:
        """Return a runner that sends this array to first-stage tasks and all arrays to the final task."""
        if self._unsaved:
            self._append(
                self._table.spark.createDataFrame(pa.Table.from_batches(self._unsaved))
            )
            self._unsaved, self._loaded = [], {}
        return TaskRunner(partial(self._run_with_one, handle), self._run_with_all)

    def _run_with_one(self, handle: Handle, df: DataFrame, task: Task) -> DataFrame:
        # Without the hint, Spark would collect the array to the driver to broadcast it.
        joined = df.crossJoin(
            self._read(handle).coalesce(1).hint("shuffle_replicate_nl")
        )
        is_first_in_partition = F.monotonically_increasing_id() % 2**33 == 0
        task_input = joined.withColumn(
            "content", F.when(is_first_in_partition, F.col("content"))
        )
        return task_input.mapInArrow(
            lambda batches: task(self._receive(batches)), "packed binary"
        )

    def _run_with_all(self, df: DataFrame, task: Task) -> DataFrame:
        result_handle = uuid.uuid4().hex

        def run_and_emit_arrays(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in task(self._receive(batches)):
                yield pa.record_batch(
                    {"content": batch["packed"], "handle": [result_handle]}
                )
            yield from self._unsaved

        indexed = df.select("packed", F.monotonically_increasing_id().alias("place"))
        combined = indexed.unionByName(
            self._read(*self._in_use), allowMissingColumns=True
        )
        arrays_first = combined.coalesce(1).sortWithinPartitions(
            F.asc_nulls_first("place")
        )
        self._append(arrays_first.mapInArrow(run_and_emit_arrays, _STORAGE_SCHEMA))
        self._in_use.add(result_handle)
        return self._read(result_handle).select(F.col("content").alias("packed"))

    def _receive(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for handle, content in zip(batch["handle"].to_pylist(), batch["content"]):
                if content.is_valid:
                    self._loaded[handle] = pickle.loads(content.as_buffer())
            yield batch.select(["packed"]).drop_null()

    def _read(self, *handles: Handle) -> DataFrame:
        stored = self._table.spark.read.schema(_STORAGE_SCHEMA).parquet(self.folder)
        return stored.filter(F.col("handle").isin(*handles))

    def _append(self, df: DataFrame) -> None:
        df.write.parquet(self.folder, mode="append", partitionBy="handle")

    def _remove(self, handle: Handle) -> None:
        (self._table / f"handle={handle}").remove()


@contextmanager
def shared_arrays(
    spark: SparkSession, sum_over_blocks: BlockAggregation
) -> Iterator[SharedArrayStore]:
    """Yield an array store backed by a new scratch directory, which is deleted on exit.

    PyArrow does not support every file system that Spark does. Unless it can access the directory from
    both the driver and the tasks, the store falls back to reading and writing through Spark.
    """
    scratch_dir = scratch_folder(spark, "arrays")
    (scratch_dir / _MARKER_FILE).write_text("")
    try:
        folder = scratch_dir.qualified()
        accessible = _is_accessible(folder) and sum_over_blocks(
            lambda _: _is_accessible(folder), np.logical_and
        )
        if not accessible:
            log.warning(
                "PyArrow cannot open %s, so Spark relays the arrays, which is slower.",
                folder,
            )
        yield SharedArrayStore(folder) if accessible else SparkArrayStore(scratch_dir)
    finally:
        scratch_dir.remove()


def _is_accessible(folder: str) -> bool:
    try:
        filesystem, path = _resolve_filesystem(folder)
        return filesystem.get_file_info(f"{path}/{_MARKER_FILE}").is_file
    except (OSError, pa.ArrowException):
        return False


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    if folder.startswith("file:"):
        return fs.LocalFileSystem(), folder.removeprefix("file:")
    return fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))
