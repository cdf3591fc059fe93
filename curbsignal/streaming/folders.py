"""File stream sources and the table and checkpoint storage used by streaming jobs."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from curbsignal.sources.files import write_parquet
from curbsignal.sources.incremental import MAX_LOADS, IncrementalTable
from curbsignal.sources.raw import CORRUPT_RECORD_COLUMN, RawFormat
from curbsignal.sources.schemas import SourceSchema

# Deduplication keys never expire, so keep state on disk in RocksDB and checkpoint only the changelog.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_CONF_LOCK = threading.Lock()

_BATCH_BYTES_PER_CORE = 128 * 2**20


def read_stream(
    spark: SparkSession,
    source: SourceSchema,
    path: str,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the files under ``path``, with the standard column names and types of ``source``.

    Column names are resolved from the existing files, as in a batch read, and a missing required column
    raises an error. Files are read oldest first. They must be well formed and have a ``line_no`` that
    increases across micro-batches; otherwise use :class:`~curbsignal.streaming.intake.FileIngestor`.
    By default micro-batches are capped by size in bytes, so a backlog is processed incrementally.
    """
    raw_format = RawFormat(source, file_format, StructType.fromDDL(source.ddl))
    if spark.read.load(str(path), "binaryFile").inputFiles():
        raw_format = RawFormat.of_files(spark, source, str(path), file_format)
    if file_format == "json":
        raw_format = RawFormat.of_json(source, source.stream_columns(raw_format.names))
    if raw_format.needs_numbers:
        raise ValueError(
            f"The files in {path} have no line_no; let an Intake number them."
        )

    reader = spark.readStream
    if files_per_batch:
        reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader.option(
            "maxBytesPerTrigger",
            _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism,
        )
    validation_error = F.raise_error(
        f"A record in {path} is malformed or has no line_no; let an Intake read it."
    )
    is_valid = F.col(CORRUPT_RECORD_COLUMN).isNull() & F.col("line_no").isNotNull()
    # Validate the whole row as a struct so that downstream filters cannot be pushed below the check.
    validated_row = F.inline(
        F.array(F.when(is_valid, F.struct("*")).otherwise(validation_error))
    )
    return (
        raw_format.parse(raw_format.scan(reader, str(path)))
        .select(validated_row)
        .drop(CORRUPT_RECORD_COLUMN)
    )


@dataclass(frozen=True)
class StreamingJobStore:
    """Storage for one streaming job's tables and checkpoints. Restarting with the same path resumes the job.

    Without a trigger ``interval`` (such as ``"5 minutes"``), the job processes all available data and stops.
    ``state_partitions`` defaults to the session's shuffle partitions and cannot change after the first run.
    """

    spark: SparkSession
    path: str
    interval: str | None = None
    state_partitions: int | None = None

    def append(self, name: str, stream_df: DataFrame) -> StreamingQuery:
        """Append a stream to the Snappy Parquet table ``name`` with exactly-once semantics."""
        writer = stream_df.writeStream.format("parquet").option("compression", "snappy")
        return self._start(name, writer.option("path", self._table_path(name)))

    def upsert(
        self, name: str, aggregated_df: DataFrame, key_columns: Sequence[str]
    ) -> StreamingQuery:
        """Upsert the changed rows of a streaming aggregation after each micro-batch."""
        return self.for_each_batch(
            name, aggregated_df, self.incremental_table(name, key_columns).commit
        )

    def for_each_batch(
        self,
        name: str,
        stream_df: DataFrame,
        batch_handler: Callable[[DataFrame, int], object],
    ) -> StreamingQuery:
        """Call ``batch_handler`` with each micro-batch and its ID. A restart may replay the last batch.

        Each batch is materialized first, so its stateful operators run only once and downstream steps are
        planned like any batch job: with accurate size statistics and adaptive skew handling.
        """

        def materialize_and_process(batch_df: DataFrame, batch_id: int) -> None:
            path = f"{self.path}/current_batch/{name}"
            write_parquet(batch_df, path)
            batch_handler(
                self.spark.read.schema(batch_df.schema).parquet(path), batch_id
            )

        return self._start(
            name,
            stream_df.writeStream.outputMode("update").foreachBatch(
                materialize_and_process
            ),
        )

    def appended_table(self, name: str) -> DataFrame:
        """Read the rows that :meth:`append` has committed so far."""
        return self.spark.read.parquet(self._table_path(name))

    def incremental_table(
        self, name: str, key_columns: Sequence[str] = ()
    ) -> IncrementalTable:
        """Return the incremental table that :meth:`upsert` or a batch handler commits to."""
        max_loads = MAX_LOADS if key_columns else None
        return IncrementalTable(
            self.spark, self._table_path(name), key_columns, max_loads
        )

    def _table_path(self, name: str) -> str:
        return f"{self.path}/tables/{name}"

    def _start(self, name: str, writer: DataStreamWriter) -> StreamingQuery:
        """Start a query with config overrides. The query copies them, so the session config is then restored."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        settings = dict(_STATE_STORE_CONF)
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        with _override_session_conf(self.spark, settings):
            return writer.trigger(**trigger).start(
                checkpointLocation=f"{self.path}/checkpoints/{name}"
            )


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all ``queries`` to terminate. If one fails, stop the others and raise its error."""
    try:
        active_queries = list(queries)
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in queries:
            query.stop()


@contextmanager
def _override_session_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    with _CONF_LOCK:
        original_settings = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in original_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)
