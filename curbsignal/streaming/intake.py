"""Ingest raw files as they arrive: standardize columns, assign line numbers and quarantine malformed records.

A streaming read cannot number the lines of a file, so the ingestor streams file paths and loads each
micro-batch of files with a batch read. It writes the rows to Parquet with ``line_no`` for downstream jobs.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from curbsignal.filesystem import Location
from curbsignal.functions.expressions import nested_literal
from curbsignal.scratch import materialize, scratch_scope
from curbsignal.sources.numbering import SOURCE_POSITION_COLUMN, with_source_position
from curbsignal.sources.raw import RawFormat, filter_malformed, filter_well_formed
from curbsignal.sources.schemas import SourceSchema
from curbsignal.streaming.folders import StreamingJobStore, read_stream
from curbsignal.streaming.replay import (
    compute_file_count,
    hand_over,
    write_ordered_files,
)

MALFORMED_RECORDS = "malformed_records"

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)

# By default, Spark ignores new files whose modification time is over a week older than the newest file's.
_MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class FileIngestor:
    """Ingest ``source`` files from the ``inbox`` directory into the job store ``folder``.

    Files are ordered by modification time, then by name. Records without ``line_no`` are numbered in that
    order, across micro-batches and restarts. Malformed records are written to ``malformed_records`` exactly once.

    With ``folders_as_files``, a large file may arrive as a Spark-style directory of part files. Its records
    use the directory name as their file name, and positions continue across parts and micro-batches.
    """

    source: SourceSchema
    inbox: str
    file_format: str
    folder: StreamingJobStore
    folders_as_files: bool = False

    def start(self, files_per_batch: int = 1_000) -> StreamingQuery:
        """Start or resume the ingestion query."""
        reader = self.folder.spark.readStream.option(
            "maxFilesPerTrigger", files_per_batch
        )
        reader.option("recursiveFileLookup", self.folders_as_files)
        files_df = reader.load(
            str(self.inbox), "binaryFile", _BINARY_FILE_SCHEMA, maxFileAge=_MAX_FILE_AGE
        ).select("path")
        return self.folder.for_each_batch("intake", files_df, self._take_batch)

    def rows(self, files_per_batch: int | None = None) -> DataFrame:
        """Return a stream of all ingested rows, both existing and future."""
        self.numbered.create()
        return read_stream(
            self.folder.spark,
            self.source,
            self.numbered.path,
            "parquet",
            files_per_batch,
        )

    @property
    def numbered(self) -> Location:
        """The output directory of Parquet files that downstream jobs read."""
        return Location(self.folder.spark, self.folder.path) / "numbered"

    def _staged(self, batch_id: int) -> Location:
        return Location(self.folder.spark, self.folder.path) / "intake" / str(batch_id)

    def _take_batch(self, files_df: DataFrame, batch_id: int) -> None:
        """Ingest a micro-batch. Its commit marker is written after staging, so a replay only finishes publishing."""
        marker, previous_marker = (
            self._staged(i) / "_receipt.json" for i in (batch_id, batch_id - 1)
        )
        if not marker.exists():
            state = (
                json.loads(previous_marker.read_text())
                if batch_id
                else {"records": 0, "columns": None}
            )
            if paths := [
                re.sub(r"[][*?{}\\]", r"\\\g<0>", row.path)
                for row in files_df.collect()
            ]:
                with scratch_scope(self.folder.spark):
                    state = self._stage(paths, batch_id, **state)
            marker.write_text(json.dumps(state))
        hand_over(self._staged(batch_id) / "rows", self.numbered)

    def _stage(
        self,
        paths: list[str],
        batch_id: int,
        records: int,
        columns: list[str] | None,
        per_folder: dict[str, int] | None = None,
    ) -> dict:
        """Stage a micro-batch and return the updated ingestion state. The first batch determines the columns.

        ``records`` is the total record count so far, and ``per_folder`` is the count for each multi-part file.
        """
        spark = self.folder.spark
        source = self.source
        per_folder = dict(per_folder or {})
        if columns and self.file_format == "json":
            raw_format = RawFormat.of_json(source, columns)
        else:
            raw_format = RawFormat.of_files(
                spark, source, paths, self.file_format, mergeSchema=True
            )
        columns = columns or source.stream_columns(raw_format.names)

        root = (
            Location(spark, str(self.inbox)).qualified()
            if self.folders_as_files
            else None
        )
        raw_df = with_source_position(
            raw_format.scan(spark.read, paths), oldest_first=True, root=root
        )
        parsed_df = raw_format.parse(
            _add_part_offsets(raw_df, per_folder) if per_folder else raw_df
        )
        if raw_format.needs_numbers:
            parsed_df = parsed_df.withColumn(
                "line_no", F.col(SOURCE_POSITION_COLUMN).line_no + records
            )
        missing_columns = {
            name: F.lit(None).cast(source.types[name])
            for name in set(columns) - set(parsed_df.columns)
        }
        parsed_df = materialize(parsed_df.withColumns(missing_columns), "intake")
        row_count = parsed_df.count()
        if self.folders_as_files:
            part_positions_df = parsed_df.select(f"{SOURCE_POSITION_COLUMN}.*").filter(
                "in_folder"
            )
            per_folder.update(
                part_positions_df.groupBy("file_name").max("position").collect()
            )

        malformed_df = filter_malformed(
            parsed_df,
            f"{SOURCE_POSITION_COLUMN}.file_name",
            f"{SOURCE_POSITION_COLUMN}.position",
        )
        self.folder.incremental_table(MALFORMED_RECORDS).commit(malformed_df, batch_id)
        valid_df = filter_well_formed(parsed_df).select(
            *dict.fromkeys(["line_no", *columns])
        )
        write_ordered_files(
            valid_df,
            compute_file_count(spark, row_count),
            self._staged(batch_id) / "rows",
        )
        return {
            "records": records + row_count,
            "columns": columns,
            "per_folder": per_folder,
        }


def _add_part_offsets(df: DataFrame, per_folder: dict[str, int]) -> DataFrame:
    source_pos = F.col(SOURCE_POSITION_COLUMN)
    offsets = nested_literal(per_folder, "map<string, bigint>")
    offset = F.coalesce(F.try_element_at(offsets, source_pos.file_name), F.lit(0))
    return df.withColumn(
        SOURCE_POSITION_COLUMN,
        source_pos.withField("position", source_pos.position + offset),
    )
