"""An incrementally loaded Parquet table that stays readable during writes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbsignal.filesystem import Location
from curbsignal.operators.joins import join_with_lookup
from curbsignal.operators.ranking import keep_first

MAX_LOADS = 32

_LOAD_COLUMN = "_load"
_CHANGES, _SNAPSHOT = "changes", "snapshot"


class IncrementalTable:
    """A merge-on-read table with one subdirectory per numbered load. Readers see only committed loads.

    Each load writes only its own rows and never rewrites the table. An interrupted load is invisible
    to readers and safe to retry. With a ``key``, rows are upserted; without one, they are appended.
    Concurrent writers are not supported. If ``max_loads`` is set, the table is compacted automatically
    whenever readers would have to merge more than that many loads.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        max_loads: int | None = None,
    ) -> None:
        self.spark = spark
        self.root = Location(spark, str(path))
        self.key = list(key)
        self.max_loads = max_loads
        self._written: list[str] = []

    def exists(self) -> bool:
        """Return whether any load has been committed."""
        return bool(self._commits())

    def commit(self, df: DataFrame, load: int | None = None) -> DataFrame:
        """Commit ``df``, which must have unique keys, as the next load and return the stored rows.

        Streaming jobs pass the batch ID as ``load`` for idempotency: a replayed batch is not rewritten.
        """
        commits = self._commits()
        if load is None:
            load = max(commits, default=-1) + 1
        if load not in commits:
            self._write(df, load, _CHANGES)
        if self.max_loads and len(self._current_folders()) > self.max_loads:
            self.compact()
        folder = self.root / _load_folder_name(load, _CHANGES)
        return self.spark.read.schema(df.schema).parquet(folder.path)

    def compact(self) -> None:
        """Compact all loads into one snapshot so that readers no longer need to scan or merge them.

        The newly superseded loads are retained because readers may still be using them. Loads
        superseded by an earlier compaction are deleted, but only if this instance wrote them.
        """
        if len(self._current_folders()) > 1:
            for path in set(self.replaced_folders()).intersection(self._written):
                Location(self.spark, path).remove()
            self._write(self.read(), max(self._commits()), _SNAPSHOT)

    def replaced_folders(self) -> list[str]:
        """Return the paths of superseded loads that are still on disk, so their owner can archive them."""
        committed_names = set(self.root.names()).intersection(
            (self.root / "_committed").names()
        )
        return sorted(
            {(self.root / name).path for name in committed_names}.difference(
                self._current_folders()
            )
        )

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally semi-joined to ``matching`` on its (key) columns."""
        folders = self._current_folders()
        if not folders:
            raise FileNotFoundError(f"{self.root.path} has no committed load.")
        reader = self.spark.read.schema(self.spark.read.parquet(folders[0]).schema)
        df = reader.parquet(*folders)
        if matching is not None:
            matched_df = join_with_lookup(
                df, matching, matching.columns, "left_semi", nulls_match=True
            )
            return self._latest(matched_df)
        if not self.key or len(folders) == 1:
            return df.drop(_LOAD_COLUMN)
        # The first load usually holds most of the table, so filter it with an anti join instead of sorting it.
        base_df = reader.parquet(folders[0]).drop(_LOAD_COLUMN)
        changes_df = self._latest(reader.parquet(*folders[1:]))
        unchanged_df = join_with_lookup(
            base_df,
            changes_df.select(*self.key),
            self.key,
            "left_anti",
            nulls_match=True,
        )
        return unchanged_df.unionByName(changes_df)

    def _latest(self, df: DataFrame) -> DataFrame:
        return (
            keep_first(df, self.key, [F.desc(_LOAD_COLUMN)]) if self.key else df
        ).drop(_LOAD_COLUMN)

    def _write(self, df: DataFrame, load: int, kind: str) -> None:
        folder_name = _load_folder_name(load, kind)
        load_df = df.withColumn(_LOAD_COLUMN, F.lit(load).cast("long"))
        load_df.write.parquet(
            (self.root / folder_name).path, mode="overwrite", compression="snappy"
        )
        (self.root / "_committed" / folder_name).write_text("")
        self._written.append((self.root / folder_name).path)

    def _commits(self) -> dict[int, str]:
        """Map each committed load number to its kind. A snapshot sorts after, and overrides, its changes."""
        commit_markers = (
            name.split("-") for name in (self.root / "_committed").names()
        )
        return {int(load): kind for load, kind in commit_markers}

    def _current_folders(self) -> list[str]:
        commits = self._commits()
        latest_snapshot = max(
            (load for load, kind in commits.items() if kind == _SNAPSHOT), default=0
        )
        active_loads = (
            (load, kind) for load, kind in commits.items() if load >= latest_snapshot
        )
        return [
            (self.root / _load_folder_name(load, kind)).path
            for load, kind in active_loads
        ]


def _load_folder_name(load: int, kind: str) -> str:
    return f"{load:010d}-{kind}"
