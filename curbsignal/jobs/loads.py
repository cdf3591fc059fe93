"""Jobs that load daily files and merge them into incrementally updated tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbsignal.execution import run_concurrently, ensure_min_parallelism
from curbsignal.functions.geo import has_coordinates
from curbsignal.operators.cube_index import CubeIndex
from curbsignal.plans import updates
from curbsignal.plans.matching import (
    NEAREST_CATEGORY,
    NEAREST_ID,
    join_nearest_business,
)
from curbsignal.plans.requests import CASE_KEY, standardize_requests
from curbsignal.scratch import materialize
from curbsignal.sources.folders import OutputFolder
from curbsignal.sources.incremental import MAX_LOADS, IncrementalTable
from curbsignal.sources.request_exports import (
    filter_invalid_records,
    parse_exports,
    filter_valid_requests,
)
from curbsignal.sources.review_feed import (
    select_invalid_lines,
    parse_review_feed,
    select_valid_reviews,
)


def load_request_exports(exports: DataFrame, outputs: OutputFolder) -> DataFrame:
    """Write valid export records to a table, quarantine invalid ones, and return all parsed records."""
    parsed = materialize(
        parse_exports(ensure_min_parallelism(exports)), "parsed-exports"
    )
    outputs.write_table("exported_requests", filter_valid_requests(parsed))
    outputs.write_table("invalid_export_records", filter_invalid_records(parsed))
    return parsed


def load_review_feed(feed: DataFrame, outputs: OutputFolder) -> DataFrame:
    """Write valid feed lines to a table, quarantine invalid ones, and return all parsed lines."""
    parsed = materialize(parse_review_feed(ensure_min_parallelism(feed)), "parsed-feed")
    outputs.write_table("feed_reviews", select_valid_reviews(parsed))
    outputs.write_table("invalid_feed_lines", select_invalid_lines(parsed))
    return parsed


class RequestTable:
    """A persisted table holding the latest version of every case.

    Loads are idempotent and may arrive out of order. Each load writes only the changed rows, and the
    table is compacted whenever a read would have to merge more than ``max_loads`` loads.
    """

    def __init__(
        self, spark: SparkSession, path: str, max_loads: int = MAX_LOADS
    ) -> None:
        self.cases = IncrementalTable(spark, f"{path}/cases", CASE_KEY, max_loads)
        self.set_aside = IncrementalTable(
            spark, f"{path}/set_aside", ["file_name", "line_no"], max_loads
        )

    def start(self, raw_requests: DataFrame) -> None:
        """Initialize the table from ``raw_requests`` if it does not exist yet."""
        if not self.cases.exists():
            self.cases.commit(updates.get_initial_versions(raw_requests))

    def merge(self, exports: DataFrame) -> None:
        """Upsert the exported cases and quarantine records that are invalid or have no id."""
        parsed = materialize(
            parse_exports(ensure_min_parallelism(exports)), "parsed-exports"
        )
        incoming = filter_valid_requests(parsed)
        existing = self.cases.read(matching=incoming.select(*CASE_KEY).distinct())
        upserts = updates.get_versions_to_upsert(
            updates.get_latest_versions(incoming), existing
        )
        reason = (
            F.when(F.col("is_valid"), "missing_id").otherwise("invalid").alias("reason")
        )
        rejected = parsed.filter(F.col("service_request_id").isNull()).select(
            "file_name", "line_no", "header", "record", reason
        )
        commits = [
            partial(self.cases.commit, upserts),
            partial(self.set_aside.commit, rejected),
        ]
        run_concurrently(exports.sparkSession, commits)

    def read(self) -> DataFrame:
        """Return one row per case, with an ``outcome`` column recording how the exports affected it."""
        return self.cases.read()


class MatchTable:
    """A persisted table of matches that appends new requests without rematching existing ones."""

    _COLUMNS = (
        "line_no",
        *CASE_KEY,
        "service_name",
        NEAREST_ID,
        NEAREST_CATEGORY,
        "distance_miles",
    )

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.requests = IncrementalTable(spark, path)

    def start(self, matches: DataFrame) -> None:
        """Initialize the table from ``matches`` if it does not exist yet."""
        if not self.requests.exists():
            self._insert(matches, "base")

    def merge(
        self, exports: DataFrame, known_requests: DataFrame, index: CubeIndex
    ) -> None:
        """Match and insert the exported cases that are in neither ``known_requests`` nor this table.

        Unmatched new cases are written in the same commit, so that a later duplicate is not mistaken
        for the first occurrence. Loads must therefore be merged in arrival order.
        """
        records = updates.get_first_records(
            filter_valid_requests(parse_exports(ensure_min_parallelism(exports)))
        )
        existing_keys = known_requests.select(*CASE_KEY).unionByName(
            self.requests.read().select(*CASE_KEY)
        )
        new_df = updates.exclude_existing_cases(
            materialize(records, "exported-cases"), existing_keys
        )
        new_df = materialize(standardize_requests(new_df), "new-cases")
        no_coords = new_df.filter(~has_coordinates())
        self._insert(
            join_nearest_business(new_df, index).unionByName(
                no_coords, allowMissingColumns=True
            ),
            "export",
        )

    def read(self) -> DataFrame:
        """Return all matches, with an ``origin`` column naming the source that ``line_no`` refers to."""
        return self.requests.read().dropna(subset=NEAREST_ID)

    def _insert(self, df: DataFrame, origin: str) -> None:
        self.requests.commit(df.select(F.lit(origin).alias("origin"), *self._COLUMNS))
