"""Compute the inserts and updates that a batch of exported requests applies to the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbsignal.functions.parsing import parse_wall_clock
from curbsignal.operators.joins import join_with_lookup
from curbsignal.operators.ranking import keep_first
from curbsignal.plans.requests import CASE_KEY, standardize_requests
from curbsignal.sources.request_exports import REQUEST_FIELDS

# Columns that order the versions of a case, by precedence. A null update time sorts as the oldest.
_VERSION_COLUMNS = ("updated_at", "is_export", "line_no")


def get_initial_versions(raw_requests: DataFrame) -> DataFrame:
    """Return the first row per non-null case key, marked ``kept`` until an export replaces it."""
    first_versions = keep_first(
        _to_versioned_records(raw_requests, is_export=False), CASE_KEY
    )
    return first_versions.withColumn("outcome", F.lit("kept"))


def get_latest_versions(export_records: DataFrame) -> DataFrame:
    """Return the latest version per non-null case key from valid export records."""
    newest_first_order = [F.desc_nulls_last(name) for name in _VERSION_COLUMNS]
    return keep_first(
        _to_versioned_records(export_records, is_export=True),
        CASE_KEY,
        newest_first_order,
    )


def get_versions_to_upsert(
    latest_versions: DataFrame, stored_versions: DataFrame
) -> DataFrame:
    """Filter the output of :func:`get_latest_versions` to new cases and newer versions of stored ones.

    ``outcome`` is relative to the initial table, so a case inserted by an export stays
    ``inserted``. This makes the result independent of how exports are split into batches.
    """
    version = F.struct(*_VERSION_COLUMNS)
    current = stored_versions.select(
        *CASE_KEY, version.alias("_stored"), F.col("outcome").alias("_was")
    )
    joined = join_with_lookup(latest_versions, current, CASE_KEY)
    upserts = joined.filter(F.col("_was").isNull() | (version > F.col("_stored")))
    outcome = F.when(F.col("_was").isin("kept", "updated"), "updated").otherwise(
        "inserted"
    )
    return upserts.withColumn("outcome", outcome).drop("_stored", "_was")


def get_first_records(export_records: DataFrame) -> DataFrame:
    """Return the first valid export record per non-null case key."""
    return keep_first(export_records.dropna(subset=list(CASE_KEY)), CASE_KEY)


def exclude_existing_cases(records: DataFrame, history: DataFrame) -> DataFrame:
    """Filter the output of :func:`get_first_records` to cases whose key is not in ``history``.

    The history is first semi-joined to this batch's keys, so a small batch never shuffles it.
    """
    history_keys = history.select(*CASE_KEY).distinct()
    existing_keys = join_with_lookup(
        history_keys, records.select(*CASE_KEY), CASE_KEY, "left_semi"
    )
    return join_with_lookup(records, existing_keys, CASE_KEY, "left_anti")


def _to_versioned_records(raw: DataFrame, is_export: bool) -> DataFrame:
    missing_columns = {
        name: F.lit(None).cast("string")
        for name in REQUEST_FIELDS
        if name not in raw.columns
    }
    keyed_records = raw.withColumns(missing_columns).dropna(subset=list(CASE_KEY))
    return standardize_requests(
        keyed_records.select(
            "line_no",
            *REQUEST_FIELDS,
            parse_wall_clock("updated_datetime").alias("updated_at"),
            F.lit(is_export).alias("is_export"),
        )
    )
