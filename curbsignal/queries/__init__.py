"""End-to-end queries over a folder of raw tables, each called as ``query(spark, data_dir)``.

A query chains the plans or jobs that compute its result from the raw tables. Intermediate outputs
are written to the shared scratch folder and last only as long as the Spark application; call the
jobs directly to persist their outputs.

Each ``*_sql`` module is a DuckDB SQL reference implementation of the corresponding query module,
using brute force where that is clearest. The tests compare the two.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from curbsignal.queries import (
    businesses,
    clusters,
    complaints,
    hotspots,
    loads,
    matching,
    models,
    profiles,
    requests,
    reviews,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    requests,
    businesses,
    reviews,
    complaints,
    models,
    matching,
    hotspots,
    clusters,
    profiles,
    loads,
    streams,
)


def catalog() -> dict[str, Query]:
    """Return all public queries keyed by name, in module order."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
