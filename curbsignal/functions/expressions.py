"""Building blocks for larger column expressions."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SEED = 42


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    Spark otherwise re-evaluates an expression referenced inside an array lambda for every
    element, which makes text processing quadratic in the length of the text.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap ``value`` so that downstream filters read the column instead of recomputing it.

    The optimiser pushes filters below projections by inlining the expressions they reference, however
    expensive. It does not do this for generator output. Use only as a top-level column expression.
    """
    return F.explode(F.array(value))


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Build a nested literal that is sent to the JVM as one JSON string and then constant-folded."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame without starting Python workers, unlike ``createDataFrame``."""
    column_names = StructType.fromDDL(schema).names
    records = nested_literal(
        [dict(zip(column_names, row)) for row in rows], f"array<struct<{schema}>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(records))


def deterministic_rand(*keys: Column | str, seed: int = SEED) -> Column:
    """Return a pseudo-random number in [0, 1) that depends only on ``keys`` and ``seed``.

    Unlike ``rand``, it is stable across task retries and repartitioning.
    """
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11) / float(2**53)
