"""Deterministic train/test splits based on the row key and seed, independent of partitioning or order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbsignal.functions.expressions import SEED, deterministic_rand
from curbsignal.operators.joins import join_with_lookup
from curbsignal.operators.quantiles import compute_exact_quantiles
from curbsignal.scratch import materialize

TEST_FRACTION = 0.2


def random_split(
    df: DataFrame,
    key: str = "line_no",
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add a ``split`` column that is ``test`` with probability ``test_fraction``, otherwise ``train``."""
    return df.withColumn(
        "split", _split_name(deterministic_rand(key, seed=seed) < test_fraction)
    )


def stratified_split(
    df: DataFrame,
    label_col: str,
    key: str = "line_no",
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add a ``split`` column that assigns ``test_fraction`` of each class to ``test``, to within one row.

    Every class keeps at least one ``train`` row, and unlabelled rows get null. Test rows are those whose
    random value is below the exact quantile for their class, which avoids sorting or collecting a class.
    """
    rand = deterministic_rand(key, seed=seed)
    cutoffs = compute_exact_quantiles(
        df.select(label_col, rand.alias("_cut")), [label_col], ["_cut"], test_fraction
    )
    with_cutoff = join_with_lookup(df, materialize(cutoffs, "split-cuts"), [label_col])
    return with_cutoff.withColumn("split", _split_name(rand < F.col("_cut"))).drop(
        "_cut"
    )


def bounded_sample(
    df: DataFrame, rand: Column, limit: int, row_count: int
) -> DataFrame:
    """Sample up to ``limit`` of the ``row_count`` rows, taking the smallest uniform ``rand`` values.

    Rows are pre-filtered within each partition, so only about ``2 * limit`` rows are sorted.
    """
    if row_count <= limit:
        return df
    return df.filter(rand < (2 * limit + 100) / row_count).orderBy(rand).limit(limit)


def filter_train_rows(df: DataFrame) -> DataFrame:
    """Return the rows in the training split."""
    return df.filter(F.col("split") == "train")


def filter_test_rows(df: DataFrame) -> DataFrame:
    """Return the rows in the test split."""
    return df.filter(F.col("split") == "test")


def _split_name(is_test: Column) -> Column:
    return F.when(is_test, "test").when(~is_test, "train")
