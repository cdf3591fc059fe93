"""Test DataFrame operators against reference results from plain Python and NumPy."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from curbsignal.execution import cached, collect_bounded, repartition_by_keys
from curbsignal.operators import binning, counting, ranking, splits, statistics, tfidf
from curbsignal.operators.columns import standardize_columns
from curbsignal.operators.evaluation import classification_report
from curbsignal.operators.quantiles import compute_exact_quantiles
from curbsignal.operators.sketches import find_frequent_values
from tests.support import evaluate_column_function, create_df, records, settings


def test_standardize_columns_normalizes_names_and_rejects_collisions(spark):
    df = spark.range(1).select(F.lit(1).alias(" Service Name "), F.lit(2).alias("a.b"))
    assert standardize_columns(df).columns == ["service_name", "a.b"]
    with pytest.raises(ValueError, match="collide.*service_name"):
        standardize_columns(df.withColumn("service_name", F.lit(3)))


def test_collect_bounded_raises_when_limit_is_exceeded(spark):
    assert len(collect_bounded(spark.range(3), 3, "numbers")) == 3
    with pytest.raises(ValueError, match="at most 3 numbers"):
        collect_bounded(spark.range(4), 3, "numbers")


def test_repartition_by_keys_scales_partition_count_with_data_size(spark):
    with settings(
        spark,
        {"spark.sql.shuffle.partitions": "5000", "spark.sql.adaptive.enabled": "false"},
    ):
        small, large = (
            repartition_by_keys(spark.range(size), "id").rdd.getNumPartitions()
            for size in (10, 2**62)
        )
    assert (small, large) == (spark.sparkContext.defaultParallelism, 5_000)


def test_nested_cached_context_does_not_unpersist_outer_cache(spark):
    df = spark.range(5)
    with cached(df) as outer_df:
        with cached(df):
            pass
        assert outer_df.storageLevel.useMemory
    assert not outer_df.storageLevel.useMemory


def test_keep_first_treats_null_keys_as_equal_and_is_idempotent(spark):
    df = create_df(
        spark,
        "line_no long, key string",
        [(9, "a"), (2**40, None), (3, "a"), (5, None)],
    )
    deduplicated_df = ranking.keep_first(df.repartition(3), ["key"])
    assert sorted(deduplicated_df.collect()) == [(3, "a"), (5, None)]
    assert sorted(ranking.keep_first(deduplicated_df, ["key"]).collect()) == [
        (3, "a"),
        (5, None),
    ]


def test_global_row_numbers_are_contiguous_across_range_partitions(spark):
    df = spark.range(5_000).withColumn(
        "day", F.when(F.col("id") % 3 > 0, F.col("id") * 37 % 101)
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_rows = ranking.with_global_row_number(
            df, [F.desc_nulls_last("day"), "id"], "place"
        ).collect()
    numbered_rows.sort(key=lambda row: (row.day is None, -(row.day or 0), row.id))
    assert [row.place for row in numbered_rows] == list(range(1, 5_001))


@pytest.mark.parametrize("max_values", [100_000, 500, 3])
@pytest.mark.parametrize("quantile", [0.5, 0.2])
def test_quantiles_are_exact_when_groups_exceed_max_values(spark, quantile, max_values):
    rng = random.Random(1)
    groups = {
        "crowded": [rng.gauss(40, 1) for _ in range(30_000)] + [1e300, -1e300],
        "two far halves": [0.0] * 2_000 + [1e6] * 2_000,
        "mostly one value": [7.0] * 5_000 + [rng.random() * 14 for _ in range(3_001)],
        "single": [3.0],
        None: [1.0, 2.0, 3.0, 10.0],
    }
    rows = [(key, value, -value) for key, values in groups.items() for value in values]
    df = create_df(
        spark, "key string, a double, b double", [*rows, ("only null", None, None)]
    )
    actual = compute_exact_quantiles(
        df.repartition(7), ["key"], ["a", "b"], quantile, max_values
    ).collect()
    assert {row.key: (row.a, row.b) for row in actual} == {
        key: pytest.approx(
            np.quantile([values, np.negative(values)], quantile, axis=1), rel=1e-12
        )
        for key, values in groups.items()
    }


@hypothesis_settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.integers(-5, 5), min_size=2, max_size=60),
    st.sampled_from([0.0, 0.3, 0.5, 1.0]),
)
def test_quantile_range_narrowing_handles_ties_and_extreme_quantiles(
    spark, values, quantile
):
    df = create_df(spark, "value double", [(float(value),) for value in values])
    actual = (
        compute_exact_quantiles(df, [], ["value"], quantile, max_values=1).first().value
    )
    assert actual == pytest.approx(np.quantile(values, quantile))


def test_top_values_exclude_nulls_but_count_them_in_group_size(spark):
    df = create_df(
        spark,
        "key int, value string",
        [(1, value) for value in ["b", "a", "c", "c", None, None]],
    )
    top_df = counting.top_values_per_group(df, ["key"], "value", 2)
    assert sorted(top_df.select("rank", "value", "count", "group_size").collect()) == [
        (1, "c", 2, 6),
        (2, "a", 1, 6),
    ]


def test_bins_are_right_closed(spark):
    def assign_bin(value):
        return binning.equal_width_bin(value, binning.AxisRange(0.0, 20.0), 20)

    assert evaluate_column_function(
        spark, assign_bin, [0.0, 1.0, 1.5, 19.0, 20.0], "double"
    ) == [0, 0, 1, 18, 19]


@pytest.mark.parametrize(("latitude", "centre"), [(40.0, 39.998), (0.0, -0.00005)])
def test_single_point_is_centered_in_rectangular_and_hexagonal_grids(
    spark, latitude, centre
):
    points_df = create_df(
        spark, "latitude double, longitude double", [(latitude, -75.0)] * 3
    )
    extent = binning.Extent.of(points_df)
    cell_df = binning.with_grid_cell(points_df, extent, 20).select(
        "lat_bin", "lon_bin", binning.bin_centre(F.col("lat_bin"), extent.latitude, 20)
    )
    assert tuple(cell_df.first()) == pytest.approx((9, 9, centre))
    (hexagon,) = binning.hexagon_counts(points_df, extent, 60).collect()
    assert tuple(hexagon) == pytest.approx((60, 34, -75.0, latitude, 3))


@pytest.mark.parametrize(
    ("points", "expected"),
    [
        ([(0.0, 1.0), (1.0, 3.0), (2.0, 5.0)], (2.0, 1.0, 1.0, 0.0)),
        ([(0.0, 1.0), (1.0, 0.0)], (-1.0, 1.0, -1.0, None)),
        ([(0.1, 0.7), (0.2, 0.7), (0.3, 0.7)], (0.0, 0.7, None, 0.0)),
        ([(0.1, 1.0), (0.1, 2.0), (0.1, 3.0)], (None, None, None, None)),
        ([], (None, None, None, None)),
    ],
)
def test_linear_regression_returns_null_for_undefined_statistics(
    spark, points, expected
):
    fit_df = create_df(spark, "x double, y double", points).agg(
        statistics.fit_linear_regression("x", "y").alias("line")
    )
    margin = statistics.confidence_band_margin(F.col("line"), F.lit(1.0))
    actual = fit_df.select(
        "line.slope", "line.intercept", "line.correlation", margin
    ).first()
    assert tuple(actual) == pytest.approx(expected)


def test_bootstrap_band_matches_numpy_resampling(spark):
    rng = np.random.default_rng(3)
    x = rng.uniform(0, 5, 200)
    y = 1 + 0.5 * x + rng.normal(0, 0.1 + x / 2)
    points_df = create_df(spark, "id int, x double, y double", zip(range(200), x, y))
    band = sorted(
        statistics.bootstrap_confidence_band(points_df, "id", "x", "y").collect()
    )
    _, x_grid, fitted, lower, upper = np.array(band).T

    assert x_grid == pytest.approx(np.linspace(x.min(), x.max(), 100))
    assert fitted == pytest.approx(np.polyval(np.polyfit(x, y, 1), x_grid))
    resamples = rng.integers(0, 200, (5_000, 200))
    predictions = [
        np.polyval(np.polyfit(x[indices], y[indices], 1), x_grid)
        for indices in resamples
    ]
    bounds = np.percentile(predictions, [0.5, 5, 95, 99.5], axis=0)
    assert np.all(
        (bounds[0] < lower)
        & (lower < bounds[1])
        & (bounds[2] < upper)
        & (upper < bounds[3])
    )


def test_bootstrap_band_requires_two_distinct_x_values(spark):
    points_df = create_df(
        spark,
        "id int, x double, y double",
        [(1, 2.0, 1.0), (2, 2.0, 5.0), (3, 4.0, 3.0)],
    )
    assert statistics.bootstrap_confidence_band(
        points_df.filter("id < 3"), "id", "x", "y"
    ).isEmpty()
    assert (
        statistics.bootstrap_confidence_band(points_df, "id", "x", "y").dropna().count()
        == 100
    )


def test_z_scores_use_population_standard_deviation(spark):
    df = create_df(
        spark,
        "varies long, constant double, absent double",
        [(1, 0.1, None), (3, 0.1, None)],
    )
    features = {f"z_{name}": name for name in df.columns}
    scored_df = statistics.with_z_scores(df, features).select(*features)
    assert sorted(scored_df.collect()) == [(-1.0, 0.0, None), (1.0, 0.0, None)]


def test_tfidf_matches_hand_computed_values(spark):
    documents = create_df(
        spark,
        "line_no long, terms array<string>",
        [(1, ["aa", "bb", "aa", "cc"]), (2, ["aa"]), (3, [])],
    )
    vocabulary = tfidf.fit_vocabulary(documents, 2)
    idf_aa = math.log(4 / 3) + 1
    idf_bb = math.log(4 / 2) + 1
    assert sorted(vocabulary.collect()) == [
        ("aa", 3, 2, pytest.approx(idf_aa)),
        ("bb", 1, 1, pytest.approx(idf_bb)),
    ]
    l2_norm = math.hypot(2 * idf_aa, idf_bb)
    assert sorted(tfidf.compute_tfidf_weights(documents, vocabulary).collect()) == [
        (1, "aa", 2, pytest.approx(2 * idf_aa / l2_norm)),
        (1, "bb", 1, pytest.approx(idf_bb / l2_norm)),
        (2, "aa", 1, pytest.approx(1.0)),
    ]


def test_frequent_values_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    id_col = F.col("id")
    value = (
        F.when(id_col % 4 == 0, -F.floor(F.sqrt(id_col / 4) / 2))
        .otherwise(id_col)
        .cast("string")
    )
    df = spark.range(600_000, numPartitions=6).select(value.alias("value"))
    exact_counts = dict(df.groupBy("value").count().filter("count > 1").collect())
    actual = find_frequent_values(df, "value", 0.001).collect()

    frequent_values = {value for value, count in exact_counts.items() if count >= 600}
    assert frequent_values and frequent_values <= {row.value for row in actual}
    for row in actual:
        assert row.total == 600_000
        assert (
            exact_counts[row.value] >= 300
            and abs(row.approx_count - exact_counts[row.value]) <= 150
        )


def test_classification_report_includes_label_only_and_prediction_only_classes(spark):
    df = create_df(
        spark,
        "truth string, guess string",
        [("a", "a"), ("a", "a"), ("a", "c"), ("b", "a")],
    )
    report = records(classification_report(df, "truth", "guess"))
    assert {row["truth"] or row["kind"]: list(row.values())[2:] for row in report} == {
        "a": pytest.approx([3, 3, 2, 2 / 3, 2 / 3, 2 / 3, 0.5]),
        "b": [1, 0, 0, 0, 0, 0, 0.5],
        "c": [0, 1, 0, 0, 0, 0, 0.5],
        "macro avg": pytest.approx([4, 4, 2, 2 / 9, 2 / 9, 2 / 9, 0.5]),
        "weighted avg": pytest.approx([4, 4, 2, 0.5, 0.5, 0.5, 0.5]),
    }


def test_stratified_split_preserves_class_proportions(spark):
    class_sizes = {str(size): size for size in [*range(1, 13), 1_001]} | {
        "": 5,
        None: 4,
    }
    labels = [label for label, size in class_sizes.items() for _ in range(size)]
    df = create_df(spark, "line_no long, label string", enumerate(labels))
    split_rows = sorted(splits.stratified_split(df, "label").collect())

    counts = Counter((row.label, row.split) for row in split_rows)
    assert counts[None, None] == class_sizes.pop(None)
    for label, size in class_sizes.items():
        assert counts[label, "test"] in (math.floor(size / 5), math.ceil(size / 5))
        assert counts[label, "train"] == size - counts[label, "test"] >= 1
    assert split_rows == sorted(
        splits.stratified_split(df.repartition(5), "label").collect()
    )


def test_random_split_is_independent_of_row_position_and_partitioning(spark):
    def get_test_ids(num_partitions: int) -> set[int]:
        split_df = splits.random_split(
            spark.range(20_000, numPartitions=num_partitions), "id"
        )
        return {row.id for row in splits.filter_test_rows(split_df).collect()}

    test_ids = get_test_ids(1)
    assert test_ids == get_test_ids(7)
    assert list(
        Counter(row_id // 10_000 for row_id in test_ids).values()
    ) == pytest.approx([2_000] * 2, abs=160)
