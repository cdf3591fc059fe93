"""Test that approximate queries stay within their documented error bounds of the exact results."""

from collections import defaultdict

import numpy as np
import pytest

from curbsignal.queries import (
    businesses_sql,
    catalog,
    complaints_sql,
    hotspots_sql,
    matching_sql,
    requests_sql,
)
from tests.support import run_queries, run_duckdb_sql


@pytest.fixture(scope="module", params=["small_city", "odd_city", "empty_city"])
def city(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def answers(spark, city):
    names = [name for name in catalog() if name.startswith("approx_")]
    return run_queries(spark, city, [*names, "popularity_bootstrap_band"])


def assert_is_quantile(estimate: float, values: list[float], quantile: float) -> None:
    rank_tolerance = 0.001 * len(values)
    assert (
        np.sum(np.array(values) < estimate - 1e-9)
        <= quantile * len(values) + rank_tolerance
    )
    assert (
        np.sum(np.array(values) > estimate + 1e-9)
        <= (1 - quantile) * len(values) + rank_tolerance
    )


def test_zip_centroids(answers, city):
    rows_by_zip = defaultdict(list)
    for row in run_duckdb_sql(requests_sql.STANDARDIZE_REQUESTS, city):
        if None not in (row["zip_code"], row["latitude"], row["longitude"]):
            rows_by_zip[row["zip_code"]].append(row)
    actual = answers["approx_zip_centroids"]
    assert {row.zip_code: row.located for row in actual} == {
        key: len(rows) for key, rows in rows_by_zip.items()
    }
    for row in actual:
        for axis in ("latitude", "longitude"):
            assert_is_quantile(
                row[axis], [record[axis] for record in rows_by_zip[row.zip_code]], 0.5
            )


def test_distance_quantiles(answers, city):
    distances = defaultdict(list)
    for row in run_duckdb_sql(matching_sql.MATCH_REQUESTS, city):
        distances[row["nearest_primary_category"]].append(row["distance_miles"])
    actual = answers["approx_distance_quantiles"]
    assert {row.category: row.request_count for row in actual} == {
        key: len(group) for key, group in distances.items()
    }
    for row in actual:
        for percentile in (50, 90, 99):
            assert_is_quantile(
                row[f"p{percentile}_miles"], distances[row.category], percentile / 100
            )


def test_distinct_counts_per_cell(answers, city):
    exact = sorted(
        tuple(row.values())
        for row in run_duckdb_sql(hotspots_sql.EXACT_HOTSPOT_BUSINESSES, city)
    )
    actual = sorted(answers["approx_hotspot_businesses"])
    assert [row[:3] for row in actual] == [row[:3] for row in exact]
    assert [row[3:] for row in actual] == [
        pytest.approx(row[3:], rel=0.03) for row in exact
    ]


def test_frequent_phrases(answers, city):
    exact = {
        row["phrase"]: row["occurrences"]
        for row in run_duckdb_sql(complaints_sql.PHRASE_COUNTS, city)
    }
    total = sum(exact.values())
    actual = answers["approx_frequent_phrases"]
    assert {phrase for phrase, count in exact.items() if count >= total / 1_000} <= {
        row[0] for row in actual
    }
    for phrase, estimate, total_pairs in actual:
        assert total_pairs == total
        assert (
            exact[phrase] >= total / 2_000
            and abs(estimate - exact[phrase]) <= total / 4_000
        )


def test_approximate_nearest_business(answers, city):
    exact = {
        row["line_no"]: row["distance_miles"]
        for row in run_duckdb_sql(matching_sql.MATCH_REQUESTS, city)
    }
    businesses = run_duckdb_sql(businesses_sql.NORMALIZE_BUSINESSES, city)
    categories = {row["business_id"]: row["primary_category"] for row in businesses}
    actual = answers["approx_nearest_business"]
    line_numbers = {row.line_no for row in actual}
    assert len(line_numbers) == len(actual)
    assert (
        {line_no for line_no, miles in exact.items() if miles <= 0.48}
        <= line_numbers
        <= exact.keys()
    )
    for row in actual:
        assert (
            exact[row.line_no] - 1e-9
            <= row.distance_miles
            <= min(exact[row.line_no] + 0.02, 0.5)
        )
        assert row.nearest_primary_category == categories[row.nearest_business_id]


def test_bootstrap_band_contains_exact_regression_line(answers, city):
    trend = run_duckdb_sql(hotspots_sql.POPULARITY_TREND, city)
    band = answers["popularity_bootstrap_band"]
    assert len(band) == (100 if trend else 0)
    for row in band:
        assert row.fitted == pytest.approx(
            trend[0]["intercept"] + trend[0]["slope"] * row.log_reviews
        )
        assert row.band_low < row.fitted < row.band_high
