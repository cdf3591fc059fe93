"""Test spatial joins against brute-force results across global locations and point densities."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from curbsignal.operators import cube_index
from curbsignal.operators.cube_index import CubeIndex, cube_of, xyz
from curbsignal.operators.spatial_joins import (
    join_nearest,
    downsample_places,
    sum_within_radius,
)
from curbsignal.plans import matching
from tests.support import create_df, settings

POINT_SCHEMA = "line_no long, latitude double, longitude double"
PLACE_SCHEMA = "place long, latitude double, longitude double"


def generate_coordinates(seed: int, count: int) -> np.ndarray:
    """Sample points in a city, a cluster a few metres wide, at the antimeridian and poles, and worldwide."""
    rng = np.random.default_rng(seed)
    global_points = rng.uniform([-90, -180], [90, 180], (count, 2))
    polar_latitudes = np.sign(global_points[:, 0]) * (
        90 - np.abs(rng.normal(0, 0.01, count))
    )
    points = np.vstack(
        [
            rng.normal([39.95, -75.16], 0.02, (count, 2)),
            rng.normal([39.95, -75.16], 0.00002, (count, 2)),
            rng.normal([0, 180], 0.01, (count, 2)),
            np.column_stack([polar_latitudes, global_points[:, 1]]),
            global_points,
        ]
    )
    points[:, 1] = (points[:, 1] + 180) % 360 - 180
    return points


def compute_pairwise_distances(points: np.ndarray, places: np.ndarray) -> np.ndarray:
    (lat1, lon1), (lat2, lon2) = (
        np.radians(points).T[:, :, None],
        np.radians(places).T[:, None, :],
    )
    haversine = (
        np.sin((lat2 - lat1) / 2) ** 2
        + np.cos(lat1) * np.cos(lat2) * np.sin((lon2 - lon1) / 2) ** 2
    )
    return 2 * 3958.8 * np.arcsin(np.sqrt(haversine))


def table(spark, schema: str, coordinates):
    return create_df(
        spark, schema, [(row_id, *point) for row_id, point in enumerate(coordinates)]
    )


@pytest.fixture(scope="module")
def world(spark):
    points = generate_coordinates(1, 200)
    places = generate_coordinates(2, 150)
    index = CubeIndex.build(table(spark, PLACE_SCHEMA, places), leaf_size=8)
    return (
        table(spark, POINT_SCHEMA, points),
        index,
        compute_pairwise_distances(points, places),
    )


def test_index_uses_minimum_depth_that_satisfies_leaf_size(world):
    _, index, _ = world

    def get_max_places_per_cube(level: int) -> int:
        counts_df = index.places.groupBy(cube_of(xyz("_place"), level)).count()
        return counts_df.agg(F.max("count")).first()[0]

    assert (
        get_max_places_per_cube(index.leaf_level)
        <= 8
        < get_max_places_per_cube(index.leaf_level - 1)
    )


@pytest.mark.parametrize("radius", [0.0005, 0.5, 700.0, 20_000.0, math.inf])
def test_join_nearest_matches_brute_force(world, radius):
    points_df, index, distances = world
    actual = sorted(join_nearest(points_df, index, "place", radius).collect())
    assert [(row.place, row.distance_miles) for row in actual] == [
        (
            (miles.argmin(), pytest.approx(miles.min(), abs=1e-9))
            if miles.min() <= radius
            else (None, None)
        )
        for miles in distances
    ]


def test_join_nearest_matches_brute_force_with_broadcast_disabled(
    spark, world, monkeypatch
):
    monkeypatch.setattr(cube_index, "MAX_BROADCAST_CUBES", 0)
    points_df, index, distances = world
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        actual = sorted(join_nearest(points_df, index, "place", 0.5).collect())
    assert [row.place for row in actual] == [
        m.argmin() if m.min() <= 0.5 else None for m in distances
    ]


@pytest.mark.parametrize("radius", [0.001, 0.5, 3_000.0])
def test_sum_within_radius_counts_each_place_once(world, radius):
    points_df, index, distances = world
    actual = sorted(sum_within_radius(points_df, index, ["place"], radius).collect())
    assert [row.place for row in actual] == list(
        (distances <= radius) @ np.arange(distances.shape[1])
    )


def test_downsampling_error_is_bounded_by_spacing(spark):
    places = generate_coordinates(3, 400)
    sampled_ids = [
        row.place
        for row in downsample_places(
            table(spark, PLACE_SCHEMA, places), 0.02, "place"
        ).collect()
    ]
    assert len(sampled_ids) < len(places) - 300
    assert (
        compute_pairwise_distances(places, places[sampled_ids]).min(axis=1).max()
        <= 0.02
    )


def test_join_nearest_handles_antipodal_and_invalid_points(spark):
    index = CubeIndex.build(table(spark, PLACE_SCHEMA, [(40.0, -75.0)]))
    points_df = table(
        spark, POINT_SCHEMA, [(-40.0, 105.0), (91.0, 0.0), (None, 0.0), (math.nan, 0.0)]
    )
    actual = sorted(join_nearest(points_df, index, "place").collect())
    assert [row.distance_miles for row in actual] == [
        pytest.approx(math.pi * 3958.8),
        None,
        None,
        None,
    ]


def test_matching_breaks_ties_by_smallest_id_and_excludes_imputed_points(spark):
    lon_offset = 2.0**-8
    businesses_df = create_df(
        spark,
        "business_id string, latitude double, longitude double",
        [
            ("b", 40.0, -75 - lon_offset),
            ("a", 40.0, -75 + lon_offset),
            ("c", 10.0, 10.0),
            ("C", 10.0, 10.0),
        ],
    )
    requests_df = create_df(
        spark,
        f"{POINT_SCHEMA}, latlon_imputed boolean",
        [
            (1, 40.0, -75.0, False),
            (2, 10.007, 10.0, False),
            (3, 10.008, 10.0, False),
            (4, 10.0, 10.0, True),
        ],
    )
    matches_df = matching.match_requests(
        requests_df, matching.business_index(businesses_df)
    )
    actual_df = matches_df.select(
        "line_no", "nearest_business_id", "nearest_name", "geometry"
    )
    assert sorted(actual_df.collect()) == [
        (1, "a", "unknown", "POINT (-75.0 40.0)"),
        (2, "C", "unknown", "POINT (10.0 10.007)"),
    ]
