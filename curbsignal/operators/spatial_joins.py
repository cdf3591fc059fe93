"""Exact nearest-neighbour and radius joins over a :class:`CubeIndex`.

Each index level is traversed with one equi-join on the cube key. Small levels are broadcast, so the
query points are not shuffled. Larger levels shuffle both sides, and because neither side is already
partitioned by the join key, adaptive query execution (AQE) can split skewed partitions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbsignal.execution import repartition_by_keys
from curbsignal.functions.geo import (
    COORDINATES,
    to_cartesian_miles,
    arc_to_chord_miles,
    haversine_miles,
    has_valid_coordinates,
)
from curbsignal.operators.cube_index import (
    AXES,
    SLACK_MILES,
    CubeIndex,
    bounding_box,
    max_distance_to_box,
    chord_distance,
    min_distance_to_box,
    level_for_distance,
    explode_nearby_cubes,
    with_xyz,
    xyz,
)
from curbsignal.operators.joins import join_with_lookup
from curbsignal.operators.ranking import keep_first

# Rows with identical coordinates share one search per block of 2**_BLOCK_BITS line numbers. This caps
# the rows per join key when the results are joined back, however skewed the coordinates are.
_BLOCK_BITS = 18

# Summing a place is cheaper than expanding a cube, so indexes used for radius sums have larger leaves.
TOTALS_LEAF_SIZE = 1_024


def join_nearest(
    df: DataFrame, index: CubeIndex, tie_breaker: str, radius_miles: float = math.inf
) -> DataFrame:
    """Left-join each row to its nearest place, adding the place's columns and ``distance_miles``.

    ``df`` must have a unique ``line_no``, a ``latitude`` and a ``longitude``. Ties are resolved by
    the smallest ``tie_breaker`` value. The new columns are null if there is no place within
    ``radius_miles`` or the row's coordinates are invalid.
    """
    join_keys = [*COORDINATES, "_block"]
    df = df.withColumn("_block", F.shiftright("line_no", _BLOCK_BITS))
    queries = (
        df.filter(has_valid_coordinates())
        .groupBy(*join_keys)
        .agg(F.min("line_no").alias("_search"))
    )
    candidates = _find_nearest_candidates(
        repartition_by_keys(queries, "_search"), index, radius_miles
    )
    nearest = (
        keep_first(candidates, ["_search"], ["distance_miles", tie_breaker])
        .filter(F.col("distance_miles") <= radius_miles)
        .withColumn("_block", F.shiftright("_search", _BLOCK_BITS))
    )
    return join_with_lookup(df, nearest, join_keys).drop("_block", "_search")


def sum_within_radius(
    df: DataFrame, index: CubeIndex, count_cols: Sequence[str], radius_miles: float
) -> DataFrame:
    """Add the sums of ``count_cols`` over all places within ``radius_miles`` of each row.

    Cubes fully inside the radius contribute their pre-aggregated totals. Only cubes that cross the
    boundary are expanded, so the cost scales with the circumference rather than the area.
    """
    centres = df.filter(has_valid_coordinates()).select(*COORDINATES).distinct()
    points = with_xyz(repartition_by_keys(centres, F.xxhash64(*COORDINATES)), "_point")
    chord_radius = arc_to_chord_miles(radius_miles)
    cubes, level = _find_cubes_in_radius(points, index, count_cols, chord_radius)

    boundary_offset = chord_distance(xyz("_point"), xyz("_place")) - chord_radius
    in_range = F.when(
        F.abs(boundary_offset) > SLACK_MILES, boundary_offset < 0
    ).otherwise(_distance_to_place_miles() <= radius_miles)
    matches = _expand_boundary_cubes(cubes, index.leaves(level)).filter(
        F.col("_inside") | in_range
    )
    totals = matches.groupBy(*COORDINATES).agg(
        *(F.sum(F.coalesce(name, f"_sum_{name}")).alias(name) for name in count_cols)
    )
    return join_with_lookup(df, totals, COORDINATES).fillna(0, subset=list(count_cols))


def downsample_places(
    places: DataFrame, spacing_miles: float, tie_breaker: str
) -> DataFrame:
    """Keep one place per grid cube, so every dropped place is within ``spacing_miles`` of a kept one."""
    cube_size = arc_to_chord_miles(spacing_miles) / math.sqrt(len(AXES))
    cube = F.array(
        *(F.floor(axis / cube_size) for axis in to_cartesian_miles(*COORDINATES))
    )
    bucketed = places.filter(has_valid_coordinates()).withColumn("_cube", cube)
    return keep_first(bucketed, ["_cube"], [tie_breaker]).drop("_cube")


def _find_nearest_candidates(
    queries: DataFrame, index: CubeIndex, radius_miles: float
) -> DataFrame:
    """Return a few candidate places per point, always including the nearest, with ``distance_miles``.

    Uses branch and bound. Each cube has one representative place (``_witness``), and the closest one
    seen so far gives an upper bound on the distance. Cubes whose bounding box is farther are pruned.
    """
    keys = ["_search", *COORDINATES]
    point = xyz("_point")
    frontier, parent_level = _get_initial_cubes(
        with_xyz(queries, "_point"), index, radius_miles
    )
    place_hash = F.xxhash64("_place_latitude", "_place_longitude")
    witness_aggs = [
        F.min_by(f"_place_{axis}", place_hash).alias(f"_witness_{axis}")
        for axis in AXES
    ]
    min_witness_distance = F.min(chord_distance(point, xyz("_witness"))).over(
        Window.partitionBy("_search")
    )
    is_child = F.col("_cube") == F.col("_parent")
    box_distance = min_distance_to_box(point)
    bound = F.col("_bound")
    child_cols = [
        F.col("_child").alias("_cube"),
        box_distance.alias("_gap"),
        F.least(bound, min_witness_distance + SLACK_MILES).alias("_bound"),
    ]

    for level in index.levels_from(parent_level):
        children = frontier.join(
            index.boxes(level, parent_level, *witness_aggs),
            is_child & (box_distance <= bound),
        )
        frontier = children.select(*keys, *point, *child_cols).filter("_gap <= _bound")
        parent_level = level

    is_candidate = is_child & (chord_distance(point, xyz("_place")) <= bound)
    places = frontier.join(index.leaves(parent_level), is_candidate)
    return places.select(
        *keys, *index.payload, _distance_to_place_miles().alias("distance_miles")
    )


def _get_initial_cubes(
    points: DataFrame, index: CubeIndex, radius_miles: float
) -> tuple[DataFrame, int]:
    """Pair each point with the roughly eight cubes covering its radius, or all places if it is infinite."""
    centre = xyz("_point")
    chord_radius = arc_to_chord_miles(radius_miles)
    points = points.withColumn("_bound", F.lit(chord_radius + SLACK_MILES))
    if math.isinf(radius_miles):
        bbox = index.places.agg(*bounding_box()).fillna(0.0).first()
        extents = [(bbox[f"_low_{axis}"], bbox[f"_high_{axis}"]) for axis in AXES]
        centre = [F.lit((low + high) / 2) for low, high in extents]
        chord_radius = max(high - low for low, high in extents) / 2
    level = level_for_distance(2 * chord_radius)
    return explode_nearby_cubes(points, centre, chord_radius, level), level


def _find_cubes_in_radius(
    points: DataFrame, index: CubeIndex, count_cols: Sequence[str], chord_radius: float
) -> tuple[DataFrame, int]:
    """Return the cubes fully ``_inside`` each point's radius with their sums, plus the boundary leaves."""
    point, is_inside = xyz("_point"), F.col("_inside")
    intersects = F.col("_child").isNotNull() & (
        min_distance_to_box(point) <= chord_radius + SLACK_MILES
    )
    child_cols = [
        F.coalesce("_child", "_cube").alias("_cube"),
        (is_inside | (max_distance_to_box(point) < chord_radius - SLACK_MILES)).alias(
            "_inside"
        ),
        *(
            F.coalesce(name, f"_sum_{name}").alias(f"_sum_{name}")
            for name in count_cols
        ),
    ]

    parent_level = level_for_distance(2 * chord_radius)
    initial_cols = {
        "_inside": F.lit(False),
        **{f"_sum_{name}": F.lit(0) for name in count_cols},
    }
    frontier = explode_nearby_cubes(
        points, point, chord_radius, parent_level
    ).withColumns(initial_cols)
    for level in index.levels_from(parent_level):
        boxes = index.boxes(
            level, parent_level, *(F.sum(name).alias(name) for name in count_cols)
        )
        children = _expand_boundary_cubes(frontier, boxes).filter(
            is_inside | intersects
        )
        frontier = children.select(*COORDINATES, *point, *child_cols)
        parent_level = level
    return frontier, parent_level


def _expand_boundary_cubes(frontier: DataFrame, children: DataFrame) -> DataFrame:
    """Left-join boundary cubes to their children. Fully contained cubes pass through unmatched."""
    return frontier.join(
        children, (F.col("_cube") == F.col("_parent")) & ~F.col("_inside"), "left"
    )


def _distance_to_place_miles() -> Column:
    return haversine_miles(
        *map(F.col, (*COORDINATES, "_place_latitude", "_place_longitude"))
    )
