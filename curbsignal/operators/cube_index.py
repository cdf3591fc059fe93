"""A DataFrame-based spatial index that groups places into a hierarchical grid of cubes.

Places are stored as 3D Cartesian positions, so the poles and the antimeridian need no special
handling. Each level of the grid is four times finer per axis than the previous one. A search
starts with the few cubes around a point and descends through the levels with equi-joins, pruning
every cube that can be resolved from its bounding box alone. A cube has at most 64 children, and
levels are added until no cube contains more than ``LEAF_SIZE`` places, which bounds the join
fan-out in dense areas.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbsignal.functions.geo import (
    COORDINATES,
    to_cartesian_miles,
    has_valid_coordinates,
)
from curbsignal.scratch import materialize

LEAF_SIZE = 256

# Broadcast a level if it is known to have at most this many cubes (about 50 MB).
MAX_BROADCAST_CUBES = 300_000

# Tolerance added to bounds before pruning; much larger than the rounding error of a position.
SLACK_MILES = 1e-9

AXES = "xyz"
Position = Sequence[Column]

# Cubes are one mile wide at level 0 and about SLACK_MILES wide at the last level.
_SPLITS_PER_AXIS = 4.0
_LAST_LEVEL = 15
_LEVELS_PER_CENSUS = 4


@dataclass(frozen=True)
class CubeIndex:
    """Places with their positions, and the non-empty cube count for each level from 0 to the leaf level."""

    places: DataFrame
    cube_counts: Sequence[int]
    stored_levels: dict[tuple, DataFrame] | None = None

    @classmethod
    def build(cls, places: DataFrame, leaf_size: int = LEAF_SIZE) -> CubeIndex:
        """Build an index from rows that are unique on ``latitude`` and ``longitude``.

        Rows with invalid coordinates are dropped. Other columns are retained for use in searches.
        """
        places_xyz = with_xyz(
            places.filter(has_valid_coordinates()), "_place"
        ).withColumnsRenamed(
            {"latitude": "_place_latitude", "longitude": "_place_longitude"}
        )
        materialized_places = materialize(places_xyz, "places")
        return cls(
            materialized_places, _count_cubes_per_level(materialized_places, leaf_size)
        )

    def for_many_searches(self) -> CubeIndex:
        """Return a copy that materialises each level on first use, for repeated searches such as micro-batches."""
        return replace(self, stored_levels={})

    @property
    def leaf_level(self) -> int:
        """The first level at which no cube exceeds the leaf size."""
        return len(self.cube_counts) - 1

    @property
    def payload(self) -> list[str]:
        """The names of the input columns other than the coordinates."""
        return [name for name in self.places.columns if not name.startswith("_place")]

    def levels_from(self, start: int) -> range:
        """Return the levels traversed by a search that begins at ``start``."""
        return range(start, max(start, self.leaf_level) + 1)

    def boxes(self, level: int, parent_level: int, *aggregates: Column) -> DataFrame:
        """Return the non-empty cubes (``_child``) of a level, with their ``_parent`` and bounding box.

        The parent is derived after the aggregation so that a join on it gets its own shuffle, which
        adaptive query execution needs in order to split skewed partitions.
        """
        cache_key = level, parent_level, *map(str, aggregates)
        if self.stored_levels and cache_key in self.stored_levels:
            return self.stored_levels[cache_key]
        cubes = self.places.groupBy(cube_of(xyz("_place"), level).alias("_child"))
        parent = cube_of([F.col("_child")[axis] for axis in AXES], parent_level - level)
        boxes = cubes.agg(*bounding_box(), *aggregates).withColumn("_parent", parent)
        if self.stored_levels is None:
            return self._broadcast_if_small(boxes, level)
        self.stored_levels[cache_key] = self._broadcast_if_small(
            materialize(boxes, "cube-level"), level
        )
        return self.stored_levels[cache_key]

    def leaves(self, parent_level: int) -> DataFrame:
        """Return the indexed places, each with its enclosing cube (``_parent``)."""
        return self.places.withColumn("_parent", cube_of(xyz("_place"), parent_level))

    def _broadcast_if_small(self, boxes: DataFrame, level: int) -> DataFrame:
        """Broadcast small levels. Coarser levels are counted only if level 0, their upper bound, is too large."""
        num_cubes = (
            self.cube_counts[max(level, 0)] if level <= self.leaf_level else math.inf
        )
        if level < 0 and num_cubes > MAX_BROADCAST_CUBES:
            num_cubes = boxes.count()
        return F.broadcast(boxes) if num_cubes <= MAX_BROADCAST_CUBES else boxes


def with_xyz(rows: DataFrame, prefix: str) -> DataFrame:
    """Add the Cartesian position of ``latitude`` and ``longitude`` as ``<prefix>_x``, ``_y`` and ``_z``."""
    position = to_cartesian_miles(*COORDINATES)
    return rows.withColumns(
        {f"{prefix}_{axis}": value for axis, value in zip(AXES, position)}
    )


def xyz(prefix: str) -> Position:
    """Return the x, y and z columns with the given prefix."""
    return [F.col(f"{prefix}_{axis}") for axis in AXES]


def cube_of(position: Position, level: int) -> Column:
    """Return the key of the cube at ``level`` that contains ``position``."""
    return F.struct(
        *(
            _axis_cell_index(value, level).alias(axis)
            for axis, value in zip(AXES, position)
        )
    )


def level_for_distance(miles: float) -> int:
    """Return the finest level whose cubes are at least ``miles`` wide."""
    return math.floor(-math.log(max(miles, SLACK_MILES), _SPLITS_PER_AXIS))


def explode_nearby_cubes(
    rows: DataFrame, centre: Position, radius_miles: float, level: int
) -> DataFrame:
    """Explode each row into one row per ``_cube`` within ``radius_miles`` of ``centre`` on all three axes."""
    radius = radius_miles + SLACK_MILES
    for axis, value in zip(AXES, centre):
        cell_indices = F.sequence(
            _axis_cell_index(value - radius, level),
            _axis_cell_index(value + radius, level),
        )
        rows = rows.withColumn(axis, F.explode(cell_indices))
    return rows.withColumn("_cube", F.struct(*AXES)).drop(*AXES)


def bounding_box() -> list[Column]:
    """Return aggregates for the ``_low`` and ``_high`` corners of the places' bounding box."""
    return [
        agg_fn(f"_place_{axis}").alias(f"{corner}_{axis}")
        for agg_fn, corner in ((F.min, "_low"), (F.max, "_high"))
        for axis in AXES
    ]


def chord_distance(left: Position, right: Position) -> Column:
    """Return the Euclidean distance in miles between two positions."""
    return _length(start - end for start, end in zip(left, right))


def min_distance_to_box(point: Position) -> Column:
    """Return the Euclidean distance in miles to the nearest point of the row's bounding box."""
    axis_bounds = zip(point, xyz("_low"), xyz("_high"))
    return _length(
        F.greatest(low - value, value - high, F.lit(0.0))
        for value, low, high in axis_bounds
    )


def max_distance_to_box(point: Position) -> Column:
    """Return the Euclidean distance in miles to the farthest corner of the row's bounding box."""
    axis_bounds = zip(point, xyz("_low"), xyz("_high"))
    return _length(
        F.greatest(value - low, high - value) for value, low, high in axis_bounds
    )


def _axis_cell_index(miles: Column, level: int) -> Column:
    return F.floor(miles * _SPLITS_PER_AXIS**level)


def _length(components: Iterable[Column]) -> Column:
    x, y, z = components
    return F.sqrt(F.pow(x, 2) + F.pow(y, 2) + F.pow(z, 2))


def _count_cubes_per_level(places: DataFrame, leaf_size: int) -> list[int]:
    """Count non-empty cubes, several levels per pass. The first pass usually reaches the leaf level."""
    counts, position = [], xyz("_place")
    for start_level in range(0, _LAST_LEVEL, _LEVELS_PER_CENSUS):
        cubes = F.array(
            *(
                cube_of(position, start_level + step)
                for step in range(_LEVELS_PER_CENSUS)
            )
        )
        cube_sizes = (
            places.select(F.posexplode(cubes).alias("step", "cube"))
            .groupBy("step", "cube")
            .count()
        )
        for _, num_cubes, max_size in sorted(
            cube_sizes.groupBy("step").agg(F.count("*"), F.max("count")).collect()
        ):
            counts.append(num_cubes)
            if max_size <= leaf_size:
                return counts
        if not counts:
            return [0]
    return counts
