"""Rectangular and hexagonal binning over the extent of the data."""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbsignal.functions.expressions import nested_literal


class AxisRange(NamedTuple):
    """The minimum and maximum values along an axis."""

    low: float
    high: float

    @property
    def length(self) -> float:
        """The width of the range."""
        return self.high - self.low

    def padded(self, margin: float) -> AxisRange:
        """Return the range extended by ``margin`` at both ends."""
        return AxisRange(self.low - margin, self.high + margin)

    def at_least_open(self, fraction: float) -> AxisRange:
        """Pad a zero-width range by ``fraction`` of its magnitude (or by ``fraction`` at 0); leave others unchanged."""
        return (
            self if self.length else self.padded(fraction * abs(self.low) or fraction)
        )


class Extent(NamedTuple):
    """The bounding box of a set of points."""

    latitude: AxisRange
    longitude: AxisRange

    @classmethod
    def of(cls, points: DataFrame) -> Extent:
        """Compute the extent of ``points`` in one aggregation. Empty input gives a zero-size box at the origin."""
        bounds = [agg_fn(axis) for axis in cls._fields for agg_fn in (F.min, F.max)]
        south, north, west, east = (
            value or 0.0 for value in points.agg(*bounds).first()
        )
        return cls(AxisRange(south, north), AxisRange(west, east))


def equal_width_bin(value: Column, axis_range: AxisRange, num_bins: int) -> Column:
    """Return the zero-based index of the right-closed bin that contains ``value``.

    The value is compared directly with the edges, since dividing by the bin width can round a value
    on an edge into the wrong bin. A zero-width range maps to the middle bin.
    """
    if not axis_range.length:
        return F.lit((num_bins - 1) // 2)
    inner_edges = [
        axis_range.low + i * axis_range.length / num_bins for i in range(1, num_bins)
    ]
    return F.size(
        F.filter(
            nested_literal(inner_edges, "array<double>"), lambda edge: edge < value
        )
    )


def bin_centre(bin_index: Column, axis_range: AxisRange, num_bins: int) -> Column:
    """Return the midpoint of a bin assigned by :func:`equal_width_bin`."""
    axis_range = axis_range.at_least_open(0.001)
    return axis_range.low + (bin_index + 0.5) * axis_range.length / num_bins


def with_grid_cell(points: DataFrame, extent: Extent, num_bins: int) -> DataFrame:
    """Add each point's ``lat_bin`` and ``lon_bin`` on a grid of ``num_bins`` by ``num_bins`` cells."""
    return points.withColumns(
        {
            "lat_bin": equal_width_bin(F.col("latitude"), extent.latitude, num_bins),
            "lon_bin": equal_width_bin(F.col("longitude"), extent.longitude, num_bins),
        }
    )


def hexagon_counts(points: DataFrame, extent: Extent, x_bins: int) -> DataFrame:
    """Return the ``count`` and centre of each non-empty hexagon, with ``x_bins`` hexagons from west to east.

    Hexagon centres form two rectangular lattices offset by half a step, and each point is assigned to the
    nearer of its two candidate centres. ``hex_x`` and ``hex_y`` are measured in half steps.
    """
    y_bins = int(x_bins / math.sqrt(3))
    lat_range, lon_range = (axis_range.at_least_open(0.1) for axis_range in extent)
    lon_range = lon_range.padded(1e-9 * lon_range.length)
    scaled = points.select(
        ((F.col("longitude") - lon_range.low) / lon_range.length * x_bins).alias("u"),
        ((F.col("latitude") - lat_range.low) / lat_range.length * y_bins).alias("v"),
    )
    u, v = F.col("u"), F.col("v")
    base_centre = (F.rint(u), F.rint(v))
    offset_centre = (F.floor(u) + 0.5, F.floor(v) + 0.5)
    base_dist_sq, offset_dist_sq = (
        (u - cu) ** 2 + 3 * (v - cv) ** 2 for cu, cv in (base_centre, offset_centre)
    )
    hex_keys = [
        (2 * F.when(base_dist_sq < offset_dist_sq, base_coord).otherwise(offset_coord))
        .cast("int")
        .alias(name)
        for name, base_coord, offset_coord in zip(
            ("hex_x", "hex_y"), base_centre, offset_centre
        )
    ]
    return (
        scaled.groupBy(*hex_keys)
        .count()
        .select(
            "hex_x",
            "hex_y",
            (lon_range.low + F.col("hex_x") / 2 / x_bins * lon_range.length).alias(
                "center_lon"
            ),
            (lat_range.low + F.col("hex_y") / 2 / y_bins * lat_range.length).alias(
                "center_lat"
            ),
            "count",
        )
    )
