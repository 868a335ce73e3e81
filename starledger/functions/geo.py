"""Geospatial distance and grid index expressions.

Locations are 3D Cartesian points, measured in metres from the Earth's centre. The straight-line
(chord) distance between two points increases with their great-circle distance, and a 3D grid needs
no special cases for the poles or the date line.
"""

import math
from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asin,
    cos,
    floor,
    greatest,
    least,
    lit,
    radians,
    sin,
    struct,
)

EARTH_RADIUS_METRES = 6_371_000.0
_AXES = ("x", "y", "z")


def is_valid_coordinate(latitude: Column, longitude: Column) -> Column:
    """Check that coordinates in degrees are in range. Return false for NaN and null for null."""
    return latitude.between(-90, 90) & longitude.between(-180, 180)


def point(latitude: Column, longitude: Column) -> Column:
    """Convert latitude and longitude in degrees to a Cartesian point."""
    lat_rad = radians(latitude)
    lon_rad = radians(longitude)
    unit_vector = (
        cos(lat_rad) * cos(lon_rad),
        cos(lat_rad) * sin(lon_rad),
        sin(lat_rad),
    )
    return struct(
        *[
            (component * EARTH_RADIUS_METRES).alias(axis)
            for axis, component in zip(_AXES, unit_vector)
        ]
    )


def squared_chord_distance(left: Column, right: Column) -> Column:
    """Return the squared Euclidean distance between two points."""
    return sum(
        (left[axis] - right[axis]) * (left[axis] - right[axis]) for axis in _AXES
    )


def arc_to_chord(metres: float) -> float:
    """Convert a great-circle distance to a chord length."""
    return (
        2
        * EARTH_RADIUS_METRES
        * math.sin(min(metres / EARTH_RADIUS_METRES, math.pi) / 2)
    )


def chord_to_arc(chord: Column) -> Column:
    """Convert a chord length to a great-circle distance in metres."""
    return 2 * EARTH_RADIUS_METRES * asin(chord / (2 * EARTH_RADIUS_METRES))


def _cell_size(radius: float) -> float:
    return 2 * radius + 1


def grid_cell(
    location: Column, radius: float, subdivisions: Column | int = 1
) -> Column:
    """Return a point's cell in a grid sized for searches within chord distance `radius`, or `subdivisions` times finer."""
    return struct(
        *[
            floor(location[axis] / _cell_size(radius) * subdivisions).alias(axis)
            for axis in _AXES
        ]
    )


def neighbouring_grid_cells(location: Column, radius: float) -> Column:
    """Return the eight cells around the grid corner nearest a point, which cover all points within `radius`."""
    min_cell = {
        axis: floor(location[axis] / _cell_size(radius) - 0.5) for axis in _AXES
    }
    cells = [
        struct(
            *[
                (min_cell[axis] + offset).alias(axis)
                for axis, offset in zip(_AXES, offsets)
            ]
        )
        for offsets in product((0, 1), repeat=len(_AXES))
    ]
    return array(*cells)


def bounding_box(location: Column) -> Column:
    """Aggregate points into a bounding box with `low` and `high` corners."""
    low, high = (
        struct(*[agg_func(location[axis]).alias(axis) for axis in _AXES])
        for agg_func in (F.min, F.max)
    )
    return struct(low.alias("low"), high.alias("high"))


def squared_chord_bounds_to_box(location: Column, box: Column) -> tuple[Column, Column]:
    """Return the minimum and maximum `squared_chord_distance` from a point to any point in a bounding box."""
    gaps = [
        (box["low"][axis] - location[axis], location[axis] - box["high"][axis])
        for axis in _AXES
    ]
    nearest_deltas = [greatest(*gap, lit(0.0)) for gap in gaps]
    farthest_deltas = [least(*gap) for gap in gaps]
    return sum(delta * delta for delta in nearest_deltas), sum(
        delta * delta for delta in farthest_deltas
    )
