"""Spatial joins as equi-joins on grid cells, refined by an exact predicate. Points have `lon` and `lat` columns."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    count_if,
    explode,
    floor,
    greatest,
    isnan,
    lit,
    log,
    sequence,
    shiftright,
    sqrt,
    when,
)

from spokeflow.functions.columns import ColumnOrName, clamp
from spokeflow.functions.geo import EARTH_RADIUS_M, distance_m, to_cartesian
from spokeflow.sources.workspace import broadcast_if_small, materialize

_CUBE_COLUMNS = ["_cube_x", "_cube_y", "_cube_z"]

# Coarse-to-fine 3D grid for the nearest-site search. A cube's edge is 2 ** level times the
# smallest edge of 256 m. The top-level cube is large enough to contain the Earth.
_SMALLEST_CUBE_M = 256
_CUBE_LEVELS = (16, 9, 3, 0)

# Coarse-to-fine grid levels for the k-nearest-neighbour search around a centre.
_SEARCH_LEVELS = (16, 10, 6, 3, 0)


def grid_cell(degrees: ColumnOrName, cell_size: Column | float) -> Column:
    """Return a coordinate's cell index in a square grid. Values beyond +/-360 are clamped to the outermost cells."""
    return floor(clamp(degrees, -360.0, 360.0) / cell_size)


def is_valid_box() -> Column:
    """Check that `west`, `south`, `east` and `north` are non-null, not NaN and correctly ordered."""
    is_ordered = (col("west") <= col("east")) & (col("south") <= col("north"))
    return is_ordered & ~isnan("east") & ~isnan("north")


def in_box() -> Column:
    """Check whether a point lies in a bounding box, edges included. The box must satisfy `is_valid_box`."""
    lon, lat = col("lon"), col("lat")
    return lon.between(col("west"), col("east")) & lat.between(
        col("south"), col("north")
    )


def box_extent() -> Column:
    """Return the longer side of a bounding box in degrees, after clamping it to the grid range."""
    return greatest(
        clamp("east", -360.0, 360.0) - clamp("west", -360.0, 360.0),
        clamp("north", -360.0, 360.0) - clamp("south", -360.0, 360.0),
    )


def with_box_cells(boxes: DataFrame, cell_size: Column | float) -> DataFrame:
    """Explode each bounding box into one row per grid cell (`cell_x`, `cell_y`) it intersects."""
    for cell_col, min_col, max_col in (
        ("cell_x", "west", "east"),
        ("cell_y", "south", "north"),
    ):
        boxes = boxes.withColumn(
            cell_col,
            explode(
                sequence(grid_cell(min_col, cell_size), grid_cell(max_col, cell_size))
            ),
        )
    return boxes


def with_point_cell(points: DataFrame, cell_size: Column | float) -> DataFrame:
    """Add each point's grid cell as `cell_x` and `cell_y`."""
    return points.withColumns(
        {"cell_x": grid_cell("lon", cell_size), "cell_y": grid_cell("lat", cell_size)}
    )


def join_boxes(
    points: DataFrame,
    boxes: DataFrame,
    weight: Column | None = None,
    on: Sequence[str] = (),
) -> DataFrame:
    """Join each point to every bounding box that contains it, with `on` as additional join keys.

    Each box is indexed at a resolution where it spans at most five cells per axis, so street-sized and
    continent-sized boxes cost the same. Each point probes one cell per resolution in use.
    """
    extent = greatest(box_extent(), lit(4.0**-6))
    sized_boxes = boxes.filter(is_valid_box()).withColumn(
        "cell_size", F.pow(4.0, ceil(log(4.0, extent)) - 1)
    )
    # Extents range from 4 ** -6 to 720 degrees, so this collects at most twelve cell sizes.
    cell_sizes = [
        row.cell_size for row in sized_boxes.select("cell_size").distinct().collect()
    ]
    box_cells = broadcast_if_small(
        with_box_cells(sized_boxes, col("cell_size")), weight
    )
    probes = points.withColumn(
        "cell_size", explode(lit(cell_sizes).cast("array<double>"))
    )
    join_keys = ["cell_size", "cell_x", "cell_y", *on]
    return (
        with_point_cell(probes, col("cell_size"))
        .join(box_cells, join_keys)
        .filter(in_box())
        .drop(*join_keys)
    )


def join_within_radius(
    points: DataFrame, centres: DataFrame, radius_m: float, on: Sequence[str] = ()
) -> DataFrame:
    """Join each point to every centre (`centre_lon`, `centre_lat`) within `radius_m`, adding `distance_m`.

    Space is partitioned into cubes as wide as the radius, and each centre is replicated to its own
    cube and the adjacent ones. `on` lists additional join keys.
    """
    cube_size_m = min(radius_m, 2 * EARTH_RADIUS_M) + 1
    for axis, coord_m in zip(_CUBE_COLUMNS, to_cartesian("centre_lon", "centre_lat")):
        cube_index = floor(coord_m / cube_size_m)
        centres = centres.withColumn(
            axis, explode(sequence(cube_index - 1, cube_index + 1))
        )
    point_cubes = {
        axis: floor(coord_m / cube_size_m)
        for axis, coord_m in zip(_CUBE_COLUMNS, to_cartesian("lon", "lat"))
    }
    return (
        points.withColumns(point_cubes)
        .join(broadcast_if_small(centres), [*on, *_CUBE_COLUMNS])
        .withColumn("distance_m", distance_m("lon", "lat", "centre_lon", "centre_lat"))
        .filter(col("distance_m") <= radius_m)
        .drop(*_CUBE_COLUMNS)
    )


def nearest_point_candidates(
    centres: DataFrame,
    key: str,
    points: DataFrame,
    k: int,
    on: Sequence[str],
    is_eligible: Column,
) -> DataFrame:
    """Join each centre to a small superset of its `k` nearest points at any distance, adding `distance_m`.

    Suited to few centres and many points; `on` lists additional join keys. A coarse-to-fine search over occupied
    cubes keeps those within the smallest radius guaranteed to contain `k` points. Only points matching
    `is_eligible` count towards `k`, so the caller can safely filter out the others.
    """
    points = points.withColumns(
        {
            axis: floor(coord)
            for axis, coord in zip(_CUBE_COLUMNS, _to_cube_coords("lon", "lat"))
        }
    )
    occupied_cubes = materialize(
        points.groupBy(*on, *_CUBE_COLUMNS).agg(count_if(is_eligible).alias("_points"))
    )
    candidates = centres.withColumn(
        "_centre", array(*_to_cube_coords("centre_lon", "centre_lat"))
    )
    candidates = candidates.withColumns(dict.fromkeys(_CUBE_COLUMNS, lit(0)))
    for parent_level, level in pairwise(_SEARCH_LEVELS):
        child_cube = array(*_cube_at_level(_CUBE_COLUMNS, level).values()).alias(
            "_inner"
        )
        parent_cube = [
            coord.alias(axis)
            for axis, coord in _cube_at_level(_CUBE_COLUMNS, parent_level).items()
        ]
        cubes = occupied_cubes.groupBy(*on, *parent_cube, child_cube).agg(
            F.sum("_points").alias("_points")
        )
        candidates = _prune_cubes(
            candidates.join(cubes, [*on, *_CUBE_COLUMNS]), key, k, 2**level
        ).select(*candidates.columns)
    return (
        points.join(
            broadcast_if_small(candidates.drop("_centre")), [*on, *_CUBE_COLUMNS]
        )
        .withColumn("distance_m", distance_m("lon", "lat", "centre_lon", "centre_lat"))
        .drop(*_CUBE_COLUMNS)
    )


def _prune_cubes(candidates: DataFrame, key: str, k: int, cube_size: int) -> DataFrame:
    """Keep only the `_inner` cubes that could contain one of their centre's `k` nearest points."""
    child_cube = col("_inner")
    offsets = [
        F.abs((child_cube[i] + 0.5) * cube_size - col("_centre")[i]) for i in range(3)
    ]
    min_distance = sqrt(
        sum(greatest(offset - cube_size / 2, lit(0.0)) ** 2 for offset in offsets)
    )
    max_distance = sqrt(sum((offset + cube_size / 2) ** 2 for offset in offsets))
    has_k_points = (
        F.sum("_points").over(Window.partitionBy(key).orderBy(max_distance)) >= k
    )
    return (
        candidates.withColumn("_enough", when(has_k_points, max_distance))
        .withColumn("_reach", F.min("_enough").over(Window.partitionBy(key)))
        # Add a small tolerance for floating-point error.
        .filter(col("_reach").isNull() | (min_distance <= col("_reach") + 0.01))
        .withColumns({axis: child_cube[i] for i, axis in enumerate(_CUBE_COLUMNS)})
    )


def with_nearest_candidates(points: DataFrame, sites: DataFrame) -> DataFrame:
    """Join each point to a few candidate sites (`centre_lon`, `centre_lat`) that include its nearest one.

    Suited to many points and few sites. In a coarse-to-fine search, each occupied cube keeps those of its
    parent's sites that could be nearest to a point inside it: those whose distance to its midpoint is
    within one diagonal of the minimum. If there are no sites, the site columns are null.
    """
    points = points.withColumns(
        {
            axis: floor(coord)
            for axis, coord in zip(_CUBE_COLUMNS, _to_cube_coords("lon", "lat"))
        }
    )
    occupied_cubes = materialize(points.select(*_CUBE_COLUMNS).distinct())
    candidates = sites.withColumn(
        "_site", array(*_to_cube_coords("centre_lon", "centre_lat"))
    )
    candidates = candidates.withColumns(
        _cube_at_level([floor(col("_site")[i]) for i in range(3)], _CUBE_LEVELS[0])
    )
    for parent_level, level in pairwise(_CUBE_LEVELS):
        candidates = _refine_candidates(candidates, occupied_cubes, parent_level, level)
    return (
        points.join(broadcast_if_small(candidates.drop("_site")), _CUBE_COLUMNS, "left")
        .withColumn("distance_m", distance_m("lon", "lat", "centre_lon", "centre_lat"))
        .drop(*_CUBE_COLUMNS)
    )


def _to_cube_coords(lon: str, lat: str) -> list[Column]:
    """Convert a position to Cartesian coordinates in level-0 cube units, from a corner of the Earth's bounding box."""
    return [
        (coord_m + EARTH_RADIUS_M + 1) / _SMALLEST_CUBE_M
        for coord_m in to_cartesian(lon, lat)
    ]


def _cube_at_level(base_cube: Sequence[ColumnOrName], level: int) -> dict[str, Column]:
    """Return the coordinates of the cube at `level` that contains the given level-0 cube."""
    return {
        axis: shiftright(coord, level) for axis, coord in zip(_CUBE_COLUMNS, base_cube)
    }


def _refine_candidates(
    candidates: DataFrame, occupied_cubes: DataFrame, parent_level: int, level: int
) -> DataFrame:
    """Propagate candidate sites from cubes at `parent_level` to their occupied children at `level`, and prune them."""
    cube_size, child_cube = 2**level, col("_inner")
    cubes = occupied_cubes.withColumn(
        "_inner", array(*_cube_at_level(_CUBE_COLUMNS, level).values())
    )
    cubes = cubes.withColumns(_cube_at_level(_CUBE_COLUMNS, parent_level)).distinct()
    if parent_level == _CUBE_LEVELS[0]:
        # All sites share the top-level cube, so broadcast its children. Under 50,000 intersect the Earth's surface.
        cubes = broadcast(cubes)
    midpoint_distance = sqrt(
        sum(
            ((child_cube[i] + 0.5) * cube_size - col("_site")[i]) ** 2 for i in range(3)
        )
    )
    # Pad the diagonal slightly to allow for floating-point error.
    search_radius = (
        F.min("_from_middle").over(Window.partitionBy(child_cube))
        + 1.001 * math.sqrt(3) * cube_size
    )
    return (
        cubes.join(candidates, _CUBE_COLUMNS)
        .withColumn("_from_middle", midpoint_distance)
        .withColumn("_reach", search_radius)
        .filter("_from_middle <= _reach")
        .withColumns({axis: child_cube[i] for i, axis in enumerate(_CUBE_COLUMNS)})
        .select(*candidates.columns)
    )
