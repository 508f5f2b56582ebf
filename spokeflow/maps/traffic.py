"""Ride volume and speed per tile, interpolated between consecutive reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    greatest,
    least,
    lit,
    sequence,
    try_divide,
)

from spokeflow.functions.columns import clamp
from spokeflow.functions.geo import fractional_tile_x, fractional_tile_y
from spokeflow.functions.times import SECOND
from spokeflow.operators.ranking import with_running_totals
from spokeflow.operators.sequences import with_neighbours
from spokeflow.sources.workspace import materialize
from spokeflow.telemetry.tracks import day_chunk, build_track_with_moves


def ride_traffic(reports: DataFrame, zoom: int = 18) -> DataFrame:
    """Compute distinct `rides` and `bikes`, `distance_m`, `duration_s` and `speed_mps` per tile crossed by a ride.

    Assumes a bike moves at constant speed along a straight line on the map between two reports. Tile crossings are
    pre-aggregated by ride and then by bike, so a hot tile reaches the final shuffle as one row per task.
    """
    sum_exprs = [F.sum(name).alias(name) for name in ("distance_m", "duration_s")]
    return (
        split_lines_by_tile(ride_steps(reports, zoom), zoom)
        .withColumns(
            {name: col(name) * col("share") for name in ("distance_m", "duration_s")}
        )
        .groupBy("x", "y", "bike_num")
        .agg(count_distinct("ride").alias("rides"), *sum_exprs)
        .groupBy("x", "y")
        .agg(F.sum("rides").alias("rides"), count("*").alias("bikes"), *sum_exprs)
        .withColumn("speed_mps", col("distance_m") / col("duration_s"))
    )


def ride_steps(reports: DataFrame, zoom: int) -> DataFrame:
    """Return each ride step from (`x0`, `y0`) to (`x1`, `y1`) in tile coordinates. `ride` is a per-bike ride number."""
    moves = (
        build_track_with_moves(reports)
        .filter("before IS NOT NULL")
        .select(
            "bike_num",
            "t",
            col("before.t").alias("left_at"),
            col("moved_m").alias("distance_m"),
            ((col("t") - col("before.t")) / SECOND).alias("duration_s"),
            fractional_tile_x("before.lon", zoom).alias("x0"),
            fractional_tile_y("before.lat", zoom).alias("y0"),
            fractional_tile_x("lon", zoom).alias("x1"),
            fractional_tile_y("lat", zoom).alias("y1"),
        )
    )
    steps = materialize(
        with_neighbours(moves, ["bike_num"], "t", day_chunk(), ["t"], previous=-1)
    )
    is_ride_start = ~col("previous.t").eqNullSafe(col("left_at"))
    return with_running_totals(
        steps, ["bike_num"], day_chunk(), ["t"], ride=is_ride_start.cast("int")
    )


def split_lines_by_tile(lines: DataFrame, zoom: int) -> DataFrame:
    """Explode each line into one row per tile (`x`, `y`) that contains a positive `share` of its length.

    Lines are split by grid column and then by grid row, so the cost scales with line length rather than
    bounding box area. A line along a tile boundary is assigned to the eastern or southern tile.
    """
    y0, y1, x_entry, x_exit = map(col, ("y0", "y1", "entered", "left"))
    x_interval = _crossing_interval("x")
    y_interval = _crossing_interval("y")
    return (
        lines.withColumn("x", _explode_tile_range(col("x0"), col("x1"), zoom))
        .withColumns({"entered": x_interval[0], "left": x_interval[1]})
        .withColumn(
            "y",
            _explode_tile_range(
                y0 + x_entry * (y1 - y0), y0 + x_exit * (y1 - y0), zoom
            ),
        )
        .withColumn(
            "share", least(x_exit, y_interval[1]) - greatest(x_entry, y_interval[0])
        )
        .filter("share > 0")
        .drop("entered", "left")
    )


def _explode_tile_range(start: Column, end: Column, zoom: int) -> Column:
    return explode(
        sequence(
            *(clamp(bound, 0.0, 2**zoom - 1.0).cast("int") for bound in (start, end))
        )
    )


def _crossing_interval(axis: str) -> tuple[Column, Column]:
    """Return the fractions along a line at which it enters and exits grid column `x` or grid row `y`."""
    start, end = col(f"{axis}0"), col(f"{axis}1")
    t0, t1 = (try_divide(col(axis) + offset - start, end - start) for offset in (0, 1))
    # A line with no extent along this axis yields nulls, which `greatest` and `least` ignore.
    return greatest(least(t0, t1), lit(0.0)), least(greatest(t0, t1), lit(1.0))
