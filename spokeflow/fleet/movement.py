"""Detect track anomalies: idle bikes, position spikes and relocations without a ride."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, least

from spokeflow.functions.geo import between_points
from spokeflow.functions.times import HOUR, SECOND, micros_to_ntz
from spokeflow.operators.sequences import Sessionizer
from spokeflow.telemetry.tracks import (
    MAX_STEP_DURATION,
    MIN_SPEED_M_S,
    day_chunk,
    current_point_struct,
    build_track,
    build_track_with_neighbours,
)


def detect_idle_periods(
    reports: DataFrame, min_hours: int = 24, drift_m: float = 50
) -> DataFrame:
    """Find periods in which a bike was stationary apart from GPS drift, regardless of how often it reported."""

    def is_stationary(prev: Column, curr: Column) -> Column:
        distance = between_points(prev, curr)
        return (distance < drift_m) & (
            distance < MIN_SPEED_M_S * (curr.t - prev.t) / SECOND
        )

    duration = col("last.t") - col("first.t")
    sessionizer = Sessionizer(
        "bike_num", "t", ["lon", "lat", "bike_in_station"], is_stationary
    )
    return sessionizer.find(
        build_track(reports, "bike_in_station"),
        day_chunk(),
        duration >= min_hours * HOUR,
    ).select(
        "bike_num",
        micros_to_ntz("first.t").alias("since_ts"),
        micros_to_ntz("last.t").alias("until_ts"),
        (duration / HOUR).alias("hours"),
        "points",
        col("first.lon").alias("coord_x"),
        col("first.lat").alias("coord_y"),
        "first.bike_in_station",
        col("following").isNull().alias("ongoing"),
    )


def detect_position_spikes(
    reports: DataFrame, jump_m: float = 2000, return_m: float = 1000
) -> DataFrame:
    """Find outlier points over `jump_m` from both neighbours, where the neighbours are within `return_m` of each other."""
    prev_point = col("before")
    point = current_point_struct()
    next_point = col("after")
    prev_distance = between_points(prev_point, point)
    next_distance = between_points(point, next_point)
    is_spike = (
        (prev_distance > jump_m)
        & (next_distance > jump_m)
        & (between_points(prev_point, next_point) <= return_m)
    )
    return build_track_with_neighbours(
        reports, "report_id", wanted=is_spike, before=-1, after=1
    ).select(
        "report_id",
        "bike_num",
        micros_to_ntz("t").alias("date_position"),
        col("lon").alias("coord_x"),
        col("lat").alias("coord_y"),
        least(prev_distance, next_distance).alias("jump_m"),
    )


def detect_relocations(
    reports: DataFrame, min_distance_m: float = 300, stationary_radius_m: float = 100
) -> DataFrame:
    """Find long moves during a reporting gap, where the bike was stationary both before and after the gap."""
    origin = current_point_struct()
    destination = col("found")
    distance = between_points(origin, destination)
    is_relocation = (
        (destination.t - origin.t > MAX_STEP_DURATION)
        & (distance > min_distance_m)
        & (between_points(col("earlier"), origin) <= stationary_radius_m)
        & (between_points(destination, col("later")) <= stationary_radius_m)
    )
    return build_track_with_neighbours(
        reports, "bike_in_station", wanted=is_relocation, earlier=-1, found=1, later=2
    ).select(
        "bike_num",
        micros_to_ntz(origin.t).alias("left_ts"),
        micros_to_ntz(destination.t).alias("found_ts"),
        origin.lon.alias("from_lon"),
        origin.lat.alias("from_lat"),
        destination.lon.alias("to_lon"),
        destination.lat.alias("to_lat"),
        distance.alias("distance_m"),
        (destination.bike_in_station == 1).alias("to_dock"),
    )
