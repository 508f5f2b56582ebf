"""Match reports to docking stations. A report indicates that a bike is docked, but not at which station."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    lit,
    sequence,
    struct,
    when,
)

from spokeflow.functions.geo import has_fix
from spokeflow.functions.times import HOUR, micros_to_ntz
from spokeflow.operators.spatial import join_within_radius, with_nearest_candidates
from spokeflow.telemetry.tracks import get_hourly_states

STATION_RADIUS_M = 50


def _station_locations(stations: DataFrame, *columns: str) -> DataFrame:
    return stations.filter(has_fix("lon", "lat")).select(
        "station_id",
        col("lon").alias("centre_lon"),
        col("lat").alias("centre_lat"),
        *columns,
    )


def _reports_with_fix(reports: DataFrame, docked_flag: int, *columns: str) -> DataFrame:
    return reports.filter(
        (col("bike_in_station") == docked_flag) & has_fix("coord_x", "coord_y")
    ).select(
        "report_id",
        "bike_num",
        col("coord_x").alias("lon"),
        col("coord_y").alias("lat"),
        *columns,
    )


def match_stations(reports: DataFrame, stations: DataFrame) -> DataFrame:
    """Match each docked report to its nearest station at any distance, and flag matches within `STATION_RADIUS_M`."""
    return (
        with_nearest_candidates(
            _reports_with_fix(reports, 1), _station_locations(stations)
        )
        .groupBy("report_id", "bike_num")
        .agg(F.min(struct("distance_m", "station_id")).alias("nearest"))
        .select("report_id", "bike_num", "nearest.station_id", "nearest.distance_m")
        .withColumn(
            "at_station", coalesce(col("distance_m") <= STATION_RADIUS_M, lit(False))
        )
    )


def occupancy(reports: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute each station's docked bike count and fill ratio, sampled on the hour."""
    docked = get_hourly_states(reports, "bike_in_station").filter("bike_in_station = 1")
    docked_hours = (
        join_within_radius(
            docked, _station_locations(stations, "docks"), STATION_RADIUS_M
        )
        .groupBy("bike_num", "first_hour", "last_hour")
        .agg(F.min(struct("distance_m", "station_id", "docks")).alias("nearest"))
        .select("nearest.*", explode(sequence("first_hour", "last_hour")).alias("hour"))
    )
    return (
        docked_hours.groupBy("station_id", "hour", "docks")
        .count()
        .select(
            "station_id",
            micros_to_ntz(col("hour") * HOUR).alias("hour_ts"),
            col("count").alias("bikes"),
            when(col("docks") > 0, col("count") / col("docks")).alias("fill"),
        )
    )


def catchment(
    reports: DataFrame, stations: DataFrame, walk_m: float = 300
) -> DataFrame:
    """Count the undocked reports, distinct bikes and bike-days within `walk_m` of each station."""
    undocked = _reports_with_fix(
        reports, 0, col("date_position").cast("date").alias("day")
    ).distinct()
    bike_day_counts = (
        join_within_radius(undocked, _station_locations(stations), walk_m)
        .groupBy("station_id", "bike_num", "day")
        .count()
    )
    station_counts = bike_day_counts.groupBy("station_id").agg(
        F.sum("count").alias("reports"),
        count_distinct("bike_num").alias("bikes"),
        count("bike_num").alias("bike_days"),
    )
    return (
        stations.select("station_id")
        .join(station_counts, "station_id", "left")
        .fillna(0)
    )
