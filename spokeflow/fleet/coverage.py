"""Service area coverage: where and when no charged bike is within walking distance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    sequence,
    unix_micros,
)

from spokeflow.functions.geo import tile_centre, tile_x, tile_y
from spokeflow.functions.times import HOUR
from spokeflow.operators.polygons import ZoneIndex, is_valid_ring
from spokeflow.operators.spatial import join_within_radius
from spokeflow.sources.workspace import materialize
from spokeflow.telemetry.tracks import LOW_BATTERY_THRESHOLD, get_hourly_states

COVERAGE_ZOOM = 17

_CENTRE_COLUMNS = ("centre_lon", "centre_lat")


def service_area_tiles(zones: DataFrame, zoom: int = COVERAGE_ZOOM) -> DataFrame:
    """Return `x`, `y`, `lon` and `lat` for each tile whose centre lies in a service area."""
    ring = col("boundary")
    service_areas = zones.filter(
        (col("zone_kind") == "service_area") & is_valid_ring(ring)
    )

    def explode_range(start: Column, end: Column) -> Column:
        return explode(sequence(start, end))

    bbox_tiles = (
        service_areas.withColumn(
            "x",
            explode_range(
                tile_x(array_min(ring.lon), zoom), tile_x(array_max(ring.lon), zoom)
            ),
        )
        .select(
            "x",
            tile_y(array_max(ring.lat), zoom).alias("top"),
            tile_y(array_min(ring.lat), zoom).alias("end"),
        )
        .repartition("x")
        .select("x", explode_range(col("top"), col("end")).alias("y"))
        .distinct()
    )
    return (
        ZoneIndex(service_areas)
        .locate(bbox_tiles.select("*", *tile_centre("x", "y", zoom)))
        .filter("size(zone_ids) > 0")
    )


def compute_coverage(
    reports: DataFrame, zones: DataFrame, walk_m: float = 300, zoom: int = COVERAGE_ZOOM
) -> DataFrame:
    """Compute each service area tile's hours with and without a charged bike within `walk_m`, and its longest gap.

    Coverage is sampled on the hour between the archive's earliest and latest `received_ts`. Bikes are pre-aggregated
    into hour intervals before the shuffle by tile, so busy tiles do not cause data skew.
    """
    received_micros = unix_micros("received_ts")
    earliest, latest = reports.agg(
        F.min(received_micros), F.max(received_micros)
    ).first()
    min_hour, max_hour = (
        (0, -1) if earliest is None else (-(-earliest // HOUR), latest // HOUR)
    )
    tiles = materialize(
        service_area_tiles(zones, zoom)
        .select("x", "y", "lon", "lat")
        .toDF("x", "y", *_CENTRE_COLUMNS)
    )
    available_bikes = get_hourly_states(reports, "battery").filter(
        col("battery").between(LOW_BATTERY_THRESHOLD, 100)
        & (col("last_hour") >= min_hour)
        & (col("first_hour") <= max_hour)
    )
    intervals = (
        join_within_radius(available_bikes, tiles, walk_m)
        .groupBy("x", "y", greatest("first_hour", lit(min_hour)).alias("start"))
        .agg(least(F.max("last_hour"), lit(max_hour)).alias("end"))
    )
    preceding_window = (
        Window.partitionBy("x", "y")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_stats = (
        intervals.withColumn(
            "gap",
            col("start")
            - 1
            - coalesce(F.max("end").over(preceding_window), lit(min_hour - 1)),
        )
        .groupBy("x", "y")
        .agg(
            F.sum(greatest("gap", lit(0))).alias("gaps"),
            F.max("gap").alias("longest"),
            F.max("end").alias("end"),
        )
    )
    trailing_gap = (max_hour - coalesce("end", lit(min_hour - 1))).cast("bigint")
    uncovered_hours = coalesce("gaps", lit(0)) + trailing_gap
    return tiles.join(gap_stats, ["x", "y"], "left").select(
        "x",
        "y",
        (max_hour - min_hour + 1 - uncovered_hours).alias("covered_hours"),
        uncovered_hours.alias("uncovered_hours"),
        greatest("longest", trailing_gap).alias("longest_gap_hours"),
    )
