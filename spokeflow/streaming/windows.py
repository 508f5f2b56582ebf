"""Windowed aggregations with exact distinct bike counts.

State is keyed by window and bike, so no state row grows with fleet size. All rows of a window are
finalized in the same micro-batch, where they are counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, unix_micros, when, window
from pyspark.sql.streaming import StreamingQuery

from spokeflow.functions.geo import has_fix, tile_xy
from spokeflow.functions.times import micros_to_ntz
from spokeflow.streaming.runner import Route, start_routes
from spokeflow.streaming.settling import WatermarkedJob
from spokeflow.telemetry.tracks import LOW_BATTERY_THRESHOLD, is_valid_battery


class _WindowJob(WatermarkedJob):
    def flatten(self, aggregates: DataFrame) -> DataFrame:
        return aggregates.withColumn(
            "window_start", micros_to_ntz(unix_micros("window.start"))
        ).drop("window")

    def start(self, reports: DataFrame) -> StreamingQuery:
        routes = [Route("settled", self.output, shape=self.conclude)]
        return start_routes(self.name, self.settled(reports), routes, self.run)


class TileWindows(_WindowJob):
    """Computes report count, distinct bikes and minimum battery per map tile in 15-minute tumbling windows."""

    name = "tile windows"
    output_schema = "window_start timestamp_ntz, x int, y int, reports bigint, bikes bigint, min_battery int"
    zoom = 15

    def group(self, reports: DataFrame) -> DataFrame:
        return (
            reports.filter(has_fix("coord_x", "coord_y"))
            .groupBy(
                window("event_time", "15 minutes"),
                *tile_xy("coord_x", "coord_y", self.zoom),
                "bike_num",
            )
            .agg(
                count("*").alias("reports"),
                F.min(when(is_valid_battery(), col("battery"))).alias("min_battery"),
            )
        )

    def conclude(self, aggregates: DataFrame) -> DataFrame:
        return aggregates.groupBy("window_start", "x", "y").agg(
            F.sum("reports").alias("reports"),
            count("bike_num").alias("bikes"),
            F.min("min_battery").alias("min_battery"),
        )


class ActiveBikes(_WindowJob):
    """Counts reporting, docked and low-battery bikes in one-hour windows that slide every 15 minutes."""

    name = "active bikes"
    output_schema = "window_start timestamp_ntz, bikes bigint, docked_bikes bigint, low_bikes bigint"

    def group(self, reports: DataFrame) -> DataFrame:
        return (
            reports.filter("bike_num IS NOT NULL")
            .groupBy(window("event_time", "1 hour", "15 minutes"), "bike_num")
            .agg(
                F.max(col("bike_in_station") == 1).alias("docked"),
                F.max(col("battery").between(0, LOW_BATTERY_THRESHOLD)).alias("low"),
            )
        )

    def conclude(self, aggregates: DataFrame) -> DataFrame:
        return aggregates.groupBy("window_start").agg(
            count("*").alias("bikes"),
            count_if("docked").alias("docked_bikes"),
            count_if("low").alias("low_bikes"),
        )
