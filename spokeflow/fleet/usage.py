"""Fleet usage metrics: rides, origin-destination flows, and aggregates by time and by bike."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    lit,
    max_by,
    struct,
    weekday,
    when,
)

from spokeflow.fleet.districts import with_district, build_zone_index
from spokeflow.functions.geo import tile_xy
from spokeflow.functions.times import SECOND, micros_to_date, hour_of_day, micros_to_ntz
from spokeflow.operators.ranking import exact_median
from spokeflow.sources.workspace import materialize
from spokeflow.telemetry.tracks import (
    battery_used,
    is_valid_battery,
    rides,
    build_track_with_moves,
)

SUBTOTAL_KEY = -1


def extract_rides(reports: DataFrame) -> DataFrame:
    """Return one row per ride with its start and end points, distance and battery usage."""
    return rides(reports, "battery").select(
        "bike_num",
        micros_to_ntz("first.t").alias("start_ts"),
        micros_to_ntz("last.t").alias("end_ts"),
        col("first.lon").alias("start_lon"),
        col("first.lat").alias("start_lat"),
        col("last.lon").alias("end_lon"),
        col("last.lat").alias("end_lat"),
        "points",
        "distance_m",
        battery_used(col("first"), col("last")).alias("battery_used"),
    )


def district_flows(reports: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate rides by origin and destination district, with each pair's share of its origin's rides."""
    district_index = build_zone_index(zones, "district")
    trips = rides(reports)
    for endpoint, zone_col in (("first", "from_zone"), ("last", "to_zone")):
        trips_with_coords = trips.withColumns(
            {"lon": col(f"{endpoint}.lon"), "lat": col(f"{endpoint}.lat")}
        )
        trips = with_district(trips_with_coords, district_index, zone_col)
    flows = trips.groupBy("from_zone", "to_zone").agg(
        count("*").alias("rides"),
        count_distinct("bike_num").alias("bikes"),
        avg("distance_m").alias("mean_distance_m"),
    )
    return flows.withColumn(
        "share", col("rides") / F.sum("rides").over(Window.partitionBy("from_zone"))
    )


def explode_ride_endpoints(trips: DataFrame, zoom: int) -> DataFrame:
    """Explode each ride into a pickup (`change` = -1) and a dropoff (`change` = 1), each with its tile and `t`."""

    def build_endpoint(point: Column, change: int) -> Column:
        return struct(
            *tile_xy(point.lon, point.lat, zoom),
            point.t.alias("t"),
            lit(change).alias("change"),
        )

    return trips.select(
        inline(array(build_endpoint(col("first"), -1), build_endpoint(col("last"), 1)))
    )


def tile_net_flow(reports: DataFrame, zoom: int = 15) -> DataFrame:
    """Count pickups and dropoffs per tile and hour of day, with the cumulative net flow since midnight."""
    by_tile_hour = explode_ride_endpoints(rides(reports), zoom).groupBy(
        "x", "y", hour_of_day("t").alias("hour_of_day")
    )
    flows = by_tile_hour.agg(
        count_if(col("change") < 0).alias("pickups"),
        count_if(col("change") > 0).alias("dropoffs"),
        F.sum("change").alias("net"),
    )
    return flows.withColumn(
        "running_net",
        F.sum("net").over(Window.partitionBy("x", "y").orderBy("hour_of_day")),
    )


def usage_rollup(reports: DataFrame) -> DataFrame:
    """Aggregate rides by weekday (Monday = 1) and hour of day. `SUBTOTAL_KEY` marks the subtotal rows."""
    trips = materialize(
        rides(reports).select(
            (weekday(micros_to_date("first.t")) + 1).alias("weekday"),
            hour_of_day("first.t").alias("hour_of_day"),
            "bike_num",
            "distance_m",
            (col("last.t") - col("first.t")).alias("duration"),
        )
    )
    keys = ["weekday", "hour_of_day"]
    for key in keys:
        trips = trips.withColumn(key, explode(array(key, lit(SUBTOTAL_KEY))))
    totals = trips.groupBy(*keys).agg(
        count("*").alias("rides"),
        count_distinct("bike_num").alias("bikes"),
        (F.sum("distance_m") / 1000).alias("km"),
    )
    medians = exact_median(trips, keys, "duration", bucket_bits=26)
    return totals.join(
        medians.select(*keys, (col("median") / SECOND).alias("median_seconds")), keys
    )


def daily_summary(reports: DataFrame) -> DataFrame:
    """Summarise activity per bike and day. A move that spans midnight counts toward the day on which it ends."""
    valid_battery = when(is_valid_battery(), col("battery"))
    return (
        build_track_with_moves(reports, "battery", "bike_in_station")
        .groupBy("bike_num", micros_to_date("t").alias("report_day"))
        .agg(
            count("*").alias("points"),
            micros_to_ntz(F.min("t")).alias("first_ts"),
            micros_to_ntz(F.max("t")).alias("last_ts"),
            F.sum(coalesce("moved_m", lit(0))).alias("distance_m"),
            (F.sum(coalesce(col("t") - col("before.t"), lit(0))) / SECOND).alias(
                "moving_seconds"
            ),
            F.min(valid_battery).alias("min_battery"),
            F.max(valid_battery).alias("max_battery"),
            (max_by("bike_in_station", "t") == 1).alias("ends_docked"),
        )
    )
