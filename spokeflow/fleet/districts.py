"""Zone-level fleet analytics: parking violations, supply per district and night crew worklists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    count_distinct,
    explode,
    get,
    greatest,
    least,
    lit,
    sequence,
    struct,
    when,
)

from spokeflow.functions.columns import floor_div
from spokeflow.functions.times import DAY, HOUR, MINUTE, micros_to_date
from spokeflow.operators.polygons import ZoneIndex
from spokeflow.operators.ranking import with_row_number
from spokeflow.operators.sequences import with_bounded_neighbour
from spokeflow.sources.workspace import materialize
from spokeflow.telemetry.tracks import (
    LOW_BATTERY_THRESHOLD,
    POSITION_TTL,
    day_chunk,
    get_last_daily_points,
    build_track,
)

NO_DISTRICT = -1


def build_zone_index(zones: DataFrame, kind: str) -> ZoneIndex:
    """Build a spatial index of the zones whose `zone_kind` exactly matches `kind`."""
    return ZoneIndex(zones.filter(col("zone_kind") == kind))


def with_district(
    points: DataFrame, districts: ZoneIndex, column: str = "zone_id"
) -> DataFrame:
    """Add the id of the district containing `lon` and `lat`, using the lowest id where districts overlap."""
    located = districts.locate(points)
    return located.withColumn(
        column, coalesce(get("zone_ids", 0), lit(NO_DISTRICT))
    ).drop("zone_ids")


def find_stranded_bikes(reports: DataFrame, *columns: str) -> DataFrame:
    """Return the last point of each bike that ends a `day` undocked with a low battery."""
    last_points = get_last_daily_points(reports, "battery", "bike_in_station", *columns)
    return last_points.filter(
        col("battery").between(0, LOW_BATTERY_THRESHOLD) & (col("bike_in_station") != 1)
    )


def find_parking_violations(reports: DataFrame, zones: DataFrame) -> DataFrame:
    """Find undocked bikes that ended a day `outside` the service area or in a `no_parking` zone."""
    parked = get_last_daily_points(reports, "report_id", "bike_in_station").filter(
        "bike_in_station != 1"
    )
    tagged_zones = zones.filter(
        col("zone_kind").isin("service_area", "no_parking")
    ).withColumn(
        "zone_id", struct(col("zone_id").alias("id"), col("zone_kind").alias("kind"))
    )
    is_outside = ~array_contains("zone_ids.kind", "service_area")
    no_parking_id = get(
        F.filter("zone_ids", lambda zone: zone.kind == "no_parking"), 0
    ).id
    return (
        ZoneIndex(tagged_zones)
        .locate(parked)
        .filter(is_outside | no_parking_id.isNotNull())
        .select(
            "bike_num",
            col("day").alias("report_day"),
            when(is_outside, "outside").otherwise("no_parking").alias("violation"),
            when(~is_outside, no_parking_id).alias("zone_id"),
            "report_id",
            col("lon").alias("coord_x"),
            col("lat").alias("coord_y"),
        )
    )


def district_supply(reports: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute bike-hours per district and day. A position is valid until the next point or until its TTL expires."""
    points = with_bounded_neighbour(
        build_track(reports, "battery"), "bike_num", "t", DAY, POSITION_TTL, [], "after"
    )
    intervals = with_district(points, build_zone_index(zones, "district")).withColumn(
        "until", coalesce("after.t", col("t") + POSITION_TTL)
    )
    day_start = col("day") * DAY
    overlap_micros = (least("until", day_start + DAY) - greatest("t", day_start)).cast(
        "double"
    )
    is_charged = col("battery").between(LOW_BATTERY_THRESHOLD, 100)
    return (
        intervals.withColumn(
            "day", explode(sequence(day_chunk(), floor_div(col("until") - 1, DAY)))
        )
        .groupBy("zone_id", micros_to_date(day_start).alias("supply_day"))
        .agg(
            (F.sum(overlap_micros) / HOUR).alias("bike_hours"),
            (F.sum(when(is_charged, overlap_micros).otherwise(0)) / HOUR).alias(
                "charged_hours"
            ),
            count_distinct("bike_num").alias("bikes"),
        )
    )


def build_battery_worklist(reports: DataFrame, zones: DataFrame) -> DataFrame:
    """Rank stranded bikes within each day and district by lowest battery, then longest wait."""
    stranded = materialize(
        with_district(
            find_stranded_bikes(reports, "address"), build_zone_index(zones, "district")
        )
    )
    bucket = struct("battery", floor_div("t", MINUTE).alias("minute"))
    return with_row_number(
        stranded, ["day", "zone_id"], bucket, ["t", "bike_num"], "urgency"
    ).select(
        col("day").alias("work_day"),
        "bike_num",
        "zone_id",
        col("urgency").cast("int"),
        "battery",
        col("lon").alias("coord_x"),
        col("lat").alias("coord_y"),
        "address",
    )
