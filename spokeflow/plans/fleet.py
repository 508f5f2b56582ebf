"""Fleet operations reports built from the typed record archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokeflow.fleet import (
    batteries,
    coverage,
    districts,
    movement,
    open_data,
    stations,
    trackers,
    usage,
)
from spokeflow.sources.tables import read_table
from spokeflow.sources.workspace import make_work_path


def bike_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct rides from position reports, with their endpoints, distance and battery usage."""
    return usage.extract_rides(read_table(spark, data_dir, "bike_reports"))


def district_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate rides by origin and destination district for the flow map."""
    zones = read_table(spark, data_dir, "map_zones")
    return usage.district_flows(read_table(spark, data_dir, "bike_reports"), zones)


def tile_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net bike flow (drop-offs minus pickups) per tile and hour of day."""
    return usage.tile_net_flow(read_table(spark, data_dir, "bike_reports"))


def ride_usage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fleet usage by weekday and hour, with subtotals and a grand total."""
    return usage.usage_rollup(read_table(spark, data_dir, "bike_reports"))


def daily_bike_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize distance ridden, moving time and min/max battery level per bike and day."""
    return usage.daily_summary(read_table(spark, data_dir, "bike_reports"))


def idle_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect periods in which a bike was stationary for at least 24 hours."""
    return movement.detect_idle_periods(read_table(spark, data_dir, "bike_reports"))


def gps_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect single-point GPS outliers so the map can hide them."""
    return movement.detect_position_spikes(read_table(spark, data_dir, "bike_reports"))


def unridden_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect relocations with no recorded ride, caused by van transport, theft or inactive trackers."""
    return movement.detect_relocations(read_table(spark, data_dir, "bike_reports"))


def battery_recharges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect battery recharges and swaps, with the level before and after each."""
    return batteries.detect_recharges(read_table(spark, data_dir, "bike_reports"))


def battery_drain_by_bike(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each bike's battery drain per kilometre with the fleet average to find worn batteries."""
    return batteries.drain_by_bike(read_table(spark, data_dir, "bike_reports"))


def nearest_station_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each report from a docked bike to the nearest station."""
    dock_stations = read_table(spark, data_dir, "dock_stations")
    return stations.match_stations(
        read_table(spark, data_dir, "bike_reports"), dock_stations
    )


def station_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly snapshots of each station's bike count and occupancy rate."""
    dock_stations = read_table(spark, data_dir, "dock_stations")
    return stations.occupancy(
        read_table(spark, data_dir, "bike_reports"), dock_stations
    )


def station_catchment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure undocked bike activity within walking distance of each station."""
    dock_stations = read_table(spark, data_dir, "dock_stations")
    return stations.catchment(
        read_table(spark, data_dir, "bike_reports"), dock_stations
    )


def parking_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bikes that ended a day outside the service area or in a no-parking zone."""
    zones = read_table(spark, data_dir, "map_zones")
    return districts.find_parking_violations(
        read_table(spark, data_dir, "bike_reports"), zones
    )


def district_bike_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bike supply per district and day, weighted by time rather than report count."""
    zones = read_table(spark, data_dir, "map_zones")
    return districts.district_supply(read_table(spark, data_dir, "bike_reports"), zones)


def low_battery_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank undocked low-battery bikes by urgency for the night crews."""
    zones = read_table(spark, data_dir, "map_zones")
    return districts.build_battery_worklist(
        read_table(spark, data_dir, "bike_reports"), zones
    )


def report_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of data quality issues that validation does not catch."""
    return trackers.quality_profile(read_table(spark, data_dir, "bike_reports"))


def tracker_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize resends, missing GPS fixes, latency and reporting gaps per tracker to prioritize maintenance."""
    return trackers.tracker_health(read_table(spark, data_dir, "bike_reports"))


def approx_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate report arrival delay percentiles for tuning streaming watermarks."""
    return trackers.delay_percentiles(read_table(spark, data_dir, "bike_reports"))


def approx_flooding_trackers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trackers that send a disproportionate share of a day's reports."""
    return trackers.find_high_volume_trackers(
        read_table(spark, data_dir, "bike_reports")
    )


def service_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often and for how long each service area tile has no charged bike within walking distance."""
    return coverage.compute_coverage(
        read_table(spark, data_dir, "bike_reports"),
        read_table(spark, data_dir, "map_zones"),
    )


def open_trip_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish weekly ride aggregates at the finest zoom level where each row covers at least five bikes."""
    export = open_data.OpenTrips(spark, make_work_path(spark, "open-trips"))
    export.publish(
        open_data.build_trip_groups(read_table(spark, data_dir, "bike_reports"))
    )
    return export.read()
