"""Stateful streaming jobs, run by replaying their source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokeflow import schemas
from spokeflow.plans.trial import Trial
from spokeflow.sources.tables import read_table
from spokeflow.streaming.dedup import start_dedup_job
from spokeflow.streaming.followers import (
    GeofenceEvents,
    LowBatteryAlerts,
    RideDetection,
)
from spokeflow.streaming.positions import (
    open_document_positions,
    start_document_position_job,
)
from spokeflow.streaming.runner import await_jobs
from spokeflow.streaming.silence import SilentBikeAlerts
from spokeflow.streaming.views import VIEW_UPDATE_SCHEMA, start_view_update_job
from spokeflow.streaming.windows import ActiveBikes, TileWindows


def _run_over_archive(spark: SparkSession, data_dir: str, job_type: type, *arguments):
    """Run a job over the archived reports, replayed in arrival order."""
    harness = Trial(spark, data_dir, job_type.__name__)
    job = job_type(spark, harness.path("output"), harness.run, *arguments)
    await_jobs(
        job.start(
            harness.replay(
                harness.table("bike_reports").drop("address"),
                "received_ts",
                "report_id",
            )
        )
    )
    return job


def stream_latest_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the stage topic and maintain the latest position of each bike."""
    harness = Trial(spark, data_dir, "latest")
    positions = open_document_positions(spark, harness.path("positions"))
    await_jobs(
        start_document_position_job(
            harness.source("stage_messages"), positions, harness.run
        )
    )
    return positions.read()


def stream_dedup_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw stream so that each report is emitted once."""
    harness = Trial(spark, data_dir, "dedup")
    raw_source = harness.ordered_source(
        "raw_messages", "msg_ts", "msg_offset", "msg_partition"
    )
    record_log = harness.log("records", schemas.TYPED_RECORD_SCHEMA)
    await_jobs(start_dedup_job(raw_source, record_log, harness.quarantine, harness.run))
    return record_log.read()


def stream_tile_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reports and bikes per tile in 15-minute windows, allowing for late reports."""
    return _run_over_archive(spark, data_dir, TileWindows).results()


def stream_active_bikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track active bikes over a one-hour window that slides every 15 minutes."""
    return _run_over_archive(spark, data_dir, ActiveBikes).results()


def stream_ride_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect rides in the report stream, handling late and out-of-order reports."""
    return _run_over_archive(spark, data_dir, RideDetection).results()


def stream_low_battery_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert each time a battery runs low and clear it after a recharge."""
    return _run_over_archive(spark, data_dir, LowBatteryAlerts).alerts()


def stream_silent_bike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert each time a bike stops reporting for 12 hours and record when it resumes."""
    return _run_over_archive(spark, data_dir, SilentBikeAlerts).alerts()


def stream_geofence_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an event whenever a bike enters or leaves the service area or a no-parking zone."""
    zones = read_table(spark, data_dir, "map_zones")
    return _run_over_archive(spark, data_dir, GeofenceEvents, zones).results()


def stream_viewport_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Push newly indexed reports to each map viewport during the ten minutes it is open."""
    harness = Trial(spark, data_dir, "view-updates")
    requests = harness.replay(harness.table("map_requests"), "request_ts", "request_id")
    documents = harness.table("indexed_docs").select(
        "document_id", "ingest_ts", "bike_num", "location"
    )
    update_log = harness.log("updates", VIEW_UPDATE_SCHEMA)
    await_jobs(
        start_view_update_job(
            requests,
            harness.replay(documents, "ingest_ts", "document_id"),
            update_log,
            harness.run,
        )
    )
    return update_log.read()
