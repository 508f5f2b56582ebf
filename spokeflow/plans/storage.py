"""Jobs that update and maintain stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokeflow.functions.times import MINUTE
from spokeflow.indices import maintenance
from spokeflow.indices.backfill import backfill, open_daily_quarantine
from spokeflow.indices.daily import import_documents, open_index
from spokeflow.indices.dock_history import DockHistory
from spokeflow.indices.history import History, union_deliveries
from spokeflow.indices.reconcile import (
    DAY_RECONCILIATION_SCHEMA,
    compare_days,
    repair_days,
)
from spokeflow.maps.live import LiveLayer, LiveZones
from spokeflow.plans.maps import TOWN_CENTRE_VIEW
from spokeflow.plans.trial import Trial
from spokeflow.sources.sinks import create_local_df
from spokeflow.streaming import upserts
from spokeflow.streaming.positions import (
    seed_positions_from_archive,
    open_current_positions,
    start_position_job,
)
from spokeflow.streaming.runner import await_jobs
from spokeflow.telemetry.reshape import RECORD_COLUMNS


def raw_to_live_map_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the map layer of current bike positions at every zoom level from the raw stream."""
    harness = Trial(spark, data_dir, "live-map")
    positions = open_current_positions(spark, harness.path("positions"))
    layer = LiveLayer(spark, harness.path("layer"))
    await_jobs(
        start_position_job(
            harness.source("raw_messages"),
            positions,
            harness.quarantine,
            harness.run,
            layer,
        )
    )
    return layer.read()


def trusted_live_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the live map from reports with a GPS fix and acceptable clock skew. Return the town centre at zoom 16."""
    harness = Trial(spark, data_dir, "live-view")
    view = TOWN_CENTRE_VIEW
    positions = open_current_positions(spark, harness.path("positions"))
    layer = LiveLayer(spark, harness.path("layer"))
    raw = harness.source("raw_messages")
    await_jobs(
        start_position_job(
            raw,
            positions,
            harness.quarantine,
            harness.run,
            layer,
            clock_slack=5 * MINUTE,
        )
    )
    return layer.in_view(view.west, view.south, view.east, view.north, zoom=16)


def raw_to_live_zones_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain current bike counts per zone, seeded from the archive and updated from the raw stream."""
    harness = Trial(spark, data_dir, "live-zones")
    positions = open_current_positions(spark, harness.path("positions"))
    seed_positions_from_archive(positions, harness.table("bike_reports"))
    zones = LiveZones(spark, harness.path("zones"), harness.table("map_zones"))
    await_jobs(
        start_position_job(
            harness.source("raw_messages"),
            positions,
            harness.quarantine,
            harness.run,
            zones=zones,
        )
    )
    return zones.read()


def current_positions_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed each bike's position from the archive, then upsert updates from the raw stream."""
    harness = Trial(spark, data_dir, "positions")
    positions = open_current_positions(spark, harness.path("positions"))
    seed_positions_from_archive(positions, harness.table("bike_reports"))
    await_jobs(
        start_position_job(
            harness.source("raw_messages"), positions, harness.quarantine, harness.run
        )
    )
    return positions.read().select(*RECORD_COLUMNS, "origin")


def index_upsert_by_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert stage documents keyed by bike and position time, so that resent reports replace stored ones."""
    harness = Trial(spark, data_dir, "report-index")
    index = upserts.open_report_index(spark, harness.path("index"))
    await_jobs(
        upserts.start_report_indexer(
            harness.source("stage_messages"), index, harness.quarantine, harness.run
        )
    )
    return index.read().select(
        "bike_num",
        "date_position",
        "index_name",
        "last_update",
        "battery",
        "lat",
        "lon",
        "address",
        "versions",
    )


def replay_backfill_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the daily indices from the entire raw topic and return counts per day."""
    harness = Trial(spark, data_dir, "backfill")
    quarantine = open_daily_quarantine(spark, harness.path("rejects"))
    return backfill(
        harness.source("raw_messages"),
        open_index(spark, harness.path("index")),
        quarantine,
    )


def index_repair_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the daily indices with the raw topic and rebuild only days with missing documents."""
    harness = Trial(spark, data_dir, "repair")
    raw = harness.source("raw_messages")
    index = open_index(spark, harness.path("index"))
    import_documents(index, harness.table("indexed_docs"))
    results = repair_days(
        raw,
        index,
        open_daily_quarantine(spark, harness.path("rejects")),
        compare_days(raw, index),
    )
    counts_after_repair = (
        index.read().groupBy("index_name").count().toDF("index_name", "stored_after")
    )
    return create_local_df(spark, results, DAY_RECONCILIATION_SCHEMA).join(
        counts_after_repair, "index_name"
    )


def index_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and compact the daily indices. Return the deduplicated documents with their occurrence counts."""
    harness = Trial(spark, data_dir, "compaction")
    index = open_index(spark, harness.path("index"), grace_seconds=0)
    import_documents(index, harness.table("indexed_docs"))
    maintenance.compact(index)
    return index.read().select(
        "document_id", "index_name", "ingest_ts", "bike_num", "date_position", "copies"
    )


def index_retention_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the daily indices and apply a one-week retention policy. Return a summary of the expired documents."""
    harness = Trial(spark, data_dir, "retention")
    index = open_index(spark, harness.path("index"), grace_seconds=0)
    summary = maintenance.open_bike_summary(spark, harness.path("summary"))
    import_documents(index, harness.table("indexed_docs"))
    maintenance.expire(index, summary)
    return maintenance.read_bike_summary(summary)


def reindex_by_position_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reindex documents by position date and return counts by source and target index."""
    harness = Trial(spark, data_dir, "reindex")
    target = maintenance.open_position_index(spark, harness.path("index"))
    maintenance.refile_by_position_day(harness.table("indexed_docs"), target)
    return maintenance.reindex_summary(target)


def station_flag_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the archive into each bike's docking history, one arrival date at a time."""
    harness = Trial(spark, data_dir, "dock-history")
    history = DockHistory(spark, harness.path("history"))
    history.merge(harness.table("bike_reports"))
    return history.read()


def _build_consolidated_history(spark: SparkSession, data_dir: str) -> History:
    harness = Trial(spark, data_dir, "history")
    history = History(spark, harness.path("history"))
    raw, stage = (
        harness.source(f"{layer}_messages").read() for layer in ("raw", "stage")
    )
    history.rebuild(
        union_deliveries(
            harness.table("bike_reports"), raw, stage, harness.table("indexed_docs")
        )
    )
    return history


def history_consolidation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the archive, both topics and the daily indices into a deduplicated report history."""
    return _build_consolidated_history(spark, data_dir).read()


def history_source_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the consolidated history and count duplicate, quarantined, superseded and stored rows per source."""
    return _build_consolidated_history(spark, data_dir).ledger()
