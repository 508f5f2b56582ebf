"""Reference SQL for each query that has a SQL equivalent."""

from spokeflow.plans import (
    fleet,
    fleet_sql,
    ingest,
    ingest_sql,
    live,
    live_sql,
    maps,
    maps_sql,
    storage,
    storage_sql,
)

SQL_BY_QUERY = {
    ingest.stage_documents: ingest_sql.STAGE_JSON_SQL,
    ingest.typed_records: ingest_sql.TYPED_RECORDS_SQL,
    ingest.raw_to_archive_job: ingest_sql.ARCHIVED_REPORTS_SQL,
    ingest.raw_to_stage_job: ingest_sql.PUBLISHED_DOCUMENTS_SQL,
    ingest.raw_to_keyed_records_job: ingest_sql.KEYED_RECORDS_SQL,
    ingest.raw_to_direct_index_job: ingest_sql.DIRECT_INDEX_SQL,
    ingest.stage_to_daily_index_job: ingest_sql.INDEXED_STAGE_DOCUMENTS_SQL,
    ingest.raw_to_daily_index_job: ingest_sql.INDEXED_RAW_REPORTS_SQL,
    ingest.stream_fanout_sinks: ingest_sql.SINK_COUNTS_SQL,
    ingest.rejected_messages: ingest_sql.REJECT_REASONS_SQL,
    ingest.strict_mode_halt: ingest_sql.BLOCKED_PARTITIONS_SQL,
    ingest.quarantine_redrive: ingest_sql.RECOVERED_RECORDS_SQL,
    ingest.batch_preview: ingest_sql.PREVIEW_LINES_SQL,
    ingest.delivery_audit: ingest_sql.HOURLY_DELIVERIES_SQL,
    ingest.topic_offset_audit: ingest_sql.OFFSET_GAPS_SQL,
    ingest.feed_outages: ingest_sql.OUTAGES_SQL,
    ingest.batch_backlog_plan: ingest_sql.BATCH_WAITS_SQL,
    ingest.raw_to_lean_topic_job: ingest_sql.RETAINED_KEYS_SQL,
    ingest.raw_schema_drift: ingest_sql.KEY_TYPES_SQL,
    storage.raw_to_live_map_job: storage_sql.LIVE_LAYER_SQL,
    storage.trusted_live_view: storage_sql.TRUSTED_CENTRE_TILES_SQL,
    storage.raw_to_live_zones_job: storage_sql.LIVE_ZONES_SQL,
    storage.current_positions_upsert: storage_sql.CURRENT_POSITIONS_SQL,
    storage.index_upsert_by_report: storage_sql.REPORT_VERSIONS_SQL,
    storage.replay_backfill_index: storage_sql.BACKFILL_COUNTS_SQL,
    storage.index_repair_job: storage_sql.DAILY_RECONCILIATION_SQL,
    storage.index_compaction: storage_sql.DISTINCT_DOCUMENTS_SQL,
    storage.index_retention_rollup: storage_sql.EXPIRED_SUMMARY_SQL,
    storage.reindex_by_position_day: storage_sql.REINDEXED_COUNTS_SQL,
    storage.station_flag_history: storage_sql.DOCK_HISTORY_SQL,
    storage.history_consolidation_job: storage_sql.MERGED_HISTORY_SQL,
    storage.history_source_ledger: storage_sql.SOURCE_RECONCILIATION_SQL,
    live.stream_latest_positions: live_sql.LATEST_DOCUMENTS_SQL,
    live.stream_dedup_reports: live_sql.DISTINCT_RECORDS_SQL,
    live.stream_tile_windows: live_sql.TILE_WINDOWS_SQL,
    live.stream_active_bikes: live_sql.ACTIVE_BIKES_SQL,
    live.stream_ride_detection: live_sql.ON_TIME_RIDES_SQL,
    live.stream_low_battery_alerts: live_sql.LOW_BATTERY_ALERTS_SQL,
    live.stream_silent_bike_alerts: live_sql.SILENT_BIKE_ALERTS_SQL,
    live.stream_geofence_events: live_sql.ZONE_CROSSINGS_SQL,
    live.stream_viewport_updates: live_sql.VIEW_UPDATES_SQL,
    maps.latest_positions: maps_sql.LATEST_POSITIONS_SQL,
    maps.trusted_positions: maps_sql.TRUSTED_POSITIONS_SQL,
    maps.viewport_reports: maps_sql.VIEWPORT_REPORTS_SQL,
    maps.viewport_request_tiles: maps_sql.REQUEST_TILES_SQL,
    maps.nearest_bikes: maps_sql.NEAREST_BIKES_SQL,
    maps.tile_rollup: maps_sql.TILE_PYRAMID_SQL,
    maps.adaptive_tiles: maps_sql.ADAPTIVE_TILES_SQL,
    maps.geohash_grid: maps_sql.GEOHASH_CELLS_SQL,
    maps.smoothed_heatmap: maps_sql.HEATMAP_SQL,
    maps.address_search: maps_sql.ADDRESS_HITS_SQL,
    maps.top_addresses: maps_sql.TOP_ADDRESSES_SQL,
    maps.ingest_histogram: maps_sql.HOURLY_INGEST_SQL,
    maps.battery_distribution: maps_sql.BATTERY_BANDS_SQL,
    maps.zone_choropleth: maps_sql.ZONE_COUNTS_SQL,
    maps.fleet_playback_frames: maps_sql.PLAYBACK_FRAMES_SQL,
    maps.geojson_track_export: maps_sql.DAILY_LINES_SQL,
    maps.hotspot_clusters: maps_sql.HOTSPOTS_SQL,
    maps.ride_traffic_map: maps_sql.RIDE_TRAFFIC_SQL,
    fleet.bike_rides: fleet_sql.RIDES_SQL,
    fleet.district_flows: fleet_sql.DISTRICT_FLOWS_SQL,
    fleet.tile_net_flow: fleet_sql.NET_FLOW_SQL,
    fleet.ride_usage_rollup: fleet_sql.USAGE_CUBE_SQL,
    fleet.daily_bike_summary: fleet_sql.BIKE_DAYS_SQL,
    fleet.idle_spells: fleet_sql.IDLE_SPELLS_SQL,
    fleet.gps_spikes: fleet_sql.SPIKES_SQL,
    fleet.unridden_moves: fleet_sql.UNRIDDEN_MOVES_SQL,
    fleet.battery_recharges: fleet_sql.RECHARGES_SQL,
    fleet.battery_drain_by_bike: fleet_sql.BATTERY_DRAIN_SQL,
    fleet.nearest_station_match: fleet_sql.NEAREST_STATIONS_SQL,
    fleet.station_occupancy: fleet_sql.OCCUPANCY_SQL,
    fleet.station_catchment: fleet_sql.CATCHMENT_SQL,
    fleet.parking_violations: fleet_sql.PARKING_VIOLATIONS_SQL,
    fleet.district_bike_hours: fleet_sql.DISTRICT_SUPPLY_SQL,
    fleet.low_battery_worklist: fleet_sql.WORKLIST_SQL,
    fleet.report_quality_profile: fleet_sql.QUALITY_PROFILE_SQL,
    fleet.tracker_health: fleet_sql.TRACKER_HEALTH_SQL,
    fleet.service_coverage: fleet_sql.COVERAGE_SQL,
    fleet.open_trip_export_job: fleet_sql.OPEN_TRIPS_SQL,
}
