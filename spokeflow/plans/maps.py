"""Queries for the map layers and dashboard panels."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from spokeflow.maps import panels, paths, tiles, traffic, views
from spokeflow.plans.trial import Trial
from spokeflow.sources.tables import read_table

TOWN_CENTRE_VIEW = views.Viewport(
    west=-3.72,
    south=40.40,
    east=-3.68,
    north=40.44,
    start=datetime(2024, 2, 18),
    end=datetime(2024, 2, 23),
    indices=(
        "bike-data-2024.02.19",
        "bike-data-2024.02.20",
        "bike-data-2024.02.22",
        "bike-data-2024.02.23",
    ),
)


def latest_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest position of each bike in the daily indices."""
    return views.latest_positions(read_table(spark, data_dir, "indexed_docs"))


def trusted_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bike's latest position, excluding those with no GPS fix or a future timestamp."""
    return views.latest_valid_positions(read_table(spark, data_dir, "indexed_docs"))


def viewport_reports(
    spark: SparkSession, data_dir: str, view: views.Viewport = TOWN_CENTRE_VIEW
) -> DataFrame:
    """Filter reports by a viewport's bounding box, time range and daily indices."""
    return views.filter_by_viewport(read_table(spark, data_dir, "indexed_docs"), view)


def viewport_request_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tiles and counts to render for each logged map request."""
    requests = read_table(spark, data_dir, "map_requests")
    return views.tiles_per_request(
        read_table(spark, data_dir, "indexed_docs"), requests
    )


def nearest_bikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five charged bikes nearest to the viewport centre at the time of each map request."""
    requests = read_table(spark, data_dir, "map_requests")
    return views.nearest_bikes(read_table(spark, data_dir, "indexed_docs"), requests)


def tile_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write report counts, bike counts and mean battery per tile, partitioned by zoom level (0 to 20)."""
    harness = Trial(spark, data_dir, "tiles")
    pyramid = tiles.tile_pyramid(harness.table("indexed_docs"))
    return harness.stored(pyramid.hint("rebalance", "z"), partition="z")


def adaptive_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build tiles with similar report counts by using higher zoom levels in denser areas."""
    return tiles.adaptive_tiles(read_table(spark, data_dir, "indexed_docs"))


def geohash_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute report counts and centroids per geohash cell at precisions 5, 6 and 7."""
    return tiles.geohash_cells(read_table(spark, data_dir, "indexed_docs"))


def smoothed_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a smoothed heatmap of bike-days, so that an over-reporting tracker cannot skew it."""
    return tiles.heat_layer(read_table(spark, data_dir, "indexed_docs"))


def map_point_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an unbiased, deterministic sample of up to 50 documents per tile for plotting points."""
    return tiles.sample_points(read_table(spark, data_dir, "indexed_docs"))


def approx_tile_bikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch per index and tile, and estimate distinct bikes from the sketches alone."""
    harness = Trial(spark, data_dir, "sketches")
    return tiles.estimate_tile_bikes(
        harness.stored(tiles.tile_sketches(harness.table("indexed_docs")))
    )


def address_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total hit count and the ten latest matching documents for each address search."""
    requests = read_table(spark, data_dir, "map_requests")
    return panels.search_addresses(
        read_table(spark, data_dir, "indexed_docs"), requests
    )


def top_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten addresses per day by distinct bike count."""
    return panels.top_addresses(read_table(spark, data_dir, "indexed_docs"))


def ingest_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count indexed documents per hour, including empty hours, to reveal outages and spikes."""
    return panels.ingest_histogram(read_table(spark, data_dir, "indexed_docs"))


def battery_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fleet's battery level distribution at the end of each index day."""
    return panels.battery_distribution(read_table(spark, data_dir, "indexed_docs"))


def zone_choropleth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report count, bike count and mean battery level for each map zone."""
    zones = read_table(spark, data_dir, "map_zones")
    return panels.zone_counts(read_table(spark, data_dir, "indexed_docs"), zones)


def fleet_playback_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly fleet snapshots for playback on the map."""
    return paths.playback_frames(read_table(spark, data_dir, "bike_reports"))


def geojson_track_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each bike's daily track as a GeoJSON LineString and read the features back."""
    harness = Trial(spark, data_dir, "tracks")
    paths.export_geojson(harness.table("bike_reports"), harness.path("features"))
    return paths.read_geojson(spark, harness.path("features"))


def simplified_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify each bike's daily track to the points needed to render it."""
    return paths.simplify_tracks(read_table(spark, data_dir, "bike_reports"))


def hotspot_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster adjacent tiles with a high density of undocked bikes into hotspots of any shape."""
    return paths.find_hotspots(read_table(spark, data_dir, "bike_reports"))


def ride_traffic_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ride volume and speed per tile across all towns, interpolating between reports."""
    home_reports, town_reports = (
        read_table(spark, data_dir, name) for name in ("bike_reports", "town_reports")
    )
    return traffic.ride_traffic(home_reports.union(town_reports))
