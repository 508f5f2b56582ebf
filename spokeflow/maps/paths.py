"""Map layers built from the report archive: playback frames, daily paths and hotspots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    from_json,
    get,
    inline,
    lit,
    posexplode,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    to_json,
    transform,
)

from spokeflow.functions.geo import tile_xy
from spokeflow.functions.times import HOUR, micros_to_date, micros_to_ntz
from spokeflow.operators.components import connected_components
from spokeflow.operators.polylines import douglas_peucker_indices
from spokeflow.sources.workspace import materialize_with_metrics
from spokeflow.telemetry.tracks import (
    day_chunk,
    get_hourly_states,
    get_located_reports,
    build_track,
)

_FEATURE_SCHEMA = (
    "type string, geometry struct<type: string, coordinates: array<array<double>>>, "
    "properties struct<bikeNum: string, day: string>"
)

# Adjacency is symmetric, so four of a tile's eight neighbours are enough to generate every edge once.
_FORWARD_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def playback_frames(reports: DataFrame) -> DataFrame:
    """Return each bike's position as of every hour boundary, excluding stale positions."""
    states = get_hourly_states(reports, "report_id", "battery", "bike_in_station")
    return states.withColumn(
        "hour", explode(sequence("first_hour", "last_hour"))
    ).select(
        micros_to_ntz(col("hour") * HOUR).alias("frame_ts"),
        "bike_num",
        "report_id",
        col("lon").alias("coord_x"),
        col("lat").alias("coord_y"),
        "battery",
        "bike_in_station",
        micros_to_ntz("t").alias("date_position"),
    )


def _build_daily_paths(reports: DataFrame, *extra_cols: str) -> DataFrame:
    """Collect the points of each bike-day into a time-ordered array, bounded at one point per second."""
    path = sort_array(collect_list(struct("t", "lon", "lat", *extra_cols)))
    points = (
        build_track(reports, *extra_cols)
        .withColumn("day", day_chunk())
        .repartition("bike_num", "day")
    )
    return points.groupBy("bike_num", "day").agg(
        micros_to_date(F.min("t")).alias("track_day"), path.alias("path")
    )


def export_geojson(reports: DataFrame, path: str) -> None:
    """Write each bike's daily path as a LineString feature in newline-delimited GeoJSON, partitioned by day."""
    feature = struct(
        lit("Feature").alias("type"),
        struct(
            lit("LineString").alias("type"),
            transform("path", lambda point: array(point.lon, point.lat)).alias(
                "coordinates"
            ),
        ).alias("geometry"),
        struct(
            col("bike_num").alias("bikeNum"),
            col("track_day").cast("string").alias("day"),
        ).alias("properties"),
    )
    lines = _build_daily_paths(reports).filter(size("path") >= 2)
    lines.select(to_json(feature), "track_day").write.partitionBy("track_day").text(
        path
    )


def read_geojson(spark: SparkSession, path: str) -> DataFrame:
    """Read the exported features, each with its bike, day, point count and bounding box."""
    raw = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    features = raw.select(
        col("value").alias("feature"),
        inline(array(from_json("value", _FEATURE_SCHEMA))),
    )
    lons, lats = (
        transform("geometry.coordinates", lambda coords: coords[axis])
        for axis in (0, 1)
    )
    return features.select(
        col("properties.bikeNum").alias("bike_num"),
        col("properties.day").cast("date").alias("track_day"),
        size("geometry.coordinates").cast("bigint").alias("points"),
        array_min(lons).alias("west"),
        array_min(lats).alias("south"),
        array_max(lons).alias("east"),
        array_max(lats).alias("north"),
        "feature",
    )


def simplify_tracks(
    reports: DataFrame, tolerance_degrees: float = 0.00025
) -> DataFrame:
    """Simplify each bike's daily path with Douglas-Peucker and return one row per retained vertex."""
    vertex_indices = douglas_peucker_indices(
        col("path.lon"), col("path.lat"), tolerance_degrees
    )
    vertices = transform("kept", lambda index: get("path", index))
    return (
        _build_daily_paths(reports, "report_id")
        .withColumn("kept", vertex_indices)
        .select(
            "bike_num", "track_day", posexplode(vertices).alias("position", "vertex")
        )
        .select(
            "bike_num",
            "track_day",
            (col("position") + 1).alias("vertex_no"),
            "vertex.report_id",
            col("vertex.lon").alias("coord_x"),
            col("vertex.lat").alias("coord_y"),
        )
    )


def find_hotspots(
    reports: DataFrame, zoom: int = 18, mean_multiplier: int = 2
) -> DataFrame:
    """Find tiles with a high density of undocked bikes and cluster them into connected components."""
    undocked = get_located_reports(reports).filter("bike_in_station = 0")
    tiles, metrics = materialize_with_metrics(
        undocked.select(*tile_xy("lon", "lat", zoom), "bike_num", day_chunk())
        .distinct()
        .groupBy("x", "y")
        .agg(count("*").alias("bike_days")),
        tiles=count("*"),
        bike_days=F.sum("bike_days"),
    )
    threshold = -(
        -mean_multiplier * (metrics["bike_days"] or 0) // max(metrics["tiles"], 1)
    )
    # Node IDs are ordered by x, then y. The extra bit stops neighbour offsets from wrapping into the next grid column.
    stride = 2 ** (zoom + 1)
    dense_tiles = tiles.filter(col("bike_days") >= threshold).withColumn(
        "node", col("x").cast("bigint") * stride + col("y")
    )
    neighbours = array(
        *[col("node") + (dx * stride + dy) for dx, dy in _FORWARD_NEIGHBOUR_OFFSETS]
    )
    edges = dense_tiles.select(
        col("node").alias("a"), explode(neighbours).alias("b")
    ).join(dense_tiles.select(col("node").alias("b")), "b")
    members = dense_tiles.join(connected_components(edges), "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    clusters = members.groupBy("root").agg(
        shiftright("root", zoom + 1).cast("int").alias("cluster_x"),
        (col("root") % stride).cast("int").alias("cluster_y"),
        count("*").alias("cluster_tiles"),
        F.sum("bike_days").alias("cluster_bike_days"),
    )
    return members.join(clusters, "root").drop("root", "node")
