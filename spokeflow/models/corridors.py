"""Find busy corridors by clustering rides on trajectory similarity."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    greatest,
    hypot,
    lit,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from spokeflow.functions.columns import floor_div
from spokeflow.functions.geo import MAX_ZOOM, tile_x, tile_y
from spokeflow.functions.times import DAY
from spokeflow.operators.ranking import with_row_number
from spokeflow.sources.workspace import IterationCheckpointer, materialize
from spokeflow.telemetry.tracks import (
    day_chunk,
    rides,
    current_point_struct,
    build_track_with_moves,
)

NUM_WAYPOINTS = 7

_WAYPOINT_INDICES = range(NUM_WAYPOINTS)
_LON_LAT_COLUMNS = [f"{axis}{i}" for i in _WAYPOINT_INDICES for axis in ("lon", "lat")]
_XY_COLUMNS = [f"{axis}{i}" for i in _WAYPOINT_INDICES for axis in ("x", "y")]
_ENDPOINT_COLUMNS = [*_XY_COLUMNS[:2], *_XY_COLUMNS[-2:]]


def find_busy_corridors(
    reports: DataFrame, zoom: int = 16, min_ride_m: float = 500, min_rides: int = 5
) -> DataFrame:
    """Return one row per directed corridor, ranked by ride count, with its mean path as a GeoJSON `line`.

    Two paths are similar if all corresponding waypoints are within one tile width at `zoom`, about
    450 m by default. Rides with the same start, midpoint and end tiles are first aggregated into a
    route, so clustering cost scales with the area covered rather than the number of rides. A route whose
    neighbourhood has more traffic than that of any similar route becomes a cluster leader. This repeats
    on the unassigned routes until every route has a leader.
    """
    key_waypoints = (0, NUM_WAYPOINTS // 2, NUM_WAYPOINTS - 1)
    tiles = [
        to_tile(f"{axis}{i}", zoom)
        for i in key_waypoints
        for to_tile, axis in ((tile_x, "lon"), (tile_y, "lat"))
    ]
    routes = materialize(
        resample_rides(reports, min_ride_m)
        .groupBy(xxhash64(*tiles).alias("route"))
        .agg(
            count("*").alias("rides"), *_decimal_sums(["distance_m", *_LON_LAT_COLUMNS])
        )
    )
    assignments = assign_cluster_leaders(
        _find_similar_routes(routes, 2 ** (MAX_ZOOM - zoom))
    )
    corridors = materialize(
        routes.join(assignments, "route")
        .groupBy("leader")
        .agg(
            F.sum("rides").alias("rides"),
            count("*").alias("routes"),
            *_decimal_sums(["distance_m", *_LON_LAT_COLUMNS]),
        )
        .filter(col("rides") >= min_rides)
    )
    points = [
        array(
            F.round(_mean_per_ride(f"lon{i}"), 6), F.round(_mean_per_ride(f"lat{i}"), 6)
        )
        for i in _WAYPOINT_INDICES
    ]
    line = struct(lit("LineString").alias("type"), array(*points).alias("coordinates"))
    return with_row_number(
        corridors, [], -col("rides"), ["leader"], "corridor_no"
    ).select(
        "corridor_no",
        "rides",
        "routes",
        _mean_per_ride("distance_m").alias("mean_distance_m"),
        points[0][0].alias("start_lon"),
        points[0][1].alias("start_lat"),
        points[-1][0].alias("end_lon"),
        points[-1][1].alias("end_lat"),
        to_json(line).alias("line"),
    )


def _decimal_sums(columns: list[str]) -> list[Column]:
    """Sum each column as a decimal so that results are independent of row order."""
    return [F.sum(col(name).cast("decimal(24,7)")).alias(name) for name in columns]


def _mean_per_ride(name: str) -> Column:
    return col(name).cast("double") / col("rides")


def resample_rides(reports: DataFrame, min_ride_m: float = 0) -> DataFrame:
    """Interpolate each ride's position (`lon0`, `lat0`, ...) at evenly spaced times from start to end.

    An as-of join within each bike and day matches a track segment to the latest ride that started by the
    segment's end. Rides are never collected into arrays, so a tracker that never stops moving cannot
    produce an oversized row.
    """
    days = explode(sequence(floor_div("first.t", DAY), floor_div("last.t", DAY)))
    ride = struct(
        col("first.t").alias("start"), col("last.t").alias("end"), "distance_m"
    )
    ride_starts = rides(reports).select(
        "bike_num", days.alias("day"), "first.t", ride.alias("ride")
    )
    prev_point = col("before")
    point = current_point_struct()
    segments = (
        build_track_with_moves(reports)
        .filter(prev_point.isNotNull())
        .withColumn("day", day_chunk())
    )
    asof_window = (
        Window.partitionBy("bike_num", "day")
        .orderBy("t")
        .rangeBetween(Window.unboundedPreceding, 0)
    )
    ride_segments = (
        segments.unionByName(ride_starts, allowMissingColumns=True)
        .withColumn("ride", F.max("ride").over(asof_window))
        .filter(prev_point.isNotNull() & (col("ride.distance_m") >= min_ride_m))
    )
    start = col("ride.start")
    end = col("ride.end")
    waypoints = []
    for i in _WAYPOINT_INDICES:
        sample_time = start + floor_div((end - start) * i, NUM_WAYPOINTS - 1)
        fraction = (sample_time - prev_point.t) / (point.t - prev_point.t)
        for axis in ("lon", "lat"):
            value = when(
                fraction.between(0, 1),
                prev_point[axis] + fraction * (point[axis] - prev_point[axis]),
            )
            waypoints.append(F.max(value).alias(f"{axis}{i}"))
    return ride_segments.groupBy("bike_num", start, "ride.distance_m").agg(*waypoints)


def _find_similar_routes(routes: DataFrame, radius: int) -> DataFrame:
    """Pair each `route` with every similar `other` route, including itself, and the other route's `rides`.

    Both endpoints are bucketed into grid cells of width `2 * radius`, so probing 16 cell combinations
    finds all candidates. The earlier aggregation by tile bounds the number of routes per join key.
    """
    xy_coords = [
        to_tile(_mean_per_ride(name), MAX_ZOOM).cast("bigint")
        for name, to_tile in zip(_LON_LAT_COLUMNS, (tile_x, tile_y) * NUM_WAYPOINTS)
    ]
    projected = materialize(
        routes.select(
            "route",
            "rides",
            *[value.alias(name) for value, name in zip(xy_coords, _XY_COLUMNS)],
        )
    )
    candidates = projected.select(
        col("route").alias("other"),
        "rides",
        *[col(name).alias(f"other_{name}") for name in _XY_COLUMNS],
        *[
            floor_div(name, 2 * radius).alias(f"cell_{name}")
            for name in _ENDPOINT_COLUMNS
        ],
    )
    probes = projected.drop("rides")
    for name in _ENDPOINT_COLUMNS:
        min_cell = floor_div(col(name) - radius, 2 * radius)
        probes = probes.withColumn(
            f"cell_{name}", explode(array(min_cell, min_cell + 1))
        )
    distances = [
        hypot(*[col(f"{axis}{i}") - col(f"other_{axis}{i}") for axis in "xy"])
        for i in _WAYPOINT_INDICES
    ]
    pairs = probes.join(
        candidates, [f"cell_{name}" for name in _ENDPOINT_COLUMNS]
    ).withColumn("gap", greatest(*distances))
    return materialize(
        pairs.filter(col("gap") <= radius).select("route", "other", "rides", "gap")
    )


def assign_cluster_leaders(pairs: DataFrame) -> DataFrame:
    """Assign a `leader` to every `route`. The busiest unassigned route always becomes one, so the loop terminates."""
    checkpointer = IterationCheckpointer(pairs.sparkSession, "corridors")
    assignments = []
    while True:
        traffic = (
            pairs.groupBy("route")
            .agg(F.sum("rides").alias("traffic"))
            .toDF("other", "traffic")
        )
        busiest = F.max(struct("traffic", "rides", "other")).other
        leaders = (
            pairs.join(traffic, "other")
            .groupBy("route")
            .agg(busiest.alias("other"))
            .filter("route = other")
        )
        closest = F.min(struct("gap", "other")).other
        new_assignments = (
            pairs.join(leaders.select("other"), "other")
            .groupBy("route")
            .agg(closest.alias("leader"))
        )
        assignments.append(materialize(new_assignments))
        assigned_routes = assignments[-1].select("route")
        remaining = pairs.join(assigned_routes, "route", "left_anti").join(
            assigned_routes.toDF("other"), "other", "left_anti"
        )
        pairs, metrics = checkpointer.store(remaining, pairs=count("*"))
        if not metrics["pairs"]:
            return reduce(DataFrame.unionByName, assignments)
