"""Map view queries: latest positions, reports within a viewport, and the bikes nearest to its centre."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    col,
    count,
    explode,
    least,
    lit,
    sequence,
    unix_micros,
    when,
)

from spokeflow.functions.columns import clamp, floor_div, is_finite
from spokeflow.functions.geo import MAX_ZOOM, has_fix, tile_xy, parent_tile_index
from spokeflow.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    epoch_micros,
    ntz_to_micros,
    micros_to_ntz,
    parse_position_time,
)
from spokeflow.maps.documents import (
    filter_valid_timestamps,
    filter_valid_positions,
    with_position,
)
from spokeflow.operators.ranking import last_row_per_group, top_n_per_group
from spokeflow.operators.sequences import with_neighbours
from spokeflow.operators.skew import with_skew_salt
from spokeflow.operators.spatial import join_boxes, nearest_point_candidates
from spokeflow.sources.workspace import broadcast_if_small, materialize, text_row_weight
from spokeflow.telemetry.tracks import LOW_BATTERY_THRESHOLD, POSITION_TTL

_MAX_VIEW_DAYS = 7
_WILDCARD_DAY = -(2**62)


@dataclass(frozen=True)
class Viewport:
    """An inclusive bounding box, a position time range [`start`, `end`), and the indices to query."""

    west: float
    south: float
    east: float
    north: float
    start: datetime
    end: datetime
    indices: Sequence[str] | None = None


def latest_positions(documents: DataFrame) -> DataFrame:
    """Return each bike's latest document with a position and valid timestamps, by event time rather than arrival."""
    located = with_position(documents).filter(
        "bike_num IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL"
    )
    order_by = ["date_position", "last_update", "document_id"]
    columns = [
        "document_id",
        "index_name",
        "battery",
        "lat",
        "lon",
        "address",
        "date_position",
        "last_update",
    ]
    return last_row_per_group(
        filter_valid_timestamps(located), ["bike_num"], order_by, columns
    )


def latest_valid_positions(
    documents: DataFrame, max_clock_skew: int = 5 * MINUTE
) -> DataFrame:
    """Apply `latest_positions` to documents with a GPS fix, dated at most `max_clock_skew` after their ingest time.

    Without these checks, one report from a clock running a year ahead would remain its bike's latest for a year.
    """
    event_time = ntz_to_micros(parse_position_time("date_position"))
    is_valid = has_fix("location.lon", "location.lat") & (
        event_time <= unix_micros("ingest_ts") + max_clock_skew
    )
    return latest_positions(documents.filter(is_valid))


def filter_by_viewport(documents: DataFrame, viewport: Viewport) -> DataFrame:
    """Return the documents with valid timestamps that fall within a viewport.

    Indices are organised by ingest day, so pruning them by the time range would drop late-arriving
    reports. Well-formed timestamps sort lexicographically, so the range is also pushed down to the scan.
    """
    if viewport.indices is not None:
        documents = documents.filter(col("index_name").isin(list(viewport.indices)))
    candidates = with_position(documents).filter(
        col("lon").between(viewport.west, viewport.east)
        & col("lat").between(viewport.south, viewport.north)
        & col("date_position").between(
            *(t.isoformat(timespec="seconds") for t in (viewport.start, viewport.end))
        )
    )
    start, end = (
        micros_to_ntz(lit(epoch_micros(t))) for t in (viewport.start, viewport.end)
    )
    return (
        filter_valid_timestamps(candidates)
        .filter((col("date_position") >= start) & (col("date_position") < end))
        .select(
            "document_id",
            "index_name",
            "bike_num",
            "battery",
            "lat",
            "lon",
            "address",
            "date_position",
        )
    )


def tiles_per_request(
    documents: DataFrame, requests: DataFrame, part_size: int = 100_000
) -> DataFrame:
    """Compute the tiles and counts for every logged view request in a single pass over the documents.

    Views are joined to documents on location and day. A view that is open-ended or spans more than
    `_MAX_VIEW_DAYS` uses `_WILDCARD_DAY` as its join key instead of being exploded by day.

    Documents are repartitioned by bike before the join, so each task counts its bikes per tile locally and the
    join output is never shuffled, however many views overlap. Bikes with more than `part_size` documents are salted
    across several tasks, and only those need a second deduplication step.
    """
    salted = with_position(
        with_skew_salt(documents, "bike_num", "document_id", part_size)
    )
    points = (
        filter_valid_timestamps(salted.dropna(subset=["lon", "lat"]))
        .select("bike_num", "part", "index_name", "date_position", "lon", "lat")
        .repartition("bike_num", "part")
        .select("*", *tile_xy("lon", "lat", MAX_ZOOM))
    )
    views = requests.filter("zoom IS NOT NULL").withColumn(
        "z", clamp("zoom", 0, MAX_ZOOM)
    )
    event_time = col("date_position")
    index_names = col("index_names")
    first_day, last_day, event_day = (
        floor_div(ntz_to_micros(ts), DAY) for ts in ("from_ts", "to_ts", event_time)
    )
    view_days = when(
        (last_day - first_day).between(0, _MAX_VIEW_DAYS), sequence(first_day, last_day)
    ).otherwise(array(lit(_WILDCARD_DAY)))
    views = views.drop("search_text").withColumn("day", explode(view_days))
    points = points.withColumn("day", explode(array(event_day, lit(_WILDCARD_DAY))))
    matches_request = (
        (col("from_ts").isNull() | (col("from_ts") <= event_time))
        & (col("to_ts").isNull() | (event_time < col("to_ts")))
        & (index_names.isNull() | array_contains(index_names, col("index_name")))
    )
    levels_up = MAX_ZOOM - col("z")
    group_keys = ["request_id", "z", "x", "y"]
    is_salted = col("part").isNotNull()
    sum_exprs = [F.sum(name).alias(name) for name in ("reports", "lon", "lat")]
    bike_count = when(col("split_bike").isNull(), col("bikes")).otherwise(1)
    return (
        join_boxes(
            points,
            views,
            weight=text_row_weight(array_join(index_names, " ")),
            on=["day"],
        )
        .filter(matches_request)
        .withColumns(
            {
                "x": parent_tile_index("x", levels_up),
                "y": parent_tile_index("y", levels_up),
                "reports": lit(1),
            }
        )
        .groupBy(*group_keys, "bike_num", "part")
        .agg(*sum_exprs)
        .groupBy(*group_keys, when(is_salted, col("bike_num")).alias("split_bike"))
        .agg(*sum_exprs, count("bike_num").alias("bikes"))
        .groupBy(*group_keys)
        .agg(*sum_exprs, F.sum(bike_count).alias("bikes"))
        .selectExpr(
            *group_keys,
            "reports",
            "bikes",
            "lon / reports AS centre_lon",
            "lat / reports AS centre_lat",
        )
    )


def nearest_bikes(documents: DataFrame, requests: DataFrame, k: int = 5) -> DataFrame:
    """Return the `k` charged bikes nearest to each view's centre, using the documents ingested as of the request."""
    finite_checks = [is_finite(bound) for bound in ("west", "south", "east", "north")]
    centres = requests.filter(
        finite_checks[0] & finite_checks[1] & finite_checks[2] & finite_checks[3]
    ).select(
        "request_id",
        unix_micros("request_ts").alias("asked"),
        floor_div(unix_micros("request_ts"), HOUR).alias("hour"),
        ((col("west") + col("east")) / 2).alias("centre_lon"),
        ((col("south") + col("north")) / 2).alias("centre_lat"),
    )
    hours = explode(sequence(floor_div("t", HOUR), floor_div(col("until") - 1, HOUR)))
    request_hours = broadcast_if_small(centres.select("hour").distinct())
    intervals = materialize(
        _charged_validity_intervals(documents)
        .withColumn("hour", hours)
        .join(request_hours, "hour", "left_semi")
    )
    covers_full_hour = (col("t") <= col("hour") * HOUR) & (
        col("until") >= (col("hour") + 1) * HOUR
    )
    candidates = nearest_point_candidates(
        centres, "request_id", intervals, k, ["hour"], covers_full_hour
    )
    valid_candidates = candidates.filter(
        (col("t") <= col("asked")) & (col("asked") < col("until"))
    )
    nearest = top_n_per_group(
        valid_candidates, ["request_id"], ["distance_m", "bike_num"], k, "near_no"
    )
    return nearest.select(
        "request_id", "near_no", "bike_num", "document_id", "battery", "distance_m"
    )


def _charged_validity_intervals(documents: DataFrame) -> DataFrame:
    """Return documents with sufficient battery, each valid from `t` until it is superseded or expires."""
    located = (
        filter_valid_positions(documents)
        .filter("bike_num IS NOT NULL")
        .withColumn("t", unix_micros("ingest_ts"))
    )
    deduplicated = last_row_per_group(
        located,
        ["t", "bike_num"],
        ["document_id"],
        ["document_id", "battery", "lon", "lat"],
    )
    is_charged = col("battery").between(LOW_BATTERY_THRESHOLD, 100)
    intervals = with_neighbours(
        deduplicated,
        ["bike_num"],
        "t",
        floor_div("t", HOUR),
        ["t"],
        is_charged,
        after=1,
    )
    return intervals.withColumn(
        "until", least("after.t", col("t") + POSITION_TTL)
    ).drop("after")
