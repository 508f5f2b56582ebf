"""Build tracks and rides, the core datasets of the fleet analytics, from archived reports.

A *reading* is a report deduplicated by bike and position time `t` (microseconds since the epoch),
keeping the greatest update time, then report id. A *track* is a bike's readings that have a GPS
fix. Position times are whole seconds, so a bike has at most 86,400 readings a day no matter how
many reports its tracker sends. All order-dependent processing is therefore chunked by bike and day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, lead, least, struct, try_divide, when

from spokeflow.functions.columns import ColumnOrName, as_column, floor_div
from spokeflow.functions.geo import between_points, has_fix
from spokeflow.functions.times import DAY, HOUR, SECOND, micros_to_date, ntz_to_micros
from spokeflow.operators.ranking import last_row_per_group
from spokeflow.operators.sequences import (
    Sessionizer,
    StepAggregate,
    with_bounded_neighbour,
    with_neighbours,
)

MAX_STEP_DURATION = 600 * SECOND
MIN_SPEED_M_S = 1
MAX_SPEED_M_S = 15

# How long a position remains valid if no newer one arrives.
POSITION_TTL = 6 * HOUR

LOW_BATTERY_THRESHOLD = 20

VERSION_ORDER = ("last_update", "report_id")


def is_valid_battery(battery: ColumnOrName = "battery") -> Column:
    """Check that the battery level is 0-100. Trackers send -1 or 255 when they cannot read it."""
    return as_column(battery).between(0, 100)


def day_chunk() -> Column:
    """Return the epoch day of `t`, the chunk key for order-dependent processing of a bike's rows."""
    return floor_div("t", DAY)


def _with_event_time(reports: DataFrame) -> DataFrame:
    return reports.filter("bike_num IS NOT NULL").withColumn(
        "t", ntz_to_micros("date_position")
    )


def _filter_valid_fixes(reports: DataFrame) -> DataFrame:
    return reports.withColumnsRenamed({"coord_x": "lon", "coord_y": "lat"}).filter(
        has_fix("lon", "lat")
    )


def get_located_reports(reports: DataFrame) -> DataFrame:
    """Return reports that have a bike number and a GPS fix, with columns `t`, `lon` and `lat`."""
    return _with_event_time(_filter_valid_fixes(reports))


def readings(reports: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate reports by bike and position time, returning `bike_num`, `t` and `columns`."""
    # Time is the first key because it is more selective, so sort comparisons finish sooner.
    return last_row_per_group(
        _with_event_time(reports), ["t", "bike_num"], VERSION_ORDER, columns
    )


def build_track(reports: DataFrame, *columns: str) -> DataFrame:
    """Return `bike_num`, `t`, `lon`, `lat` and `columns` for each track point."""
    return readings(_filter_valid_fixes(reports), "lon", "lat", *columns)


def build_track_with_neighbours(
    reports: DataFrame, *columns: str, wanted: Column | None = None, **offsets: int
) -> DataFrame:
    """Return track points matching `wanted`, with the neighbours at the named offsets as structs."""
    fields = ["t", "lon", "lat", *columns]
    return with_neighbours(
        build_track(reports, *columns),
        ["bike_num"],
        "t",
        day_chunk(),
        fields,
        wanted,
        **offsets,
    )


def current_point_struct(*columns: str) -> Column:
    """Return the current track point as a struct with the same fields as its neighbours."""
    return struct("t", "lon", "lat", *columns)


def get_last_daily_points(reports: DataFrame, *columns: str) -> DataFrame:
    """Return the last track point for each bike and `day`."""
    located_df = get_located_reports(reports).withColumn("day", micros_to_date("t"))
    return last_row_per_group(
        located_df,
        ["bike_num", "day"],
        ["t", *VERSION_ORDER],
        ["t", "lon", "lat", *columns],
    )


def get_hourly_states(reports: DataFrame, *columns: str) -> DataFrame:
    """Return the track points that are a bike's latest position as of an hour boundary.

    Each is valid from `first_hour` through `last_hour`, in hours since the epoch. The per-bike
    window processes at most one row per hour.
    """
    located_df = get_located_reports(reports).withColumn(
        "first_hour", -floor_div(-col("t"), HOUR)
    )
    latest_df = last_row_per_group(
        located_df,
        ["first_hour", "bike_num"],
        ["t", *VERSION_ORDER],
        ["t", "lon", "lat", *columns],
    )
    next_first_hour = lead("first_hour").over(
        Window.partitionBy("bike_num").orderBy("first_hour")
    )
    return latest_df.withColumn(
        "last_hour",
        least(next_first_hour, col("first_hour") + POSITION_TTL // HOUR) - 1,
    )


def is_moving(earlier: Column, later: Column) -> Column:
    """Check that the step between two points is within the duration and cycling speed limits."""
    duration = later.t - earlier.t
    speed = try_divide(between_points(earlier, later), duration / SECOND)
    return (duration <= MAX_STEP_DURATION) & speed.between(MIN_SPEED_M_S, MAX_SPEED_M_S)


def build_track_with_moves(reports: DataFrame, *columns: str) -> DataFrame:
    """Return track points with `moved_m` and the previous point `before`, both null unless the step is moving."""
    fields = ["lon", "lat", *columns]
    points_df = with_bounded_neighbour(
        build_track(reports, *columns),
        "bike_num",
        "t",
        DAY,
        -MAX_STEP_DURATION,
        fields,
        "before",
    )
    previous = col("before")
    current = current_point_struct()
    moving = is_moving(previous, current)
    moved_m = when(moving, between_points(previous, current))
    return points_df.withColumns({"before": when(moving, previous), "moved_m": moved_m})


def moving_runs(columns: Sequence[str] = ()) -> Sessionizer:
    """Build a sessionizer for consecutive moving steps. Sessions with at least two points are rides."""
    aggregates = {"distance_m": StepAggregate("sum", between_points)}
    return Sessionizer("bike_num", "t", ["lon", "lat", *columns], is_moving, aggregates)


def rides(reports: DataFrame, *columns: str) -> DataFrame:
    """Return one row per ride: `bike_num`, its `first` and `last` point, `points` and `distance_m`."""
    rides_df = moving_runs(columns).find(
        build_track(reports, *columns), day_chunk(), col("points") > 1
    )
    return rides_df.drop("following")


def battery_used(first: Column, last: Column) -> Column:
    """Return the drop in battery level between two points, or null unless both levels are valid."""
    both_valid = is_valid_battery(first.battery) & is_valid_battery(last.battery)
    return when(both_valid, first.battery - last.battery)
