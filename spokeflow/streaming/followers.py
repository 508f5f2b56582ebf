"""Stateful streaming jobs over each bike's finalized readings: ride detection, battery alerts and geofence events.

The upstream aggregation deduplicates to at most one reading per bike per second, regardless of the tracker's send rate.
"""

from __future__ import annotations

import math
from abc import abstractmethod
from collections.abc import Iterable
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, unix_micros
from pyspark.sql.streaming import StreamingQuery

from spokeflow.functions.geo import EARTH_RADIUS_M, has_fix
from spokeflow.functions.times import SECOND, micros_to_ntz
from spokeflow.operators.polygons import ZoneIndex
from spokeflow.operators.workers import register_pickle_by_value
from spokeflow.session import BACKLOG_STATE_SETTINGS
from spokeflow.sources.sinks import create_empty_df
from spokeflow.streaming.keyed import (
    Fold,
    FoldResult,
    fold_by_key,
    fold_final_batch,
    read_checkpoint_states,
)
from spokeflow.streaming.runner import Route, Run, start_routes
from spokeflow.streaming.settling import WatermarkedJob
from spokeflow.streaming.shards import ShardedFold, pack_by_shard
from spokeflow.telemetry.tracks import (
    MAX_SPEED_M_S,
    MAX_STEP_DURATION,
    MIN_SPEED_M_S,
    VERSION_ORDER,
    is_valid_battery,
)

register_pickle_by_value(__name__)

_TIME_SORT_KEY = itemgetter("t")


class StatefulBikeJob(WatermarkedJob):
    """Base class for jobs that fold each bike's finalized readings, which are ordered by event time across batches."""

    fold: Fold

    # Spark assigns stateful operator IDs starting from the sink, so the aggregation is operator 1.
    groups_operator = 1

    @abstractmethod
    def usable(self, reports: DataFrame) -> DataFrame:
        """Filter to usable reports and select `event_time`, `bike_num`, and the version and value columns."""

    @abstractmethod
    def readings(self, latest_df: DataFrame) -> DataFrame:
        """Build the fold's input from the latest version of each (`bike_num`, `t`) reading."""

    @abstractmethod
    def present(self, output_df: DataFrame) -> DataFrame:
        """Add the columns required by `output_schema` to the fold's output."""

    def start(self, reports: DataFrame) -> StreamingQuery:
        output_df = self.present(
            fold_by_key(
                pack_by_shard(self.settled(reports), "bike_num"),
                ["shard"],
                self._sharded(),
            )
        )
        routes = [Route("emitted", self.output)]
        settings = {} if self.run.interval else BACKLOG_STATE_SETTINGS
        return start_routes(
            self.name, output_df, routes, self.run, keyed_state=True, settings=settings
        )

    def group(self, reports: DataFrame) -> DataFrame:
        usable_df = self.usable(reports.filter("bike_num IS NOT NULL"))
        key_cols = ["event_time", "bike_num"]
        value_cols = [
            name
            for name in usable_df.columns
            if name not in (*key_cols, *VERSION_ORDER)
        ]
        return usable_df.groupBy(*key_cols).agg(
            F.max(struct(*VERSION_ORDER, *value_cols)).alias("newest")
        )

    def flatten(self, groups: DataFrame) -> DataFrame:
        return self.readings(
            groups.select("bike_num", unix_micros("event_time").alias("t"), "newest.*")
        )

    def conclude(self, groups: DataFrame) -> DataFrame:
        state_df = create_empty_df(self.spark, f"shard int, {ShardedFold.state_schema}")
        if self.run.has_begun(self.spark):
            state_df = read_checkpoint_states(self.spark, self.run.checkpoint)
        return self.present(
            fold_final_batch(
                state_df, pack_by_shard(groups, "bike_num"), "shard", self._sharded()
            )
        )

    def _sharded(self) -> ShardedFold:
        return ShardedFold(self.fold, "bike_num", "t")


class _StatefulTrackJob(StatefulBikeJob):
    def usable(self, reports: DataFrame) -> DataFrame:
        position_cols = [col("coord_x").alias("lon"), col("coord_y").alias("lat")]
        located_df = reports.filter(has_fix("coord_x", "coord_y"))
        return located_df.select(
            "event_time", "bike_num", *VERSION_ORDER, *position_cols
        )


class _RideFold(Fold):
    """Tracks the segment of consecutive moving steps ending at a bike's latest point. Two or more points make a ride."""

    state_schema = "start bigint, t bigint, points bigint, distance_m double, lon double, lat double"
    output_schema = "start bigint, t bigint, points bigint, distance_m double"
    has_timers = True

    def advance(self, state: dict | None, points: Iterable[dict]) -> FoldResult:
        rides = []
        for point in sorted(points, key=_TIME_SORT_KEY):
            if state and (distance_m := _moving_distance_m(state, point)):
                state = (
                    state
                    | point
                    | {
                        "points": state["points"] + 1,
                        "distance_m": state["distance_m"] + distance_m,
                    }
                )
                continue
            if state and state["points"] > 1:
                rides.append(state)
            state = point | {"start": point["t"], "points": 1, "distance_m": 0.0}
        return state, rides

    def due(self, state: dict) -> int | None:
        return (
            math.ceil((state["t"] + MAX_STEP_DURATION) / 1000)
            if state["points"] > 1
            else None
        )

    def expire(self, state: dict) -> FoldResult:
        return None, [state]


def _moving_distance_m(a: dict, b: dict) -> float:
    """Return the step's distance in metres if it meets the `tracks.is_moving` criteria, otherwise 0."""
    sin_half_dlon, sin_half_dlat = (
        math.sin(math.radians(b[axis] - a[axis]) / 2) for axis in ("lon", "lat")
    )
    haversine = (
        sin_half_dlat**2
        + math.cos(math.radians(a["lat"]))
        * math.cos(math.radians(b["lat"]))
        * sin_half_dlon**2
    )
    distance_m = 2 * EARTH_RADIUS_M * math.asin(math.sqrt(min(haversine, 1)))
    duration = b["t"] - a["t"]
    return (
        distance_m
        if duration <= MAX_STEP_DURATION
        and MIN_SPEED_M_S <= distance_m / (duration / SECOND) <= MAX_SPEED_M_S
        else 0.0
    )


class RideDetection(_StatefulTrackJob):
    """Writes a ride once no later report can extend it."""

    name = "ride detection"
    output_schema = "bike_num string, start_ts timestamp_ntz, end_ts timestamp_ntz, points bigint, distance_m double"
    fold = _RideFold()

    def readings(self, latest_df: DataFrame) -> DataFrame:
        return latest_df.select("bike_num", "t", "lon", "lat")

    def present(self, output_df: DataFrame) -> DataFrame:
        return output_df.withColumns(
            {"start_ts": micros_to_ntz("start"), "end_ts": micros_to_ntz("t")}
        )


class _BatteryAlertFold(Fold):
    """Tracks the reading that raised a bike's active alert. Bikes without an active alert have no state."""

    state_schema = "t bigint, report_id bigint, battery int"
    output_schema = f"{state_schema}, cleared bigint"

    def advance(
        self, previous_alert: dict | None, readings: Iterable[dict]
    ) -> FoldResult:
        alert, output_rows = previous_alert, []
        for reading in sorted(readings, key=_TIME_SORT_KEY):
            if alert is None and reading["low"]:
                alert = reading
            elif alert and not reading["low"]:
                output_rows.append(alert | {"cleared": reading["t"]})
                alert = None
        if alert and alert is not previous_alert:
            output_rows.append(alert)
        return alert, output_rows

    def levels(self, readings: pa.Table) -> pa.ChunkedArray:
        return readings["low"]


class LowBatteryAlerts(StatefulBikeJob):
    """Writes a row when an alert is raised and when it is cleared, or a single row if both occur in one batch.

    Separate raise and clear thresholds (hysteresis) prevent alerts from flapping when a battery is nearly empty.
    """

    name = "low battery"
    output_schema = "bike_num string, raised_ts timestamp_ntz, report_id bigint, battery int, cleared_ts timestamp_ntz"
    fold = _BatteryAlertFold()
    raise_at = 15
    clear_at = 30

    def usable(self, reports: DataFrame) -> DataFrame:
        return reports.filter(is_valid_battery()).select(
            "event_time", "bike_num", *VERSION_ORDER, "battery"
        )

    def readings(self, latest_df: DataFrame) -> DataFrame:
        is_low = col("battery") <= self.raise_at
        low_or_recovered_df = latest_df.filter(
            is_low | (col("battery") >= self.clear_at)
        )
        return low_or_recovered_df.select(
            "bike_num", "t", "report_id", "battery", is_low.alias("low")
        )

    def present(self, output_df: DataFrame) -> DataFrame:
        return output_df.withColumns(
            {"raised_ts": micros_to_ntz("t"), "cleared_ts": micros_to_ntz("cleared")}
        )

    def alerts(self) -> DataFrame:
        """Return the latest state of each alert."""
        grouped_alerts = self.results().groupBy(
            "bike_num", "raised_ts", "report_id", "battery"
        )
        return grouped_alerts.agg(F.max("cleared_ts").alias("cleared_ts"))


class _GeofenceFold(Fold):
    """Tracks the monitored zones that contain a bike's latest point."""

    state_schema = "zone_ids array<bigint>"
    output_schema = "zone_id bigint, t bigint, report_id bigint, crossing string"

    def advance(self, state: dict | None, points: Iterable[dict]) -> FoldResult:
        events = []
        for point in sorted(points, key=_TIME_SORT_KEY):
            current_zone_ids = point["zone_ids"]
            for zone_id in {*current_zone_ids} ^ {*state["zone_ids"]} if state else ():
                events.append(
                    point
                    | {
                        "zone_id": zone_id,
                        "crossing": "enter" if zone_id in current_zone_ids else "exit",
                    }
                )
            state = {"zone_ids": current_zone_ids}
        return state, events

    def levels(self, points: pa.Table) -> pa.ChunkedArray:
        return pc.binary_join(points["zone_ids"].cast(pa.list_(pa.string())), ",")


class GeofenceEvents(_StatefulTrackJob):
    """Writes an event whenever a bike enters or exits a monitored zone between two consecutive points."""

    name = "geofence"
    output_schema = "bike_num string, zone_id bigint, date_position timestamp_ntz, report_id bigint, crossing string"
    fold = _GeofenceFold()
    watched_kinds = ("service_area", "no_parking")

    def __init__(self, spark: SparkSession, output: str, run: Run, zones: DataFrame):
        super().__init__(spark, output, run)
        self.zones = ZoneIndex(zones.filter(col("zone_kind").isin(*self.watched_kinds)))

    def readings(self, latest_df: DataFrame) -> DataFrame:
        return self.zones.locate(latest_df).select(
            "bike_num", "t", "report_id", "zone_ids"
        )

    def present(self, output_df: DataFrame) -> DataFrame:
        return output_df.withColumn("date_position", micros_to_ntz("t"))
