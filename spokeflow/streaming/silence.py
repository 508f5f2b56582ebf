"""Alert when a bike stops reporting, based on event time rather than processing time."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, timestamp_micros, timestamp_millis, unix_micros
from pyspark.sql.streaming import StreamingQuery

from spokeflow.functions.columns import clamp, floor_div
from spokeflow.functions.times import HOUR
from spokeflow.operators.combining import deduplicate_within_batches
from spokeflow.operators.workers import register_pickle_by_value
from spokeflow.sources.sinks import BatchLog
from spokeflow.streaming.keyed import Fold, FoldResult, fold_by_key
from spokeflow.streaming.runner import Route, Run, start_routes

register_pickle_by_value(__name__)

SILENCE_ALERT_SCHEMA = (
    "bike_num string, last_heard timestamp, alert_ts timestamp, heard_again timestamp"
)

_MAX_TIMESTAMP = 2**63 // 1000


class _LastSeenFold(Fold):
    state_schema = "last bigint, alerted boolean"
    output_schema = "last bigint, next bigint"
    has_timers = True

    def __init__(self, max_silence: int):
        self.max_silence = max_silence

    def advance(self, state: dict | None, heartbeats: Iterable[dict]) -> FoldResult:
        gaps = []
        for seen_at in sorted(heartbeat["heard"] for heartbeat in heartbeats):
            if state and seen_at - state["last"] > self.max_silence:
                gaps.append(state | {"next": seen_at})
            if state is None or seen_at > state["last"]:
                state = {"last": seen_at, "alerted": False}
        return state, gaps

    def due(self, state: dict) -> int | None:
        return None if state["alerted"] else state["last"] + self.max_silence + 1

    def expire(self, state: dict) -> FoldResult:
        return state | {"alerted": True}, [state]


class SilentBikeAlerts:
    """Writes a row as soon as a bike exceeds `max_silence` without reporting, and another when it resumes.

    Every report counts as a heartbeat. The watermark is the latest arrival time so far, including reports with no
    bike number. Out-of-order reports move neither a bike's last-seen time nor the watermark backwards. Each bike
    has a timer, so a batch only processes the bikes that appear in it or that time out.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        run_config: Run,
        max_silence: int = 12 * HOUR,
    ):
        self.output = BatchLog(spark, output, SILENCE_ALERT_SCHEMA)
        self.run = run_config
        self.max_silence = max_silence

    def start(self, reports: DataFrame) -> StreamingQuery:
        seen_at = unix_micros("received_ts")
        # Watermarks and timers have millisecond resolution, so encode each microsecond as a millisecond.
        scaled_time = timestamp_millis(clamp(seen_at, 0, _MAX_TIMESTAMP))
        watermarked = reports.withColumn("clock", scaled_time).withWatermark(
            "clock", "0 seconds"
        )
        heartbeats = watermarked.select(
            "bike_num",
            seen_at.alias("heard"),
            floor_div(seen_at, self.max_silence).alias("span"),
        )
        # A gap within one `max_silence`-wide bucket cannot trigger an alert, so its first and last rows are enough.
        endpoints = (
            deduplicate_within_batches(
                heartbeats, ["bike_num", "span"], ["heard"], both_ends=True
            )
            .drop("span")
            .dropna()
        )
        alerts = fold_by_key(
            endpoints, ["bike_num"], _LastSeenFold(self.max_silence)
        ).select(
            "bike_num",
            timestamp_micros("last").alias("last_heard"),
            timestamp_micros(col("last") + self.max_silence).alias("alert_ts"),
            timestamp_micros("next").alias("heard_again"),
        )
        return start_routes(
            "silent bikes",
            alerts,
            [Route("emitted", self.output)],
            self.run,
            keyed_state=True,
        )

    def alerts(self) -> DataFrame:
        """Return the latest state of each alert."""
        by_alert = self.output.read().groupBy("bike_num", "last_heard", "alert_ts")
        return by_alert.agg(F.max("heard_again").alias("heard_again"))
