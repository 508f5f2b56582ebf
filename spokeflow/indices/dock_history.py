"""Docking status history per bike (SCD Type 2), with support for late-arriving reports."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws

from spokeflow.functions.times import micros_to_date, micros_to_ntz, utc_day
from spokeflow.operators.sequences import Sessionizer
from spokeflow.sources.snapshots import SnapshotTable
from spokeflow.telemetry.tracks import day_chunk, readings

# `days` is the partition key: the arrival day and the position day, joined by an underscore.
_REPORT_SCHEMA = (
    "bike_num string, date_position timestamp_ntz, last_update timestamp_ntz, "
    "report_id bigint, bike_in_station int, days string"
)
_ENDPOINT_SCHEMA = "struct<t: bigint, bike_in_station: int>"
_DAILY_RUN_SCHEMA = (
    f"bike_num string, chunk bigint, first {_ENDPOINT_SCHEMA}, last {_ENDPOINT_SCHEMA}, "
    "points bigint, following bigint, at_end boolean, day string"
)


class DockHistory:
    """Runs of consecutive reports with the same station flag, partitioned by position day.

    Runs that span midnight are merged on read. A late report can split a run or change a state, so the
    reports are stored too. A load rewrites only the affected days' runs, regardless of the history's size.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._reports = SnapshotTable(
            spark, f"{path}/reports", _REPORT_SCHEMA, partition="days"
        )
        self._runs = SnapshotTable(
            spark, f"{path}/runs", _DAILY_RUN_SCHEMA, partition="day"
        )
        self._same_flag = Sessionizer(
            "bike_num", "t", ["bike_in_station"], _have_same_flag
        )

    def merge(self, reports: DataFrame) -> None:
        """Merge reports into the history, with one load per UTC arrival day.

        The input is read once, however many days it spans. Merging the same day again, including after
        a failure, is idempotent for the runs.
        """
        partition_key = concat_ws(
            "_", utc_day("received_ts"), col("date_position").cast("date")
        )
        folders_by_day = defaultdict(list)
        for folder in self._reports.stage(
            reports.filter("bike_num IS NOT NULL").withColumn("days", partition_key)
        ):
            folders_by_day[self._days_of(folder)[0]].append(folder)
        for arrival_day in sorted(folders_by_day):
            self._reports.commit(folders_by_day[arrival_day])
            self._rewrite_runs(
                {self._days_of(folder)[1] for folder in folders_by_day[arrival_day]}
            )

    def read(self) -> DataFrame:
        """Return one row per run. `valid_to` is the start of the next run, or null for the current one."""
        return self._same_flag.join(self._runs.read()).select(
            "bike_num",
            micros_to_ntz("first.t").alias("valid_from"),
            micros_to_ntz("following").alias("valid_to"),
            "first.bike_in_station",
            col("points").alias("reports"),
        )

    def _days_of(self, folder: str) -> list[str]:
        return self._reports.partition_of(folder).split("_")

    def _rewrite_runs(self, position_days: set[str]) -> None:
        reports = self._reports.scan(
            [f for f in self._reports.folders() if self._days_of(f)[1] in position_days]
        )
        runs = self._same_flag.pieces(readings(reports, "bike_in_station"), day_chunk())
        old_folders = self._runs.folders(position_days)
        self._runs.commit(
            self._runs.stage(
                runs.withColumn("day", micros_to_date("first.t").cast("string"))
            ),
            old_folders,
        )


def _have_same_flag(earlier: Column, later: Column) -> Column:
    return earlier.bike_in_station == later.bike_in_station
