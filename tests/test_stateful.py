"""Tests for stateful streaming jobs: restarts between input batches and intermediate output."""

from __future__ import annotations

import subprocess
import sys
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import UTC

import pytest
from pyspark import cloudpickle
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from spokeflow import schemas
from spokeflow.plans import live_sql
from spokeflow.plans.trial import Trial
from spokeflow.sources.sinks import Batch, BatchLog
from spokeflow.streaming import positions
from spokeflow.streaming.dedup import start_dedup_job
from spokeflow.streaming.followers import (
    GeofenceEvents,
    LowBatteryAlerts,
    RideDetection,
)
from spokeflow.streaming.keyed import Fold
from spokeflow.streaming.runner import await_jobs
from spokeflow.streaming.silence import SilentBikeAlerts
from spokeflow.streaming.views import (
    VIEW_UPDATE_SCHEMA,
    start_view_update_job,
    join_view_candidates,
)
from spokeflow.streaming.windows import ActiveBikes, TileWindows
from tests.builders import START, column, records, make_report, table
from tests.comparison import assert_tables_equal, run_sql

SECONDS_PER_HOUR = 3600
NUM_BATCHES = 4


class Arrivals(Trial):
    """Harness that appends a table to input directories in batches and runs a job to completion after each."""

    def __init__(self, spark, data_dir: str = ""):
        super().__init__(spark, data_dir, "test")
        self.run = replace(self.run, state_partitions=2)
        self.delivered = 0

    def parts(self, table_name: str, time_col: str):
        """Sort the table by `time_col` and split it into batches. Equal timestamps may span batches."""
        rows = sorted(records(self.table(table_name)), key=lambda row: row[time_col])
        batch_size = -(-len(rows) // NUM_BATCHES)
        return [
            table(self.spark, table_name, rows[start : start + batch_size])
            for start in range(0, len(rows), batch_size)
        ]

    def deliver(self, df, folder: str = "input"):
        df.coalesce(1).write.mode("append").parquet(self.path(folder))
        return self.spark.readStream.schema(df.schema).parquet(self.path(folder))

    def follow(self, job_factory, *reports: dict):
        """Process reports with a new job instance to simulate a restart."""
        job = job_factory(self.spark, self.path("output"), self.run)
        self.query = job.start(
            self.deliver(table(self.spark, "bike_reports", list(reports)))
        )
        self.counters = await_jobs(self.query)
        return job


def make_report_job_runner(job_factory, result_method: str, needs_zones: bool = False):
    def run(arrivals: Arrivals):
        for batch_df in arrivals.parts("bike_reports", "received_ts"):
            zone_args = [arrivals.table("map_zones")] if needs_zones else []
            job = job_factory(
                arrivals.spark, arrivals.path("output"), arrivals.run, *zone_args
            )
            await_jobs(job.start(arrivals.deliver(batch_df)))
        return getattr(job, result_method)()

    return run


def drop_repeats(arrivals: Arrivals):
    raw_topic = arrivals.topic("raw")
    deduplicated_table = arrivals.log("records", schemas.TYPED_RECORD_SCHEMA)
    for batch_num, batch_df in enumerate(arrivals.parts("raw_messages", "msg_ts")):
        raw_topic.write(batch_df, Batch("feed", batch_num))
        await_jobs(
            start_dedup_job(
                raw_topic, deduplicated_table, arrivals.quarantine, arrivals.run
            )
        )
    assert "overdue" in column(arrivals.quarantine.read(), "reject_reason")
    return deduplicated_table.read()


def push_updates_with_views_far_behind(arrivals: Arrivals):
    updates_table = arrivals.log("updates", VIEW_UPDATE_SCHEMA)
    documents_df = arrivals.deliver(arrivals.table("indexed_docs"), "documents")
    for batch_df in arrivals.parts("map_requests", "request_ts"):
        await_jobs(
            start_view_update_job(
                arrivals.deliver(batch_df), documents_df, updates_table, arrivals.run
            )
        )
    return updates_table.read()


SCENARIOS = {
    "tile windows": (
        make_report_job_runner(TileWindows, "results"),
        live_sql.TILE_WINDOWS_SQL,
    ),
    "active bikes": (
        make_report_job_runner(ActiveBikes, "results"),
        live_sql.ACTIVE_BIKES_SQL,
    ),
    "rides": (
        make_report_job_runner(RideDetection, "results"),
        live_sql.ON_TIME_RIDES_SQL,
    ),
    "low battery": (
        make_report_job_runner(LowBatteryAlerts, "alerts"),
        live_sql.LOW_BATTERY_ALERTS_SQL,
    ),
    "silence": (
        make_report_job_runner(SilentBikeAlerts, "alerts"),
        live_sql.SILENT_BIKE_ALERTS_SQL,
    ),
    "geofence": (
        make_report_job_runner(GeofenceEvents, "results", needs_zones=True),
        live_sql.ZONE_CROSSINGS_SQL,
    ),
    "dedup": (drop_repeats, live_sql.DISTINCT_RECORDS_SQL),
    "view updates": (push_updates_with_views_far_behind, live_sql.VIEW_UPDATES_SQL),
}


def test_results_match_reference_sql_across_restarts(spark, awkward_dir):
    def check_scenario(name: str) -> None:
        scenario, sql = SCENARIOS[name]
        try:
            assert_tables_equal(
                scenario(Arrivals(spark, awkward_dir)).toArrow(),
                run_sql(sql, awkward_dir),
            )
        except AssertionError as error:
            raise AssertionError(name) from error

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(check_scenario, SCENARIOS))


@pytest.fixture
def arrivals(spark):
    return Arrivals(spark)


def test_late_report_merges_two_rides_before_either_is_emitted(arrivals):
    def make_ride_report(step: int, delay: float = 1) -> dict:
        return make_report(step, step * 500, lat=40.4 + step * 0.01, delay=delay)

    job = arrivals.follow(
        RideDetection,
        make_ride_report(0),
        make_ride_report(1),
        make_ride_report(3),
        make_ride_report(4),
        make_report(8, 0, delay=-1),
    )
    assert column(job.results(), "points") == [2, 2]
    assert job.output.read().isEmpty()
    assert arrivals.counters == {"not_on_time": 1}
    other_bike_reports = [
        make_report(10 + hour, hour * SECONDS_PER_HOUR, bike_num="other")
        for hour in (3, 6)
    ]
    job = arrivals.follow(
        RideDetection,
        make_ride_report(2, delay=2 * SECONDS_PER_HOUR),
        *other_bike_reports,
    )
    assert column(job.output.read(), "points") == [5]


def test_alert_raise_and_clear_are_written_exactly_once_despite_crash(
    arrivals, monkeypatch
):
    reports = [
        make_report(hour, hour * SECONDS_PER_HOUR, battery=level)
        for hour, level in enumerate([15, 20, 5, 29, 30, 80, 80, 80])
    ]
    job = arrivals.follow(LowBatteryAlerts, *reports[:4])
    assert [
        (row["battery"], row["cleared_ts"]) for row in records(job.output.read())
    ] == [(15, None)]
    with monkeypatch.context() as patch:
        patch.setattr(
            BatchLog, "write", lambda *args, write=BatchLog.write: write(*args) or 1 / 0
        )
        with pytest.raises(StreamingQueryException, match="division by zero"):
            arrivals.follow(LowBatteryAlerts, *reports[4:])
    job = arrivals.follow(LowBatteryAlerts)
    assert job.output.read().count() == 2
    assert [row["cleared_ts"] for row in records(job.alerts())] == [
        reports[4]["date_position"]
    ]


def test_silent_bike_alert_is_raised_once_on_timeout(arrivals):
    job = arrivals.follow(
        SilentBikeAlerts,
        make_report(0, 0),
        make_report(1, 12 * SECONDS_PER_HOUR, bike_num=None),
    )
    assert job.alerts().isEmpty()
    for report_id in (2, 3):
        job = arrivals.follow(
            SilentBikeAlerts,
            make_report(report_id, 12 * SECONDS_PER_HOUR + report_id, bike_num=None),
        )
        assert [row["heard_again"] for row in records(job.output.read())] == [None]
    job = arrivals.follow(SilentBikeAlerts, make_report(4, 20 * SECONDS_PER_HOUR))
    job = arrivals.follow(
        SilentBikeAlerts,
        make_report(5, SECONDS_PER_HOUR),
        make_report(6, 21 * SECONDS_PER_HOUR, bike_num=None),
    )
    assert (
        job.alerts().filter(col("heard_again").isNotNull()).count()
        == job.alerts().count()
        == 1
    )


def test_batch_of_late_reports_does_not_duplicate_alert(arrivals):
    arrivals.follow(
        SilentBikeAlerts,
        make_report(0, 0),
        make_report(1, 13 * SECONDS_PER_HOUR, bike_num="other"),
    )
    arrivals.follow(
        SilentBikeAlerts, make_report(2, SECONDS_PER_HOUR, bike_num="other")
    )
    job = arrivals.follow(
        SilentBikeAlerts, make_report(3, 14 * SECONDS_PER_HOUR, bike_num="other")
    )
    assert column(job.output.read(), "bike_num") == ["b"]


def test_small_batch_accesses_state_only_for_its_own_bikes(arrivals):
    arrivals.follow(
        SilentBikeAlerts,
        *[make_report(bike, 0, bike_num=str(bike)) for bike in range(200)],
    )
    arrivals.follow(SilentBikeAlerts, make_report(200, 60, bike_num="7"))
    state_metrics = [
        progress.stateOperators[0] for progress in arrivals.query.recentProgress
    ]
    assert (
        state_metrics[-1].numRowsTotal,
        sum(metrics.numRowsUpdated for metrics in state_metrics),
    ) == (200, 1)
    assert (
        sum(metrics.customMetrics["rocksdbGetCount"] for metrics in state_metrics) < 20
    )


def test_silence_one_microsecond_over_threshold_raises_alert(arrivals):
    reports = [
        make_report(0, 0, delay=0.000001),
        make_report(1, 0, delay=0.000002, bike_num="just in time"),
    ]
    job = arrivals.follow(
        SilentBikeAlerts,
        *reports,
        make_report(2, 12 * SECONDS_PER_HOUR, delay=0.000002, bike_num=None),
    )
    assert column(job.alerts(), "bike_num") == ["b"]


def test_all_folds_unpickle_on_worker_without_package_installed(tmp_path):
    fold_classes = Fold.__subclasses__()
    assert positions.__name__ in {fold_class.__module__ for fold_class in fold_classes}
    script = "import pickle, sys; sys.modules['spokeflow'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(fold_classes),
        cwd=tmp_path,
        check=True,
    )


def test_small_views_join_only_nearby_documents(spark):
    now = START.replace(tzinfo=UTC)
    corners = [(-3.8 + x / 50, 40.3 + y / 50) for x in range(15) for y in range(15)]
    views = [
        dict(request_ts=now, west=x, south=y, east=x + 0.005, north=y + 0.005)
        for x, y in corners
    ]
    documents = [
        dict(ingest_ts=now, location=dict(lon=x + 0.002, lat=y + 0.002))
        for x, y in corners
    ]
    candidates_df = join_view_candidates(
        table(spark, "map_requests", views),
        table(spark, "indexed_docs", documents),
        10,
        4,
    )
    assert candidates_df.count() == len(corners)


def test_windows_are_emitted_and_state_evicted_as_watermark_advances(arrivals):
    job = arrivals.follow(
        TileWindows, *[make_report(hour, hour * SECONDS_PER_HOUR) for hour in range(10)]
    )
    assert job.output.read().count() == 7
    assert (
        arrivals.spark.read.format("statestore").load(arrivals.run.checkpoint).count()
        == 3
    )
