"""Test live positions, their change log and derived aggregates across micro-batches, crashes and restarts."""

from __future__ import annotations

import json
import re
from contextlib import contextmanager
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, unhex, when

from spokeflow import cli
from spokeflow.functions.times import MINUTE
from spokeflow.maps.live import LiveLayer, LiveZones
from spokeflow.operators.combining import deduplicate_within_batches
from spokeflow.sources.sinks import Batch
from spokeflow.sources.snapshots import SnapshotTable
from spokeflow.streaming.keyed import read_checkpoint_states
from spokeflow.streaming.positions import (
    POSITION_CHANGE_SCHEMA,
    PositionOwnershipError,
    seed_positions_from_archive,
    open_current_positions,
    start_position_job,
)
from spokeflow.streaming.runner import await_jobs
from tests.builders import (
    column,
    make_messages,
    make_payload,
    records,
    make_report,
    table,
)
from tests.feeds import CrashOnceSink, FeedHarness, crash_then_resume


class PositionJobHarness(FeedHarness):
    """Feed harness extended with the position job's output tables."""

    def __init__(self, spark):
        super().__init__(spark)
        self.positions = open_current_positions(spark, self.path("positions"))
        self.layer = LiveLayer(spark, self.path("layer"))
        self.moves = self.log("moves", POSITION_CHANGE_SCHEMA)
        self.raw.prepare()

    def start(self, run_config=None, **job_options):
        return start_position_job(
            self.raw,
            self.positions,
            self.quarantine,
            run_config or self.run,
            **job_options,
        )

    @contextmanager
    def running(self, **job_options):
        """Run the job and yield a function that sends payloads, waits for their micro-batch and returns its progress."""
        job = self.start(replace(self.run, interval="0 seconds"), **job_options)

        def send_and_wait(*payloads):
            self.send(*payloads)
            while (
                sum(progress.numInputRows for progress in job.recentProgress)
                < self.sent
            ):
                job.processAllAvailable()
            return [
                progress for progress in job.recentProgress if progress.numInputRows
            ][-1]

        try:
            yield send_and_wait
        finally:
            job.stop()

    def fleet(self) -> list[tuple]:
        return [
            tuple(row)
            for row in self.layer.read()
            .filter("z = 0")
            .select("bikes", "mean_battery")
            .collect()
        ]


def at(minute: int, lon: float, bike: object = "b", battery: int = 50) -> str:
    event_time = f"2024-01-15T10:{minute}:00"
    geometry = {"coordinates": [lon, 40]}
    return make_payload(
        DeviceName=str(bike),
        datePosition=event_time,
        geometry=geometry,
        porcBattery=battery,
    )


@pytest.fixture
def live(spark):
    return PositionJobHarness(spark)


def test_live_map_uses_latest_report_and_clears_vacated_tiles_and_zones(live):
    ring = [
        dict(lon=lon, lat=lat) for lon, lat in ((0, 30), (20, 30), (20, 50), (0, 50))
    ]
    zones = LiveZones(
        live.spark,
        live.path("zones"),
        table(live.spark, "map_zones", [dict(zone_id=7, boundary=ring)]),
    )
    with live.running(layer=live.layer, zones=zones, moves=live.moves) as send_and_wait:
        send_and_wait(at(20, 5), at(30, 10), "oops", None)
        assert records(zones.read()) == [
            dict(zone_id=7, bikes=1, docked=0, mean_battery=50.0)
        ]
        send_and_wait(at(40, -100))
        send_and_wait(at(35, 50))
    moves = (
        live.moves.read()
        .select(array("before.coord_x", "after.coord_x").alias("lons"))
        .orderBy("lons")
    )
    assert [row["lons"] for row in records(moves)] == [[None, 10], [10, -100]]
    assert column(live.positions.read(), "coord_x") == [-100]
    assert column(
        read_checkpoint_states(live.spark, live.run.checkpoint), "coord_x"
    ) == [-100]
    assert column(live.layer.read(), "z") == list(range(21))
    assert records(live.layer.read().filter("z = 1").select("x", "y", "bikes")) == [
        dict(x=0, y=0, bikes=1)
    ]
    assert zones.read().isEmpty()
    assert column(live.quarantine.read(), "msg_offset") == [2, 3]


def test_small_batch_cost_is_independent_of_fleet_size(live, monkeypatch):
    scanned_folders = []
    original_scan = SnapshotTable.scan
    costs = []
    monkeypatch.setattr(
        SnapshotTable,
        "scan",
        lambda self, folders: scanned_folders.extend(folders)
        or original_scan(self, folders),
    )
    live.positions.fan_in = live.layer.table.fan_in = 5
    with live.running(layer=live.layer) as send_and_wait:
        for minute, fleet_size in ((30, 20), (40, 2000)):
            send_and_wait(*[at(minute, bike / 20, bike) for bike in range(fleet_size)])
            (state,) = send_and_wait(
                at(minute + 1, 0, bike=0, battery=100)
            ).stateOperators
            rows_written = [
                original_scan(sink, sink.folders()[-1:]).count()
                for sink in (live.positions, live.layer.table)
            ]
            read_metrics = [
                state.customMetrics[name]
                for name in ("rocksdbGetCount", "rocksdbTotalBytesReadThroughIterator")
            ]
            costs.append((state.numRowsUpdated, *rows_written, *read_metrics))
            assert state.numRowsTotal == fleet_size
    assert scanned_folders == []
    assert costs[0] == costs[1] and costs[0][:3] == (1, 1, 21)
    assert live.fleet() == [(2000, 50.025)]


def test_replay_is_idempotent_after_crash_between_layer_and_position_writes(live):
    seed_positions_from_archive(
        live.positions,
        table(
            live.spark,
            "bike_reports",
            [make_report(0, 0), make_report(1, 0, bike_num="c")],
        ),
    )
    live.send(
        at(40, 10, battery=20), at(10, 10, "c", battery=0), at(40, 10, "d", battery=20)
    )
    failing_sink = CrashOnceSink(live.moves)
    crash_then_resume(lambda: live.start(layer=live.layer, moves=failing_sink))
    assert live.fleet() == [(3, 40.0)]
    assert column(live.positions.read(), "origin") == ["archive", "stream", "stream"]
    assert column(live.moves.read(), "bike_num") == ["b", "d"]


def test_restart_rebuilds_stale_layer_and_rejects_externally_modified_positions(live):
    live.send(at(30, 1, "a", 10), at(30, 2, "b", 20))
    await_jobs(live.start())
    live.send(at(31, 3, "b", 40))
    await_jobs(live.start(layer=live.layer))
    assert live.fleet() == [(2, 25.0)]
    seed_positions_from_archive(
        live.positions,
        table(live.spark, "bike_reports", [make_report(0, 0, bike_num="c")]),
    )
    with pytest.raises(PositionOwnershipError):
        live.start(layer=live.layer)


def test_clock_slack_quarantines_future_dated_and_no_fix_reports(live):
    with live.running(clock_slack=5 * MINUTE) as send_and_wait:
        send_and_wait(at(20, 1), at(36, 2), at(25, 181))
        assert column(live.positions.read(), "coord_x") == [1]
        send_and_wait(at(35, 3))
    assert column(live.positions.read(), "coord_x") == [3]
    assert column(live.quarantine.read(), "reject_reason") == ["dated_ahead", "no_fix"]


def test_viewport_reads_only_visible_tiles_including_across_antimeridian(
    live, monkeypatch, capsys
):
    with live.running(layer=live.layer) as send_and_wait:
        send_and_wait(at(30, 179, "a"), at(30, -179, "b"), at(30, 179, "c"))
        send_and_wait(at(31, 1, "c"))
    viewport_df = live.layer.in_view(0, 30, 10, 50, zoom=25)
    assert viewport_df.select("z", "bikes").collect() == [(20, 1)]
    viewport_df.explain("formatted")
    pushed_filters = re.search(r"PushedFilters: .*", capsys.readouterr().out)[0]
    assert all(
        predicate in pushed_filters
        for predicate in ("EqualTo(z,20)", "GreaterThanOrEqual(x", "LessThanOrEqual(y")
    )

    monkeypatch.setattr(cli, "build_session", lambda _: live.spark)
    cli.main(
        f"live-view --layer {live.path('layer')} --west 170.5 --south 30 --east -170 --north 50 --zoom 3".split()
    )
    tiles = map(json.loads, capsys.readouterr().out.splitlines())
    assert sorted((tile["x"], tile["bikes"]) for tile in tiles) == [(0, 1), (7, 1)]


def test_quarantine_preserves_binary_payload_bytes(live):
    # Synthetic payload that is not valid UTF-8.
    malformed_df = make_messages(live.spark, [None]).withColumn(
        "msg_value", unhex(lit("ACED00FF")).cast("string")
    )
    live.raw.write(malformed_df, Batch("feed", 0))
    await_jobs(live.start())
    assert live.quarantine.read().select(F.hex("msg_value")).collect() == [
        ("ACED00FF",)
    ]


def test_hot_key_is_deduplicated_within_each_partition(spark):
    df = spark.range(0, 30_000, 1, 3).select(
        when(col("id") % 3 == 0, "hot").alias("key"), "id"
    )
    assert column(deduplicate_within_batches(df, ["key"], ["id"]), "id") == [
        9998,
        9999,
        19_998,
        19_999,
        29_997,
        29_999,
    ]
    assert column(
        deduplicate_within_batches(
            df.filter("id < 9"), ["key"], ["id"], both_ends=True
        ),
        "id",
    ) == [0, 1, 6, 8]
    assert deduplicate_within_batches(df.filter("id < 0"), ["key"]).isEmpty()
