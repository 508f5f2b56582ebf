"""Tests for sharded state on a large fleet: bikes share state rows but are processed independently."""

from __future__ import annotations

from pathlib import Path

import pytest

from spokeflow.streaming import shards
from spokeflow.streaming.followers import (
    GeofenceEvents,
    LowBatteryAlerts,
    RideDetection,
)
from spokeflow.streaming.shards import SHARDS, ShardedFold, pack_by_shard
from tests.builders import column, records, make_report, table
from tests.test_stateful import SECONDS_PER_HOUR, Arrivals

FLEET_SIZE = 3 * SHARDS


@pytest.fixture
def arrivals(spark):
    return Arrivals(spark)


def get_max_state_rows_updated(harness: Arrivals) -> int:
    return max(
        progress.stateOperators[0].numRowsUpdated
        for progress in harness.query.recentProgress
    )


def get_folded_timestamps(fold, df, monkeypatch) -> list[int]:
    """Return the `t` values of the rows passed to `fold` for a single shard."""
    timestamps = []
    monkeypatch.setattr(
        fold,
        "advance",
        lambda state, bike_rows: (timestamps.extend(row["t"] for row in bike_rows), []),
    )
    ShardedFold(fold, "bike_num", "t").advance(
        None, records(pack_by_shard(df, "bike_num"))
    )
    return timestamps


def test_low_battery_backlog_writes_state_once_per_shard_without_changelog(arrivals):
    low_reports = [
        make_report(bike, 0, bike_num=str(bike), battery=10)
        for bike in range(FLEET_SIZE)
    ]
    charged_reports = [
        make_report(
            FLEET_SIZE + bike, 5 * SECONDS_PER_HOUR, bike_num=str(bike), battery=90
        )
        for bike in range(0, FLEET_SIZE, 2)
    ]
    job = arrivals.follow(LowBatteryAlerts, *low_reports, *charged_reports)
    assert job.output.read().count() == FLEET_SIZE
    assert 0 < get_max_state_rows_updated(arrivals) <= SHARDS
    assert not list(Path(arrivals.run.checkpoint).rglob("*.changelog"))
    is_open_by_bike = {
        int(row["bike_num"]): row["cleared_ts"] is None for row in records(job.alerts())
    }
    assert is_open_by_bike == {bike: bike % 2 == 1 for bike in range(FLEET_SIZE)}


def test_rides_in_same_shard_are_emitted_at_their_own_deadlines(arrivals, monkeypatch):
    def make_ride_reports(bike_num: str, start: int) -> list[dict]:
        return [
            make_report(
                start + step,
                start + step * 500,
                bike_num=bike_num,
                lat=40.4 + step * 0.01,
            )
            for step in (0, 1)
        ]

    monkeypatch.setattr(shards, "SHARDS", 1)
    parked_reports = [
        make_report(10_000 + bike, 0, bike_num=str(bike)) for bike in range(FLEET_SIZE)
    ]
    clock_report = make_report(9_000, 2 * SECONDS_PER_HOUR + 1_300, bike_num="clock")
    job = arrivals.follow(
        RideDetection,
        *make_ride_reports("early", 0),
        *make_ride_reports("late", 400),
        *parked_reports,
        clock_report,
    )
    assert column(job.output.read(), "bike_num") == ["early"]
    job = arrivals.follow(
        RideDetection,
        make_report(9_001, 2 * SECONDS_PER_HOUR + 1_700, bike_num="clock"),
    )
    assert sorted(column(job.output.read(), "bike_num")) == ["early", "late"]
    assert job.results().count() == 2


def test_only_battery_status_changes_are_folded(spark, monkeypatch):
    readings_df = spark.range(1000).selectExpr(
        "'b' AS bike_num", "999 - id AS t", "t BETWEEN 400 AND 599 AS low"
    )
    assert get_folded_timestamps(LowBatteryAlerts.fold, readings_df, monkeypatch) == [
        0,
        400,
        600,
    ]


def test_geofence_backlog_writes_state_once_per_shard(spark, arrivals):
    boundary = [
        dict(lon=lon, lat=lat)
        for lon, lat in [(-10.0, 40.0), (10.0, 40.0), (10.0, 41.0), (-10.0, 41.0)]
    ]
    zones_df = table(
        spark,
        "map_zones",
        [dict(zone_id=7, zone_kind="service_area", boundary=boundary)],
    )
    inside_reports = [
        make_report(bike, 0, bike_num=str(bike), lat=40.5) for bike in range(FLEET_SIZE)
    ]
    later_reports = [
        make_report(
            FLEET_SIZE + bike,
            5 * SECONDS_PER_HOUR,
            bike_num=str(bike),
            lat=40.5 + bike % 2,
        )
        for bike in range(FLEET_SIZE)
    ]
    job = arrivals.follow(
        lambda *args: GeofenceEvents(*args, zones_df), *inside_reports, *later_reports
    )
    assert 0 < get_max_state_rows_updated(arrivals) <= SHARDS
    crossings = sorted(
        (int(row["bike_num"]), row["zone_id"], row["crossing"])
        for row in records(job.results())
    )
    assert crossings == [(bike, 7, "exit") for bike in range(1, FLEET_SIZE, 2)]


def test_only_zone_membership_changes_are_folded(spark, monkeypatch):
    zone_ids_per_point = [[], [], [1, 23], [1, 23], [12, 3], [123], [123], []]
    points = [
        ("b", t, zone_ids)
        for t, zone_ids in reversed(list(enumerate(zone_ids_per_point)))
    ]
    points_df = spark.createDataFrame(
        points, "bike_num string, t bigint, zone_ids array<bigint>"
    )
    assert get_folded_timestamps(GeofenceEvents.fold, points_df, monkeypatch) == [
        0,
        2,
        4,
        5,
        7,
    ]
