"""Small test cases with hand-computed or simulated results, independent of the SQL. All rows are synthetic."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import UTC, date, timedelta

import pytest
from pyspark.sql.functions import lit

from spokeflow.fleet import coverage, open_data
from spokeflow.telemetry.backlog import simulate_batch_waits
from tests.builders import START, make_report, table

SECONDS_PER_HOUR = 3600
SECONDS_PER_WEEK = 7 * 24 * SECONDS_PER_HOUR


@pytest.mark.parametrize("chunk_offsets", [7, 10**6])
def test_batch_waits_match_sequential_simulation(spark, chunk_offsets):
    rng = random.Random(0)
    before_midnight = START.replace(hour=23, minute=59, second=30, tzinfo=UTC)
    arrivals = {
        partition: [
            i // 15 * 12 + rng.choice([0, 0, 0.25, 1, 2.5, 20]) for i in range(60)
        ]
        for partition in (0, 1)
    }
    rows = [
        dict(
            msg_partition=partition,
            msg_offset=3 * i - 9,
            msg_ts=before_midnight + timedelta(seconds=seconds),
        )
        for partition, times in arrivals.items()
        for i, seconds in enumerate(times)
    ]
    waits_by_key = defaultdict(list)
    for limit in (1, 4, 100):
        for partition, times in arrivals.items():
            queue = list(times)
            for second in range(200):
                for _ in range(limit):
                    if queue and queue[0] < second:
                        waits_by_key[
                            limit, partition, date(2024, 1, 15 + (queue[0] >= 30))
                        ].append(second - queue.pop(0))
    actual = simulate_batch_waits(
        table(spark, "raw_messages", rows), (1, 4, 100), chunk_offsets
    ).collect()
    assert {row[:3]: row[3:] for row in actual} == {
        key: (
            len(waits),
            sum(wait > 1 for wait in waits),
            pytest.approx(sum(waits) / len(waits)),
            max(waits),
        )
        for key, waits in waits_by_key.items()
    }


def test_coverage_counts_only_nearby_charged_bikes(spark):
    """Hours run from 11:00 to 06:00. The service area contains one tile centre, at (-3.7010, 40.4208)."""
    ring = [
        dict(lon=-3.701 + dx, lat=40.4208 + dy)
        for dx, dy in ((-1e-3, -9e-4), (1e-3, -9e-4), (0, 1.2e-3))
    ]
    zones = [
        dict(zone_id=n, zone_kind=kind, boundary=ring)
        for n, kind in enumerate(["service_area"] * 2 + [None])
    ]
    zones.append(dict(zone_id=9, zone_kind="service_area", boundary=None))
    reports = [
        make_report(0, 0, bike_num="stays for 11:00 to 16:00"),
        make_report(1, SECONDS_PER_HOUR, bike_num="leaves after 12:00"),
        make_report(2, 2 * SECONDS_PER_HOUR, lat=40.43, bike_num="leaves after 12:00"),
        make_report(3, 7 * SECONDS_PER_HOUR, battery=19, bike_num="flat"),
        make_report(4, 7 * SECONDS_PER_HOUR, bike_num=None),
        make_report(5, 14.5 * SECONDS_PER_HOUR, bike_num="there at 01:00 and 02:00"),
        make_report(
            6, 16 * SECONDS_PER_HOUR, battery=255, bike_num="there at 01:00 and 02:00"
        ),
        make_report(7, 20 * SECONDS_PER_HOUR, lon=0.0, lat=0.0),
    ]
    coverage_df = coverage.compute_coverage(
        table(spark, "bike_reports", reports * 2), table(spark, "map_zones", zones)
    )
    assert [row[2:] for row in coverage_df.collect()] == [(8, 12, 8)]


def build_rides_df(spark, *groups: tuple[list[str], float, float]):
    """Build trip groups from one northbound ride per bike in each (bikes, longitude, start seconds) group."""
    rides = [
        (bike, lon, start_seconds)
        for bikes, lon, start_seconds in groups
        for bike in bikes
    ]
    reports = [
        make_report(
            2 * i + is_end,
            start_seconds + i * 700 % 4200 + is_end * 30,
            lon,
            40.42 + is_end * 0.002,
            bike_num=bike,
        )
        for i, (bike, lon, start_seconds) in enumerate(rides)
        for is_end in (0, 1)
    ]
    return open_data.build_trip_groups(table(spark, "bike_reports", reports))


def test_open_trips_use_finest_zoom_with_five_bikes_and_overwrite_by_week(
    spark, tmp_path
):
    release = open_data.OpenTrips(spark, str(tmp_path))
    five_bikes = list("abcde")
    three_bikes = list("fgh")
    two_bikes = list("ij")
    repeated_bike = ["k"] * 6
    groups = [
        (five_bikes, -3.7, 0),
        (three_bikes, -3.707, 0),
        (two_bikes, -3.711, 0),
        (repeated_bike, -3.0, 0),
        (five_bikes, -3.7, SECONDS_PER_WEEK),
    ]
    for _ in range(2):
        release.publish(build_rides_df(spark, *groups))
        actual = sorted(
            (row.week_start.day, row.day_part, row.z, row.rides)
            for row in release.read().collect()
        )
        assert actual == [(15, 6, 14, 5), (15, 6, 16, 5), (22, 6, 16, 5)]
    release.publish(build_rides_df(spark, (five_bikes[:4], -3.7, SECONDS_PER_WEEK)))
    assert release.read().count() == 2
    assert release.ride_counts() == {
        "2024-01-15": dict(released=10, withheld=6),
        "2024-01-22": dict(released=0, withheld=4),
    }


def test_publish_rejects_group_with_too_few_bikes(spark, tmp_path):
    release = open_data.OpenTrips(spark, str(tmp_path))
    with pytest.raises(open_data.UnsafeReleaseError):
        release.publish(
            build_rides_df(spark, (list("abcd"), -3.7, 0)).withColumn("z", lit(10))
        )
    assert release.read().count() == 0 and not release.ride_counts()
