"""Tests for consolidated history and ride traffic against hand-computed results. Invalid payloads are synthetic."""

from __future__ import annotations

import json
import math
from datetime import UTC, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from spokeflow.indices.history import History, union_deliveries
from spokeflow.maps.traffic import ride_traffic, split_lines_by_tile
from spokeflow.sources.tables import read_table
from spokeflow.telemetry.tracks import rides
from tests.builders import (
    START,
    make_messages,
    make_payload,
    records,
    make_report,
    table,
)

POSITION_TIME = "2024-01-15T10:30:00"


def update(second: int) -> str:
    return f"2024-01-15T10:30:0{second}.000000"


def test_history_deduplicates_by_latest_update_then_source_priority_then_highest_id(
    spark, tmp_path
):
    def make_staged(bike, second: int, battery: object) -> str:
        timestamps = dict(datePosition=POSITION_TIME, lastUpdate=update(second))
        return json.dumps(
            dict(
                bikeNum=bike,
                battery=battery,
                location=dict(lat=1, lon=2),
                coordX=9,
                **timestamps,
            )
        )

    def make_indexed(document_id: int, bike: str | None, second: int) -> dict:
        timestamps = dict(
            ingest_ts=START.replace(tzinfo=UTC),
            date_position=POSITION_TIME,
            last_update=update(second),
        )
        return dict(
            document_id=document_id, bike_num=bike, battery=document_id, **timestamps
        )

    archived = [
        make_report(1, 0, bike_num="tie", battery=1),
        *[make_report(2, 0, bike_num="tie", battery=2)] * 2,
    ]
    archived += [
        make_report(3, 0, bike_num="newer"),
        *[make_report(4, 0, bike_num=None)] * 3,
    ]
    raw_payloads = [
        make_payload(DeviceName=bike, lastUpdate=update(0)) for bike in ("tie", "newer")
    ] + ["oops"]
    deliveries_df = union_deliveries(
        table(spark, "bike_reports", archived),
        make_messages(spark, raw_payloads, at=START - timedelta(days=1)),
        make_messages(
            spark,
            [
                make_staged("newer", 1, 87.0),
                make_staged("tie", 0, 5),
                make_staged(7, 0, 5),
                "[]",
            ],
        ),
        table(
            spark,
            "indexed_docs",
            [
                make_indexed(1, "newer", 1),
                make_indexed(2, "own", 0),
                make_indexed(3, "own", 0),
            ],
        ),
    )
    history = History(spark, str(tmp_path))
    for _ in range(2):
        history.rebuild(deliveries_df)
    history_df = history.read().orderBy("bike_num")
    assert history_df.select(
        "source", "battery", "bike_in_station", "lon", "deliveries"
    ).collect() == [
        ("stage", 87, None, 2, 4),
        ("index", 3, None, None, 2),
        ("archive", 2, 0, -3.7, 4),
    ]
    assert [row["first_received"].day for row in records(history_df)] == [14, 15, 14]
    assert [tuple(row) for row in history.ledger().collect()] == [
        ("archive", 7, 3, 1, 2, 1),
        ("raw", 3, 0, 1, 2, 0),
        ("stage", 4, 0, 2, 1, 1),
        ("index", 3, 0, 0, 2, 1),
    ]
    quarantined_df = history.quarantine.read()
    assert sorted(
        map(
            tuple,
            quarantined_df.select("source", "delivery_id", "reject_reason").collect(),
        )
    ) == [
        ("archive", 4, "bike_num"),
        ("raw", 2, "malformed_json"),
        ("stage", 2, "bikeNum"),
        ("stage", 3, "malformed_json"),
    ]
    assert quarantined_df.filter("payload IS NULL").isEmpty()


def test_line_is_split_proportionally_across_intersected_tiles(spark):
    cases = {
        (0.5, 0.5, 2.5, 1.5): {(0, 0): 0.25, (1, 0): 0.25, (1, 1): 0.25, (2, 1): 0.25},
        (1.5, 1.5, 0.5, 0.5): {(1, 1): 0.5, (0, 0): 0.5},
        (1.0, 0.5, 1.0, 2.0): {(1, 0): 1 / 3, (1, 1): 2 / 3},
        (3.0, 2.0, 1.0, 2.0): {(2, 2): 0.5, (1, 2): 0.5},
        (4.0, 4.0, 4.0, 4.0): {(3, 3): 1.0},
    }
    actual = {line: {} for line in cases}
    for row in split_lines_by_tile(
        spark.createDataFrame(list(cases), ["x0", "y0", "x1", "y1"]), zoom=2
    ).collect():
        actual[row[:4]][row.x, row.y] = pytest.approx(row.share)
    assert actual == cases


def test_ride_is_counted_once_per_tile_across_midnight(spark):
    midnight_s = 13.5 * 3600
    round_trip_points = [
        (midnight_s + 100 * step, 40.42 + 0.003 * (step % 2)) for step in range(-3, 4)
    ]
    reports = [
        make_report(0, seconds + offset, lat=lat)
        for offset in (0, 5000)
        for seconds, lat in round_trip_points
    ]
    tiles = records(ride_traffic(table(spark, "bike_reports", reports)))
    assert len(tiles) >= 3 and {(tile["rides"], tile["bikes"]) for tile in tiles} == {
        (2, 1)
    }
    assert math.isclose(sum(tile["duration_s"] for tile in tiles), 1200)


def test_tile_totals_match_ride_totals(spark, awkward_dir):
    reports = read_table(spark, awkward_dir, "town_reports")
    expected = (
        rides(reports)
        .agg(F.sum("distance_m"), F.sum(col("last.t") - col("first.t")) / 1e6)
        .first()
    )
    assert ride_traffic(reports, zoom=14).groupBy().sum(
        "distance_m", "duration_s"
    ).first() == pytest.approx(expected)
