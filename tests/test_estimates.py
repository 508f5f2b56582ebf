"""Tests that compare sketches, samples and simplified tracks with exact reference results."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from spokeflow.fleet.trackers import find_high_volume_trackers
from spokeflow.maps.tiles import estimate_tile_bikes, sample_points, tile_sketches
from spokeflow.plans import fleet, maps
from spokeflow.plans.common_sql import (
    TRACK_CTE,
    is_valid_fix,
    seconds_between,
    tile,
    to_utc,
)
from spokeflow.sources.tables import read_table
from tests.brute_force import douglas_peucker
from tests.builders import records
from tests.comparison import run_sql

POSITION_COLUMNS = ("location.lon", "location.lat")
VALID_POSITIONS_SQL = f"(SELECT *, {tile(14, *POSITION_COLUMNS)} FROM indexed_docs WHERE {is_valid_fix(*POSITION_COLUMNS)})"
ARRIVAL_DATE_SQL = f"CAST({to_utc('received_ts')} AS DATE)"


@pytest.fixture(params=["large_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    return [tuple(row.values()) for row in run_sql(sql, data_dir).to_pylist()]


def test_approx_tile_bikes_match_exact_counts_within_tolerance(spark, data_dir):
    exact = fetch_sql_rows(
        f"""SELECT coalesce(index_name, 'all'), x, y, count(*), count(DISTINCT bike_num)
            FROM {VALID_POSITIONS_SQL} WHERE bike_num IS NOT NULL GROUP BY x, y, ROLLUP (index_name)""",
        data_dir,
    )
    actual = {
        tuple(row[:3]): row[3:]
        for row in maps.approx_tile_bikes(spark, data_dir).collect()
    }
    assert len(actual) == len(exact)
    for *key, report_count, bike_count in exact:
        assert actual[tuple(key)] == (report_count, pytest.approx(bike_count, rel=0.05))


def test_sketches_are_accurate_at_high_cardinality(spark):
    documents_df = spark.range(600_000).selectExpr(
        "string(id % 3) AS index_name",
        "string(id % 200000) AS bike_num",
        "named_struct('lat', 40.4D, 'lon', -3.7D) AS location",
    )
    estimates = [
        row.bikes for row in estimate_tile_bikes(tile_sketches(documents_df)).collect()
    ]
    assert estimates == pytest.approx([200_000] * 4, rel=0.03)


def test_delay_percentiles_are_within_rank_error_bounds(spark, data_dir):
    delay_sql = seconds_between("date_position", "received_ts")
    exact = dict(
        fetch_sql_rows(
            f"SELECT {ARRIVAL_DATE_SQL}, list_sort(list({delay_sql})) FROM bike_reports GROUP BY 1",
            data_dir,
        )
    )
    actual = fleet.approx_delay_percentiles(spark, data_dir).collect()
    assert {row.arrival_day for row in actual} == set(exact)
    for day, report_count, min_delay, *estimates, max_delay in actual:
        delays = exact[day]
        assert (report_count, min_delay, max_delay) == (
            len(delays),
            delays[0],
            delays[-1],
        )
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            low = math.floor((quantile - 0.005) * report_count)
            high = math.ceil((quantile + 0.005) * report_count)
            assert (
                delays[max(low, 1) - 1]
                <= estimate
                <= delays[min(high, report_count) - 1]
            )


def test_high_volume_trackers_match_exact_heavy_hitters_within_tolerance(
    spark, data_dir
):
    exact = fetch_sql_rows(
        f"""SELECT day, bike_num, count(*), sum(count(*)) OVER (PARTITION BY day)::BIGINT
            FROM (SELECT *, {ARRIVAL_DATE_SQL} AS day FROM bike_reports) WHERE bike_num IS NOT NULL GROUP BY 1, 2""",
        data_dir,
    )
    actual = {
        tuple(row[:2]): row[2:]
        for row in fleet.approx_flooding_trackers(spark, data_dir).collect()
    }
    assert actual
    for day, bike, report_count, daily_total in exact:
        if (day, bike) in actual:
            assert report_count >= 0.01 * daily_total
            assert actual[day, bike] == (
                pytest.approx(report_count, abs=int(0.005 * daily_total)),
                daily_total,
            )
        else:
            assert report_count < 0.02 * daily_total


def test_high_volume_trackers_are_detected_when_cardinality_exceeds_sketch_capacity(
    spark,
):
    reports_df = spark.range(0, 500_000, numPartitions=8).selectExpr(
        "timestamp_seconds(0) AS received_ts",
        "CASE WHEN id % 50 = 0 THEN 'heavy' WHEN id % 125 = 1 THEN 'busy' ELSE string(id % 40000) END AS bike_num",
    )
    (heavy_hitter,) = find_high_volume_trackers(reports_df).collect()
    assert (heavy_hitter.bike_num, heavy_hitter.reports) == (
        "heavy",
        pytest.approx(10_000, abs=2500),
    )


def test_point_sample_is_unbiased_deterministic_and_covers_all_tiles(spark, data_dir):
    docs_by_tile = defaultdict(dict)
    for x, y, doc_id, index_name in fetch_sql_rows(
        f"SELECT x, y, document_id, index_name FROM {VALID_POSITIONS_SQL}", data_dir
    ):
        docs_by_tile[x, y][doc_id] = index_name
    samples_by_tile = defaultdict(list)
    sample = sorted(maps.map_point_sample(spark, data_dir).collect())
    for row in sample:
        samples_by_tile[row.x, row.y].append(row)
    actual = defaultdict(int)
    expected = defaultdict(float)
    for tile_key, documents in docs_by_tile.items():
        sample_size = min(50, len(documents))
        assert [row.draw_no for row in samples_by_tile[tile_key]] == list(
            range(1, sample_size + 1)
        )
        assert (
            len({row.document_id for row in samples_by_tile[tile_key]}) == sample_size
        )
        assert {row.weight for row in samples_by_tile[tile_key]} == {
            len(documents) / sample_size
        }
        for row in samples_by_tile[tile_key]:
            actual[documents[row.document_id]] += 1
        for index_name in documents.values():
            expected[index_name] += sample_size / len(documents)
    assert all(
        abs(actual[index_name] - mean) <= 4 * math.sqrt(mean)
        for index_name, mean in expected.items()
    )
    assert (
        sorted(
            sample_points(
                read_table(spark, data_dir, "indexed_docs").repartition(5)
            ).collect()
        )
        == sample
    )


def test_simplified_tracks_match_douglas_peucker_reference(spark, data_dir):
    daily_tracks = fetch_sql_rows(
        f"""WITH {TRACK_CTE}
            SELECT bike_num, day, list([lon, lat] ORDER BY ts), list(report_id ORDER BY ts) FROM track GROUP BY 1, 2""",
        data_dir,
    )
    expected = [
        (bike, day, vertex_no, report_ids[point_index], *points[point_index])
        for bike, day, points, report_ids in daily_tracks
        for vertex_no, point_index in enumerate(douglas_peucker(points, 0.00025), 1)
    ]
    assert sorted(
        tuple(row.values()) for row in records(maps.simplified_tracks(spark, data_dir))
    ) == sorted(expected)
