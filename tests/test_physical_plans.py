"""Test physical plan properties that affect performance at scale but are not visible in query results."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from spokeflow.indices.daily import import_documents, open_index
from spokeflow.maps.views import filter_by_viewport, tiles_per_request
from spokeflow.plans import fleet, ingest, maps
from spokeflow.sources import workspace
from spokeflow.sources.tables import read_table
from spokeflow.telemetry.tracks import day_chunk, moving_runs
from tests.builders import column
from tests.comparison import assert_matches_sql
from tests.statements import SQL_BY_QUERY


def get_final_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.fixture(autouse=True)
def unabridged_plans(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", 10_000)
    yield
    spark.conf.unset("spark.sql.maxMetadataStringLength")


@pytest.mark.parametrize("query", [ingest.stage_documents, ingest.typed_records])
def test_decoding_avoids_shuffles_python_udfs_and_reparsing_in_filters(
    spark, sample_dir, query
):
    plan = get_final_plan(query(spark, sample_dir))
    assert "Exchange" not in plan and "Python" not in plan
    assert plan.count("from_json") == 2
    assert not re.search(r"Filter .*from_json", plan)
    assert "msg_key" not in plan


def test_denylist_uses_single_scan_without_python_udfs_or_shuffles(spark, sample_dir):
    plan = get_final_plan(ingest.field_denylist(spark, sample_dir))
    assert plan.count("FileScan") == 1 and plan.count("aggregate(") == 1
    assert "Exchange" not in plan and "Python" not in plan


def test_viewport_filter_prunes_partitions_and_pushes_down_bounding_box(
    spark, sample_dir, tmp_path
):
    index = open_index(spark, str(tmp_path))
    import_documents(index, read_table(spark, sample_dir, "indexed_docs"))
    plan = get_final_plan(filter_by_viewport(index.read(), maps.TOWN_CENTRE_VIEW))
    assert re.search(r"PartitionFilters: \[[^\]]*bike-data-2024.02.19", plan)
    assert re.search(
        r"PushedFilters: \[.*GreaterThanOrEqual\(location.lon.*LessThanOrEqual\(date_position",
        plan,
    )


def test_viewport_matches_are_not_shuffled_and_split_bikes_are_counted_once(
    spark, sample_dir
):
    documents, requests = (
        read_table(spark, sample_dir, name) for name in ("indexed_docs", "map_requests")
    )
    tiles = tiles_per_request(documents, requests, part_size=150)
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((.*?)\)", get_final_plan(tiles)
    )
    assert ["request_id" in keys for keys in shuffle_keys if "bike_num" in keys] == [
        False
    ]
    assert_matches_sql(tiles, SQL_BY_QUERY[maps.viewport_request_tiles], sample_dir)


@pytest.mark.parametrize(
    "query", [fleet.bike_rides, fleet.gps_spikes, fleet.daily_bike_summary]
)
def test_tracks_are_scanned_once_and_partitioned_by_bike_and_day(
    spark, sample_dir, query
):
    plan = get_final_plan(query(spark, sample_dir))
    assert plan.count("FileScan") == 1 and "address" not in plan
    assert "partial_max_by" in plan
    assert re.search(r"hashpartitioning\(bike_num#\d+, _?chunk", plan)


@pytest.mark.parametrize(
    "query",
    [
        maps.viewport_request_tiles,
        maps.zone_choropleth,
        fleet.station_catchment,
        fleet.nearest_station_match,
    ],
)
def test_spatial_joins_are_equi_joins(spark, sample_dir, query):
    plan = get_final_plan(query(spark, sample_dir))
    assert "BroadcastHashJoin" in plan
    assert "NestedLoop" not in plan and "Cartesian" not in plan


@pytest.mark.parametrize(
    "query",
    [
        maps.viewport_request_tiles,
        maps.zone_choropleth,
        maps.address_search,
        fleet.nearest_station_match,
    ],
)
def test_lookups_too_large_to_broadcast_give_the_same_results(
    spark, awkward_dir, monkeypatch, query
):
    monkeypatch.setattr(workspace, "BROADCAST_ROW_LIMIT", 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        result = query(spark, awkward_dir)
        assert "Broadcast" not in get_final_plan(result)
        assert_matches_sql(result, SQL_BY_QUERY[query], awkward_dir)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_hot_key_sort_is_spread_across_partitions(spark):
    skewed_df = spark.range(30_000).selectExpr(
        "'hot' AS bike_num", "id * 120000000 AS t", "0D AS lon", "1D AS lat"
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        partial_sessions = moving_runs().pieces(skewed_df, day_chunk())
        partition_sizes = partial_sessions.groupBy(spark_partition_id()).agg(
            F.sum("points").alias("points")
        )
        assert max(column(partition_sizes, "points")) < 30_000 / 3
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_top_n_limit_is_applied_before_shuffle(spark, sample_dir):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_final_plan(maps.map_point_sample(spark, sample_dir)),
    )
