"""Evaluate models on holdout data, and optimisers against baselines or brute-force solutions."""

from __future__ import annotations

import json
import random
from collections import Counter
from datetime import datetime, timedelta
from functools import partial
from itertools import permutations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, timestamp_seconds, when

from spokeflow.models import (
    anomalies,
    battery_use,
    corridors,
    demand,
    destinations,
    flows,
    streets,
)
from spokeflow.plans import models
from spokeflow.plans.common_sql import (
    HAS_FIX,
    RIDES_WITH_DEPS,
    TRACK_CTE,
    tile,
    tile_x,
    tile_y,
    to_utc,
    containing_zones_cte,
)
from spokeflow.sources.tables import read_table
from tests.brute_force import has_negative_cycle, min_transport_cost, walk_shares
from tests.builders import START, column, records, make_report, table
from tests.comparison import assert_tables_equal, run_sql

HOLDOUT_START = datetime(2024, 3, 18)
SECONDS_PER_DAY = 86_400


@pytest.fixture(params=["large_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def add_duplicate_and_invalid_rows(reports: list[dict]) -> list[dict]:
    """Append duplicates and rows with a null `bike_num`, neither of which may affect results."""
    null_bike_rows = [
        row | dict(report_id=-row["report_id"] - 1, bike_num=None)
        for row in reports[::2]
    ]
    return reports + reports[::3] + null_bike_rows


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def get_ride_outcomes(rides: pd.DataFrame) -> list[tuple]:
    return sorted(zip(rides.bike_num, rides.start_ts, rides.actual))


def load_rides_with_tiles(data_dir: str, zoom: int) -> pd.DataFrame:
    tile_columns = f"{tile(zoom, 'start_lon', 'start_lat')}, {tile_x('end_lon', zoom)} to_x, {tile_y('end_lat', zoom)} to_y"
    return run_sql(
        f"WITH {RIDES_WITH_DEPS} SELECT *, {tile_columns} FROM rides", data_dir
    ).to_pandas()


def count_ride_edges(data_dir: str) -> Counter:
    rides = load_rides_with_tiles(data_dir, 15)
    return Counter(zip(zip(rides.x, rides.y), zip(rides.to_x, rides.to_y)))


@pytest.mark.parametrize(
    ("tables", "allowed"), [("large_dir", 0.8), ("sample_dir", 1.0)]
)
def test_pickup_forecast_beats_per_tile_mean_baseline(spark, request, tables, allowed):
    data_dir = request.getfixturevalue(tables)
    rides = load_rides_with_tiles(data_dir, 14).assign(
        hour_ts=lambda df: df.start_ts.dt.floor("h")
    )
    train_counts = (
        rides[(rides.start_ts >= "2024-03-04") & (rides.start_ts < HOLDOUT_START)]
        .groupby(["x", "y"])
        .size()
    )
    result = to_pandas(models.pickup_forecast(spark, data_dir))
    assert len(result) == 168 * len(train_counts)
    actual = rides.groupby(["x", "y", "hour_ts"]).size()
    assert list(result.actual) == [
        actual.get(key, 0) for key in zip(result.x, result.y, result.hour_ts)
    ]
    baseline = np.array([train_counts[key] / 336 for key in zip(result.x, result.y)])
    assert (result.predicted >= 0).all()
    assert np.linalg.norm(result.actual - result.predicted) <= allowed * np.linalg.norm(
        result.actual - baseline
    )


@pytest.mark.parametrize("tables", ["large_dir", "sample_dir"])
def test_battery_model_halves_mae_of_mean_baseline(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    rides = load_rides_with_tiles(data_dir, 14).dropna(subset="battery_used")
    train = rides[rides.start_ts < HOLDOUT_START]
    holdout = rides[rides.start_ts >= HOLDOUT_START]
    result = to_pandas(models.ride_battery_model(spark, data_dir))
    assert get_ride_outcomes(result) == get_ride_outcomes(
        holdout.assign(actual=holdout.battery_used)
    )
    assert result.predicted.notna().all()
    baseline_error = (result.actual - train.battery_used.mean()).abs().mean()
    assert (result.actual - result.predicted).abs().mean() <= baseline_error / 2


def test_destination_top_3_accuracy_beats_most_frequent_baseline(spark, large_dir):
    rides = load_rides_with_tiles(large_dir, 14).assign(
        actual=lambda df: df.to_x.astype(str) + "/" + df.to_y.astype(str)
    )
    train = rides[rides.start_ts < HOLDOUT_START]
    holdout = rides[rides.start_ts >= HOLDOUT_START]
    result = to_pandas(models.ride_destination_model(spark, large_dir))
    assert get_ride_outcomes(result) == get_ride_outcomes(holdout)
    predictions = result[["guess_1", "guess_2", "guess_3"]]
    assert (predictions.nunique(axis=1) == 3).all() and predictions.isin(
        set(train.actual)
    ).all(axis=None)
    baseline = holdout.actual.isin(train.actual.value_counts().index[:3]).mean()
    assert predictions.eq(result.actual, axis=0).any(axis=1).mean() >= baseline + 0.02


def test_street_model_matches_or_beats_per_tile_mode_baseline(spark, data_dir):
    expected = run_sql(
        f"""WITH streets AS (
                SELECT DISTINCT report_id, {tile(18, "coord_x", "coord_y")},
                       {to_utc("received_ts")} >= TIMESTAMP '{HOLDOUT_START}' AS later,
                       nullif(trim(lower(nfc_normalize(split_part(address, ',', 1))), ' '), '') AS street
                FROM bike_reports WHERE {HAS_FIX}),
            commonest AS (
                SELECT x, y, street AS guess FROM streets WHERE NOT later AND street IS NOT NULL GROUP BY x, y, street
                QUALIFY row_number() OVER (PARTITION BY x, y ORDER BY count(*) DESC, street) = 1)
            SELECT report_id, street AS actual, guess FROM streets LEFT JOIN commonest USING (x, y) WHERE later""",
        data_dir,
    )
    result = models.street_from_position_model(spark, data_dir).toArrow()
    assert_tables_equal(
        result.select(["report_id", "actual"]), expected.select(["report_id", "actual"])
    )
    result = result.to_pandas()
    expected = expected.to_pandas()
    assert (result.actual == result.predicted).sum() >= (
        expected.actual == expected.guess
    ).sum()
    assert result.predicted.notna().all() == expected.guess.notna().any()


def test_models_learn_fixed_schedule_from_dirty_data(spark):
    """One bike rides north at 09:00 on weekdays; another rides south from a different origin at noon every day."""
    reports = []
    holdout_start = (START + timedelta(days=14)).date()
    for day in range(21):
        for bike, hours, lon, lat_delta in (
            ("a", -1.5, -3.7, 0.03),
            ("b", 1.5, -3.5, -0.03),
        )[day % 7 >= 5 :]:
            seconds = day * SECONDS_PER_DAY + hours * 3600
            reports.append(
                make_report(
                    len(reports), seconds, lon, 40.42, bike_num=bike, battery=90
                )
            )
            reports.append(
                make_report(len(reports), seconds + 1, 0.0, 0.0, bike_num=bike)
            )
            reports.append(
                make_report(
                    len(reports),
                    seconds + 500,
                    lon,
                    40.42 + lat_delta,
                    bike_num=bike,
                    battery=80,
                )
            )
    reports_df = table(spark, "bike_reports", add_duplicate_and_invalid_rows(reports))
    forecast = to_pandas(demand.forecast_week(reports_df, holdout_start))
    assert len(forecast) == 2 * 168 and forecast.actual.sum() == 12
    assert forecast.nlargest(10, "predicted").actual.all()
    predictions = to_pandas(destinations.guess_destinations(reports_df, holdout_start))
    assert (
        len(predictions) == 12
        and (predictions.guess_1 == predictions.actual).all()
        and predictions.guess_3.isna().all()
    )
    assert column(
        battery_use.predict_battery_use(reports_df, holdout_start), "predicted"
    ) == pytest.approx([10] * 12)


def test_service_regions_separate_neighbourhoods_linked_by_one_ride(spark):
    west, east = (
        [(lon + 0.011 * step, 40.42) for step in range(3)] for lon in (-3.75, -3.70)
    )
    trips = [*permutations(west, 2), *permutations(east, 2), (west[-1], east[0])]
    reports = [
        make_report(2 * trip_id + i, i * 500, *coords, bike_num=str(trip_id))
        for trip_id, trip in enumerate(trips)
        for i, coords in enumerate(trip)
    ]
    result = to_pandas(
        flows.service_regions(
            flows.build_ride_graph(
                table(spark, "bike_reports", add_duplicate_and_invalid_rows(reports))
            )
        )
    )
    assert list(result.sort_values("x").region_rides) == [7] * 3 + [6] * 3
    assert sorted(set(result.share_staying)) == [6 / 7, 1]


def test_predictions_are_independent_of_holdout_labels_and_row_order(spark, sample_dir):
    reports = read_table(spark, sample_dir, "bike_reports")
    holdout_start = HOLDOUT_START.date()
    is_holdout = col("received_ts") >= timestamp_seconds(lit(1_710_720_000))
    masked_reports = reports.withColumn(
        "address", when(~is_holdout, col("address"))
    ).repartition(7)
    for predict in (
        streets.predict_streets,
        battery_use.predict_battery_use,
        destinations.guess_destinations,
    ):
        expected, result = (
            sorted(predict(df, holdout_start).drop("actual").collect())
            for df in (reports, masked_reports)
        )
        assert expected == result


def test_predictions_are_null_without_training_rides(spark):
    reports = table(
        spark,
        "bike_reports",
        [make_report(0, 0), make_report(1, 100, lat=40.425, battery=78)],
    )
    holdout_start = datetime(2024, 1, 1).date()
    assert [
        row[-2:]
        for row in battery_use.predict_battery_use(reports, holdout_start).collect()
    ] == [(2, None)]
    assert [
        row[-3:]
        for row in destinations.guess_destinations(reports, holdout_start).collect()
    ] == [(None, None, None)]


def test_drift_shares_match_transition_matrix_power(spark, data_dir):
    edges = count_ride_edges(data_dir)
    result = records(models.fleet_drift_shares(spark, data_dir))
    assert {(row["x"], row["y"]): row["share"] for row in result} == pytest.approx(
        walk_shares(edges), rel=1e-5
    )
    assert sum(row["departures"] for row in result) == edges.total()


@pytest.mark.parametrize("bound", [1.0, 1.1])
def test_rebalancing_clears_all_imbalances_within_cost_bound(spark, data_dir, bound):
    net_flows: Counter = Counter()
    for (start, end), rides in count_ride_edges(data_dir).items():
        net_flows[end] += rides
        net_flows[start] -= rides
    plan = flows.plan_rebalancing_moves(
        read_table(spark, data_dir, "bike_reports"), bound
    ).collect()
    assert (
        sum(move.bikes * move.tile_distance for move in plan)
        <= bound * min_transport_cost(net_flows) + 1e-6
    )
    moves = {
        ((move.from_x, move.from_y), (move.to_x, move.to_y)): move.bikes
        for move in plan
    }
    assert all(
        net_flows[origin] > 0 > net_flows[destination] for origin, destination in moves
    )
    for (origin, destination), bikes in moves.items():
        net_flows[origin] -= bikes
        net_flows[destination] += bikes
    assert not any(net_flows.values())
    assert bound > 1 or not has_negative_cycle(list(moves))


def test_most_rides_stay_within_their_region(spark, large_dir):
    edges = count_ride_edges(large_dir)
    result = to_pandas(models.ride_communities(spark, large_dir))
    region_by_tile = dict(
        zip(zip(result.x, result.y), zip(result.region_x, result.region_y))
    )
    assert set(region_by_tile) == {node for edge in edges for node in edge}
    internal_share = (
        sum(
            rides
            for (start, end), rides in edges.items()
            if region_by_tile[start] == region_by_tile[end]
        )
        / edges.total()
    )
    regions = result.drop_duplicates(["region_x", "region_y"])
    assert (
        regions.region_rides * regions.share_staying
    ).sum() / edges.total() == pytest.approx(internal_share)
    random_baseline = ((regions.region_rides / edges.total()) ** 2).sum()
    assert (
        len(regions) > 1
        and internal_share > 0.5
        and internal_share > random_baseline + 0.15
    )
    assert regions.share_staying.min() >= 0.5


def test_depots_are_cluster_centroids_and_beat_grid_baseline(spark, data_dir):
    stranded = run_sql(
        f"""WITH {TRACK_CTE}, ends AS (
                SELECT * FROM track QUALIFY row_number() OVER (PARTITION BY bike_num, day ORDER BY ts DESC) = 1),
            {containing_zones_cte("ends", "bike_num, ts")}
            SELECT lon, lat FROM ends SEMI JOIN (FROM around WHERE zone_kind = 'service_area') USING (bike_num, ts)
            WHERE battery BETWEEN 0 AND 20 AND bike_in_station <> 1""",
        data_dir,
    ).to_pandas()
    result = to_pandas(models.battery_depot_sites(spark, data_dir)).sort_values(
        "site_no"
    )
    sites = result[["lon", "lat"]].to_numpy()
    assert len(sites) == min(
        8, len(stranded.drop_duplicates())
    ) and sites.tolist() == sorted(sites.tolist())
    squared_distances = (((stranded.to_numpy()[:, None] - sites) * [0.76, 1]) ** 2).sum(
        axis=2
    )
    clusters = stranded.groupby(squared_distances.argmin(axis=1))
    assert list(clusters.size()) == list(result.points)
    assert np.linalg.norm(clusters.mean().to_numpy() - sites, axis=1).max() <= 1e-4
    cells = np.minimum(
        (stranded - stranded.min()) / (stranded.max() - stranded.min()) * [4, 2], [3, 1]
    ).astype(int)
    grid_residuals = (
        stranded - stranded.groupby([cells.lon, cells.lat]).transform("mean")
    ) * [0.76, 1]
    assert squared_distances.min(axis=1).sum() <= (grid_residuals**2).sum().sum()


def test_corridors_distinguish_paths_with_same_endpoints(spark):
    add_noise = partial(random.Random(1).gauss, sigma=3e-4)
    straight = [(-3.72 + 0.005 * step, 40.42) for step in range(9)]
    detour = [
        (lon, lat + 0.003 * min(step, 8 - step))
        for step, (lon, lat) in enumerate(straight)
    ]
    paths = (
        [straight] * 20
        + [detour] * 12
        + [straight[::-1]] * 7
        + [[(lon, 40.3) for lon, _ in straight]] * 2
    )
    before_midnight = 13.4 * 3600
    reports = [
        make_report(
            ride * 10 + step,
            before_midnight + step * 120,
            *map(add_noise, (lon, lat)),
            bike_num=str(ride),
        )
        for ride, path in enumerate(paths)
        for step, (lon, lat) in enumerate(path)
    ]
    reports += [
        make_report(1000, before_midnight + 60, lon=float("nan"), bike_num="0"),
        make_report(1001, 0, bike_num="once"),
    ]
    result = corridors.find_busy_corridors(
        table(spark, "bike_reports", add_duplicate_and_invalid_rows(reports))
    ).orderBy("corridor_no")
    result = result.collect()
    assert [row.rides for row in result] == [20, 12, 7]
    for row, path in zip(result, (straight, detour, straight[::-1])):
        assert np.array(json.loads(row.line)["coordinates"])[::3] == pytest.approx(
            np.array(path[::4]), abs=4e-4
        )


def test_assigns_cluster_leader_to_every_route_in_long_chain(spark):
    """Each route is similar only to its neighbours and busier than the previous one, so each iteration yields one leader."""
    rows = [
        (a, b, 2**b, float(abs(a - b)))
        for a in range(11)
        for b in range(11)
        if abs(a - b) <= 1
    ]
    leader_by_route = dict(
        corridors.assign_cluster_leaders(
            spark.createDataFrame(rows, ["route", "other", "rides", "gap"])
        ).collect()
    )
    assert (
        sorted(leader_by_route) == list(range(11))
        and len(set(leader_by_route.values())) > 3
    )
    assert all(abs(route - leader) <= 1 for route, leader in leader_by_route.items())


def test_tracker_with_excessive_reports_ranks_first(spark, large_dir):
    noisiest_bike = run_sql("SELECT mode(bike_num) FROM bike_reports", large_dir)[0][
        0
    ].as_py()
    top_anomalies = (
        models.tracker_anomaly_scores(spark, large_dir)
        .where("anomaly_rank <= 10")
        .collect()
    )
    assert {(row.bike_num, row.main_sign) for row in top_anomalies} == {
        (noisiest_bike, "reports")
    }


def test_injected_anomalies_rank_first_with_correct_cause(spark):
    reports = []
    for bike in range(40):
        for i in range(18):
            anomaly_fields = {
                (1, True): dict(coord_x=0.0, coord_y=0.0),
                (2, True): dict(coord_y=40.42 + 0.05 * (i - 5)),
                (3, True): dict(battery=80 - 10 * (i - 5)),
            }.get((bike, 6 <= i < 11), {})
            post_anomaly_fields = (
                {2: dict(coord_y=40.67), 3: dict(battery=30)}.get(bike, {})
                if i >= 11
                else {}
            )
            seconds = i // 6 * SECONDS_PER_DAY + i % 6 * 3600
            reports.append(
                make_report(
                    bike * 100 + i,
                    seconds,
                    bike_num=str(bike),
                    **anomaly_fields,
                    **post_anomaly_fields,
                )
            )
    ranked = sorted(
        anomalies.anomaly_scores(
            table(spark, "bike_reports", add_duplicate_and_invalid_rows(reports))
        ).collect()
    )
    assert len(ranked) == 120
    assert [row.anomaly_rank for row in ranked] == [
        1 + sum(other.score > row.score for other in ranked) for row in ranked
    ]
    assert {(row.bike_num, row.day.day, row.suggests) for row in ranked[:3]} == {
        ("1", 16, "faulty tracker"),
        ("2", 16, "theft"),
        ("3", 16, "tampering"),
    }
    assert ranked[2].score > ranked[3].score == 0


def test_hit_rates_count_each_checked_day_once_per_finding(spark):
    day = START.date()
    ranked = [
        (str(rank), day, rank, 50.0 - rank, "faulty tracker") for rank in range(1, 41)
    ]
    scores = spark.createDataFrame(
        ranked, ["bike_num", "day", "anomaly_rank", "score", "suggests"]
    )
    findings = [
        ("1", "tracker"),
        ("1", "tracker"),
        ("1", "theft"),
        ("3", "tracker"),
        ("2", None),
        ("unknown", "theft"),
    ]
    checks = table(
        spark,
        "workshop_checks",
        [
            dict(bike_num=bike, check_day=day, finding=finding)
            for bike, finding in findings
        ],
    )
    assert sorted(anomalies.hit_rates(scores, checks).collect()) == [
        ("theft", 1, 1, 0, 1.0),
        ("tracker", 2, 1, 1, 0.5),
    ]


def test_incidents_are_flagged_far_more_often_than_normal_days(spark, large_dir):
    shares = {
        row.finding: row.flagged_share
        for row in models.anomaly_hit_rates(spark, large_dir).collect()
    }
    assert (
        min(shares[finding] for finding in ("tracker", "tampering", "theft"))
        > 3 * shares["none"]
    )


def test_theft_detection_generalises_to_towns_excluded_from_feature_selection(
    spark, large_dir
):
    """The `carried_off_m` feature was selected using only the first town, but these totals informed its weight."""
    tables = (
        read_table(spark, large_dir, name)
        for name in ("town_reports", "workshop_checks")
    )
    reports, checks = (df.where("bike_num NOT LIKE '0001-%'") for df in tables)
    thefts = (
        anomalies.hit_rates(anomalies.anomaly_scores(reports), checks)
        .where("finding = 'theft'")
        .first()
    )
    assert thefts.bike_days >= 15 and thefts.explained >= 0.7 * thefts.bike_days
