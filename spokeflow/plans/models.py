"""Forecasting, prediction and planning models built from the archive of typed records."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spokeflow.models import (
    anomalies,
    battery_use,
    corridors,
    demand,
    depots,
    destinations,
    flows,
    streets,
)
from spokeflow.sources.tables import read_table

# Models are trained on data before this date and evaluated on data from this date onwards.
HOLDOUT_START_DATE = date(2024, 3, 18)


def pickup_forecast(
    spark: SparkSession, data_dir: str, first_day: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Forecast a week of hourly pickups per tile from the preceding two weeks."""
    return demand.forecast_week(read_table(spark, data_dir, "bike_reports"), first_day)


def ride_battery_model(
    spark: SparkSession, data_dir: str, first_day: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Predict battery use for each holdout ride, to check whether a bike can complete a trip."""
    return battery_use.predict_battery_use(
        read_table(spark, data_dir, "bike_reports"), first_day
    )


def ride_destination_model(
    spark: SparkSession, data_dir: str, first_day: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Predict the top three destinations for each holdout ride from data available at its start."""
    return destinations.guess_destinations(
        read_table(spark, data_dir, "bike_reports"), first_day
    )


def street_from_position_model(
    spark: SparkSession, data_dir: str, first_day: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Predict the street of each holdout report from its position, to impute missing addresses."""
    return streets.predict_streets(
        read_table(spark, data_dir, "bike_reports"), first_day
    )


def fleet_drift_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fleet's steady-state distribution without rebalancing."""
    return flows.steady_state_fleet_shares(
        flows.build_ride_graph(read_table(spark, data_dir, "bike_reports"))
    )


def ride_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tiles into service regions so that most rides start and end in the same region."""
    return flows.service_regions(
        flows.build_ride_graph(read_table(spark, data_dir, "bike_reports"))
    )


def rebalancing_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan short van moves to correct the imbalance between tiles caused by rides."""
    return flows.plan_rebalancing_moves(read_table(spark, data_dir, "bike_reports"))


def battery_depot_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select eight depot sites close to where bikes end the day with a low battery."""
    zones = read_table(spark, data_dir, "map_zones")
    return depots.select_depot_sites(read_table(spark, data_dir, "bike_reports"), zones)


def popular_route_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster rides by path shape and return a representative route for each busy corridor."""
    return corridors.find_busy_corridors(read_table(spark, data_dir, "bike_reports"))


def tracker_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bike-days ranked by how strongly they suggest a faulty tracker, tampering or theft."""
    return anomalies.anomaly_scores(read_table(spark, data_dir, "bike_reports"))


def anomaly_hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many workshop-confirmed incidents in the other towns rank among the most anomalous bike-days."""
    scores = anomalies.anomaly_scores(read_table(spark, data_dir, "town_reports"))
    return anomalies.hit_rates(scores, read_table(spark, data_dir, "workshop_checks"))
