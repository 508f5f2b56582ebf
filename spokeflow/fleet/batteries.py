"""Detect battery recharges and swaps, and identify batteries that drain too fast."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from spokeflow.functions.times import micros_to_ntz
from spokeflow.operators.sequences import Sessionizer, StepAggregate
from spokeflow.sources.workspace import materialize_with_metrics
from spokeflow.telemetry.tracks import (
    battery_used,
    day_chunk,
    is_valid_battery,
    readings,
    current_point_struct,
    build_track_with_moves,
)


def detect_recharges(reports: DataFrame, min_gain: int = 20) -> DataFrame:
    """Find sessions of non-decreasing battery level that gain at least `min_gain`. An undocked recharge is a swap."""

    def increase_time(prev: Column, curr: Column) -> Column:
        return when(curr.battery > prev.battery, curr.t)

    def is_docked_increase(prev: Column, curr: Column) -> Column:
        return (curr.battery > prev.battery) & (curr.bike_in_station == 1)

    sessionizer = Sessionizer(
        "bike_num",
        "t",
        ["battery", "bike_in_station"],
        lambda prev, curr: curr.battery >= prev.battery,
        {
            "start": StepAggregate("min", increase_time),
            "end": StepAggregate("max", increase_time),
            "docked": StepAggregate("max", is_docked_increase),
        },
    )
    battery_readings = readings(
        reports.filter(is_valid_battery()), "battery", "bike_in_station"
    )
    has_min_gain = col("last.battery") - col("first.battery") >= min_gain
    return sessionizer.find(battery_readings, day_chunk(), has_min_gain).select(
        "bike_num",
        micros_to_ntz("start").alias("start_ts"),
        micros_to_ntz("end").alias("end_ts"),
        col("first.battery").alias("battery_from"),
        col("last.battery").alias("battery_to"),
        "docked",
    )


def drain_by_bike(
    reports: DataFrame, min_km: float = 5, worn_factor: float = 1.5
) -> DataFrame:
    """Compute battery usage per kilometre for each bike ridden at least `min_km`, compared with the fleet average."""
    step_drain = battery_used(col("before"), current_point_struct("battery"))
    valid_distance_m = when(step_drain.isNotNull(), col("moved_m"))
    bike_totals, fleet_metrics = materialize_with_metrics(
        build_track_with_moves(reports, "battery")
        .groupBy("bike_num")
        .agg(
            (F.sum(valid_distance_m) / 1000).alias("km"),
            F.sum(step_drain).alias("battery_used"),
        ),
        per_km=F.sum("battery_used") / F.sum("km"),
    )
    return (
        bike_totals.filter(col("km") >= min_km)
        .withColumn("per_km", col("battery_used") / col("km"))
        .withColumn("fleet_per_km", lit(fleet_metrics["per_km"]).cast("double"))
        .withColumn("worn", col("per_km") > worn_factor * col("fleet_per_km"))
    )
