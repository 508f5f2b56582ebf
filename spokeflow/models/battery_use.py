"""Predict a trip's battery consumption to determine whether a bike can complete it."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from spokeflow.functions.times import epoch_micros, micros_to_ntz
from spokeflow.sources.workspace import materialize
from spokeflow.telemetry.tracks import battery_used, rides


def extract_battery_trips(reports: DataFrame) -> DataFrame:
    """Return rides with valid battery readings: start time `t`, starting `battery`, `metres` and `actual` usage."""
    trips = rides(reports, "battery").select(
        "bike_num",
        "first.t",
        "first.battery",
        # Round to whole metres so that sums are exact and independent of row order.
        F.round("distance_m").cast("bigint").alias("metres"),
        battery_used(col("first"), col("last")).alias("actual"),
    )
    return trips.filter("actual IS NOT NULL")


@dataclass(frozen=True)
class BatteryModel:
    """Models battery usage as proportional to distance, with a per-bike `rate`."""

    fleet_rate: float | None
    bike_rates: DataFrame

    @classmethod
    def fit(cls, trips: DataFrame, prior_m: int = 3000) -> BatteryModel:
        """Fit per-bike rates, smoothed towards the fleet rate with a prior weight of `prior_m` metres."""
        total_usage = F.sum("actual")
        total_distance_m = F.sum("metres")
        fleet_rate = trips.agg(total_usage / total_distance_m).first()[0]
        rate = (total_usage + prior_m * lit(fleet_rate).cast("double")) / (
            total_distance_m + prior_m
        )
        return cls(fleet_rate, trips.groupBy("bike_num").agg(rate.alias("rate")))

    def predict(self, trips: DataFrame) -> DataFrame:
        """Add the `predicted` usage for each trip's `metres`, capped at its starting `battery` level."""
        uncapped_usage = coalesce("rate", lit(self.fleet_rate)) * col("metres")
        predicted = when(uncapped_usage > col("battery"), col("battery")).otherwise(
            uncapped_usage
        )
        return (
            trips.join(self.bike_rates, "bike_num", "left")
            .withColumn("predicted", predicted)
            .drop("rate")
        )


def predict_battery_use(reports: DataFrame, first_day: date) -> DataFrame:
    """Train on rides before `first_day` and return the predicted and actual usage of the remaining rides."""
    trips = materialize(extract_battery_trips(reports))
    is_train = col("t") < epoch_micros(first_day)
    predictions = BatteryModel.fit(trips.filter(is_train)).predict(
        trips.filter(~is_train)
    )
    return predictions.select(
        "bike_num", micros_to_ntz("t").alias("start_ts"), "actual", "predicted"
    )
