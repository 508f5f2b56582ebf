"""Forecast hourly pickups per map tile. Hours are counted since the epoch."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, posexplode

from spokeflow.functions.columns import floor_div
from spokeflow.functions.geo import tile_xy
from spokeflow.functions.times import (
    HOUR,
    epoch_micros,
    hour_of_day,
    is_weekend,
    micros_to_ntz,
)
from spokeflow.sources.workspace import materialize
from spokeflow.telemetry.tracks import rides

HOURS_PER_WEEK = 7 * 24

# Occurrences of each slot per week: 24 weekday hours followed by 24 weekend hours.
_SLOT_HOURS = [5] * 24 + [2] * 24

# Prior strengths, in pickups: the evidence needed to move halfway from the baseline to the observed estimate.
_SEASONALITY_PRIOR = 4
_TILE_PRIOR = 12


def _slot() -> Column:
    hour_start = col("hour") * HOUR
    return (hour_of_day(hour_start) + 24 * is_weekend(hour_start).cast("int")).alias(
        "slot"
    )


def hourly_pickups(reports: DataFrame, zoom: int = 14) -> DataFrame:
    """Count `pickups` per tile (`x`, `y`) and `hour`, omitting hours with no pickups."""
    grouped = rides(reports).groupBy(
        *tile_xy("first.lon", "first.lat", zoom),
        floor_div("first.t", HOUR).alias("hour"),
    )
    return grouped.agg(count("*").alias("pickups"))


@dataclass(frozen=True)
class PickupModel:
    """Models an hourly pickup `rate` for each tile and weekly time `slot`.

    The rate is the product of the tile's mean level, the citywide weekly seasonality and a correction
    for that tile and slot. Seasonality and correction are Poisson rates with a gamma prior, so estimates
    for low-volume tiles and small fleets shrink towards the baseline.
    """

    rates: DataFrame

    @classmethod
    def fit(cls, pickups: DataFrame, num_weeks: int) -> PickupModel:
        """Fit the model on `hourly_pickups` output covering a whole number of weeks."""
        slot_counts = pickups.groupBy("x", "y", _slot()).agg(
            F.sum("pickups").alias("seen")
        )
        citywide_counts = dict(slot_counts.groupBy("slot").sum("seen").collect())
        pickups_per_slot_hour = sum(citywide_counts.values()) / HOURS_PER_WEEK
        seasonality = [
            (citywide_counts.get(slot, 0) + _SEASONALITY_PRIOR)
            / (pickups_per_slot_hour * hours + _SEASONALITY_PRIOR)
            for slot, hours in enumerate(_SLOT_HOURS)
        ]
        levels = slot_counts.groupBy("x", "y").agg(
            (F.sum("seen") / (num_weeks * HOURS_PER_WEEK)).alias("level")
        )
        tile_slots = levels.select(
            "*", posexplode(lit(seasonality)).alias("slot", "rhythm")
        )
        baseline_rate = col("level") * col("rhythm")
        expected_count = baseline_rate * num_weeks * lit(_SLOT_HOURS)[col("slot")]
        correction = (coalesce("seen", lit(0)) + _TILE_PRIOR) / (
            expected_count + _TILE_PRIOR
        )
        rates = tile_slots.join(slot_counts, ["x", "y", "slot"], "left").withColumn(
            "rate", baseline_rate * correction
        )
        return cls(rates.select("x", "y", "slot", "rate"))

    def predict(self, first_hour: int, num_hours: int = HOURS_PER_WEEK) -> DataFrame:
        """Return the `predicted` pickups per known tile and `hour`, for `num_hours` starting at `first_hour`."""
        calendar = self.rates.sparkSession.range(
            first_hour, first_hour + num_hours, numPartitions=1
        ).toDF("hour")
        hourly_rates = self.rates.join(calendar.select("hour", _slot()), "slot")
        return hourly_rates.select("x", "y", "hour", col("rate").alias("predicted"))


def forecast_week(
    reports: DataFrame, first_day: date, training_weeks: int = 2
) -> DataFrame:
    """Return predicted and actual pickups for the week starting on `first_day`, training on the preceding weeks."""
    first_hour = epoch_micros(first_day) // HOUR
    hour = col("hour")
    pickups = materialize(
        hourly_pickups(reports).filter(
            hour >= first_hour - training_weeks * HOURS_PER_WEEK
        )
    )
    forecast = PickupModel.fit(
        pickups.filter(hour < first_hour), training_weeks
    ).predict(first_hour)
    return forecast.join(pickups, ["x", "y", "hour"], "left").select(
        "x",
        "y",
        micros_to_ntz(hour * HOUR).alias("hour_ts"),
        coalesce("pickups", lit(0)).alias("actual"),
        "predicted",
    )
