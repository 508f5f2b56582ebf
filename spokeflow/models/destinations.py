"""Predict a ride's destination tile from its start location and time."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    collect_list,
    concat_ws,
    desc,
    explode,
    get,
    lit,
    pmod,
    shiftright,
    sort_array,
    struct,
    when,
)

from spokeflow.functions.columns import floor_div
from spokeflow.functions.geo import tile_xy, tile_x, tile_y
from spokeflow.functions.times import DAY, HOUR, epoch_micros, is_weekend, micros_to_ntz
from spokeflow.operators.ranking import top_n_per_group
from spokeflow.sources.workspace import broadcast_if_small, materialize
from spokeflow.telemetry.tracks import rides

TOP_K = 3


class _Context(NamedTuple):
    """A grouping level for voting: the origin tile at `zoom` and, if `timed`, the time-of-week bucket."""

    zoom: int
    timed: bool
    weight: float


_START_ZOOM = 15
_CONTEXTS = (
    _Context(15, False, 1.0),
    _Context(14, True, 0.5),
    _Context(14, False, 0.5),
    _Context(12, False, 0.05),
)
_FEATURE_COLUMNS = ["x", "y", "part"]


def label_ride_starts(reports: DataFrame, zoom: int = 14) -> DataFrame:
    """Return each ride's start time `t`, origin tile, time-of-week bucket `part` and `actual` destination as 'x/y'."""
    start = col("first.t")
    # Weekdays have 8-hour buckets starting at 04:00, 12:00 and 20:00. Weekends are a single bucket.
    time_bucket = when(is_weekend(start), 3).otherwise(
        floor_div(pmod(start - 4 * HOUR, lit(DAY)), 8 * HOUR)
    )
    destination = concat_ws("/", tile_x("last.lon", zoom), tile_y("last.lat", zoom))
    origin = tile_xy("first.lon", "first.lat", _START_ZOOM)
    return rides(reports).select(
        "bike_num",
        "first.t",
        *origin,
        time_bucket.alias("part"),
        destination.alias("actual"),
    )


def _explode_contexts(ride_starts: DataFrame) -> DataFrame:
    def context_key(context: _Context) -> Column:
        return struct(
            lit(context.zoom).alias("zoom"),
            shiftright("x", _START_ZOOM - context.zoom).alias("x"),
            shiftright("y", _START_ZOOM - context.zoom).alias("y"),
            (col("part") if context.timed else lit(-1)).alias("part"),
            lit(context.weight).alias("weight"),
        )

    return ride_starts.withColumn(
        "context", explode(array(*map(context_key, _CONTEXTS)))
    )


@dataclass(frozen=True)
class DestinationModel:
    """Ranks destinations by weighted votes from past rides with nearby origins, at several granularities.

    Predictions with fewer than `TOP_K` candidates are padded from `commonest`, the most frequent destinations overall.
    """

    votes: DataFrame
    commonest: list[str]

    @classmethod
    def fit(cls, ride_starts: DataFrame, prior_rides: int = 10) -> DestinationModel:
        """Compute smoothed votes per context. A context with only `prior_rides` rides gets half its full weight."""
        counts = (
            _explode_contexts(ride_starts)
            .groupBy("context", col("actual").alias("destination"))
            .count()
        )
        share = col("count") / (
            F.sum("count").over(Window.partitionBy("context")) + prior_rides
        )
        # Cast to decimal so that sums are exact and independent of row order.
        vote = (col("context.weight") * share).cast("decimal(18,12)")
        most_frequent = (
            ride_starts.groupBy("actual")
            .count()
            .orderBy(desc("count"), "actual")
            .take(TOP_K)
        )
        return cls(
            counts.select("context", "destination", vote.alias("vote")),
            [row.actual for row in most_frequent],
        )

    def predict(self, ride_starts: DataFrame) -> DataFrame:
        """Add the top predictions as `guess_1`, `guess_2`, etc. Each distinct feature combination is scored once."""
        scores = (
            _explode_contexts(ride_starts.select(*_FEATURE_COLUMNS).distinct())
            .join(self.votes, "context")
            .groupBy(*_FEATURE_COLUMNS, "destination")
            .agg(F.sum("vote").alias("score"))
        )
        top_scores = top_n_per_group(
            scores, _FEATURE_COLUMNS, [desc("score"), "destination"], TOP_K, "place"
        )
        ranked_destinations = sort_array(
            collect_list(struct("place", "destination"))
        ).destination
        lookup = broadcast_if_small(
            top_scores.groupBy(*_FEATURE_COLUMNS).agg(ranked_destinations.alias("best"))
        )
        fallbacks = lit(self.commonest).cast("array<string>")
        candidates = array_union(coalesce("best", fallbacks), fallbacks)
        prediction_columns = {
            f"guess_{i + 1}": get(candidates, i) for i in range(TOP_K)
        }
        return (
            ride_starts.join(lookup, _FEATURE_COLUMNS, "left")
            .withColumns(prediction_columns)
            .drop("best")
        )


def guess_destinations(reports: DataFrame, first_day: date) -> DataFrame:
    """Train on rides before `first_day` and return the predicted and actual destinations of the remaining rides."""
    ride_starts = materialize(label_ride_starts(reports))
    is_train = col("t") < epoch_micros(first_day)
    predictions = DestinationModel.fit(ride_starts.filter(is_train)).predict(
        ride_starts.filter(~is_train)
    )
    return (
        predictions.withColumn("t", micros_to_ntz("t"))
        .withColumnRenamed("t", "start_ts")
        .drop(*_FEATURE_COLUMNS)
    )
