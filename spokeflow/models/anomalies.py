"""Score and rank bike-days by their deviation from typical fleet behaviour."""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import defaultdict

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    floor,
    get,
    greatest,
    lit,
    log2,
    sqrt,
    struct,
    when,
)

from spokeflow.fleet.trackers import arrival_delay, report_fault_conditions
from spokeflow.functions.geo import between_points, tile_xy
from spokeflow.functions.times import DAY, SECOND, utc_day
from spokeflow.sources.workspace import (
    broadcast_if_small,
    materialize,
    materialize_with_metrics,
)
from spokeflow.telemetry.tracks import (
    MAX_SPEED_M_S,
    battery_used,
    is_moving,
    current_point_struct,
    build_track_with_neighbours,
)

# Maps each anomaly signal to the likely cause of a high value.
SIGNAL_CAUSES = {
    "reports": "faulty tracker",
    "missing_fixes": "faulty tracker",
    "unreadable_values": "faulty tracker",
    "jumps": "faulty tracker",
    "frozen_fixes": "faulty tracker",
    "clock_faults": "tampering",
    "docked_steps": "tampering",
    "standing_drain": "tampering",
    "ridden_m": "theft",
    "unridden_m": "theft",
    "carried_off_m": "theft",
}

# Heavy usage or relocation by van also raises the first three signals, whereas the last is almost specific to theft.
_SIGNAL_WEIGHTS = {
    "reports": 0.5,
    "ridden_m": 0.5,
    "unridden_m": 0.5,
    "carried_off_m": 3.0,
}

# Any report can be faulty by chance, so these are scored on their excess over the expected value for the report count.
_PER_REPORT_SIGNALS = (
    "missing_fixes",
    "unreadable_values",
    "jumps",
    "frozen_fixes",
    "clock_faults",
    "standing_drain",
)

_DRIFT_M = 300
_BINS_PER_DOUBLING = 4

# The fleet's operating area is the set of tiles (about 2 km wide) with rides on several bike-days.
_HOME_ZOOM = 14
_HOME_BIKE_DAYS = 3


def compute_bike_day_signals(reports: DataFrame) -> DataFrame:
    """Compute each signal in `SIGNAL_CAUSES` per bike and arrival day, which a faulty tracker clock cannot shift."""
    dated_reports = reports.filter("bike_num IS NOT NULL").withColumn(
        "day", utc_day("received_ts")
    )
    faults = report_fault_conditions()
    report_signals = dated_reports.select(
        "report_id",
        "bike_num",
        "day",
        lit(1).alias("reports"),
        faults["no_fix"].cast("int").alias("missing_fixes"),
        (faults["bad_battery"] | faults["odd_flag"])
        .cast("int")
        .alias("unreadable_values"),
        (faults["ahead"] | (arrival_delay() > 30 * DAY))
        .cast("int")
        .alias("clock_faults"),
    ).distinct()

    previous = col("before")
    current = current_point_struct("battery")
    distance_m = col("metres")
    moving = col("moving")
    steps = build_track_with_neighbours(
        dated_reports, "battery", "day", "bike_in_station", before=-1, after=1
    ).withColumns(
        {
            "metres": between_points(previous, current),
            "moving": is_moving(previous, current),
        }
    )
    displaced = ~moving & (distance_m > _DRIFT_M)
    too_fast = distance_m > MAX_SPEED_M_S * (current.t - previous.t) / SECOND
    next_fix_nearby = between_points(current, col("after")) <= _DRIFT_M
    step_signals = steps.select(
        "bike_num",
        "day",
        *tile_xy("lon", "lat", _HOME_ZOOM),
        (displaced & too_fast).cast("int").alias("jumps"),
        # A working GPS receiver jitters by a few metres, even when the bike is stationary.
        (distance_m == 0).cast("int").alias("frozen_fixes"),
        (moving & (previous.bike_in_station == 1) & (col("bike_in_station") == 1))
        .cast("int")
        .alias("docked_steps"),
        when(
            ~moving & ~displaced, greatest(battery_used(previous, current), lit(0))
        ).alias("standing_drain"),
        when(moving, floor(distance_m)).alias("ridden_m"),
        when(displaced & ~too_fast, floor(distance_m)).alias("unridden_m"),
        when(displaced & next_fix_nearby, floor(distance_m)).alias("carried_off_m"),
    )
    combined = report_signals.unionByName(
        _mask_in_area_relocations(step_signals), allowMissingColumns=True
    )
    return combined.groupBy("bike_num", "day").agg(
        *[coalesce(F.sum(signal), lit(0)).alias(signal) for signal in SIGNAL_CAUSES]
    )


def _mask_in_area_relocations(signals: DataFrame) -> DataFrame:
    """Null out `carried_off_m` inside the operating area, where a relocation suggests a service van, not theft."""
    keys = ["bike_num", "day", "x", "y"]
    visits = materialize(
        signals.groupBy(*keys).agg(
            *[F.sum(name).alias(name) for name in signals.columns[len(keys) :]]
        )
    )
    operating_area = (
        visits.filter("ridden_m > 0")
        .groupBy("x", "y")
        .count()
        .filter(col("count") >= _HOME_BIKE_DAYS)
    )
    out_of_area_m = when(col("count").isNull(), col("carried_off_m"))
    return visits.join(
        broadcast_if_small(operating_area), ["x", "y"], "left"
    ).withColumn("carried_off_m", out_of_area_m)


def anomaly_scores(reports: DataFrame) -> DataFrame:
    """Return each bike-day with its anomaly `score`, rank, most likely cause and the top signal for that cause.

    The model is each signal's empirical distribution over all bike-days. A signal's surprisal is the negative
    log of the fraction of bike-days with at least that value, and the score is the weighted sum of surprisals.
    This needs no labels or feature scaling, and one extreme tracker does not mask other outliers.
    """
    bike_days, rates = materialize_with_metrics(
        compute_bike_day_signals(reports),
        **{signal: F.sum(signal) / F.sum("reports") for signal in _PER_REPORT_SIGNALS},
    )
    bins = {
        signal: _log_bin(
            _excess_z_score(signal, rates[signal] or 0.0)
            if signal in rates
            else col(signal)
        )
        for signal in SIGNAL_CAUSES
    }
    surprisals = {
        signal: get(lit(lookup), bins[signal])
        for signal, lookup in _fit_surprisals(bike_days, bins).items()
    }
    surprisals |= {
        signal: surprisals[signal] * weight
        for signal, weight in _SIGNAL_WEIGHTS.items()
    }
    bike_days = bike_days.withColumn(
        "surprises",
        struct(*[surprisal.alias(signal) for signal, surprisal in surprisals.items()]),
    )
    surprisals = {signal: col("surprises")[signal] for signal in SIGNAL_CAUSES}
    cause_scores = {
        cause: sum(
            surprisals[signal]
            for signal in SIGNAL_CAUSES
            if SIGNAL_CAUSES[signal] == cause
        )
        for cause in SIGNAL_CAUSES.values()
    }
    candidates = [
        struct(
            cause_scores[cause].alias("total"),
            surprisals[signal].alias("own"),
            lit([signal, cause]).alias("names"),
        )
        for signal, cause in SIGNAL_CAUSES.items()
    ]
    top_labels = when(col("greatest.total") > 0, col("greatest.names"))
    scored = bike_days.withColumn("greatest", greatest(*candidates)).withColumns(
        {
            "score": F.round(sum(surprisals.values()), 2),
            "main_sign": top_labels[0],
            "suggests": top_labels[1],
        }
    )
    # Ties share a rank, so the unpartitioned window sorts only the few distinct scores rather than all bike-days.
    higher_scores_window = Window.orderBy(desc("score")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    rank = 1 + coalesce(F.sum("count").over(higher_scores_window), lit(0))
    ranks = broadcast_if_small(
        scored.groupBy("score").count().select("score", rank.alias("anomaly_rank"))
    )
    columns = [
        "anomaly_rank",
        "bike_num",
        "day",
        "score",
        "main_sign",
        "suggests",
        *SIGNAL_CAUSES,
    ]
    return scored.join(ranks, "score").select(*columns)


def hit_rates(
    scores: DataFrame, checks: DataFrame, top_fraction: float = 0.05
) -> DataFrame:
    """Count the checked `bike_days` per workshop `finding`, and how many were `flagged` and `explained`.

    A bike-day is flagged if it ranks in the `top_fraction`, and explained if its predicted cause also matches the
    finding. It counts once per distinct finding. Checks without a finding or a scored bike-day are ignored.
    """
    scores, metrics = materialize_with_metrics(
        scores.select("bike_num", "day", "anomaly_rank", "score", "suggests"),
        days=F.count("*"),
    )
    findings = (
        checks.select("bike_num", col("check_day").alias("day"), "finding")
        .dropna()
        .distinct()
    )
    is_flagged = (col("anomaly_rank") <= top_fraction * metrics["days"]) & (
        col("score") > 0
    )
    return (
        scores.join(findings, ["bike_num", "day"])
        .groupBy("finding")
        .agg(
            F.count("*").alias("bike_days"),
            count_if(is_flagged).alias("flagged"),
            count_if(is_flagged & col("suggests").endswith(col("finding"))).alias(
                "explained"
            ),
        )
        .withColumn("flagged_share", col("flagged") / col("bike_days"))
    )


def _excess_z_score(signal: str, rate: float) -> Column:
    """Return the approximate z-score of a count against the value expected at the fleet-wide rate, floored at zero."""
    expected = rate * col("reports")
    return greatest((col(signal) - expected) / sqrt(expected + 1), lit(0.0))


def _log_bin(value: Column) -> Column:
    return floor(log2(value + 1) * _BINS_PER_DOUBLING).cast("int")


def _fit_surprisals(
    bike_days: DataFrame, bins: dict[str, Column]
) -> dict[str, list[float]]:
    """Return the per-bin surprisals of each signal. Safe to collect, as a 64-bit count spans at most 256 bins."""
    binned = bike_days.select(
        *[bin_col.alias(signal) for signal, bin_col in bins.items()]
    ).unpivot([], list(bins), "sign", "bin")
    histograms: dict[str, dict[int, int]] = defaultdict(dict)
    for signal, bin_index, count in binned.groupBy("sign", "bin").count().collect():
        histograms[signal][bin_index] = count
    return {
        signal: _compute_surprisals(histograms[signal] or {0: 1}) for signal in bins
    }


def _compute_surprisals(histogram: dict[int, int]) -> list[float]:
    """Convert a histogram to per-bin surprisals, extrapolating the upper tail.

    Empirical frequencies cannot show how extreme the rarest values are. For signals that also occur on
    ordinary days, the decay between the 75th and 95th percentiles is extended as an exponential tail.
    """
    tail_counts = [
        sum(count for bin_index, count in histogram.items() if bin_index >= min_bin)
        for min_bin in range(max(histogram) + 1)
    ]
    empirical = [math.log(tail_counts[0] / count) for count in tail_counts]
    bin_edges = [
        2 ** (bin_index / _BINS_PER_DOUBLING) for bin_index in range(len(empirical))
    ]
    p75_bin, p95_bin = (
        bisect_right(empirical, math.log(inverse_prob)) - 1 for inverse_prob in (4, 20)
    )
    if p75_bin == 0 or p75_bin == p95_bin:
        return empirical
    slope = (empirical[p95_bin] - empirical[p75_bin]) / (
        bin_edges[p95_bin] - bin_edges[p75_bin]
    )
    extrapolated = [
        empirical[p95_bin] + slope * (edge - bin_edges[p95_bin])
        for edge in bin_edges[p95_bin:]
    ]
    return empirical[:p95_bin] + list(map(max, empirical[p95_bin:], extrapolated))
