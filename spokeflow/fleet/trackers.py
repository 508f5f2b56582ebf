"""Tracker data quality metrics: faults that pass validation, arrival delays, excess volume and reporting gaps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    inline,
    lit,
    min_by,
    percentile_approx,
    trim,
    unix_micros,
    when,
)

from spokeflow.functions.geo import has_fix
from spokeflow.functions.times import HOUR, SECOND, ntz_to_micros, utc_day
from spokeflow.operators.ranking import exact_median
from spokeflow.operators.sequences import longest_gaps
from spokeflow.telemetry.tracks import is_valid_battery

# A frequent-items sketch of this size has a count error below 0.2% of its input rows.
_MAX_SKETCH_ITEMS = 2048


def arrival_delay() -> Column:
    """Return the microseconds from position time to arrival; negative if the tracker's clock is ahead."""
    return unix_micros("received_ts") - ntz_to_micros("date_position")


def report_fault_conditions() -> dict[str, Column]:
    """Return named predicates for data quality faults that do not cause a report to be rejected."""
    return {
        "no_bike": col("bike_num").isNull(),
        "no_fix": ~has_fix("coord_x", "coord_y"),
        "bad_battery": ~is_valid_battery(),
        "odd_flag": ~col("bike_in_station").isin(0, 1),
        "no_address": coalesce(trim("address"), lit("")) == "",
        "ahead": arrival_delay() < 0,
        "late": arrival_delay() > HOUR,
    }


def quality_profile(reports: DataFrame) -> DataFrame:
    """Count stored rows, distinct reports, resends and reports with each fault per arrival day."""
    faults = report_fault_conditions()
    dated_reports = reports.withColumn("arrival_day", utc_day("received_ts"))
    daily_counts = (
        dated_reports.groupBy(
            "report_id",
            "arrival_day",
            *[fault.alias(name) for name, fault in faults.items()],
        )
        .count()
        .groupBy("arrival_day")
        .agg(
            F.sum("count").alias("stored_rows"),
            count("*").alias("reports"),
            *[count_if(name).alias(name) for name in faults],
        )
    )
    # Count the first report per bike and position time to avoid a join back to all of its resends.
    original_counts = (
        dated_reports.filter("bike_num IS NOT NULL")
        .groupBy("date_position", "bike_num")
        .agg(min_by("arrival_day", "report_id").alias("arrival_day"))
        .groupBy("arrival_day")
        .agg(count("*").alias("originals"))
    )
    resent_count = col("reports") - col("no_bike") - coalesce("originals", lit(0))
    joined = daily_counts.join(original_counts, "arrival_day", "left")
    return joined.select(
        "arrival_day", "stored_rows", "reports", resent_count.alias("resent"), *faults
    )


def tracker_health(reports: DataFrame) -> DataFrame:
    """Compute resends, missing GPS fixes, median delay, and the longest and current reporting gap per bike."""
    bike_reports = reports.filter("bike_num IS NOT NULL")
    no_fix = report_fault_conditions()["no_fix"].alias("no_fix")
    deliveries = bike_reports.select(
        "report_id", "bike_num", arrival_delay().alias("delay"), no_fix
    ).distinct()
    counts = deliveries.groupBy("bike_num").agg(
        count("*").alias("reports"), count_if("no_fix").alias("no_fix")
    )
    medians = exact_median(deliveries, ["bike_num"], "delay", bucket_bits=20)
    # Duplicate rows do not affect distinct times or gaps, so these two need not wait for deduplication.
    position_counts = bike_reports.groupBy("bike_num").agg(
        count_distinct("date_position").alias("positions")
    )
    arrivals = bike_reports.withColumn("heard", unix_micros("received_ts"))
    gaps = longest_gaps(arrivals, "bike_num", "heard", 6 * HOUR)
    latest_arrival = reports.select(unix_micros(F.max("received_ts"))).scalar()
    return (
        counts.join(medians, "bike_num")
        .join(position_counts, "bike_num")
        .join(gaps, "bike_num")
        .select(
            "bike_num",
            "reports",
            (col("reports") - col("positions")).alias("resent"),
            "no_fix",
            (col("median") / SECOND).alias("median_delay_s"),
            when(col("reports") > 1, coalesce("gap", lit(0)) / SECOND).alias(
                "longest_silence_s"
            ),
            ((latest_arrival - col("last")) / SECOND).alias("silent_for_s"),
        )
    )


def delay_percentiles(reports: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Compute the min, max and approximate percentiles of the delay per arrival day (rank error 1/`accuracy`)."""
    quantiles = percentile_approx("delay_s", [0.5, 0.9, 0.99], accuracy)
    delays = reports.select(
        utc_day("received_ts").alias("arrival_day"),
        (arrival_delay() / SECOND).alias("delay_s"),
    )
    return delays.groupBy("arrival_day").agg(
        count("*").alias("reports"),
        F.min("delay_s").alias("min_delay_s"),
        quantiles[0].alias("p50_s"),
        quantiles[1].alias("p90_s"),
        quantiles[2].alias("p99_s"),
        F.max("delay_s").alias("max_delay_s"),
    )


def find_high_volume_trackers(
    reports: DataFrame, min_share: float = 0.015
) -> DataFrame:
    """Find bikes with roughly `min_share` or more of a day's reports, using one top-k sketch per day."""
    top_bikes = expr(
        f"approx_top_k(bike_num, {int(2 / min_share)}, {_MAX_SKETCH_ITEMS})"
    )
    return (
        reports.filter("bike_num IS NOT NULL")
        .groupBy(utc_day("received_ts").alias("arrival_day"))
        .agg(top_bikes.alias("heaviest"), count("*").alias("day_reports"))
        .select(
            "arrival_day",
            inline("heaviest").alias("bike_num", "reports"),
            "day_reports",
        )
        .filter(col("reports") >= min_share * col("day_reports"))
    )
