"""Deduplicate the report stream."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql.functions import col, timestamp_micros, unix_micros, when
from pyspark.sql.streaming import StreamingQuery

from spokeflow import schemas
from spokeflow.functions.times import HOUR, ntz_to_micros
from spokeflow.operators.combining import deduplicate_within_batches
from spokeflow.sources.sinks import Sink
from spokeflow.sources.topics import Topic
from spokeflow.streaming.runner import Route, Run, start_routes
from spokeflow.telemetry.decode import (
    is_accepted,
    decode_typed_reports,
    reject_where,
    rejected,
)
from spokeflow.telemetry.reshape import RECORD_COLUMNS, as_records

MAX_CLOCK_GAP = 6 * HOUR


def start_dedup_job(
    raw_topic: Topic, record_sink: Sink, quarantine: Sink, run_config: Run
) -> StreamingQuery:
    """Emit each distinct typed record in the batch in which it first arrives.

    A report whose update time is more than six hours from its arrival time is quarantined as `overdue`.
    Duplicates can therefore arrive at most twelve hours apart, after which their state is evicted.
    """
    update_micros = ntz_to_micros("update_time")
    is_overdue = F.abs(update_micros - unix_micros("msg_ts")) > MAX_CLOCK_GAP
    reports = reject_where(
        decode_typed_reports(run_config.follow(raw_topic)), overdue=is_overdue
    )
    # Only quarantined messages keep their partition and offset, so they are never dropped as duplicates.
    # This lets both outputs share one decoding pass.
    quarantine_col_names = schemas.column_names(schemas.QUARANTINED_MESSAGE_SCHEMA)
    msg_cols = [
        when(rejected(), col(name)).alias(name) for name in quarantine_col_names
    ]
    event_time = when(is_accepted(), timestamp_micros(update_micros)).otherwise(
        col("msg_ts")
    )
    # The state store compares keys as bytes, so add zero to normalize -0.0 to 0.0.
    records = as_records(reports).withColumns(
        {axis: col(axis) + 0.0 for axis in ("coord_x", "coord_y")}
    )
    keys = ["event_time", "msg_partition", "msg_offset", *RECORD_COLUMNS]
    deduplicated_df = (
        deduplicate_within_batches(
            records.select(event_time.alias("event_time"), *msg_cols, *RECORD_COLUMNS),
            keys,
        )
        .withWatermark("event_time", run_config.watermark_delay(2 * MAX_CLOCK_GAP))
        .dropDuplicates(keys)
    )
    routes = [
        Route("emitted", record_sink, is_accepted()),
        Route("set_aside", quarantine, rejected()),
    ]
    return start_routes("dedup", deduplicated_df, routes, run_config)
