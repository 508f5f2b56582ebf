"""Topic audits: offset gaps, outages, schema drift, delivery counts and previews."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_contains,
    array_distinct,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    explode,
    explode_outer,
    expr,
    lit,
    map_entries,
    map_keys,
    sequence,
    shiftright,
    size,
    timestamp_micros,
    unix_micros,
    when,
)

from spokeflow.functions.columns import floor_div
from spokeflow.functions.payloads import json_type
from spokeflow.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    hour_of_day,
    utc_day,
    utc_floor,
)
from spokeflow.operators.parsing import with_json_map
from spokeflow.operators.ranking import top_n_per_group
from spokeflow.operators.sequences import with_neighbours
from spokeflow.sources.workspace import broadcast_if_small, materialize_with_metrics
from spokeflow.telemetry.decode import is_accepted, decode_reports, rejected
from spokeflow.telemetry.reshape import to_documents

PREVIEW_ROWS = 10

DELIVERY_COUNTS_SCHEMA = (
    "msg_partition int, hour_ts timestamp, received bigint, published bigint, rejected bigint, "
    "payload_bytes bigint, first_offset bigint, last_offset bigint"
)

PREVIEW_LINE_SCHEMA = (
    "batch_ts timestamp, line_no int, msg_partition int, msg_offset bigint, "
    "bike_num string, battery int, address string, stands_for bigint"
)


def audit_offsets(messages: DataFrame, topic_column: str) -> DataFrame:
    """Summarize message counts, offset ranges and offset gaps per `topic_column` and partition.

    Offsets are packed into 64-bit masks before the shuffle, which avoids sorting a whole partition.
    """
    keys = [topic_column, "msg_partition"]
    offset_bit = call_function(
        "shiftleft", lit(1).cast("bigint"), expr("int(msg_offset & 63)")
    )
    bitmaps = messages.groupBy(*keys, shiftright("msg_offset", 6).alias("word")).agg(
        bit_or(offset_bit).alias("mask"),
        count("*").alias("messages"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        count_if(coalesce("msg_value", lit("")) == "").alias("empty_payloads"),
        F.min("msg_ts").alias("first_ts"),
        F.max("msg_ts").alias("last_ts"),
    )
    bitmaps = with_neighbours(
        bitmaps, keys, "word", shiftright("word", 16), ["last_offset"], before=-1
    )
    run_count = bit_count(expr("mask & ~shiftleft(mask, 1)"))
    has_gap_before = col("first_offset") - col("before.last_offset") > 1
    min_offset = F.min("first_offset")
    max_offset = F.max("last_offset")
    return bitmaps.groupBy(*keys).agg(
        F.sum("messages").alias("messages"),
        min_offset.alias("first_offset"),
        max_offset.alias("last_offset"),
        (F.sum(run_count - 1) + count_if(has_gap_before)).alias("holes"),
        (max_offset - min_offset + 1 - F.sum(bit_count("mask"))).alias(
            "missing_offsets"
        ),
        F.sum("empty_payloads").alias("empty_payloads"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    )


def detect_outages(messages: DataFrame, min_missed: float = 30) -> DataFrame:
    """Find runs of whole minutes with no messages in which at least `min_missed` were expected.

    The expected count uses the topic's mean rate for that hour of day, so low overnight traffic is not
    flagged. Reports are clustered by ride, so missing a dozen can still happen by chance. `burst` counts
    the messages in the first minute after the outage, when the backlog arrives.
    """
    minute = col("minute")
    hour = hour_of_day(col("minute") * MINUTE)
    minute_counts, metrics = materialize_with_metrics(
        messages.groupBy(
            floor_div(unix_micros("msg_ts"), MINUTE).alias("minute")
        ).count(),
        days=(F.max(minute) - F.min(minute) + 1) / (DAY // MINUTE),
    )
    hourly_counts = dict(minute_counts.groupBy(hour).sum("count").collect())
    expected_per_minute = [
        hourly_counts.get(h, 0) / 60 / max(metrics["days"] or 0, 1) for h in range(24)
    ]
    day = floor_div(minute, DAY // MINUTE)
    has_gap_before = minute > col("before.minute") + 1
    gaps = with_neighbours(
        minute_counts, [], "minute", day, ["minute"], has_gap_before, before=-1
    ).select(
        (col("before.minute") + 1).alias("first"),
        minute.alias("end"),
        col("count").alias("burst"),
    )
    return (
        gaps.withColumn("minute", explode(sequence("first", col("end") - 1)))
        .groupBy("first", "end", "burst")
        .agg(
            count("*").alias("minutes"),
            F.sum(lit(expected_per_minute)[hour]).alias("missed"),
        )
        .filter(col("missed") >= min_missed)
        .select(
            timestamp_micros(col("first") * MINUTE).alias("start_ts"),
            timestamp_micros(col("end") * MINUTE).alias("end_ts"),
            "minutes",
            "missed",
            "burst",
        )
    )


def profile_schema_drift(messages: DataFrame) -> DataFrame:
    """Count payloads per arrival day, top-level key and JSON type.

    A payload that is not a single JSON object is counted under the field `$`.
    """
    is_malformed = col("broken")
    # Append a null sentinel entry to each message; counting the sentinels gives the daily total.
    entries = with_json_map(messages.select("msg_ts", "msg_value")).select(
        utc_day("msg_ts").alias("arrival_day"),
        col("body").isNull().alias("broken"),
        explode_outer(array_append(_deduplicate_members(col("body")), lit(None))).alias(
            "member"
        ),
    )
    typed_entries = entries.withColumns(
        {
            "field": when(is_malformed, "$").otherwise(col("member.key")),
            "json_type": json_type("member.value"),
        }
    )
    counts = (
        typed_entries.groupBy("arrival_day", "field", "json_type", "broken")
        .agg(count("*").alias("messages"))
        .withColumn(
            "json_type", when(is_malformed, "malformed").otherwise(col("json_type"))
        )
    )
    message_count = when(is_malformed | col("field").isNull(), col("messages"))
    daily_total = F.sum(message_count).over(Window.partitionBy("arrival_day"))
    first_day = F.min("arrival_day").over(Window.partitionBy("field", "json_type"))
    profile = counts.withColumns(
        {"share": col("messages") / daily_total, "first_day": first_day}
    )
    return profile.filter("field IS NOT NULL").drop("broken")


def _deduplicate_members(body: Column) -> Column:
    """Return a JSON object's entries, keeping the last occurrence of a duplicate key as the decoders do."""
    keys = map_keys(body)
    entries = map_entries(body)

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return ~array_contains(F.slice(keys, index + 2, size(keys)), entry.key)

    return when(
        size(array_distinct(keys)) < size(keys), F.filter(entries, is_last_occurrence)
    ).otherwise(entries)


def find_blocked_partitions(messages: DataFrame) -> DataFrame:
    """Find the offset in each partition at which the first invalid report would block a fail-fast consumer."""
    invalid = decode_reports(messages).filter(rejected())
    halt_offsets = invalid.groupBy("msg_partition").agg(
        F.min("msg_offset").alias("halt_offset"), count("*").alias("invalid")
    )
    blocked_count = count_if(col("msg_offset") >= col("halt_offset"))
    return (
        messages.join(broadcast_if_small(halt_offsets), "msg_partition", "left")
        .groupBy("msg_partition", "halt_offset")
        .agg(
            (count("*") - blocked_count).alias("deliverable"),
            blocked_count.alias("blocked"),
            coalesce(F.max("invalid"), lit(0)).alias("invalid"),
        )
    )


def delivery_counts(decoded: DataFrame) -> DataFrame:
    """Compute one micro-batch's delivery counts per partition and arrival hour."""
    return decoded.groupBy(
        "msg_partition", utc_floor("msg_ts", HOUR).alias("hour_ts")
    ).agg(
        count("*").alias("received"),
        count_if(is_accepted()).alias("published"),
        count_if(rejected()).alias("rejected"),
        F.sum("payload_bytes").alias("payload_bytes"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
    )


def sum_delivery_counts(batch_counts: DataFrame) -> DataFrame:
    """Aggregate `delivery_counts` across all micro-batches."""
    sum_columns = ("received", "published", "rejected", "payload_bytes")
    return batch_counts.groupBy("msg_partition", "hour_ts").agg(
        *[F.sum(name).alias(name) for name in sum_columns],
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
    )


def preview_lines(reports: DataFrame) -> DataFrame:
    """Return one micro-batch's first documents for each arrival second.

    The first line stores that second's report count in `stands_for`, so batches can be merged.
    """
    lines = to_documents(reports).withColumns(
        {"batch_ts": utc_floor("msg_ts", SECOND), "stands_for": lit(1)}
    )
    row_weight = when(col("line_no") == 1, col("batch_size")).otherwise(0)
    return merge_preview_lines(lines).withColumn("stands_for", row_weight)


def merge_preview_lines(lines: DataFrame) -> DataFrame:
    """Return the first ten documents of each second, along with that second's total count."""
    batch_sizes = lines.groupBy("batch_ts").agg(F.sum("stands_for").alias("batch_size"))
    columns = ["msg_partition", "msg_offset", "bike_num", "battery", "address"]
    top_rows = top_n_per_group(
        lines.select("batch_ts", *columns),
        ["batch_ts"],
        columns[:2],
        PREVIEW_ROWS,
        "line_no",
    )
    return top_rows.join(batch_sizes, "batch_ts").select(
        "batch_ts", "line_no", *columns, "batch_size"
    )
