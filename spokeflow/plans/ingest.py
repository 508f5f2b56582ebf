"""Ingestion jobs that move reports from the raw topic to downstream sinks, and audits of that pipeline."""

from __future__ import annotations

from datetime import date

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit, when

from spokeflow import schemas
from spokeflow.functions.times import utc_day
from spokeflow.indices.daily import open_direct_index, open_index
from spokeflow.plans.trial import Trial
from spokeflow.sources.tables import read_table, open_table_topic
from spokeflow.streaming import ingest
from spokeflow.streaming.runner import await_jobs
from spokeflow.telemetry import audits
from spokeflow.telemetry.backlog import simulate_batch_waits
from spokeflow.telemetry.decode import (
    is_accepted,
    decode_for_fanout,
    decode_reports,
    decode_typed_reports,
    rejected,
)
from spokeflow.telemetry.denylist import strip_keys
from spokeflow.telemetry.reshape import (
    RECORD_COLUMNS,
    as_records,
    parse_record_messages,
    parse_stage_messages,
    stage_messages,
)

_POSITION_FIELDS = ("bike_num", "battery", "location.lat", "location.lon")
_TEXT_FIELDS = ("address", "date_position", "last_update")


def _read_raw_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_table_topic(spark, data_dir, "raw_messages").read()


def stage_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stage job's output for the entire raw topic as a read-only batch query."""
    reports = decode_reports(_read_raw_messages(spark, data_dir)).filter(is_accepted())
    return stage_messages(reports).select(
        "msg_partition", "msg_offset", col("msg_value").alias("stage_json")
    )


def typed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every valid raw message into a typed record as a read-only batch query."""
    reports = decode_typed_reports(_read_raw_messages(spark, data_dir)).filter(
        is_accepted()
    )
    return as_records(reports).select("msg_partition", "msg_offset", *RECORD_COLUMNS)


def raw_to_stage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job, which publishes raw reports as geo documents, and return the decoded stage topic."""
    harness = Trial(spark, data_dir, "stage")
    stage_topic = harness.topic("stage")
    await_jobs(
        ingest.start_stage_job(
            harness.source("raw_messages"), stage_topic, harness.quarantine, harness.run
        )
    )
    published = parse_stage_messages(stage_topic.read())
    return published.select(
        *_POSITION_FIELDS,
        "coord_x",
        "coord_y",
        *_TEXT_FIELDS,
        col("msg_value").alias("stage_json"),
    )


def raw_to_keyed_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish raw reports as typed records keyed by bike and return the decoded record topic."""
    harness = Trial(spark, data_dir, "records")
    record_topic = harness.topic("records")
    await_jobs(
        ingest.start_record_job(
            harness.source("raw_messages"),
            record_topic,
            harness.quarantine,
            harness.run,
        )
    )
    return parse_record_messages(record_topic.read()).select(
        col("msg_key").alias("record_key"), *RECORD_COLUMNS
    )


def raw_to_archive_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append raw reports to the typed record archive, each with an ID and arrival timestamp."""
    harness = Trial(spark, data_dir, "archive")
    archive = ingest.open_archive(spark, harness.path("archive"))
    await_jobs(
        ingest.start_archive_job(
            harness.source("raw_messages"), archive, harness.quarantine, harness.run
        )
    )
    return archive.read().select("report_id", "received_ts", *RECORD_COLUMNS)


def raw_to_direct_index_job(
    spark: SparkSession, data_dir: str, run_date: date = date(2024, 3, 25)
) -> DataFrame:
    """Write typed records to a single index named after the job's start date, bypassing the stage topic."""
    harness = Trial(spark, data_dir, "direct-index")
    index = open_direct_index(spark, harness.path("index"))
    raw_source = harness.source("raw_messages")
    await_jobs(
        ingest.start_direct_index_job(
            raw_source, index, harness.quarantine, harness.run, run_date
        )
    )
    return index.read()


def stage_to_daily_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the indexer, which appends each stage document to the daily index for its ingest date."""
    harness = Trial(spark, data_dir, "indexer")
    index = open_index(spark, harness.path("index"))
    await_jobs(
        ingest.start_indexer(
            harness.source("stage_messages"), index, harness.quarantine, harness.run
        )
    )
    return index.read().select(
        "index_name",
        "ingest_ts",
        *_POSITION_FIELDS,
        "coord_x",
        "coord_y",
        *_TEXT_FIELDS,
    )


def raw_to_daily_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ingestion end to end (raw topic to stage topic to daily indices) and return the indexed documents."""
    harness = Trial(spark, data_dir, "hops")
    index = open_index(spark, harness.path("index"))
    ingest.run_ingest_stages(
        harness.source("raw_messages"),
        harness.topic("stage"),
        index,
        harness.quarantine,
        harness.run,
    )
    return index.read().select(
        "index_name", "ingest_ts", *_POSITION_FIELDS, *_TEXT_FIELDS
    )


def stream_fanout_sinks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fan out to the stage topic, record topic and quarantine, and return daily counts per sink."""
    harness = Trial(spark, data_dir, "fan-out")
    stage_topic = harness.topic("stage")
    record_topic = harness.topic("records")
    await_jobs(
        ingest.start_fanout_job(
            harness.source("raw_messages"),
            stage_topic,
            record_topic,
            harness.quarantine,
            harness.run,
        )
    )
    delivered = (
        parse_stage_messages(stage_topic.read())
        .select(lit("stage").alias("sink"), "msg_ts", "bike_num")
        .union(record_topic.read().select(lit("typed"), "msg_ts", "msg_key"))
        .union(harness.quarantine.read().select(lit("quarantine"), "msg_ts", lit(None)))
    )
    bike_count = when(col("sink") != "quarantine", count_distinct("bike_num"))
    by_sink_and_day = delivered.groupBy("sink", utc_day("msg_ts").alias("arrival_day"))
    return by_sink_and_day.agg(count("*").alias("records"), bike_count.alias("bikes"))


def rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every invalid raw message with its rejection reasons for the stage and typed paths."""
    harness = Trial(spark, data_dir, "rejects")
    invalid_messages = decode_for_fanout(harness.source("raw_messages").read()).filter(
        rejected()
    )
    reason_columns = ["stage_reason", col("reject_reason").alias("typed_reason")]
    stored = harness.stored(
        invalid_messages.select(
            *schemas.column_names(schemas.MESSAGE_SCHEMA), *reason_columns
        )
    )
    return stored.select(
        "msg_partition", "msg_offset", "msg_value", "stage_reason", "typed_reason"
    )


def strict_mode_halt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the stage job in fail-fast mode and return the offset at which each partition is blocked."""
    harness = Trial(spark, data_dir, "strict")
    raw_source = harness.ordered_source("raw_messages", "msg_offset", "msg_partition")
    try:
        await_jobs(
            ingest.start_stage_job(
                raw_source, harness.topic("stage"), ingest.FailFastSink(), harness.run
            )
        )
    except StreamingQueryException as exc:
        if ingest.INVALID_MESSAGE_ERROR not in str(exc):
            raise
    blocked_partitions = audits.find_blocked_partitions(raw_source.read())
    return blocked_partitions.select(
        "msg_partition", "halt_offset", "deliverable", "blocked", "invalid"
    )


def quarantine_redrive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the raw topic, redrive quarantined messages with lenient parsing and return the recovered records."""
    harness = Trial(spark, data_dir, "redrive")
    archive = ingest.open_archive(spark, harness.path("archive"))
    await_jobs(
        ingest.start_archive_job(
            harness.source("raw_messages"), archive, harness.quarantine, harness.run
        )
    )
    dead_letter_sink = ingest.open_quarantine(spark, harness.path("still_rejected"))
    await_jobs(
        ingest.start_redrive_job(
            harness.quarantine, archive, dead_letter_sink, harness.new_run("redrive")
        )
    )
    return (
        archive.read()
        .filter("repaired")
        .select("msg_partition", "msg_offset", *RECORD_COLUMNS)
    )


def batch_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an operator preview of the first ten stage documents per second of arrival time."""
    harness = Trial(spark, data_dir, "preview")
    preview_log = harness.log("lines", audits.PREVIEW_LINE_SCHEMA)
    await_jobs(
        ingest.start_preview_job(
            harness.source("raw_messages"), preview_log, harness.run
        )
    )
    return audits.merge_preview_lines(preview_log.read())


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the stage job with auditing and return hourly counts of received, published and rejected messages."""
    harness = Trial(spark, data_dir, "audit")
    audit_log = harness.log("audit", audits.DELIVERY_COUNTS_SCHEMA)
    raw_source = harness.source("raw_messages")
    await_jobs(
        ingest.start_stage_job(
            raw_source,
            harness.topic("stage"),
            harness.quarantine,
            harness.run,
            audit_log,
        )
    )
    return audits.sum_delivery_counts(audit_log.read())


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize message counts, offset ranges and offset gaps per partition of the raw and stage topics."""
    raw, stage = (
        read_table(spark, data_dir, f"{layer}_messages").withColumn("layer", lit(layer))
        for layer in ("raw", "stage")
    )
    return audits.audit_offsets(raw.union(stage), "layer")


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect statistically unlikely gaps in raw topic traffic and measure the burst after each."""
    return audits.detect_outages(read_table(spark, data_dir, "raw_messages"))


def batch_backlog_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate the queueing delay of raw messages under different size limits for one-second micro-batches."""
    return simulate_batch_waits(read_table(spark, data_dir, "raw_messages"))


def field_denylist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove denylisted keys from every raw document, preserving all other fields."""
    return strip_keys(_read_raw_messages(spark, data_dir))


def raw_to_lean_topic_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the raw stream without denylisted keys; return each message's keys and remaining denylisted key count."""
    harness = Trial(spark, data_dir, "deny-list")
    lean_topic = harness.topic("lean")
    await_jobs(
        ingest.start_denylist_job(
            harness.source("raw_messages"), lean_topic, harness.quarantine, harness.run
        )
    )
    return (
        strip_keys(lean_topic.read())
        .drop("document")
        .withColumnRenamed("removed", "unwanted_left")
    )


def raw_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw feed's keys and JSON types per day, with the date each was first seen."""
    return audits.profile_schema_drift(_read_raw_messages(spark, data_dir))
