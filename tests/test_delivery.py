"""Tests for ingest delivery guarantees across micro-batches, crashes and restarts. Invalid payloads are synthetic."""

from __future__ import annotations

import logging
from dataclasses import replace
from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, lit, timestamp_seconds, unix_seconds, when

from spokeflow.indices.daily import open_direct_index, open_index
from spokeflow.sources.sinks import ConnectorSink
from spokeflow.sources.topics import (
    FolderTopic,
    KafkaTopic,
    from_kafka,
    open_topic,
    to_kafka,
)
from spokeflow.streaming import ingest, upserts
from spokeflow.streaming.dumps import DumpLoader
from spokeflow.streaming.positions import start_document_position_job
from spokeflow.streaming.runner import await_jobs
from spokeflow.telemetry import audits
from spokeflow.telemetry.reshape import parse_stage_messages
from tests.builders import column, make_messages, make_payload, records
from tests.feeds import CrashOnceSink, FeedHarness, crash_then_resume

GOOD = make_payload()
BAD_TIME = make_payload(datePosition="soon")


@pytest.fixture
def feed(spark):
    return FeedHarness(spark)


def test_stage_job_runs_continuously_and_logs_each_batch(feed, caplog):
    feed.send(*[GOOD] * 12, "oops")
    with caplog.at_level(logging.INFO, "spokeflow"):
        job = ingest.start_stage_job(
            feed.raw,
            feed.stage,
            feed.quarantine,
            replace(feed.run, interval="1 second"),
        )
        try:
            job.processAllAvailable()
            feed.send(BAD_TIME)
            job.processAllAvailable()
        finally:
            job.stop()
    assert column(feed.stage.read(), "msg_offset") == [*range(12), 13]
    (quarantined,) = records(feed.quarantine.read())
    assert (quarantined["msg_value"], quarantined["reject_reason"]) == (
        "oops",
        "malformed_json",
    )
    assert "received=13 rejected=1 published=12" in caplog.text
    assert caplog.text.count('"bikeNum"') == 10 + 1


def test_fanout_writes_exactly_once_after_crash_between_sinks(feed):
    feed.send(GOOD, GOOD, BAD_TIME, None)
    typed_topic = feed.topic("records")
    stage_sink = CrashOnceSink(feed.stage)
    crash_then_resume(
        lambda: ingest.start_fanout_job(
            feed.raw, stage_sink, typed_topic, feed.quarantine, feed.run
        )
    )
    assert column(feed.stage.read(), "msg_offset") == [0, 1, 2]
    assert column(typed_topic.read(), "msg_key") == ["000042", "000042"]
    assert column(feed.quarantine.read(), "msg_offset") == [2, 3]


def test_replayed_batch_is_audited_once(feed):
    audit_log = feed.log("audit", audits.DELIVERY_COUNTS_SCHEMA)
    audit_sink = CrashOnceSink(audit_log)
    feed.send(GOOD, "é")
    crash_then_resume(
        lambda: ingest.start_stage_job(
            feed.raw, feed.stage, feed.quarantine, feed.run, audit_sink
        )
    )
    feed.send(None)
    await_jobs(
        ingest.start_stage_job(
            feed.raw, feed.stage, feed.quarantine, feed.run, audit_sink
        )
    )
    (row,) = records(audits.sum_delivery_counts(audit_log.read()))
    assert (
        row["received"],
        row["published"],
        row["rejected"],
        row["payload_bytes"],
    ) == (3, 1, 2, len(GOOD) + 2)


def test_batch_ids_do_not_collide_across_checkpoints(feed):
    feed.send(GOOD)
    for run_config in (feed.run, feed.new_run("second")):
        await_jobs(
            ingest.start_stage_job(feed.raw, feed.stage, feed.quarantine, run_config)
        )
    assert feed.stage.read().count() == 2


def test_from_latest_skips_backlog_only_on_first_start(feed):
    run_config = replace(feed.run, from_latest=True)
    for payloads in ([GOOD, GOOD], [GOOD], [GOOD, GOOD], []):
        if payloads:
            feed.send(*payloads)
        await_jobs(
            ingest.start_stage_job(feed.raw, feed.stage, feed.quarantine, run_config)
        )
    assert column(feed.stage.read(), "msg_offset") == [2, 3, 4]


def test_strict_mode_fails_at_same_invalid_message_after_restart(feed):
    feed.send(GOOD, BAD_TIME)
    await_jobs(
        ingest.start_stage_job(feed.raw, feed.stage, ingest.FailFastSink(), feed.run)
    )
    feed.send(GOOD, make_payload(porcBattery=None), GOOD)
    for _ in range(2):
        with pytest.raises(
            StreamingQueryException, match="partition 0, offset 3: porcBattery"
        ):
            await_jobs(
                ingest.start_stage_job(
                    feed.raw, feed.stage, ingest.FailFastSink(), feed.run
                )
            )
    assert column(feed.stage.read(), "msg_offset") == [0, 1]


def test_ingest_stages_resume_independently_and_partition_by_arrival_date(feed):
    index = open_index(feed.spark, feed.path("index"))
    for day, stages in (
        (15, ["stage"]),
        (16, ["stage"]),
        (17, ["index"]),
        (18, ["stage", "index"]),
    ):
        feed.send(GOOD, at=datetime(2024, 1, day, 23, 30))
        ingest.run_ingest_stages(
            feed.raw, feed.stage, index, feed.quarantine, feed.run, stages
        )
    assert column(index.read(), "index_name") == [
        f"bike-data-2024.01.{day}" for day in (15, 16, 17, 18)
    ]
    assert column(parse_stage_messages(feed.stage.read()), "bike_num") == ["000042"] * 4


def test_direct_index_preserves_run_date_after_crash(feed):
    index = open_direct_index(feed.spark, feed.path("index"))
    sink = CrashOnceSink(index)
    feed.send(GOOD, BAD_TIME, GOOD, at=datetime(2024, 1, 20))
    run_date = date(2024, 1, 2)
    crash_then_resume(
        lambda: ingest.start_direct_index_job(
            feed.raw, sink, feed.quarantine, feed.run, run_date
        )
    )
    assert column(index.read(), "index_name") == ["bike-data-2024.01.02"] * 2


def test_direct_index_job_writes_to_connector_sink(feed):
    feed.send(GOOD)
    connector = ConnectorSink("json", {"path": feed.path("search")})
    await_jobs(
        ingest.start_direct_index_job(
            feed.raw, connector, feed.quarantine, feed.run, date(2024, 1, 2), "x-"
        )
    )
    (document,) = records(feed.spark.read.json(feed.path("search")))
    assert (document["index_name"], document["bike_num"]) == ("x-2024.01.02", "000042")


def test_preview_is_independent_of_micro_batch_boundaries(feed):
    for _ in range(3):
        feed.send(*[GOOD] * 6, "oops")
    preview_log = feed.log("lines", audits.PREVIEW_LINE_SCHEMA)
    latest_first_topic = FolderTopic(
        feed.spark, feed.path("raw"), {"maxFilesPerTrigger": "1", "latestFirst": "true"}
    )
    await_jobs(ingest.start_preview_job(latest_first_topic, preview_log, feed.run))
    preview_rows = records(
        audits.merge_preview_lines(preview_log.read()).orderBy("line_no")
    )
    assert [row["msg_offset"] for row in preview_rows] == [
        0,
        1,
        2,
        3,
        4,
        5,
        7,
        8,
        9,
        10,
    ]
    assert {row["batch_size"] for row in preview_rows} == {18}


def test_denylist_job_publishes_json_objects_once_and_quarantines_non_objects(feed):
    feed.send('{"a":{"secret":[1]},"Speed":2}', '["secret"]')
    sink = CrashOnceSink(feed.stage)
    crash_then_resume(
        lambda: ingest.start_denylist_job(
            feed.raw, sink, feed.quarantine, feed.run, ["secret"]
        )
    )
    assert column(feed.stage.read(), "msg_value") == ['{"a":{},"Speed":2}']
    assert column(feed.quarantine.read(), "msg_value") == ['["secret"]']


def test_redrive_processes_each_quarantined_message_once(feed):
    archive = ingest.open_archive(feed.spark, feed.path("archive"))
    dead_letter_sink = ingest.open_quarantine(feed.spark, feed.path("hopeless"))
    for _ in range(2):
        feed.send(GOOD, make_payload(porcBattery="87"), "oops")
        await_jobs(
            ingest.start_archive_job(feed.raw, archive, feed.quarantine, feed.run)
        )
        await_jobs(
            ingest.start_redrive_job(
                feed.quarantine, archive, dead_letter_sink, feed.new_run("redrive")
            )
        )
    archived = sorted(
        (row["msg_offset"], row["repaired"]) for row in records(archive.read())
    )
    assert archived == [(0, False), (1, True), (3, False), (4, True)]
    assert column(dead_letter_sink.read(), "msg_offset") == [2, 5]


def test_dump_loader_loads_each_file_once(feed, tmp_path):
    loader = DumpLoader(feed.spark, feed.path("records"), feed.path("bad"))
    (tmp_path / "2024-01-15").mkdir()
    for name in ("a", "b"):
        (tmp_path / "2024-01-15" / f"{name}.json").write_text(
            f"{GOOD}\n\n   \n[{GOOD},{GOOD}]\n{GOOD}\r\n"
        )
        await_jobs(loader.start(str(tmp_path), feed.run))
    (row,) = records(loader.summary())
    assert (row["dump_day"], row["loaded"], row["rejected"], row["bikes"]) == (
        date(2024, 1, 15),
        4,
        2,
        1,
    )
    assert [name[-6:] for name in column(loader.bad_lines.read(), "file_name")] == [
        "a.json",
        "b.json",
    ]


def build_stage_document(day: int, update_micros: int, battery: int) -> str:
    return (
        f'{{"bikeNum":"7","battery":{battery},"location":{{"lat":1,"lon":2}},'
        f'"datePosition":"2024-01-{day}T10:00:00","lastUpdate":"2024-01-{day}T10:00:00.00000{update_micros}"}}'
    )


def test_report_upsert_is_idempotent_and_rewrites_only_affected_partitions(feed):
    index = upserts.open_report_index(feed.spark, feed.path("index"))
    sink = CrashOnceSink(index)
    feed.send(build_stage_document(14, 1, 50), build_stage_document(15, 5, 60))
    crash_then_resume(
        lambda: upserts.start_report_indexer(feed.raw, sink, feed.quarantine, feed.run)
    )
    paths_before_upsert = index.folders(["bike-data-2024.01.14"])
    feed.send(build_stage_document(15, 2, 99), "oops")
    await_jobs(upserts.start_report_indexer(feed.raw, sink, feed.quarantine, feed.run))
    assert sorted(
        (row["battery"], row["versions"]) for row in records(index.read())
    ) == [(50, 1), (60, 2)]
    assert index.folders(["bike-data-2024.01.14"]) == paths_before_upsert
    assert feed.quarantine.read().count() == 1


def test_position_job_restores_state_on_restart_and_emits_only_changes(feed):
    change_log = feed.log("changes", upserts.DOCUMENT_POSITION_SCHEMA)
    for day, battery in ((15, 60), (14, 99), (16, 40)):
        feed.send(build_stage_document(day, 0, battery))
        await_jobs(start_document_position_job(feed.raw, change_log, feed.run))
    assert column(change_log.read(), "battery") == [40, 60]


def test_kafka_uri_is_parsed_into_connector_options(spark):
    topic = open_topic(
        spark,
        "kafka://a:9092,b:9092/raw",
        {"kafka.client.id": "x", "maxOffsetsPerTrigger": "5"},
    )
    assert isinstance(topic, KafkaTopic)
    options = topic.source_options(from_latest=True)
    assert (
        options["subscribe"],
        options["startingOffsets"],
        options["maxOffsetsPerTrigger"],
    ) == ("raw", "latest", "5")
    assert topic.source_options()["startingOffsets"] == "earliest"
    assert topic.sink_options() == {
        "kafka.bootstrap.servers": "a:9092,b:9092",
        "topic": "raw",
        "kafka.client.id": "x",
    }
    with pytest.raises(ValueError, match="BROKERS/TOPIC"):
        open_topic(spark, "kafka://a:9092")


def test_arrival_time_round_trips_through_kafka_headers(spark):
    messages_df = make_messages(spark, [GOOD])
    kafka_df = to_kafka(messages_df).select(
        col("key").cast("binary"),
        col("value").cast("binary"),
        "headers",
        lit("raw").alias("topic"),
        lit(0).alias("partition"),
        lit(0).alias("offset"),
        timestamp_seconds(lit(5)).alias("timestamp"),
    )
    assert records(from_kafka(kafka_df)) == records(messages_df)
    no_headers_df = kafka_df.withColumn("headers", when(lit(False), col("headers")))
    assert from_kafka(no_headers_df).select(unix_seconds("msg_ts")).first()[0] == 5
