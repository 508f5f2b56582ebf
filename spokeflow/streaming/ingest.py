"""Ingestion jobs that move reports from the raw topic to the stage or record topic, and on to the daily indices.

All jobs are stateless. Duplicate, late and out-of-range reports pass through unchanged, and every message
is either forwarded or quarantined with its payload and reject reason.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, octet_length
from pyspark.sql.streaming import StreamingQuery

from spokeflow import schemas
from spokeflow.indices.daily import INDEX_PREFIX, index_documents, index_name
from spokeflow.sources.sinks import Batch, BatchLog, Sink
from spokeflow.sources.topics import FolderTopic, Topic
from spokeflow.streaming.runner import PreviewSink, Route, Run, await_jobs, start_routes
from spokeflow.telemetry import audits
from spokeflow.telemetry.decode import (
    is_accepted,
    decode_documents,
    decode_for_fanout,
    decode_reports,
    decode_typed_reports,
    rejected,
    clear_accepted_payloads,
)
from spokeflow.telemetry.denylist import DENYLISTED_KEYS, with_stripped_documents
from spokeflow.telemetry.repair import decode_leniently
from spokeflow.telemetry.reshape import (
    RECORD_COLUMNS,
    to_archived_reports,
    as_records,
    record_messages,
    stage_messages,
)

INVALID_MESSAGE_ERROR = "strict mode met an invalid message"

ARCHIVE_ROW_SCHEMA = f"{schemas.ARCHIVED_REPORT_SCHEMA}, msg_partition int, msg_offset bigint, repaired boolean"


def open_quarantine(spark: SparkSession, path: str) -> FolderTopic:
    """Open the quarantine, a dead-letter topic from which rejected messages can be redriven."""
    return FolderTopic(spark, path, schema=schemas.QUARANTINED_MESSAGE_SCHEMA)


def open_archive(spark: SparkSession, path: str) -> BatchLog:
    """Open the archive of typed records, each with its source partition and offset and a `repaired` flag."""
    return BatchLog(spark, path, ARCHIVE_ROW_SCHEMA)


def _archive_route(archive: Sink, repaired: bool) -> Route:
    def to_archive_rows(reports: DataFrame) -> DataFrame:
        return to_archived_reports(reports).withColumn("repaired", lit(repaired))

    return Route("archived", archive, is_accepted(), to_archive_rows)


class FailFastSink:
    """Replaces the quarantine in strict mode and fails the job on the first invalid message.

    The batch is not published and its offsets are not committed, so a restart fails on the same message.
    """

    def write(self, df: DataFrame, batch_id: Batch) -> None:
        first_invalid = df.orderBy("msg_partition", "msg_offset").first()
        raise ValueError(
            f"{INVALID_MESSAGE_ERROR} at partition {first_invalid.msg_partition}, "
            f"offset {first_invalid.msg_offset}: {first_invalid.reject_reason}"
        )


def start_with_quarantine(
    job_name: str,
    decoded_df: DataFrame,
    quarantine: Sink,
    routes: list[Route],
    run: Run,
) -> StreamingQuery:
    """Start a job with a quarantine route ahead of `routes`, so `FailFastSink` can abort a batch before any write."""
    routes = [Route("rejected", quarantine, rejected()), *routes]
    return start_routes(job_name, clear_accepted_payloads(decoded_df), routes, run)


def start_stage_job(
    raw: Topic, stage: Sink, quarantine: Sink, run: Run, audit: Sink | None = None
) -> StreamingQuery:
    """Publish each valid raw report as an unkeyed geo document.

    `audit` receives each batch's counts per partition and hour, in `audits.DELIVERY_COUNTS_SCHEMA`.
    """
    reports = decode_reports(run.follow(raw))
    routes = [
        Route("published", stage, is_accepted(), stage_messages),
        Route(None, PreviewSink(stage_messages), is_accepted()),
    ]
    if audit:
        reports = reports.withColumn(
            "payload_bytes", coalesce(octet_length("msg_value"), lit(0))
        )
        routes.append(Route(None, audit, shape=audits.delivery_counts))
    return start_with_quarantine("stage", reports, quarantine, routes, run)


def start_record_job(
    raw: Topic, record_sink: Sink, quarantine: Sink, run: Run
) -> StreamingQuery:
    """Publish each valid raw report with well-formed timestamps as a typed record, keyed by bike."""
    routes = [
        Route("published", record_sink, is_accepted(), record_messages),
        Route(None, PreviewSink(record_messages), is_accepted()),
    ]
    return start_with_quarantine(
        "records", decode_typed_reports(run.follow(raw)), quarantine, routes, run
    )


def start_denylist_job(
    source: Topic,
    sink: Sink,
    quarantine: Sink,
    run: Run,
    keys: Iterable[str] = DENYLISTED_KEYS,
) -> StreamingQuery:
    """Republish each JSON object, valid report or not, without `keys`, preserving its message key and metadata."""
    payload = coalesce("document", "msg_value")
    stripped_df = (
        with_stripped_documents(run.follow(source), keys)
        .withColumn("msg_value", payload)
        .drop("document", "removed")
    )
    routes = [
        Route("rejected", quarantine, rejected()),
        Route("published", sink, is_accepted()),
    ]
    return start_routes("deny-list", stripped_df, routes, run)


def start_archive_job(
    raw: Topic, archive: Sink, quarantine: Sink, run: Run
) -> StreamingQuery:
    """Append the typed records to the archive, from which rides and fleet reports are computed."""
    routes = [_archive_route(archive, repaired=False)]
    return start_with_quarantine(
        "archive", decode_typed_reports(run.follow(raw)), quarantine, routes, run
    )


def start_fanout_job(
    raw: Topic, stage: Sink, record_sink: Sink, quarantine: Sink, run: Run
) -> StreamingQuery:
    """Publish both stage documents and typed records from a single read of the raw topic.

    A valid report with a malformed timestamp is both published as a document and quarantined.
    """
    routes = [
        Route("stage", stage, col("stage_reason").isNull(), stage_messages),
        Route("typed", record_sink, is_accepted(), record_messages),
    ]
    return start_with_quarantine(
        "fan-out", decode_for_fanout(run.follow(raw)), quarantine, routes, run
    )


def start_direct_index_job(
    raw: Topic,
    index: Sink,
    quarantine: Sink,
    run: Run,
    run_date: date,
    prefix: str = INDEX_PREFIX,
) -> StreamingQuery:
    """Write typed records to a single index named for `run_date`, with no rollover."""
    target_index = index_name(lit(run_date.isoformat()), prefix)

    def to_index_records(reports: DataFrame) -> DataFrame:
        return as_records(reports).select(
            target_index.alias("index_name"), *RECORD_COLUMNS
        )

    routes = [
        Route("stored", index, is_accepted(), to_index_records),
        Route(None, PreviewSink(record_messages), is_accepted()),
    ]
    return start_with_quarantine(
        "direct index", decode_typed_reports(run.follow(raw)), quarantine, routes, run
    )


def start_indexer(
    stage: Topic, index: Sink, quarantine: Sink, run: Run, prefix: str = INDEX_PREFIX
) -> StreamingQuery:
    """Append each stage document to the daily index for its UTC arrival date."""
    routes = [
        Route("indexed", index, is_accepted(), partial(index_documents, prefix=prefix))
    ]
    return start_with_quarantine(
        "indexer", decode_documents(run.follow(stage)), quarantine, routes, run
    )


def run_ingest_stages(
    raw: Topic,
    stage: Topic,
    index: Sink,
    quarantine: Sink,
    run: Run,
    jobs: tuple[str, ...] = ("stage", "index"),
    prefix: str = INDEX_PREFIX,
) -> None:
    """Run the stage job, the indexer or both. Each has its own checkpoint and resumes independently."""
    queries = []
    if "stage" in jobs:
        stage_config = replace(run, checkpoint=f"{run.checkpoint}/stage")
        queries.append(start_stage_job(raw, stage, quarantine, stage_config))
        if not run.interval:
            await_jobs(queries.pop())
    if "index" in jobs:
        # When both jobs run, the indexer must not skip messages that the stage job has just published.
        skip_backlog = run.from_latest and "stage" not in jobs
        index_config = replace(
            run, checkpoint=f"{run.checkpoint}/index", from_latest=skip_backlog
        )
        queries.append(start_indexer(stage, index, quarantine, index_config, prefix))
    await_jobs(*queries)


def start_preview_job(raw: Topic, sink: Sink, run: Run) -> StreamingQuery:
    """Write the first documents to arrive in each second, as input for `audits.merge_preview_lines`."""
    reports = decode_reports(run.follow(raw)).filter(is_accepted()).drop("msg_value")
    return start_routes(
        "preview", reports, [Route("valid", sink, shape=audits.preview_lines)], run
    )


def start_redrive_job(
    quarantine: FolderTopic, archive: Sink, dead_letter_sink: Sink, run: Run
) -> StreamingQuery:
    """Retry each quarantined message once with the lenient decoder, and archive those that succeed.

    The quarantine is not modified; the checkpoint tracks which messages have been retried.
    """
    retried_df = decode_leniently(run.follow(quarantine).drop("reject_reason"))
    routes = [_archive_route(archive, repaired=True)]
    return start_with_quarantine("redrive", retried_df, dead_letter_sink, routes, run)
