"""Shared runner for streaming jobs: reads the source once and routes each micro-batch to its sinks."""

from __future__ import annotations

import logging
import threading
from collections import Counter, deque
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import Future
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from spokeflow.functions.times import SECOND
from spokeflow.session import ROCKSDB_STATE_SETTINGS
from spokeflow.sources.files import StoragePath
from spokeflow.sources.sinks import Batch, BatchLog, Sink
from spokeflow.sources.topics import FolderTopic, Topic

log = logging.getLogger(__name__)

_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class Run:
    """Runtime configuration for a streaming job.

    checkpoint: the checkpoint location; a restart with the same location resumes from it.
    interval: the trigger interval. If None, the job processes the available data and stops.
    from_latest: whether the first start skips the topic's backlog.
    state_partitions: the number of state store partitions, fixed at the first start. Defaults to
        the session's number of shuffle partitions.
    disorder_seconds: the tolerance for input read out of arrival order, such as across topic
        partitions. It is added to the watermark delay, and counts of rows later than that are logged.
    """

    checkpoint: str
    interval: str | None = "1 second"
    from_latest: bool = False
    state_partitions: int | None = None
    disorder_seconds: int = 60

    def follow(self, topic: Topic) -> DataFrame:
        return topic.stream(self.checkpoint, self.from_latest)

    def has_begun(self, spark: SparkSession) -> bool:
        """Return whether the checkpoint contains a committed batch."""
        return bool((StoragePath(spark, self.checkpoint) / "commits").names())

    def watermark_delay(self, delay_micros: int = 0) -> str:
        return f"{delay_micros // SECOND + self.disorder_seconds} seconds"


@dataclass(frozen=True)
class Route:
    """Sends the rows of a micro-batch that match `when` to a sink, transformed by `shape`.

    If `name` is set, the row count is logged under it.
    """

    name: str | None
    sink: Sink
    when: Column | None = None
    shape: Callable[[DataFrame], DataFrame] = lambda df: df

    @property
    def condition(self) -> Column:
        return lit(True) if self.when is None else self.when


def start_routes(
    job_name: str,
    stream: DataFrame,
    routes: Sequence[Route],
    run: Run,
    keyed_state: bool = False,
    settings: dict[str, str] | None = None,
) -> StreamingQuery:
    """Start a query that writes to all routes, in order, from a single read of the stream.

    If it stops between two routes, Spark replays the batch and each sink skips what it has already written.
    `keyed_state` enables the RocksDB state store that keyed state requires. `settings` apply to this query only.
    """
    for route in routes:
        if isinstance(route.sink, BatchLog | FolderTopic):
            route.sink.prepare()
    count_exprs = [F.count("*"), *[count_if(route.condition) for route in routes]]
    # The query ID comes from the checkpoint, and the first batch may begin before `start` has returned it.
    query_id: Future[str] = Future()

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        batch_id = Batch(query_id.result(), batch_number)
        # This only affects the query's cloned session. The cache is too short-lived to be worth compressing.
        batch_df.sparkSession.conf.set(
            "spark.sql.inMemoryColumnarStorage.compressed", "false"
        )
        batch_df.persist()
        try:
            input_count, *route_counts = batch_df.agg(*count_exprs).collect()[0]
            for route, count in zip(routes, route_counts):
                if count:
                    route.sink.write(
                        route.shape(batch_df.filter(route.condition)), batch_id
                    )
        finally:
            batch_df.unpersist()
        route_summary = " ".join(
            f"{route.name}={count}"
            for route, count in zip(routes, route_counts)
            if route.name
        )
        log.info(
            "%s batch %d: received=%d %s",
            job_name,
            batch_number,
            input_count,
            route_summary,
        )

    trigger = (
        {"processingTime": run.interval} if run.interval else {"availableNow": True}
    )
    writer = (
        stream.writeStream.queryName(f"{job_name} at {run.checkpoint}")
        .option("checkpointLocation", run.checkpoint)
        .trigger(**trigger)
        .foreachBatch(process_batch)
    )
    partition_settings = (
        {"spark.sql.shuffle.partitions": str(run.state_partitions)}
        if run.state_partitions
        else {}
    )
    with _override_settings(
        stream.sparkSession,
        partition_settings
        | (ROCKSDB_STATE_SETTINGS if keyed_state else {})
        | (settings or {}),
    ):
        query = writer.start()
    query_id.set_result(query.id)
    return query


@contextmanager
def _override_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override session settings. A query copies them at startup and has no equivalent per-query options."""
    with _START_LOCK:
        original_settings = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in original_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


def await_jobs(*queries: StreamingQuery, poll_seconds: int = 5) -> Counter:
    """Wait for all queries to terminate, logging and summing their `_counters`.

    If one fails, the others are stopped and its error is raised.
    """
    totals: Counter = Counter()
    active_queries = deque((query, -1) for query in queries)
    try:
        while active_queries:
            query, last_logged_batch = active_queries.popleft()
            terminated = query.awaitTermination(poll_seconds)
            for progress in query.recentProgress:
                if progress.batchId > last_logged_batch and (
                    counters := _counters(progress)
                ):
                    level = (
                        logging.WARNING
                        if counters["behind_watermark"]
                        else logging.INFO
                    )
                    log.log(
                        level,
                        "%s batch %d left out: %s",
                        query.name,
                        progress.batchId,
                        dict(counters),
                    )
                    totals.update(counters)
                    last_logged_batch = progress.batchId
            if not terminated:
                active_queries.append((query, last_logged_batch))
    finally:
        for query in queries:
            query.stop()
    return totals


def _counters(progress: StreamingQueryProgress) -> Counter:
    """Return a batch's dropped-row counts: the job's observed metrics and the rows dropped by the watermark."""
    counters = Counter(
        behind_watermark=sum(
            operator.numRowsDroppedByWatermark for operator in progress.stateOperators
        )
    )
    for metrics in progress.observedMetrics.values():
        counters.update(metrics.asDict())
    return +counters


@dataclass(frozen=True)
class PreviewSink:
    """A sink that logs the first messages of each micro-batch for inspection."""

    shape: Callable[[DataFrame], DataFrame]
    rows: int = 10

    def write(self, df: DataFrame, batch_id: Batch) -> None:
        if not log.isEnabledFor(logging.INFO):
            return
        preview_df = df.orderBy("msg_partition", "msg_offset").limit(self.rows)
        lines = [
            row.msg_value
            for row in self.shape(preview_df).select("msg_value").collect()
        ]
        log.info("batch %d begins:\n%s", batch_id.number, "\n".join(lines))
