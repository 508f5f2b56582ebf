"""Topics backed by Kafka or by directories of Parquet files with the same message schema."""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    create_map,
    get,
    lit,
    make_valid_utf8,
    struct,
    timestamp_micros,
    try_element_at,
    unix_micros,
)

from spokeflow import schemas
from spokeflow.sources.commit_log import CommitLog
from spokeflow.sources.files import StoragePath
from spokeflow.sources.sinks import Batch, as_schema

KAFKA_SCHEME = "kafka://"
ARRIVAL_HEADER = "arrival-micros"

# Per-core micro-batch limits, so that a backlog is processed in bounded batches.
_BATCH_BYTES = 32 * 2**20
_BATCH_MESSAGES = 1_000_000

# Batches per segment directory, since file systems limit the number of entries in a directory.
_SEGMENT_BATCHES = 10_000


def file_stream_options(spark: SparkSession, options: dict[str, str]) -> dict[str, str]:
    """Return file stream `options` with defaults for recursive file lookup and a batch size limit."""
    limit = {
        "maxBytesPerTrigger": str(_BATCH_BYTES * spark.sparkContext.defaultParallelism)
    }
    return (
        {"recursiveFileLookup": "true"}
        | ({} if "maxFilesPerTrigger" in options else limit)
        | options
    )


class FolderTopic:
    """A topic stored as Parquet files. Published messages keep their source partition and offset.

    Publishing records a batch's files in the `CommitLog`, so consumers avoid a directory listing per trigger and
    never see a partial batch. Once the log exists, only published files belong to the topic. A directory populated
    by external programs has no log and is listed instead.

    `options` are passed to Spark's file stream. For a publisher, the `retentionSeconds` option bounds the log by
    expiring old messages whether or not they were consumed, as a broker does. Their files are not deleted.

    `tasks` repartitions the input into that many partitions, at the cost of a shuffle. Use it when a topic has
    too few files to parallelize decoding across the cluster.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        options: dict[str, str] | None = None,
        schema: str = schemas.MESSAGE_SCHEMA,
        tasks: int | None = None,
    ):
        self.spark = spark
        self.folder = StoragePath(spark, path)
        self.schema = as_schema(schema)
        self.options = options or {}
        self.tasks = tasks
        self._log: CommitLog | None = None
        self._published: dict[str, int] = {}

    def prepare(self) -> None:
        """Initialize the commit log so that consumers can subscribe before the first batch is published."""
        if self._log is None:
            retention = self.options.get("retentionSeconds")
            self._log = CommitLog(
                self.spark, self.folder, None if retention is None else int(retention)
            )

    def write(self, df: DataFrame, batch_id: Batch) -> None:
        """Publish a batch unless it is already committed. Files from failed attempts are not visible to readers."""
        self.prepare()
        # Only the first batch after a start or a failure can be a retry, so the log is only read in that case.
        is_new_batch = (
            self._published.pop(batch_id.writer, batch_id.number) < batch_id.number
        )
        if is_new_batch or not self.holds(batch_id):
            staging_dir = self.folder / f"_drafts/{uuid.uuid4().hex}"
            df.select(*self.schema.names).write.parquet(staging_dir.path)
            segment = self.folder / f"segment={batch_id.number // _SEGMENT_BATCHES}"
            segment.create()
            files = {
                name: segment / f"{_batch_name(batch_id)}-{name}"
                for name in staging_dir.names()
            }
            for name, file in files.items():
                (staging_dir / name).move_to(file)
            self._log.append(list(files.values()))
            staging_dir.delete()
            self._published[batch_id.writer] = batch_id.number

    def holds(self, batch_id: Batch) -> bool:
        return bool(
            self._scan(pathGlobFilter=f"{_batch_name(batch_id)}-*").inputFiles()
        )

    def read(self) -> DataFrame:
        return self._spread(self._scan())

    def _scan(self, **options: str) -> DataFrame:
        reader = self.spark.read.schema(self.schema).options(
            recursiveFileLookup=True, **options
        )
        return reader.parquet(self.folder.path)

    def stream(self, checkpoint: str, from_latest: bool = False) -> DataFrame:
        """Read the topic as a stream. With `from_latest`, skip messages that existed when the job first started."""
        path = self.folder.path
        if self.folder.is_file():
            # The file source accepts a directory or a glob pattern, but not a single file path.
            parent, _, name = path.rpartition("/")
            path = f"{parent}/{{{name}}}"
        reader = self.spark.readStream.options(
            **file_stream_options(self.spark, self.options)
        )
        messages = self._spread(reader.schema(self.schema).parquet(path))
        skipped_offsets = self._skipped_offsets(checkpoint, from_latest)
        if not skipped_offsets:
            return messages
        offsets_by_partition = create_map(
            *[lit(value) for value in chain.from_iterable(skipped_offsets)]
        )
        last_skipped_offset = try_element_at(offsets_by_partition, col("msg_partition"))
        return messages.filter(
            last_skipped_offset.isNull() | (col("msg_offset") > last_skipped_offset)
        )

    def _spread(self, messages: DataFrame) -> DataFrame:
        return (
            messages.repartition(self.tasks, "msg_partition", "msg_offset")
            if self.tasks
            else messages
        )

    def _skipped_offsets(self, checkpoint: str, from_latest: bool) -> list[list[int]]:
        """Return the last skipped offset of each partition, persisted alongside the job's checkpoint."""
        offsets_file = StoragePath(self.spark, checkpoint) / "skipped-offsets.json"
        if not offsets_file.exists():
            max_offsets = (
                self.read().groupBy("msg_partition").max("msg_offset").collect()
                if from_latest
                else []
            )
            offsets_file.publish_text(json.dumps(max_offsets))
        return json.loads(offsets_file.read_text())


def _batch_name(batch_id: Batch) -> str:
    return f"{batch_id.writer}-{batch_id.number:012d}"


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic with at-least-once delivery. Requires Spark's Kafka connector."""

    spark: SparkSession
    brokers: str
    name: str
    options: dict[str, str] = field(default_factory=dict)
    format: str = "kafka"

    def source_options(self, from_latest: bool = False) -> dict[str, str]:
        cores = self.spark.sparkContext.defaultParallelism
        return {
            "kafka.bootstrap.servers": self.brokers,
            "subscribe": self.name,
            "startingOffsets": "latest" if from_latest else "earliest",
            "includeHeaders": "true",
            # One task per topic partition would leave most of a cluster idle.
            "minPartitions": str(cores),
            "maxOffsetsPerTrigger": str(cores * _BATCH_MESSAGES),
        } | self.options

    def sink_options(self) -> dict[str, str]:
        client_options = {
            key: value
            for key, value in self.options.items()
            if key.startswith("kafka.")
        }
        return {
            "kafka.bootstrap.servers": self.brokers,
            "topic": self.name,
        } | client_options

    def read(self) -> DataFrame:
        return from_kafka(
            self.spark.read.format(self.format).options(**self.source_options()).load()
        )

    def stream(self, checkpoint: str, from_latest: bool = False) -> DataFrame:
        """Read the topic as a stream. Spark checkpoints the starting offsets, so they only apply on the first run."""
        reader = self.spark.readStream.format(self.format).options(
            **self.source_options(from_latest)
        )
        return from_kafka(reader.load())

    def write(self, df: DataFrame, batch_id: Batch) -> None:
        to_kafka(df).write.format(self.format).options(**self.sink_options()).mode(
            "append"
        ).save()


Topic = FolderTopic | KafkaTopic


def open_topic(
    spark: SparkSession, uri: str, options: dict[str, str] | None = None
) -> Topic:
    """Open `kafka://host:9092,other:9092/name` as a Kafka topic, and any other URI as a `FolderTopic`."""
    if not uri.startswith(KAFKA_SCHEME):
        return FolderTopic(spark, uri, options)
    brokers, _, name = uri.removeprefix(KAFKA_SCHEME).partition("/")
    if not (brokers and name):
        raise ValueError(f"expected {KAFKA_SCHEME}BROKERS/TOPIC, got {uri}")
    return KafkaTopic(spark, brokers, name, options or {})


def from_kafka(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages. The arrival time header takes precedence over the broker timestamp."""
    header = get(F.filter("headers", lambda entry: entry.key == ARRIVAL_HEADER), 0)
    forwarded_ts = timestamp_micros(header.value.cast("string").try_cast("bigint"))
    return records.select(
        col("offset").alias("msg_offset"),
        col("partition").alias("msg_partition"),
        "topic",
        coalesce(forwarded_ts, "timestamp").alias("msg_ts"),
        make_valid_utf8(col("key").cast("string")).alias("msg_key"),
        make_valid_utf8(col("value").cast("string")).alias("msg_value"),
    )


def to_kafka(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka records. The sink cannot set the record timestamp, so it is sent in a header."""
    arrival_micros = unix_micros("msg_ts").cast("string").cast("binary")
    return messages.select(
        col("msg_key").alias("key"),
        col("msg_value").alias("value"),
        array(
            struct(lit(ARRIVAL_HEADER).alias("key"), arrival_micros.alias("value"))
        ).alias("headers"),
    )
