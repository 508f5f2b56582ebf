"""Tests for Kafka ingestion using a fake connector that stores each topic's records in a file.

These tests verify how the jobs use Spark's Kafka source and sink. They do not cover real broker behavior.
"""

from __future__ import annotations

import pickle
import sys
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark import cloudpickle
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    DataSourceWriter,
    InputPartition,
    WriterCommitMessage,
)

from spokeflow.indices.daily import open_index
from spokeflow.sources.sinks import Batch
from spokeflow.sources.topics import KafkaTopic
from spokeflow.streaming import ingest
from spokeflow.streaming.runner import Run
from tests.builders import START, column, make_messages, make_payload

BROKER_TIME = datetime(2030, 1, 1, tzinfo=UTC)


class FileTopic(DataSourceReader, DataSourceWriter):
    def __init__(self, options):
        self.name = options.get("subscribe") or options["topic"]
        self.file = Path(options["kafka.folder"], self.name)
        self.from_latest = options.get("startingOffsets") == "latest"

    def records(self) -> list[tuple]:
        return pickle.loads(self.file.read_bytes()) if self.file.exists() else []

    def read(self, partition):
        yield from self.records()[partition.value if partition else slice(None)]

    def write(self, rows):
        message = WriterCommitMessage()
        message.rows = [
            (row.key, row.value, [(h.key, bytes(h.value)) for h in row.headers])
            for row in rows
        ]
        return message

    def commit(self, messages):
        records = self.records()
        for key, value, headers in (
            row for message in messages for row in message.rows
        ):
            records.append(
                (
                    key and key.encode(),
                    value.encode(),
                    self.name,
                    0,
                    len(records),
                    BROKER_TIME,
                    0,
                    headers,
                )
            )
        self.file.with_suffix(".new").write_bytes(pickle.dumps(records))
        self.file.with_suffix(".new").replace(self.file)


class FileTopicStream(DataSourceStreamReader):
    def __init__(self, topic: FileTopic):
        self.topic = topic
        self.saved_start = topic.file.with_suffix(".start")

    def initialOffset(self):
        if not self.saved_start.exists():
            self.saved_start.write_text(
                str(len(self.topic.records()) if self.topic.from_latest else 0)
            )
        return {"next": int(self.saved_start.read_text())}

    def latestOffset(self):
        return {"next": len(self.topic.records())}

    def partitions(self, start, end):
        return [InputPartition(slice(start["next"], end["next"]))]

    def read(self, partition):
        return self.topic.read(partition)


class FakeKafkaDataSource(DataSource):
    @classmethod
    def name(cls):
        return "stand_in"

    def schema(self):
        return (
            "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, "
            "timestampType int, headers array<struct<key: string, value: binary>>"
        )

    def reader(self, schema):
        return FileTopic(self.options)

    def writer(self, schema, overwrite):
        return FileTopic(self.options)

    def streamReader(self, schema):
        return FileTopicStream(FileTopic(self.options))


@pytest.fixture
def topics(spark, tmp_path):
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(FakeKafkaDataSource)
    options = {"kafka.folder": str(tmp_path)}
    return [
        KafkaTopic(spark, "broker:9092", name, options, FakeKafkaDataSource.name())
        for name in ("raw", "stage")
    ]


def test_kafka_ingest_stages_skip_backlog_and_preserve_arrival_date(
    spark, topics, tmp_path
):
    raw_topic, stage_topic = topics
    index = open_index(spark, f"{tmp_path}/index")
    quarantine = ingest.open_quarantine(spark, f"{tmp_path}/bad")
    raw_topic.write(
        make_messages(spark, [make_payload(DeviceName="backlog")]), Batch("feed", 0)
    )
    jobs = [
        ingest.start_stage_job(
            raw_topic,
            stage_topic,
            quarantine,
            Run(f"{tmp_path}/first", from_latest=True),
        ),
        ingest.start_indexer(stage_topic, index, quarantine, Run(f"{tmp_path}/second")),
    ]
    try:
        jobs[0].processAllAvailable()
        raw_topic.write(
            make_messages(spark, [make_payload(DeviceName="new"), "oops"]),
            Batch("feed", 1),
        )
        for job in jobs:
            job.processAllAvailable()
    finally:
        for job in jobs:
            job.stop()
    assert column(index.read(), "bike_num") == ["new"]
    assert column(index.read(), "index_name") == [f"bike-data-{START:%Y.%m.%d}"]
    assert column(quarantine.read(), "msg_value") == ["oops"]
    assert raw_topic.read().count() == 3
