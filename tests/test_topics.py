"""Tests for folder topics and their commit log: failure recovery, concurrent publishers and retention."""

from __future__ import annotations

import os
import shutil
from concurrent.futures import ThreadPoolExecutor

import pytest

from spokeflow.indices.daily import open_index
from spokeflow.sources.commit_log import CommitLog
from spokeflow.sources.files import StoragePath
from spokeflow.sources.sinks import Batch
from spokeflow.sources.topics import FolderTopic
from spokeflow.streaming.ingest import start_indexer
from spokeflow.streaming.runner import await_jobs
from tests.builders import column, make_messages
from tests.feeds import FeedHarness


def publish(
    topic: FolderTopic,
    batch_num: int,
    writer_id: str = "job",
    offset: int | None = None,
) -> None:
    topic.write(
        make_messages(topic.spark, ["{}"], batch_num if offset is None else offset),
        Batch(writer_id, batch_num),
    )


def test_batch_failing_before_commit_is_invisible_and_published_once_on_retry(
    spark, tmp_path, monkeypatch
):
    topic = FolderTopic(spark, str(tmp_path))
    publish(topic, 0)
    with monkeypatch.context() as patch:
        patch.setattr(CommitLog, "append", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            publish(topic, 1)
    assert column(topic.read(), "msg_offset") == [0]
    for publisher in (topic, topic, FolderTopic(spark, str(tmp_path))):
        publish(publisher, 1)
    assert (
        column(topic.read(), "msg_offset")
        == column(spark.read.parquet(str(tmp_path)), "msg_offset")
        == [0, 1]
    )


def test_batch_failing_after_commit_is_not_republished(spark, tmp_path, monkeypatch):
    topic = FolderTopic(spark, str(tmp_path))
    publish(topic, 0)
    with monkeypatch.context() as patch:
        patch.setattr(StoragePath, "delete", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            publish(topic, 1)
    publish(topic, 1)
    assert column(topic.read(), "msg_offset") == [0, 1]


def test_concurrent_jobs_publish_to_same_topic(spark, tmp_path):
    def run_publisher(job_id: int) -> None:
        topic = FolderTopic(spark, str(tmp_path))
        for batch_num in range(4):
            publish(topic, batch_num, f"job{job_id}", 4 * job_id + batch_num)

    with ThreadPoolExecutor(3) as pool:
        list(pool.map(run_publisher, range(3)))
    assert column(FolderTopic(spark, str(tmp_path)).read(), "msg_offset") == list(
        range(12)
    )


def test_publisher_retries_with_next_entry_number_on_commit_conflict(
    spark, tmp_path, monkeypatch
):
    topic = FolderTopic(spark, str(tmp_path))
    original_next_number = CommitLog._next_number
    stale_numbers = [1]
    publish(topic, 0)
    monkeypatch.setattr(
        CommitLog,
        "_next_number",
        lambda log: stale_numbers.pop() if stale_numbers else original_next_number(log),
    )
    publish(topic, 1)
    assert column(topic.read(), "msg_offset") == [0, 1]


def test_consumer_resumes_without_duplicates_after_commit_log_is_added(spark):
    feed = FeedHarness(spark)
    index = open_index(spark, feed.path("index"))
    for offset in (0, 1):
        make_messages(spark, ["{}"], offset).write.parquet(
            feed.path(f"stage/load={offset}")
        )
        if offset:
            publish(feed.stage, 2)
        await_jobs(start_indexer(feed.stage, index, feed.quarantine, feed.run))
    assert column(index.read(), "document_id") == [offset << 16 for offset in range(3)]


def test_consumer_uses_commit_log_instead_of_directory_listing(spark):
    feed = FeedHarness(spark)
    index = open_index(spark, feed.path("index"))
    for batch_num in (0, 1, 10_000):
        publish(feed.stage, batch_num)
    assert feed.stage.folder.names() == ["segment=0", "segment=1"]
    published_path = feed.stage.folder.files()[0].path
    shutil.copy(published_path, f"{os.path.dirname(published_path)}/stray.parquet")
    await_jobs(start_indexer(feed.stage, index, feed.quarantine, feed.run))
    assert index.read().count() == 3


def test_retention_expires_messages_from_log_without_deleting_files(spark, tmp_path):
    make_messages(spark, ["{}"], 100).write.parquet(f"{tmp_path}/old")
    topic = FolderTopic(spark, str(tmp_path), {"retentionSeconds": "3600"})
    (expired_file,) = topic.folder.files()
    expired_file.set_modified(1000)
    for batch_num in range(10):
        publish(topic, batch_num)
    assert column(topic.read(), "msg_offset") == list(range(10))
    assert expired_file.exists()
