"""Streaming test helpers for publishing to a topic batch by batch and injecting job failures."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from spokeflow.plans.trial import Trial
from spokeflow.sources.sinks import Batch, Sink
from spokeflow.streaming.runner import await_jobs
from tests.builders import START, make_messages


class FeedHarness(Trial):
    """Harness that provides a raw topic to append to and directories for the job under test."""

    def __init__(self, spark):
        super().__init__(spark, "", "test")
        self.run = replace(self.run, state_partitions=2)
        self.raw, self.stage = self.topic("raw"), self.topic("stage")
        self.sent = 0

    def send(self, *payloads: str | None, at: datetime = START) -> None:
        self.raw.write(
            make_messages(self.spark, list(payloads), self.sent, at).coalesce(1),
            Batch("feed", self.sent),
        )
        self.sent += len(payloads)


@dataclass
class CrashOnceSink:
    """Sink wrapper that fails the job once, immediately after writing the first batch."""

    sink: Sink
    crashed: bool = False

    def write(self, df, batch_id):
        self.sink.write(df, batch_id)
        if not self.crashed:
            self.crashed = True
            raise OSError("lost the cluster")


def crash_then_resume(start_job) -> None:
    with pytest.raises(StreamingQueryException, match="lost the cluster"):
        await_jobs(start_job())
    await_jobs(start_job())
