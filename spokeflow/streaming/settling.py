"""Base class for jobs that process out-of-order reports in event time, given by the position timestamp.

A report is *on time* if its event time is neither after its arrival time nor more than two hours
before it. A watermarked aggregation buffers these reports until the watermark passes their
group, and then emits the group as *finalized* (settled). The aggregation also limits skew: it combines
a high-volume tracker's reports before the shuffle and partitions them across the cluster by event time.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, timestamp_micros, unix_micros
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from spokeflow import schemas
from spokeflow.functions.times import HOUR, ntz_to_micros
from spokeflow.sources.sinks import BatchLog, create_empty_df
from spokeflow.streaming.runner import Run

MAX_DELAY = 2 * HOUR


def is_on_time() -> Column:
    return (unix_micros("received_ts") - ntz_to_micros("date_position")).between(
        0, MAX_DELAY
    )


class WatermarkedJob(ABC):
    """A job that reads a stream of archived reports in arrival order and writes to `output`.

    Late and future-dated reports are counted in each batch's observed metric `not_on_time`.
    """

    name: str
    output_schema: str
    groups_operator = 0

    def __init__(self, spark: SparkSession, output: str, run: Run):
        self.spark = spark
        self.output = BatchLog(spark, output, self.output_schema)
        self.run = run

    @abstractmethod
    def group(self, reports: DataFrame) -> DataFrame:
        """Aggregate on-time reports by `event_time`, using only simple count, min and max aggregates."""

    @abstractmethod
    def flatten(self, groups: DataFrame) -> DataFrame:
        """Flatten the aggregated groups, whether finalized or pending."""

    @abstractmethod
    def start(self, reports: DataFrame) -> StreamingQuery:
        """Start the query that transforms the finalized groups from `settled` into output."""

    @abstractmethod
    def conclude(self, groups: DataFrame) -> DataFrame:
        """Return the remaining output, treating the pending `groups` as the end of the stream."""

    def settled(self, reports: DataFrame) -> DataFrame:
        """Return a stream of flattened groups, each emitted once the watermark has passed it."""
        observed_df = reports.observe(
            "lateness", count_if(~is_on_time()).alias("not_on_time")
        )
        return self.flatten(self._groups(observed_df))

    def results(self) -> DataFrame:
        """Return a stopped job's written output, plus what it would emit if the stream ended now.

        The state is not modified, so the job can be restarted afterwards.
        """
        pending_df = self.conclude(self.flatten(self._unsettled())).select(
            *self.output.schema.names
        )
        return self.output.read().unionByName(pending_df)

    def _groups(self, reports: DataFrame) -> DataFrame:
        on_time_df = reports.filter(is_on_time()).withColumn(
            "event_time", timestamp_micros(ntz_to_micros("date_position"))
        )
        return self.group(
            on_time_df.withWatermark("event_time", self.run.watermark_delay(MAX_DELAY))
        )

    def _unsettled(self) -> DataFrame:
        empty_df = self._groups(
            create_empty_df(self.spark, schemas.ARCHIVED_REPORT_SCHEMA)
        )
        if not self.run.has_begun(self.spark):
            return empty_df
        state_df = self.spark.read.format("statestore").load(
            self.run.checkpoint, operatorId=self.groups_operator
        )
        # The state schema has duplicate field names, so rename the fields by position.
        fields = empty_df.schema.fields
        num_keys = len(state_df.schema["key"].dataType)
        struct_types = {
            "key": StructType(fields[:num_keys]),
            "value": StructType(fields[num_keys:]),
        }
        renamed_df = state_df.select(
            *[
                col(name).cast(struct_type.simpleString())
                for name, struct_type in struct_types.items()
            ]
        )
        return renamed_df.select("key.*", "value.*")
