"""Harness for running a job once against the tables in a data directory, using an isolated working directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokeflow.sources.replay import replay, write_replay_files
from spokeflow.sources.sinks import BatchLog
from spokeflow.sources.tables import (
    get_decode_parallelism,
    read_table,
    open_table_topic,
)
from spokeflow.sources.topics import FolderTopic
from spokeflow.sources.workspace import make_work_path
from spokeflow.streaming.ingest import open_quarantine
from spokeflow.streaming.runner import Run


class Trial:
    """Provides a job's sources, sinks and a `run` config that stops once all available data is processed."""

    def __init__(self, spark: SparkSession, data_dir: str, label: str):
        self.spark = spark
        self.data_dir = data_dir
        self.folder = make_work_path(spark, label)
        self.run = self.new_run("checkpoint")
        self.quarantine = open_quarantine(spark, self.path("quarantine"))

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def new_run(self, name: str) -> Run:
        parallelism = self.spark.sparkContext.defaultParallelism
        return Run(self.path(name), interval=None, state_partitions=parallelism)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def source(self, table: str) -> FolderTopic:
        """Open a message table as a topic, for jobs that do not depend on message order."""
        return open_table_topic(self.spark, self.data_dir, table)

    def ordered_source(self, table: str, *order_by: str) -> FolderTopic:
        options = write_replay_files(
            self.table(table), list(order_by), self.path(table)
        )
        return FolderTopic(
            self.spark,
            self.path(table),
            options,
            tasks=get_decode_parallelism(self.spark, self.path(table)),
        )

    def replay(self, df: DataFrame, *order_by: str) -> DataFrame:
        return replay(df, list(order_by), self.path(f"by_{order_by[0]}"))

    def topic(self, name: str) -> FolderTopic:
        return FolderTopic(self.spark, self.path(name))

    def log(self, name: str, schema: str) -> BatchLog:
        return BatchLog(self.spark, self.path(name), schema)

    def stored(self, df: DataFrame, partition: str | None = None) -> DataFrame:
        """Write a DataFrame as a plain Parquet table and read it back."""
        df.write.parquet(self.path("table"), partitionBy=partition)
        return (
            self.spark.read.schema(df.schema)
            .parquet(self.path("table"))
            .select(*df.columns)
        )
