"""Micro-batch sinks. A batch that is retried after a restart must not be written twice."""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field
from typing import NamedTuple, Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spokeflow.sources.files import StoragePath


class Batch(NamedTuple):
    """Identifies a micro-batch. `writer` is stable for as long as the job keeps its checkpoint."""

    writer: str
    number: int


class Sink(Protocol):
    """A destination that micro-batches can be written to."""

    def write(self, df: DataFrame, batch_id: Batch) -> None: ...


def as_schema(schema: str | StructType) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def create_local_df(
    spark: SparkSession, rows: list[tuple], schema: str | StructType
) -> DataFrame:
    """Create a small or empty DataFrame as a local relation. Unlike a Python list, it needs no Python worker."""
    schema = as_schema(schema)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(table, schema)


def create_empty_df(spark: SparkSession, schema: str | StructType) -> DataFrame:
    return create_local_df(spark, [], schema)


class BatchLog:
    """An append-only Parquet table with one directory per batch, readable as a table or a stream.

    Each batch is written to a hidden staging directory and renamed into place. Writes are idempotent:
    if the target directory exists, an earlier attempt has already committed the batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        partition: str | None = None,
    ):
        self.spark = spark
        self.folder = StoragePath(spark, path)
        self.schema = as_schema(schema)
        self.partition_columns = [partition] if partition else []

    def prepare(self) -> None:
        """Create the table directory so that readers can subscribe before the first batch is written."""
        self.folder.create()

    def write(self, df: DataFrame, batch_id: Batch) -> None:
        target = self.folder / f"batch={batch_id.writer}-{batch_id.number:012d}"
        if target.exists():
            return
        staging_dir = self.folder / f"_drafts/{uuid.uuid4().hex}"
        df.select(*self.schema.names).write.parquet(
            staging_dir.path, partitionBy=self.partition_columns
        )
        staging_dir.move_to(target)

    def read(self) -> DataFrame:
        if not self.folder.names():
            return create_empty_df(self.spark, self.schema)
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.folder.path)
            .select(*self.schema.names)
        )


@dataclass(frozen=True)
class ConnectorSink:
    """Appends through any Spark data source, such as a search engine connector, with at-least-once delivery."""

    format: str
    options: dict[str, str] = field(default_factory=dict)

    def write(self, df: DataFrame, batch_id: Batch) -> None:
        df.write.format(self.format).options(**self.options).mode("append").save()
