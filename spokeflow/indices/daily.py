"""The daily indices: one table of documents, partitioned by `index_name`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, replace

from spokeflow import schemas
from spokeflow.functions.times import utc_day
from spokeflow.sources.snapshots import SnapshotTable
from spokeflow.telemetry.reshape import DOCUMENT_COLUMNS, message_id

INDEX_PREFIX = "bike-data-"

# `copies` is the number of ingested documents that a stored row represents after compaction.
STORED_DOCUMENT_SCHEMA = f"{schemas.INDEXED_DOCUMENT_SCHEMA}, copies bigint"

DIRECT_RECORD_SCHEMA = f"index_name string, {schemas.TYPED_RECORD_SCHEMA}"


def index_name(day: Column, prefix: str = INDEX_PREFIX) -> Column:
    """Build an index name from the prefix and the day formatted as yyyy.MM.dd."""
    return concat(lit(prefix), replace(day.cast("string"), lit("-"), lit(".")))


def open_index(
    spark: SparkSession, path: str, grace_seconds: float = 3600
) -> SnapshotTable:
    """Open the daily indices of stage documents that serve the map."""
    return SnapshotTable(
        spark, path, STORED_DOCUMENT_SCHEMA, "index_name", grace_seconds, tiers=2
    )


def open_direct_index(spark: SparkSession, path: str) -> SnapshotTable:
    """Open the indices of typed records that bypass the stage topic."""
    return SnapshotTable(spark, path, DIRECT_RECORD_SCHEMA, "index_name")


def index_documents(
    documents: DataFrame, prefix: str = INDEX_PREFIX, *extra: Column
) -> DataFrame:
    """Project decoded messages to the stored document schema, plus any `extra` columns.

    The ID and ingest time come from the message rather than the indexer's clock, so a replay
    writes every document to the same daily partition.
    """
    return documents.select(
        message_id().alias("document_id"),
        index_name(utc_day("msg_ts"), prefix).alias("index_name"),
        col("msg_ts").alias("ingest_ts"),
        *DOCUMENT_COLUMNS,
        lit(1).cast("bigint").alias("copies"),
        *extra,
    )


def import_documents(index: SnapshotTable, documents: DataFrame) -> None:
    """Append documents that were exported from another store."""
    index.append(documents.withColumn("copies", lit(1).cast("bigint")))
