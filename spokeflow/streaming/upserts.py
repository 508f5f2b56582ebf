"""Upsert one document per report into the index, regardless of the order in which its versions arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.streaming import StreamingQuery

from spokeflow import schemas
from spokeflow.indices.daily import INDEX_PREFIX, index_name
from spokeflow.sources.sinks import Sink
from spokeflow.sources.snapshots import KeyedTable
from spokeflow.sources.topics import Topic
from spokeflow.streaming.ingest import start_with_quarantine
from spokeflow.streaming.runner import Route, Run
from spokeflow.telemetry.decode import (
    is_accepted,
    validate_times,
    decode_documents,
    reject_where,
)
from spokeflow.telemetry.reshape import as_records

DOCUMENT_POSITION_SCHEMA = (
    "bike_num string, msg_partition int, msg_offset bigint, lat double, lon double, battery int, "
    "address string, date_position timestamp_ntz, last_update timestamp_ntz"
)

REPORT_VERSION_SCHEMA = (
    f"{DOCUMENT_POSITION_SCHEMA}, versions bigint, index_name string"
)

ARRIVAL_ORDER = ("msg_partition", "msg_offset")


def decode_keyed_documents(messages: DataFrame) -> DataFrame:
    """Decode stage documents, rejecting those with a missing bike number or malformed timestamps."""
    documents = reject_where(
        decode_documents(messages), bikeNum=col("bike_num").isNull()
    )
    return as_records(validate_times(documents)).select("*", "location.*")


def open_report_index(spark: SparkSession, path: str) -> KeyedTable:
    """Open the daily indices, which store one document per bike and position time with a `versions` count."""
    keys = ["date_position", "bike_num", "index_name"]
    value_columns = [
        name
        for name in schemas.column_names(DOCUMENT_POSITION_SCHEMA)
        if name not in keys
    ]

    def merge_versions(df: DataFrame) -> DataFrame:
        latest = max_by(struct(*value_columns), struct("last_update", *ARRIVAL_ORDER))
        merged = df.groupBy(*keys).agg(
            latest.alias("winner"), F.sum("versions").alias("versions")
        )
        return merged.select(*keys, "winner.*", "versions")

    return KeyedTable(
        spark, path, REPORT_VERSION_SCHEMA, merge_versions, partition="index_name"
    )


def start_report_indexer(
    stage_topic: Topic,
    index: KeyedTable,
    quarantine: Sink,
    run_config: Run,
    prefix: str = INDEX_PREFIX,
) -> StreamingQuery:
    """Upsert documents into the index for their position date, so a resent report replaces the stored one."""

    def with_index_columns(documents: DataFrame) -> DataFrame:
        daily_index = index_name(col("date_position").cast("date"), prefix)
        return documents.withColumns({"index_name": daily_index, "versions": lit(1)})

    routes = [Route("upserted", index, is_accepted(), with_index_columns)]
    return start_with_quarantine(
        "report indexer",
        decode_keyed_documents(run_config.follow(stage_topic)),
        quarantine,
        routes,
        run_config,
    )
