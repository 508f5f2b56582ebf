"""Rebuild daily indices from the raw topic in a single batch job."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    timestamp_micros,
    when,
)

from spokeflow import schemas
from spokeflow.functions.times import DAY, epoch_micros
from spokeflow.indices.daily import INDEX_PREFIX, index_documents
from spokeflow.sources.snapshots import SnapshotTable
from spokeflow.sources.topics import Topic
from spokeflow.telemetry.decode import decode_reports, rejected
from spokeflow.telemetry.reshape import to_documents


def open_daily_quarantine(spark: SparkSession, path: str) -> SnapshotTable:
    """Open the table of rejected messages, partitioned by day so a backfill can overwrite it along with the index."""
    return SnapshotTable(
        spark,
        path,
        f"{schemas.QUARANTINED_MESSAGE_SCHEMA}, index_name string",
        "index_name",
    )


def backfill(
    raw: Topic,
    index: SnapshotTable,
    quarantine: SnapshotTable,
    prefix: str = INDEX_PREFIX,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Overwrite only the daily partitions for which the topic has messages, and return counts per day.

    The topic is read and decoded once, with no caching or shuffle: each task writes both its documents and its
    rejected messages. Partitions are replaced in full, so the job is idempotent and safe to rerun after a failure.
    `first_day` and `last_day` restrict the date range, e.g. to skip a day that the topic only partially retains.
    """
    index_names = replace_days(
        filter_by_arrival_date(raw.read(), first_day, last_day),
        index,
        quarantine,
        prefix,
    )
    documents = index.read(index_names).select("index_name", "bike_num", "battery")
    messages = documents.unionByName(
        quarantine.read(index_names).select("index_name"), allowMissingColumns=True
    )
    return messages.groupBy("index_name").agg(
        count("*").alias("messages"),
        count("bike_num").alias("documents"),
        count_if(col("bike_num").isNull()).alias("rejected"),
        count_distinct("bike_num").alias("bikes"),
        coalesce(F.sum("battery"), lit(0)).alias("battery_sum"),
    )


def replace_days(
    messages: DataFrame, index: SnapshotTable, quarantine: SnapshotTable, prefix: str
) -> set[str]:
    """Overwrite the daily partitions covered by raw `messages` in both tables, and return their index names."""
    reports = to_documents(decode_reports(messages))
    message = when(
        rejected(), struct(*schemas.column_names(schemas.QUARANTINED_MESSAGE_SCHEMA))
    ).alias("message")
    index_folders, reject_folders = index.stage_apart(
        index_documents(reports, prefix, message), "message", quarantine
    )
    index_names = {
        index.partition_of(folder) for folder in index_folders + reject_folders
    }
    quarantine.commit(reject_folders, quarantine.folders(index_names))
    index.commit(index_folders, index.folders(index_names))
    return index_names


def filter_by_arrival_date(
    messages: DataFrame, first_day: date | None, last_day: date | None
) -> DataFrame:
    """Filter to an inclusive UTC date range. Plain comparisons allow predicate pushdown for file-backed topics."""
    if first_day:
        messages = messages.filter(
            col("msg_ts") >= timestamp_micros(lit(epoch_micros(first_day)))
        )
    if last_day:
        messages = messages.filter(
            col("msg_ts") < timestamp_micros(lit(epoch_micros(last_day) + DAY))
        )
    return messages
