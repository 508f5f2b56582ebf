"""Compact, expire and reindex the daily indices. Jobs can be interrupted at any point without data loss."""

from __future__ import annotations

import logging
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    struct,
    when,
    xxhash64,
)

from spokeflow import schemas
from spokeflow.functions.times import parse_position_time
from spokeflow.indices.daily import INDEX_PREFIX, index_name
from spokeflow.sources.snapshots import (
    ConcurrentModificationError,
    KeyedTable,
    SnapshotTable,
)
from spokeflow.telemetry.reshape import DOCUMENT_COLUMNS
from spokeflow.telemetry.tracks import is_valid_battery

log = logging.getLogger(__name__)

BIKE_SUMMARY_SCHEMA = (
    "index_name string, bike_num string, documents bigint, min_battery int, max_battery int, "
    "battery_sum bigint, batteries bigint, first_ingest timestamp, last_ingest timestamp"
)

_SUMMARY_AGGREGATES = {
    "documents": F.sum,
    "min_battery": F.min,
    "max_battery": F.max,
    "battery_sum": F.sum,
    "batteries": F.sum,
    "first_ingest": F.min,
    "last_ingest": F.max,
}


class RewriteMismatchError(RuntimeError):
    """Raised when a rewrite's totals do not match its input. The rewrite is not committed."""


def _validate_totals(before: DataFrame, after: DataFrame, *totals: Column) -> None:
    """Raise if the totals per index differ. Only one small row per index is collected to the driver."""
    expected, actual = (
        sorted(df.groupBy("index_name").agg(*totals).collect())
        for df in (before, after)
    )
    if expected != actual:
        raise RewriteMismatchError(f"expected {expected}, but wrote {actual}")


def compact(index: SnapshotTable, index_names: Iterable[str] | None = None) -> None:
    """Compact indices into fewer files and deduplicate documents within each index, keeping the earliest.

    The indexer may run concurrently. Data it appends is left for the next compaction, as is any
    index whose folders it has merged since the rewrite began.
    """
    old_folders = index.folders(index_names)
    earliest = F.min(struct("ingest_ts", "document_id"))
    deduplicated = (
        index.scan(old_folders)
        .groupBy("last_update", "index_name", *DOCUMENT_COLUMNS[:-1])
        .agg(earliest.alias("earliest"), F.sum("copies").alias("copies"))
        .select("*", "earliest.*")
        .drop("earliest")
    )
    # Rebalance to produce evenly sized files and to split any index that is too large for one task.
    new_folders = index.stage(
        deduplicated.hint("rebalance", "index_name").sortWithinPartitions(
            "index_name", "ingest_ts"
        )
    )
    _validate_totals(index.scan(old_folders), index.scan(new_folders), F.sum("copies"))
    for name in sorted(set(map(index.partition_of, old_folders))):
        try:
            index.commit(
                *(
                    [f for f in folders if index.partition_of(f) == name]
                    for folders in (new_folders, old_folders)
                )
            )
        except ConcurrentModificationError:
            log.warning("%s changed during its compaction and stays as it is", name)


def open_bike_summary(spark: SparkSession, path: str) -> KeyedTable:
    """Open the summary table for expired indices, with one row per index and bike."""

    def merge_summaries(df: DataFrame) -> DataFrame:
        agg_exprs = [
            agg_fn(name).alias(name) for name, agg_fn in _SUMMARY_AGGREGATES.items()
        ]
        return df.groupBy("index_name", "bike_num").agg(*agg_exprs)

    return KeyedTable(
        spark, path, BIKE_SUMMARY_SCHEMA, merge_summaries, partition="index_name"
    )


def expire(index: SnapshotTable, summary: KeyedTable, retain_last: int = 7) -> None:
    """Summarise and remove all but the last `retain_last` indices in name order.

    The summary's commit records which folders it covers. If the job stops before removing
    them, the next run removes them first, so they are not double-counted.
    """
    if summarised_folders := set(summary.mark("summarised") or ()) & set(
        index.folders()
    ):
        index.commit(remove=summarised_folders)
    index_names = index.partitions()
    expired_folders = index.folders(
        index_names[: max(0, len(index_names) - retain_last)]
    )
    if not expired_folders:
        return
    valid_battery = when(is_valid_battery(), col("battery"))
    copies = col("copies")
    summary_rows = index.scan(expired_folders).select(
        "index_name",
        coalesce("bike_num", lit("unknown")).alias("bike_num"),
        copies.alias("documents"),
        valid_battery.alias("min_battery"),
        valid_battery.alias("max_battery"),
        (valid_battery * copies).alias("battery_sum"),
        when(is_valid_battery(), copies).alias("batteries"),
        col("ingest_ts").alias("first_ingest"),
        col("ingest_ts").alias("last_ingest"),
    )
    summary.commit(summary.stage(summary_rows), marks={"summarised": expired_folders})
    index.commit(remove=expired_folders)


def read_bike_summary(summary: KeyedTable) -> DataFrame:
    """Read the summary, deriving the mean battery level from the stored sum and count."""
    mean_battery = (col("battery_sum") / col("batteries")).alias("mean_battery")
    return summary.read().select(
        "index_name",
        "bike_num",
        "documents",
        "min_battery",
        "max_battery",
        mean_battery,
        "first_ingest",
        "last_ingest",
    )


def open_position_index(spark: SparkSession, path: str) -> SnapshotTable:
    """Open the table of documents partitioned by position day (`new_index`). `index_name` keeps its original value."""
    return SnapshotTable(
        spark, path, f"{schemas.INDEXED_DOCUMENT_SCHEMA}, new_index string", "new_index"
    )


def refile_by_position_day(
    documents: DataFrame, target: SnapshotTable, prefix: str = INDEX_PREFIX
) -> None:
    """Overwrite `target` with `documents` partitioned by position day, using `undated` when the day is invalid."""
    position_day = parse_position_time("date_position").cast("date")
    new_index = coalesce(index_name(position_day, prefix), lit(f"{prefix}undated"))
    old_folders = target.folders()
    new_folders = target.stage(
        documents.withColumn("new_index", new_index).hint("rebalance", "new_index")
    )
    _validate_totals(
        documents,
        target.scan(new_folders),
        count("*"),
        bit_xor(xxhash64("document_id")),
    )
    target.commit(new_folders, old_folders)


def reindex_summary(target: SnapshotTable) -> DataFrame:
    """Count the documents and bikes reindexed from each ingest day to each position day."""
    return (
        target.read()
        .groupBy("new_index", col("index_name").alias("old_index"))
        .agg(count("*").alias("documents"), count_distinct("bike_num").alias("bikes"))
        .withColumn("moved", col("new_index") != col("old_index"))
    )
