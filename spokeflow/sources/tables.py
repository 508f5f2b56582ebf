"""Tables in a data directory, each stored as `<name>.parquet`: a single file or a directory of files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokeflow import schemas
from spokeflow.sources.files import StoragePath
from spokeflow.sources.snapshots import SnapshotTable
from spokeflow.sources.topics import FolderTopic

SCHEMAS = {
    "raw_messages": schemas.MESSAGE_SCHEMA,
    "stage_messages": schemas.MESSAGE_SCHEMA,
    "indexed_docs": schemas.INDEXED_DOCUMENT_SCHEMA,
    "bike_reports": schemas.ARCHIVED_REPORT_SCHEMA,
    "map_requests": schemas.MAP_REQUEST_SCHEMA,
    "dock_stations": schemas.DOCK_STATION_SCHEMA,
    "map_zones": schemas.MAP_ZONE_SCHEMA,
    "town_reports": schemas.ARCHIVED_REPORT_SCHEMA,
    "workshop_checks": schemas.WORKSHOP_CHECK_SCHEMA,
}

# Sizes in compressed message bytes: Spark's minimum input split, and the minimum that justifies
# a separate task, since decoding messages takes far longer than reading them.
_SPLIT_BYTES = 3 * 2**20
_TASK_BYTES = 2**18


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema. Also supports tables written by the jobs."""
    path = table_path(data_dir, name)
    schema = SCHEMAS[name]
    if (
        name == "indexed_docs"
        and (index := SnapshotTable(spark, path, schema, "index_name")).exists()
    ):
        return index.read()
    return spark.read.schema(schema).parquet(path).select(*schemas.column_names(schema))


def open_table_topic(spark: SparkSession, data_dir: str, name: str) -> FolderTopic:
    """Open a message table as a topic."""
    path = table_path(data_dir, name)
    return FolderTopic(spark, path, tasks=get_decode_parallelism(spark, path))


def get_decode_parallelism(spark: SparkSession, path: str) -> int | None:
    """Return the number of tasks for decoding a small topic, or None if no repartitioning is needed."""
    cores = spark.sparkContext.defaultParallelism
    size = StoragePath(spark, path).size()
    return (
        min(cores, size // _TASK_BYTES)
        if 2 * _TASK_BYTES <= size < cores * _SPLIT_BYTES
        else None
    )
