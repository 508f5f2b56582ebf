"""SparkSession setup for the CLI. Library functions accept any session."""

from __future__ import annotations

from pyspark.sql import SparkSession

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every column expression doubles plan construction time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# Streaming state for a large fleet does not fit in executor heap memory, and keyed state always requires RocksDB.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# For large batches that each overwrite most of the state. Loading the state store would otherwise replay
# a changelog of every row written to it, and tracking the row count costs a lookup per write.
BACKLOG_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "false",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_LOCAL_DEFAULTS = {
    # Cap file listing parallelism, or a backlog of small files would launch one task per file.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    # On a local filesystem, the default checkpoint file manager spawns several processes per rename.
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def build_session(
    app_name: str = "spokeflow",
    master: str | None = None,
    settings: dict[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. Defaults do not override the master or SQL settings passed to spark-submit."""
    builder = SparkSession.builder.appName(app_name).config(
        map=_STARTUP_SETTINGS | (settings or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for key, value in (
        _SQL_DEFAULTS | (_LOCAL_DEFAULTS if is_local(spark) else ROCKSDB_STATE_SETTINGS)
    ).items():
        if not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark
