"""Replay a stored table as a stream."""

from __future__ import annotations

import math
import time

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from spokeflow.sources.files import StoragePath

_ROWS_PER_FILE = 250_000
_MAX_FILES = 100_000


def write_replay_files(
    df: DataFrame, order_by: list[str], path: str, min_batches: int = 2
) -> dict[str, str]:
    """Write `df` as files that a file stream reads in `order_by` order, and return the stream's options.

    Each micro-batch reads at most one file per core, so a larger table produces more batches rather
    than more state. File size only grows once the file count reaches `_MAX_FILES`.
    """
    spark = df.sparkSession
    num_files = max(
        min_batches, min(math.ceil(df.count() / _ROWS_PER_FILE), _MAX_FILES)
    )
    # Salt with the source partition ID to avoid skew: rows with equal sort keys can go to any adjacent file.
    salted_df = df.withColumn("_origin", spark_partition_id()).repartitionByRange(
        num_files, *order_by, "_origin"
    )
    salted_df.drop("_origin").write.parquet(path)
    folder = StoragePath(spark, path)
    file_names = sorted(folder.names(), key=lambda name: int(name.split("-")[1]))
    # The file source orders files by modification time, but write tasks can finish in any order.
    start_seconds = int(time.time()) - len(file_names)
    for index, name in enumerate(file_names):
        (folder / name).set_modified((start_seconds + index) * 1000)
    files_per_trigger = min(
        spark.sparkContext.defaultParallelism, math.ceil(num_files / min_batches)
    )
    return {"maxFilesPerTrigger": str(files_per_trigger)}


def replay(
    df: DataFrame, order_by: list[str], path: str, min_batches: int = 2
) -> DataFrame:
    """Stage `df` under `path` and return a stream that replays it in `order_by` order."""
    options = write_replay_files(df, order_by, path, min_batches)
    return df.sparkSession.readStream.schema(df.schema).options(**options).parquet(path)
