"""Intermediate results, kept in the shared folder that `spark.checkpoint.dir` names.

Nothing is left only on an executor's disk, so a lost executor costs a few tasks and no more.
"""

from __future__ import annotations

import tempfile
import uuid
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, lit, octet_length

from spokeflow.functions.columns import ColumnOrName
from spokeflow.session import is_local
from spokeflow.sources.files import StoragePath

BROADCAST_ROW_LIMIT = 500_000
_NARROW_ROW_BYTES = 64


def get_shared_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local sessions can fall back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="spokeflow-")
    if urlparse(checkpoint_dir).path.rstrip("/") not in (sc.getCheckpointDir() or ""):
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def make_work_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once, write it to a reliable checkpoint and truncate its lineage."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize `df` and collect aggregate metrics in the same pass."""
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    materialized_df = materialize(df.observe(observation, *metric_cols))
    return materialized_df, observation.get


class IterationCheckpointer:
    """Persists the state of an iterative algorithm as a table after each iteration.

    A Spark checkpoint keeps its plan's size estimate, which self-joins square in every iteration until planning
    takes longer than execution. A table's size is estimated from its files. Only the latest two states are kept.
    """

    def __init__(self, spark: SparkSession, label: str):
        self._spark = spark
        self._folder = make_work_path(spark, label)
        self._count = 0

    def store(self, df: DataFrame, **metrics: Column) -> tuple[DataFrame, dict]:
        """Write `df`, and return the reloaded DataFrame and the aggregate metrics collected during the write."""
        observation = Observation()
        path = f"{self._folder}/{self._count}"
        metric_cols = [metric.alias(name) for name, metric in metrics.items()]
        (df.observe(observation, *metric_cols) if metric_cols else df).write.parquet(
            path
        )
        if self._count >= 2:
            StoragePath(self._spark, f"{self._folder}/{self._count - 2}").delete()
        self._count += 1
        return self._spark.read.schema(df.schema).parquet(path), (
            observation.get if metric_cols else {}
        )


def broadcast_if_small(df: DataFrame, weight: Column | None = None) -> DataFrame:
    """Measure the lookup side of a join and broadcast it only if it is small.

    Larger inputs use a shuffle join, where adaptive query execution handles skewed keys.
    For rows with arrays or free text, pass `weight`: the row size as a multiple of a narrow row.
    """
    lookup_df, metrics = materialize_with_metrics(
        df, size=F.sum(lit(1) if weight is None else weight)
    )
    return (
        broadcast(lookup_df)
        if (metrics["size"] or 0) <= BROADCAST_ROW_LIMIT
        else lookup_df
    )


def text_row_weight(text: ColumnOrName) -> Column:
    """Estimate the weight of a row with a free-text column, for `broadcast_if_small`."""
    return 1 + coalesce(octet_length(text), lit(0)) / _NARROW_ROW_BYTES
