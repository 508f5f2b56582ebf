"""Stationary distribution of a random walk with restarts (PageRank), using joins and aggregations on the edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, explode, lit, when

from spokeflow.sources.workspace import IterationCheckpointer, materialize

_STEPS_PER_PASS = 6


def stationary_distribution(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-5
) -> DataFrame:
    """Compute each `node`'s stationary `share`, within a relative `tolerance`, for weighted `source` to `target` edges.

    The walk follows an edge with probability `damping`; otherwise, or at a dangling node, it restarts at a random node.
    Shares are proportional to the expected visit counts given a restart mass of one per node. Any estimate of those
    counts is exact for some other restart vector, and lies between the true counts scaled by that vector's minimum and
    maximum. Iteration stops once this implied vector is nearly uniform, which guarantees the error bound.
    """
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outflow"))
    probability = (damping * col("weight") / col("outflow")).alias("chance")
    nodes = edges.select(explode(array("source", "target")).alias("node")).distinct()
    # Zero-probability self-loops keep every node in the aggregation and carry over its previous visit count.
    self_loops = nodes.select(
        col("node").alias("source"),
        col("node").alias("target"),
        lit(0.0).alias("chance"),
    )
    transitions = materialize(
        edges.join(out_weights, "source")
        .select("source", "target", probability)
        .unionByName(self_loops)
    )

    checkpointer = IterationCheckpointer(edges.sparkSession, "walk")
    restart_mass = col("before") - col("visits") + 1
    state = nodes.withColumn("visits", lit(1 / (1 - damping)))
    while True:
        for _ in range(_STEPS_PER_PASS):
            state = _step(transitions, state)
        state, metrics = checkpointer.store(
            state,
            low=F.min(restart_mass),
            high=F.max(restart_mass),
            mean=avg(restart_mass),
            total=F.sum("before"),
        )
        if (
            metrics["total"] is None
            or metrics["high"] <= (1 + tolerance) * metrics["low"]
        ):
            return state.select(
                "node", (col("before") / (metrics["total"] or 1.0)).alias("share")
            )
        # Dangling nodes lose mass. Rescaling to a mean restart mass of one removes that slowly decaying error in one step.
        state = state.withColumn("visits", 1 + (col("visits") - 1) / metrics["mean"])


def _step(transitions: DataFrame, state: DataFrame) -> DataFrame:
    prev_visits = when(col("source") == col("target"), col("visits"))
    return (
        transitions.join(state.select(col("node").alias("source"), "visits"), "source")
        .groupBy(col("target").alias("node"))
        .agg(
            (1 + F.sum(col("chance") * col("visits"))).alias("visits"),
            F.max(prev_visits).alias("before"),
        )
    )
