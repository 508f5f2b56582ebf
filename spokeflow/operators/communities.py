"""Modularity-based community detection by parallel agglomerative merging, using joins on the edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    greatest,
    least,
    max_by,
    struct,
    when,
)

from spokeflow.sources.workspace import (
    IterationCheckpointer,
    materialize,
    materialize_with_metrics,
)

# When no merge improves modularity, the resolution drops to this fraction of the highest remaining affinity.
_RESOLUTION_DECAY = 0.9


def detect_communities(
    edges: DataFrame,
    min_staying: float = 0.0,
    min_each: float = 0.0,
    max_share: float = 2 / 3,
) -> DataFrame:
    """Assign each `node` to a `community`, labelled by its minimum node ID.

    The `affinity` of two communities is the edge weight between them divided by the weight expected from their
    degrees. A merge increases modularity if the affinity exceeds the resolution, initially 1. In each iteration,
    communities merge into the neighbour with the highest gain and the graph is contracted. If, at convergence, less
    than `min_staying` of the total weight is internal to communities, the resolution is lowered and merging resumes.
    Finally, `leaky` communities are merged: those where less than `min_each` of the outgoing weight is internal.

    Only merges involving a leaky community may exceed `max_share` of the total degree, and no merge may reach all
    of it. The graph is therefore never merged into one community, even if that leaves `min_staying` or `min_each` unmet.
    """
    graph_checkpointer, membership_checkpointer = (
        IterationCheckpointer(edges.sparkSession, label)
        for label in ("contraction", "members")
    )
    adjacency = edges.selectExpr(
        "stack(2, source, target, weight, target, source, 0 * weight) AS (a, b, sent)",
        "weight",
    )
    resolution = 1.0
    is_internal = col("a") == col("b")
    memberships = adjacency.select(
        col("a").alias("node"), col("a").alias("community")
    ).distinct()
    while True:
        adjacency, weight_metrics = graph_checkpointer.store(
            adjacency.groupBy("a", "b").agg(
                F.sum("weight").alias("weight"), F.sum("sent").alias("sent")
            ),
            total=F.sum("weight"),
            inside=F.sum(when(is_internal, col("weight")).otherwise(0)),
        )
        total_weight = float(weight_metrics["total"] or 1)
        candidates, affinity_metrics = materialize_with_metrics(
            _find_merge_candidates(adjacency, total_weight, min_each, max_share),
            of_all=F.max("affinity"),
            of_leaky=F.max(when(col("leaky"), col("affinity"))),
        )
        max_affinity = affinity_metrics["of_all"]
        effective_resolution = resolution
        if (
            max_affinity
            and max_affinity <= resolution
            and weight_metrics["inside"] < min_staying * total_weight
        ):
            resolution = effective_resolution = _RESOLUTION_DECAY * max_affinity
        elif max_affinity and max_affinity <= resolution:
            candidates = candidates.filter("leaky")
            max_affinity = affinity_metrics["of_leaky"]
            effective_resolution = _RESOLUTION_DECAY * (max_affinity or 0)
        if max_affinity is None:
            labels = memberships.groupBy("community").agg(F.min("node").alias("least"))
            return memberships.join(labels, "community").select(
                "node", col("least").alias("community")
            )
        merges = materialize(
            _select_merges(candidates, total_weight, effective_resolution, max_share)
        )
        adjacency = _relabel(_relabel(adjacency, "a", merges), "b", merges)
        memberships, _ = membership_checkpointer.store(
            _relabel(memberships, "community", merges)
        )


def _find_merge_candidates(
    adjacency: DataFrame, total_weight: float, min_each: float, max_share: float
) -> DataFrame:
    """Return adjacent communities `a`, `b` that may merge, with their degrees, `affinity` and whether either is `leaky`."""
    internal_weight = F.sum(when(col("a") == col("b"), col("sent")).otherwise(0))
    degrees = adjacency.groupBy("a").agg(
        F.sum("weight").cast("double"), internal_weight < min_each * F.sum("sent")
    )
    merged_degree = col("a_degree") + col("b_degree")
    return (
        adjacency.filter("a != b")
        .join(degrees.toDF("a", "a_degree", "a_leaky"), "a")
        .join(degrees.toDF("b", "b_degree", "b_leaky"), "b")
        .withColumn("leaky", col("a_leaky") | col("b_leaky"))
        .filter(
            (merged_degree <= max_share * total_weight)
            | col("leaky") & (merged_degree < total_weight)
        )
        .withColumn(
            "affinity",
            col("weight") * total_weight / (col("a_degree") * col("b_degree")),
        )
    )


def _select_merges(
    candidates: DataFrame, total_weight: float, resolution: float, max_share: float
) -> DataFrame:
    """Select merges of a community `a` into a higher-degree community `b` that is not itself a merge source.

    Several communities may merge into the same target, in descending order of gain, provided each still has a
    positive gain once the preceding ones are included in the target's degree.
    """
    gain = col("weight") * (1 - resolution / col("affinity"))
    sort_key = struct(gain.alias("gain"), least("a", "b"), greatest("a", "b"))
    neighbour = struct("b", "weight", "a_degree", "b_degree", gain.alias("gain"))
    best_neighbours = (
        candidates.filter(col("affinity") > resolution)
        .groupBy("a")
        .agg(max_by(neighbour, sort_key).alias("choice"))
    )
    proposals = best_neighbours.select("a", "choice.*").filter(
        "a_degree < b_degree OR (a_degree = b_degree AND a < b)"
    )
    cumulative_degree = col("b_degree") + F.sum("a_degree").over(
        Window.partitionBy("b").orderBy(desc("gain"), "a")
    )
    affinity = (
        col("weight")
        * total_weight
        / (col("a_degree") * (col("grown") - col("a_degree")))
    )
    is_size_allowed = (col("grown") <= max_share * total_weight) | (
        col("grown") == col("a_degree") + col("b_degree")
    )
    return (
        proposals.join(proposals.select(col("a").alias("b")), "b", "left_anti")
        .withColumn("grown", cumulative_degree)
        .filter((affinity > resolution) & is_size_allowed)
        .select("a", "b")
    )


def _relabel(df: DataFrame, column: str, merges: DataFrame) -> DataFrame:
    joined = df.join(merges.toDF(column, "merged"), column, "left")
    return joined.withColumn(column, coalesce("merged", column)).drop("merged")
