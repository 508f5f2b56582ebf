"""Connected components using the large-star/small-star algorithm of Kiveris et al. (2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    pmod,
    when,
    xxhash64,
)

from spokeflow.operators.skew import NUM_SALTS, salted_join
from spokeflow.sources.workspace import IterationCheckpointer


def connected_components(edges: DataFrame) -> DataFrame:
    """Given undirected edges `a`, `b`, map each non-root `node` to its `root`, the minimum node in its component.

    The number of iterations grows with the logarithm of a component's size, not with its diameter.
    """
    parent_edges = edges.filter("a != b").select(
        greatest("a", "b").alias("node"), least("a", "b").alias("root")
    )
    checkpointer = IterationCheckpointer(edges.sparkSession, "components")
    parent_edges, _ = checkpointer.store(parent_edges.distinct())
    while not _is_star_forest(parent_edges):
        parent_edges, _ = checkpointer.store(_small_star(_large_star(parent_edges)))
    return parent_edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every `node` appears in exactly one edge, counting both the `node` and `root` columns."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (end, is_node)"
    ).groupBy("end")
    return (
        endpoints.agg((bool_or("is_node") & (count("*") > 1)).alias("open"))
        .filter("open")
        .isEmpty()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour. Salted because a whole component may share one root."""
    min_neighbours = (
        edges.groupBy("node")
        .agg(F.min("root").alias("least"))
        .withColumnRenamed("node", "root")
    )
    joined = salted_join(edges, min_neighbours, "root", "node", "left")
    return joined.select("node", coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them.

    A node may be adjacent to a whole component. To avoid skew, its neighbours are salted into buckets and connected
    to their bucket's minimum, and only those local minima are then grouped by node.
    """
    root, local_min, global_min = map(col, ("root", "local", "least"))
    salted_window = Window.partitionBy("node", pmod(xxhash64(root), lit(NUM_SALTS)))
    merge_window = Window.partitionBy("node", when(root != local_min, root))
    with_minima = edges.distinct().withColumn("local", F.min(root).over(salted_window))
    with_minima = with_minima.withColumn("least", F.min(local_min).over(merge_window))
    child = when(root == global_min, col("node")).otherwise(root)
    return with_minima.select(child.alias("node"), global_min.alias("root")).distinct()
