"""Connect matching nodes within groups of any size without materializing all pairs in a group.

Members are compared in blocks of bounded size, and each block emits only a spanning forest of its edges.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    count_if,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from spokeflow.sources.workspace import (
    IterationCheckpointer,
    broadcast_if_small,
    materialize_with_metrics,
)

# Maps the `value` column of a block's members to their square adjacency matrix.
Comparison = Callable[[pa.ChunkedArray], np.ndarray]

# Above this many unresolved parts in a group, exhaustive comparison costs more than the fallback.
_MAX_UNRESOLVED_PARTS = 8


def build_spanning_edges(
    members: DataFrame,
    compare: Comparison,
    part_size: int,
    weight: Column | None = None,
    fallback: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return edges (`a`, `b`) connecting all nodes in the same group that `compare` matches. Edges may repeat.

    `members` is a materialized DataFrame of `group`, `node` and `value`. Each group is hash-partitioned into parts
    with a total `weight` (default 1 per member) of about `part_size`. A block contains at most two parts.

    The first pass compares every part with its group's first part. Members connected to the largest component of
    the first part are resolved (`settled`) and need not be compared with each other, so a huge group of similar
    members takes linear work. The second pass compares each unresolved member with all others, which makes the
    result exact for any group.

    The second pass is quadratic for groups with many unresolved members. If `fallback` is given, it instead receives
    the members outside the first part of such groups, and the edges it returns are added to the result.
    """
    first_pass, metrics = IterationCheckpointer(members.sparkSession, "forests").store(
        _cluster_blocks(assign_first_part_blocks(members, part_size, weight), compare),
        left_over=count_if(~col("settled")),
    )
    if not metrics["left_over"]:
        return _edges_to_roots(first_pass)

    statuses = first_pass.filter("settled IS NOT NULL").select(
        "group", "node", "settled"
    )
    remaining = members.join(statuses, ["group", "node"])
    parts_by_status = remaining.groupBy("group", "settled").agg(
        _num_parts(part_size, weight)
    )
    unresolved_sum = F.sum(when(~col("settled"), col("parts"))).alias("open")
    counts = (
        parts_by_status.groupBy("group")
        .agg(unresolved_sum, F.sum("parts").alias("parts"))
        .filter("open > 0")
    )
    is_resolved = col("settled")
    num_unresolved = col("open")
    use_fallback = (num_unresolved > _MAX_UNRESOLVED_PARTS) & lit(fallback is not None)
    counts, metrics = materialize_with_metrics(
        counts, falling_back=count_if(use_fallback)
    )
    # Unresolved members get the lowest part IDs.
    part_id = when(
        is_resolved, num_unresolved + _hash_to_part(col("parts") - num_unresolved)
    ).otherwise(_hash_to_part(num_unresolved))
    other_part_ids = sequence(
        lit(0), when(is_resolved, num_unresolved).otherwise(col("parts")) - 1
    )
    blocks = (
        remaining.join(broadcast_if_small(counts.filter(~use_fallback)), "group")
        .select("*", part_id.alias("part"), explode(other_part_ids).alias("other"))
        .filter("other != part OR parts = 1")
        .withColumns(
            {
                "meeting": expr("least(part, other) * parts + greatest(part, other)"),
                "part": lit(0),
            }
        )
    )
    edges = _edges_to_roots(first_pass.union(_cluster_blocks(blocks, compare)))
    if not metrics["falling_back"]:
        return edges
    fallback_members = remaining.join(
        broadcast_if_small(counts.filter(use_fallback)), "group", "left_semi"
    )
    return edges.union(fallback(fallback_members.drop("settled")))


def assign_first_part_blocks(
    members: DataFrame, part_size: int, weight: Column | None = None
) -> DataFrame:
    """Hash-partition each group into parts and pair each `part` with part 0 in a block, identified by `meeting`.

    The block ID equals the part ID. A node whose ID equals its group ID is always in part 0. Part 0 gets its own
    block only if it is the group's only part.
    """
    large_groups = broadcast_if_small(
        members.groupBy("group").agg(_num_parts(part_size, weight)).filter("parts > 1")
    )
    part_id = when(col("node") == col("group"), 0).otherwise(_hash_to_part("parts"))
    partitioned = (
        members.join(large_groups, "group", "left")
        .fillna({"parts": 1})
        .withColumn("part", part_id)
    )
    part = col("part")
    last_part = col("parts") - 1
    block_ids = when(
        part == 0, sequence(least(lit(1), last_part), last_part)
    ).otherwise(array(part))
    return partitioned.withColumn("meeting", explode(block_ids))


def apply_per_block(
    blocks: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply `func` to each block. Blocks are small but CPU-heavy, so AQE must not coalesce their partitions."""
    num_partitions = int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    repartitioned = blocks.select(
        "group", "meeting", "part", "node", "value"
    ).repartition(num_partitions, "group", "meeting")
    return repartitioned.groupBy("group", "meeting").applyInArrow(func, schema)


def union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the sets of each pair, compressing paths so that every index points to the minimum of its set."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != (compressed := roots[roots])).any():
            roots = compressed
    return roots


def _num_parts(part_size: int, weight: Column | None) -> Column:
    return least(
        ceil(F.sum(lit(1) if weight is None else weight) / part_size), count("*")
    ).alias("parts")


def _hash_to_part(num_parts: Column | str) -> Column:
    return pmod(xxhash64("group", "node"), num_parts)


def _edges_to_roots(clustered: DataFrame) -> DataFrame:
    return clustered.filter("node != leader").select(
        col("node").alias("a"), col("leader").alias("b")
    )


def _cluster_blocks(blocks: DataFrame, compare: Comparison) -> DataFrame:
    """Find each member's component root (`leader`) per block, and the `settled` flag for members outside part 0."""

    def find_roots(adjacency: np.ndarray) -> np.ndarray:
        return union_pairs(
            np.arange(len(adjacency)), *np.nonzero(np.triu(adjacency, 1))
        )

    def cluster_block(block: pa.Table) -> pa.Table:
        # Sort so that all blocks sharing a first part agree on its largest component.
        block = block.sort_by([("part", "ascending"), ("node", "ascending")])
        adjacency = compare(block["value"])
        in_first_part = block["part"].to_numpy() == 0
        roots = find_roots(adjacency)
        first_part_size = in_first_part.sum()
        is_resolved = np.zeros(len(block), bool)
        if 0 < first_part_size < len(block):
            is_resolved = (
                roots
                == roots[
                    np.bincount(
                        find_roots(adjacency[:first_part_size, :first_part_size])
                    ).argmax()
                ]
            )
        columns = [
            block["group"],
            block["node"],
            block["node"].take(roots),
            pa.array(is_resolved, mask=in_first_part),
        ]
        should_emit = ~in_first_part | (roots != np.arange(len(block)))
        return pa.table(columns, ["group", "node", "leader", "settled"]).filter(
            should_emit
        )

    return apply_per_block(
        blocks, cluster_block, "group long, node long, leader long, settled boolean"
    )
