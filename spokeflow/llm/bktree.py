"""Forests of BK-trees over 64-bit values, built and searched level by level with vectorised operations.

A node has at most one child for each Hamming distance. By the triangle inequality, if a query is at distance `d`
from a node, all descendants within `radius` of the query are under the node's edges `d - radius` to `d + radius`.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from spokeflow.llm.texts import concat_ranges

_NUM_DISTANCES = 65
_VISITS_PER_STEP = 2**16


def build_trees(values: np.ndarray, roots: np.ndarray) -> np.ndarray:
    """Insert each value into the tree given by `roots` and return the parent indices. A root is its own parent."""
    parents = roots.copy()
    pending = np.flatnonzero(parents != np.arange(len(values)))
    while pending.size:
        edge_keys = _edge_keys(values, parents, pending)
        _, first_indices, inverse = np.unique(
            edge_keys, return_index=True, return_inverse=True
        )
        children = pending[first_indices][inverse]
        has_collision = children != pending
        pending = pending[has_collision]
        parents[pending] = children[has_collision]
    return parents


def search(
    values: np.ndarray,
    parents: np.ndarray,
    queries: np.ndarray,
    roots: np.ndarray,
    radius: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (query indices, node indices) for all matches within `radius` in each query's tree."""
    children = np.flatnonzero(parents != np.arange(len(values)))
    edge_keys = _edge_keys(values, parents, children)
    order = np.argsort(edge_keys)
    edge_keys = edge_keys[order]
    children = children[order]
    stack = [(np.arange(len(queries)), roots)]
    while stack:
        query_ids, node_ids = stack.pop()
        if len(query_ids) > _VISITS_PER_STEP:
            stack.append((query_ids[_VISITS_PER_STEP:], node_ids[_VISITS_PER_STEP:]))
            query_ids = query_ids[:_VISITS_PER_STEP]
            node_ids = node_ids[:_VISITS_PER_STEP]
        distances = np.bitwise_count(queries[query_ids] ^ values[node_ids]).astype(
            np.int64
        )
        yield query_ids[distances <= radius], node_ids[distances <= radius]
        starts = np.searchsorted(
            edge_keys, node_ids * _NUM_DISTANCES + np.maximum(distances - radius, 0)
        )
        counts = (
            np.searchsorted(
                edge_keys,
                node_ids * _NUM_DISTANCES + np.minimum(distances + radius, 64),
                "right",
            )
            - starts
        )
        if counts.any():
            stack.append(
                (np.repeat(query_ids, counts), children[concat_ranges(starts, counts)])
            )


def _edge_keys(
    values: np.ndarray, parents: np.ndarray, nodes: np.ndarray
) -> np.ndarray:
    return parents[nodes] * _NUM_DISTANCES + np.bitwise_count(
        values[nodes] ^ values[parents[nodes]]
    )
