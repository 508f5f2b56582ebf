"""Vectorized Douglas-Peucker simplification for batches of short polylines."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from spokeflow.operators.workers import register_pickle_by_value


def douglas_peucker_indices(xs: Column, ys: Column, tolerance: float) -> Column:
    """Return the zero-based indices of the points to keep, given a polyline's coordinate arrays."""
    register_pickle_by_value(__name__)

    @arrow_udf("array<int>")
    def simplify(x: pa.Array, y: pa.Array) -> pa.Array:
        line_offsets = np.concatenate([[0], np.cumsum(x.value_lengths().to_numpy())])
        kept_indices = np.flatnonzero(
            _douglas_peucker_mask(
                x.flatten().to_numpy(), y.flatten().to_numpy(), line_offsets, tolerance
            )
        )
        output_offsets = np.searchsorted(kept_indices, line_offsets)
        local_indices = kept_indices - np.repeat(
            line_offsets[:-1], np.diff(output_offsets)
        )
        return pa.ListArray.from_arrays(
            output_offsets.astype(np.int32), local_indices.astype(np.int32)
        )

    return simplify(xs, ys)


def _douglas_peucker_mask(
    x: np.ndarray, y: np.ndarray, line_offsets: np.ndarray, tolerance: float
) -> np.ndarray:
    """Return a mask of the points to keep. Each iteration splits the pending segments of all lines at once."""
    keep_mask = np.zeros(len(x), bool)
    first = line_offsets[:-1]
    last = line_offsets[1:] - 1
    keep_mask[first] = keep_mask[last] = True
    while (has_interior := last - first > 1).any():
        first = first[has_interior]
        last = last[has_interior]
        sizes = last - first - 1
        starts = np.cumsum(sizes) - sizes
        segment_idx = np.repeat(np.arange(len(sizes)), sizes)
        a, b = first[segment_idx], last[segment_idx]
        point_idx = a + 1 + np.arange(len(segment_idx)) - starts[segment_idx]
        distance = _distance_to_segment(
            x[point_idx], y[point_idx], x[a], y[a], x[b], y[b]
        )
        max_distance = np.maximum.reduceat(distance, starts)
        farthest_idx = np.minimum.reduceat(
            np.where(distance == max_distance[segment_idx], point_idx, len(x)), starts
        )
        should_split = max_distance > tolerance
        keep_mask[farthest_idx[should_split]] = True
        first = np.concatenate([first[should_split], farthest_idx[should_split]])
        last = np.concatenate([farthest_idx[should_split], last[should_split]])
    return keep_mask


def _distance_to_segment(px, py, ax, ay, bx, by) -> np.ndarray:
    dx, dy = bx - ax, by - ay
    length_sq = dx * dx + dy * dy
    projection = np.clip(
        ((px - ax) * dx + (py - ay) * dy) / np.where(length_sq > 0, length_sq, 1), 0, 1
    )
    return np.hypot(px - ax - projection * dx, py - ay - projection * dy)
