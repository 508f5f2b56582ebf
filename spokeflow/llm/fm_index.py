"""A bidirectional FM-index (Lam et al. 2009) over the word ids of one shard.

A pattern is represented by two intervals of equal length: the sorted rotations of the text that start with it, and
those of the reversed text that start with its reverse. The length is its occurrence count. Within an interval, the
BWT's last column holds the symbols that extend the pattern on one side, and the LF mapping gives their intervals.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from spokeflow.llm.packing import run_bounds
from spokeflow.llm.texts import concat_ranges

_LOW_32_BITS_MASK = 2**32 - 1


class PatternIntervals(NamedTuple):
    """Each pattern's interval start in the forward and backward transforms, and its occurrence count."""

    forward: np.ndarray
    backward: np.ndarray
    counts: np.ndarray

    def take(self, indices: np.ndarray) -> PatternIntervals:
        return PatternIntervals(*(column[indices] for column in self))


class PatternExtensions(NamedTuple):
    """Patterns extended by one symbol, each with its parent pattern's index and the added symbol."""

    parents: np.ndarray
    symbols: np.ndarray
    patterns: PatternIntervals


class BidirectionalIndex:
    """Counts patterns of up to `depth` symbols in a cyclic text. Rotations are sorted only as deeply as required."""

    def __init__(self, symbols: np.ndarray, depth: int):
        self._first_column = np.sort(symbols)
        self._forward, self._backward = (
            _build_lf_mapping(text, depth - 1) for text in (symbols, symbols[::-1])
        )

    def empty_pattern(self) -> PatternIntervals:
        return PatternIntervals(
            np.array([0]), np.array([0]), np.array([len(self._first_column)])
        )

    def extend_left(self, patterns: PatternIntervals) -> PatternExtensions:
        parents, symbols, starts, opposite_starts, counts = self._extend(
            self._forward, *patterns
        )
        return PatternExtensions(
            parents, symbols, PatternIntervals(starts, opposite_starts, counts)
        )

    def extend_right(self, patterns: PatternIntervals) -> PatternExtensions:
        forward, backward, counts = patterns
        parents, symbols, starts, opposite_starts, counts = self._extend(
            self._backward, backward, forward, counts
        )
        return PatternExtensions(
            parents, symbols, PatternIntervals(opposite_starts, starts, counts)
        )

    def _extend(
        self,
        lf_mapping: np.ndarray,
        starts: np.ndarray,
        opposite_starts: np.ndarray,
        counts: np.ndarray,
    ) -> tuple:
        """Run one backward search step for all symbols at once. The opposite interval is split in symbol order."""
        parents = np.repeat(np.arange(len(counts)), counts)
        rows = (
            np.sort(parents << 32 | lf_mapping[concat_ranges(starts, counts)])
            & _LOW_32_BITS_MASK
        )
        symbols = self._first_column[rows]
        bounds = run_bounds(parents << 32 | symbols)
        run_starts = bounds[:-1]
        parents = parents[bounds[:-1]]
        smaller_symbol_counts = run_starts - (np.cumsum(counts) - counts)[parents]
        return (
            parents,
            symbols[run_starts],
            rows[run_starts],
            opposite_starts[parents] + smaller_symbol_counts,
            np.diff(bounds),
        )


def _build_lf_mapping(text: np.ndarray, depth: int) -> np.ndarray:
    """Map each Burrows-Wheeler transform row to the count of all smaller symbols plus equal symbols in earlier rows."""
    bwt = text[_sort_rotations(text, depth) - 1].astype(np.int64)
    lf_mapping = np.empty(len(text), np.int32)
    lf_mapping[np.sort(bwt << 32 | np.arange(len(text))) & _LOW_32_BITS_MASK] = (
        np.arange(len(text))
    )
    return lf_mapping


def _sort_rotations(text: np.ndarray, depth: int) -> np.ndarray:
    """Return rotation offsets sorted by at least their first `depth` symbols, using prefix doubling."""
    keys, prefix_length = text.astype(np.int64), 1
    while prefix_length < depth:
        ranks = keys if prefix_length == 1 else np.unique(keys, return_inverse=True)[1]
        keys = ranks << 32 | np.roll(ranks, -prefix_length)
        prefix_length = 2 * prefix_length
    return np.argsort(keys)
