"""Varint encoding for runs of integers, so that a shuffle carries one row per run and a byte or two per value.

Each byte holds seven bits of a value, least significant first, and its high bit is the continuation flag. A run is
the slice of values between two consecutive `bounds`.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def pack(values: np.ndarray, bounds: np.ndarray | None = None) -> pa.Array:
    """Encode each run of non-negative integers as one binary value. Without `bounds`, all values form one run."""
    byte_lengths = np.ones(len(values), np.uint8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        byte_lengths += values >= 1 << bits
    positions = np.append(0, np.cumsum(byte_lengths, dtype=np.int64))
    offsets = positions[[0, -1] if bounds is None else bounds].astype(np.int32)
    data = np.empty(positions[-1], np.uint8)
    positions = positions[:-1]
    while len(values):
        has_more = values >= 128
        data[positions] = values.astype(np.uint8) | has_more.view(np.uint8) << 7
        pending = np.flatnonzero(has_more)
        values = values[pending] >> 7
        positions = positions[pending] + 1
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def unpack(runs: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode `runs` and return the concatenated values and the run bounds."""
    runs = pa.chunked_array(runs if isinstance(runs, pa.ChunkedArray) else [runs]).cast(
        pa.large_binary()
    )
    _, offsets, data = pa.concat_arrays(
        [pa.array([], runs.type), *runs.chunks]
    ).buffers()
    offsets = np.frombuffer(offsets, np.int64, len(runs) + 1)
    data = np.frombuffer(data or b"", np.uint8, offsets[-1])
    last_byte_idx = np.flatnonzero(data < 128)
    values = data[last_byte_idx].astype(np.int64)
    # For the first value, index -1 wraps around to the final byte, which never has its continuation flag set.
    pending = np.flatnonzero(data[last_byte_idx - 1] >= 128)
    positions = last_byte_idx[pending] - 1
    while len(pending):
        values[pending] = values[pending] << 7 | data[positions] & 127
        remaining = np.flatnonzero(data[positions - 1] >= 128)
        pending = pending[remaining]
        positions = positions[remaining] - 1
    return values, np.searchsorted(last_byte_idx, offsets)


def pack_ascending(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Delta-encode and `pack` the runs, which must be non-empty and sorted in ascending order."""
    deltas = np.diff(values, prepend=values.dtype.type(0))
    deltas[bounds[:-1]] = values[bounds[:-1]]
    return pack(deltas, bounds)


def unpack_ascending(runs: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    deltas, bounds = unpack(runs)
    values = np.cumsum(deltas)
    run_starts = bounds[:-1]
    values -= np.repeat(values[run_starts] - deltas[run_starts], np.diff(bounds))
    return values, bounds


def run_bounds(labels: np.ndarray) -> np.ndarray:
    """Return the bounds of the runs of consecutive equal labels."""
    change_points = np.flatnonzero(labels[1:] != labels[:-1]) + 1
    return (
        np.concatenate([[0], change_points, [len(labels)]])
        if len(labels)
        else np.zeros(1, np.int64)
    )
