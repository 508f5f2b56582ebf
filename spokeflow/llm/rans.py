"""Static range asymmetric numeral system (rANS) coding (Duda 2013), with interleaving as in Giesen (2014).

Symbols are split into blocks that share one frequency table and are otherwise independent. Within a block, symbols
go round-robin to `LANES` coders that share one stream of 32-bit words. A block's *checkpoint* holds the coder states
before its first symbol, so decoding can start at any block. Each step is vectorized across all lanes and blocks.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

LANES = 32
BLOCK_SYMBOLS = 2**14
PRECISION = 20

# States stay between _STATE_LOWER_BOUND and 2 ** 63, so renormalization emits at most one word per symbol.
_WORD_BITS = 32
_STATE_LOWER_BOUND = 2**31


class CorruptBlockError(ValueError):
    """Raised when stored ids fail checksum validation, or their frequency table or checkpoint is invalid."""


class FrequencyTable(NamedTuple):
    """The distinct symbols in ascending order, and their frequencies, which sum to 2 ** PRECISION."""

    symbols: np.ndarray
    frequencies: np.ndarray


class EncodedBlock(NamedTuple):
    length: int
    checkpoint: bytes
    words: bytes
    crc32: int


def build_frequency_table(symbols: np.ndarray) -> FrequencyTable:
    """Normalize symbol counts into frequencies, giving every observed symbol a frequency of at least 1."""
    counts = np.bincount(symbols)
    alphabet = np.flatnonzero(counts)
    if len(alphabet) > 2**PRECISION:
        raise ValueError(f"more than {2**PRECISION} distinct symbols")
    frequencies = 1 + counts[alphabet] * (2**PRECISION - len(alphabet)) // len(symbols)
    frequencies[frequencies.argmax()] += 2**PRECISION - frequencies.sum()
    return FrequencyTable(alphabet, frequencies)


def encode(symbols: np.ndarray, table: FrequencyTable) -> list[EncodedBlock]:
    """Encode symbols into blocks, in reverse so that decoding runs forwards. Padding leaves lane states unchanged."""
    n_blocks = -(-len(symbols) // BLOCK_SYMBOLS)
    pad_symbol = table.symbols[-1] + 1
    frequencies = np.full(pad_symbol + 1, 2**PRECISION)
    cum_frequencies = np.zeros(pad_symbol + 1, np.int64)
    frequencies[table.symbols] = table.frequencies
    cum_frequencies[table.symbols] = np.cumsum(table.frequencies) - table.frequencies
    grid = np.full(n_blocks * BLOCK_SYMBOLS, pad_symbol, np.uint32)
    grid[: len(symbols)] = symbols
    grid = grid.reshape(n_blocks, -1, LANES)[:, : -(-len(symbols) // LANES)]

    state = np.full((n_blocks, LANES), _STATE_LOWER_BOUND)
    words = np.empty(grid.shape, "<u4")
    emitted = np.empty(grid.shape, bool)
    for step in reversed(range(grid.shape[1])):
        symbol = grid[:, step].astype(np.intp)
        frequency = frequencies.take(symbol)
        needs_renorm = state >> (63 - PRECISION) >= frequency
        words[:, step], emitted[:, step] = state, needs_renorm
        quotient, remainder = np.divmod(state >> needs_renorm * _WORD_BITS, frequency)
        state = (quotient << PRECISION) + remainder + cum_frequencies.take(symbol)

    chunks = np.split(
        symbols.astype("<u4", copy=False), np.arange(1, n_blocks) * BLOCK_SYMBOLS
    )
    return [
        EncodedBlock(
            len(chunk),
            state[i].astype("<u8").tobytes(),
            words[i][emitted[i]].tobytes(),
            zlib.crc32(chunk),
        )
        for i, chunk in enumerate(chunks)
    ]


def decode(blocks: Sequence[EncodedBlock], table: FrequencyTable) -> np.ndarray:
    """Decode any selection of blocks, verify their checksums, and return the concatenated symbols."""
    if table.frequencies.sum() != 2 ** PRECISION or any(
        len(block.checkpoint) != 8 * LANES for block in blocks
    ):
        raise CorruptBlockError("a frequency table or a checkpoint is damaged")
    alphabet_size = len(table.symbols)
    slot_to_index = np.repeat(
        np.arange(alphabet_size, dtype=np.min_scalar_type(alphabet_size)),
        table.frequencies,
    )
    frequencies = table.frequencies.astype(np.int64)
    cum_frequencies = np.cumsum(frequencies) - frequencies
    sizes = np.array([len(block.words) // 4 for block in blocks])
    words = np.frombuffer(
        b"".join(block.words[: 4 * size] for block, size in zip(blocks, sizes))
        + bytes(4),
        "<u4",
    )
    cursor = np.cumsum(sizes) - sizes

    state = np.frombuffer(b"".join(block.checkpoint for block in blocks), "<i8")
    grid = np.empty(
        (len(blocks), -(-max(block.length for block in blocks) // LANES), LANES),
        slot_to_index.dtype,
    )
    for step in range(grid.shape[1]):
        slot = state & (2**PRECISION - 1)
        symbol_index = slot_to_index.take(slot)
        grid[:, step] = symbol_index.reshape(-1, LANES)
        symbol_index = symbol_index.astype(np.intp)
        state = (
            frequencies.take(symbol_index) * (state >> PRECISION)
            + slot
            - cum_frequencies.take(symbol_index)
        )
        renorm_lanes = np.flatnonzero(state < _STATE_LOWER_BOUND)
        block_indices = renorm_lanes // LANES
        words_needed = np.bincount(block_indices, minlength=len(blocks))
        cursor += words_needed
        offsets = (cursor - np.cumsum(words_needed)).take(block_indices) + np.arange(
            len(renorm_lanes)
        )
        state[renorm_lanes] = state.take(renorm_lanes) << _WORD_BITS | words.take(
            offsets, mode="clip"
        )

    symbols = table.symbols.astype("<u4")
    chunks = [
        symbols.take(lanes.ravel()[: block.length])
        for lanes, block in zip(grid, blocks)
    ]
    if any(zlib.crc32(chunk) != block.crc32 for chunk, block in zip(chunks, blocks)):
        raise CorruptBlockError("the ids of a block do not match its checksum")
    return np.concatenate(chunks)
