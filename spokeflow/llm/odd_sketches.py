"""MinHash signatures, LSH band keys and odd sketches (Mitzenmacher, Pagh and Pham 2014) for shingle sets.

An odd sketch is a bitmap in which each MinHash value flips one bit. Values shared by two sets cancel in the XOR of
their sketches, so its popcount measures only their difference. The estimate is most accurate for similar sets.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

from spokeflow.llm.texts import (
    combine_hashes,
    distinct,
    concat_ranges,
    xxh3_hashes,
    ngram_ids,
    word_ids,
    word_spans,
)

NUM_PERMUTATIONS = 256
SKETCH_BITS = 512

# For two sets exactly at the threshold: the probability that they share no LSH band, and the number of standard
# deviations by which their similarity may be underestimated.
_BAND_MISS_PROBABILITY = 1e-5
_MARGIN_STDDEVS = 5

_PERMUTATION_IDS = np.arange(1, NUM_PERMUTATIONS + 1, dtype=np.uint64)
_MULTIPLIERS = combine_hashes(_PERMUTATION_IDS, _PERMUTATION_IDS).astype(
    np.uint32
) | np.uint32(1)
_MAX_CELLS_PER_BATCH = 2**22


class Shingles(NamedTuple):
    """The shingles of a batch of texts, concatenated in text order and including duplicates."""

    ids: np.ndarray
    hashes: np.ndarray
    per_text: np.ndarray

    def sets(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (shingle id, text index) pairs as two arrays, sorted in that order."""
        pairs = distinct(
            self.ids.astype(np.int64) << 32
            | np.repeat(np.arange(len(self.per_text)), self.per_text)
        )
        return pairs >> 32, pairs & 2**32 - 1


def build_shingles(texts: list[bytes], width: int) -> Shingles:
    """Split texts into shingles of `width` words, with A-Z lowercased.

    A shorter text yields one shingle, or none if it has no words. Ids are collision-free but only comparable within
    one call. Hashes are stable across calls.
    """
    joined = b" ".join(texts).lower()
    starts, lengths = word_spans(joined)
    ids, vocab = word_ids(joined, starts, lengths)
    text_ends = np.searchsorted(starts, np.cumsum([len(text) + 1 for text in texts]))
    word_counts = np.diff(text_ends, prepend=0)
    padded_counts = np.where(word_counts > 0, np.maximum(word_counts, width), 0)
    ids = np.insert(ids, np.repeat(text_ends, padded_counts - word_counts), len(vocab))
    shingle_counts = np.maximum(padded_counts - width + 1, 0)
    shingle_starts = concat_ranges(
        np.cumsum(padded_counts) - padded_counts, shingle_counts
    )
    hashes = unigram_hashes = np.append(xxh3_hashes(vocab), np.uint64(0))[ids]
    for offset in range(1, width):
        hashes = combine_hashes(hashes[:-1], unigram_hashes[offset:])
    return Shingles(
        ngram_ids(ids, width)[shingle_starts], hashes[shingle_starts], shingle_counts
    )


def compute_minhashes(shingles: Shingles) -> np.ndarray:
    """Return each text's MinHash signature of `NUM_PERMUTATIONS` values, or zeros if it has no shingles."""
    hashes = shingles.hashes.astype(np.uint32)
    has_shingles = shingles.per_text > 0
    text_starts = (np.cumsum(shingles.per_text) - shingles.per_text)[has_shingles]
    signatures = np.zeros((NUM_PERMUTATIONS, len(has_shingles)), np.uint32)
    permuted = np.empty_like(hashes)
    for row, multiplier in zip(signatures, _MULTIPLIERS):
        row[has_shingles] = np.minimum.reduceat(
            np.multiply(hashes, multiplier, out=permuted), text_starts
        )
    return signatures.T


def choose_rows_per_band(threshold: float) -> int:
    """Return the most rows per band that keep the miss rate at `threshold` within `_BAND_MISS_PROBABILITY`."""
    candidates = (
        rows
        for rows in range(1, 17)
        if (1 - threshold**rows) ** (NUM_PERMUTATIONS // rows) <= _BAND_MISS_PROBABILITY
    )
    return max(candidates, default=1)


def band_keys(signatures: np.ndarray, rows_per_band: int) -> np.ndarray:
    """Return each text's LSH keys: a signed hash of each band's index and MinHash values."""
    n_bands = NUM_PERMUTATIONS // rows_per_band
    keys = _PERMUTATION_IDS[:n_bands]
    for row in range(rows_per_band):
        keys = combine_hashes(keys, signatures[:, row * n_bands : (row + 1) * n_bands])
    return keys.astype(np.int64)


def build_odd_sketches(signatures: np.ndarray) -> np.ndarray:
    """Return each text's odd sketch as `SKETCH_BITS` bits packed into bytes."""
    bit_idx = (
        combine_hashes(_PERMUTATION_IDS, signatures) % np.uint64(SKETCH_BITS)
    ).astype(np.int64)
    flat_idx = bit_idx + SKETCH_BITS * np.arange(len(signatures))[:, None]
    flip_counts = np.bincount(flat_idx.ravel(), minlength=SKETCH_BITS * len(signatures))
    return np.packbits(flip_counts & 1).reshape(len(signatures), -1)


def estimate_similarities(sketches: list[bytes]) -> np.ndarray:
    """Estimate pairwise Jaccard similarities from the Hamming distances between sketches."""
    words = np.frombuffer(b"".join(sketches), np.uint64).reshape(len(sketches), -1)
    distances = sum(
        np.bitwise_count(word[:, None] ^ word).astype(np.int16) for word in words.T
    )
    # Correct for collisions: two flips of the same bit cancel, so the popcount underestimates the number of flips.
    estimated_flips = (
        -SKETCH_BITS
        / 2
        * np.log(np.maximum(1 - 2 * np.arange(SKETCH_BITS + 1) / SKETCH_BITS, 1e-9))
    )
    return np.maximum(1 - estimated_flips / (2 * NUM_PERMUTATIONS), 0)[distances]


def min_similarity_estimate(threshold: float) -> float:
    """Return a lower confidence bound on the estimate for sets at `threshold`, given MinHash and sketch variance."""
    load_factor = 2 * NUM_PERMUTATIONS * (1 - threshold) / SKETCH_BITS
    sketch_variance = (
        SKETCH_BITS
        / 4
        * (math.expm1(4 * load_factor) - 4 * load_factor)
        / (2 * NUM_PERMUTATIONS) ** 2
    )
    return (
        threshold
        - _MARGIN_STDDEVS
        * math.sqrt(threshold * (1 - threshold) / NUM_PERMUTATIONS + sketch_variance)
        - 2 / NUM_PERMUTATIONS
    )


def count_shared_shingles(shingles: Shingles) -> np.ndarray:
    """Return the exact pairwise intersection sizes of the texts' shingle sets, with set sizes on the diagonal."""
    ids, text_idx = shingles.sets()
    n_texts = len(shingles.per_text)
    is_shared = np.bincount(ids) > 1
    set_sizes = np.bincount(text_idx, minlength=n_texts)
    shared_mask = is_shared[ids]
    columns = (np.cumsum(is_shared) - 1)[ids[shared_mask]]
    text_idx = text_idx[shared_mask]
    intersections = np.zeros((n_texts, n_texts), np.int64)
    batch_width = _MAX_CELLS_PER_BATCH // n_texts
    for start in range(0, is_shared.sum(), batch_width):
        lo, hi = np.searchsorted(columns, [start, start + batch_width])
        incidence = np.zeros((n_texts, columns[hi - 1] + 1 - start), np.float32)
        incidence[text_idx[lo:hi], columns[lo:hi] - start] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(intersections, set_sizes)
    return intersections
