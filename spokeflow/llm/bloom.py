"""The log-frequency Bloom filter of Talbot and Osborne (2007).

A count is quantised to a level on a logarithmic scale, and its key is inserted once for each level up to its
own. A lookup probes successive levels until one is absent, so false positives can only overestimate a count.

This is a blocked Bloom filter: an entry sets all its bits in one 64-bit word, and a key's levels use consecutive
words. Each probe therefore costs one memory access, which is usually a cache hit.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

from spokeflow.llm.texts import combine_hashes

BITS_PER_ENTRY = 10

# An entry's hash selects a bit pattern from one of five tables. Patterns in the n-th table have up to n bits set.
_PATTERN_BITS = 13
_SEEDS = combine_hashes(np.arange(2**_PATTERN_BITS, dtype=np.uint64), np.uint64(1))
_PATTERNS = np.bitwise_or.accumulate(
    [np.uint64(1) << (_SEEDS >> np.uint64(6 * n) & np.uint64(63)) for n in range(5)]
)

# The minimum count of each level: 1, 2, 3, 4, 6, 8, 12, 18 and so on, growing by a factor of 1.5.
LEVEL_LOWER_BOUNDS = np.array([math.ceil(1.5**level) for level in range(100)], np.int64)
_LEVEL_COUNT_ESTIMATES = np.concatenate(
    [[0.0], np.sqrt(LEVEL_LOWER_BOUNDS[:-1] * (LEVEL_LOWER_BOUNDS[1:] - 1.0))]
)
_MULTIPLIERS = _SEEDS[: len(LEVEL_LOWER_BOUNDS)] | np.uint64(1)

# Trailing words that only the higher levels of a key can reach. This is also the size of an empty filter.
PADDING_WORDS = len(LEVEL_LOWER_BOUNDS)

# A level is accepted only if the probability of reaching it through false positives alone is below this threshold.
_FALSE_POSITIVE_THRESHOLD = 0.05


class Filter(NamedTuple):
    """A Bloom filter's bit array (`words`), pattern table index (`table`) and false positive rate per probe."""

    words: np.ndarray
    table: int
    error_rate: float


def build_filter(keys: np.ndarray, counts: np.ndarray, max_words: int) -> Filter:
    """Build a filter from uniformly distributed keys, with about 2% false positives if `max_words` allows."""
    levels = np.searchsorted(LEVEL_LOWER_BOUNDS, counts, "right")
    num_entries = max(int(levels.sum()), 1)
    words = np.zeros(
        min(num_entries * BITS_PER_ENTRY // 64 + PADDING_WORDS, max_words), np.uint64
    )
    table_id = (
        min(max(round(0.6 * 64 * len(words) / num_entries), 1), len(_PATTERNS)) - 1
    )
    offsets = _first_word_offsets(keys, np.array([len(words)]))
    for level in range(levels.max(initial=0)):
        active = np.flatnonzero(levels > level)
        keys = keys[active]
        offsets = offsets[active]
        levels = levels[active]
        np.bitwise_or.at(words, offsets + level, _bit_patterns(keys, table_id, level))
    fill_ratios = np.bitwise_count(words[: len(words) - PADDING_WORDS + 1]) / 64
    return Filter(words, table_id, float(np.mean(fill_ratios ** (table_id + 1))))


def probe_levels(
    words: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
    table_ids: np.ndarray,
    keys: np.ndarray,
) -> np.ndarray:
    """Return each key's level, or 0 if absent. `starts` and `sizes` locate each key's filter within `words`."""
    levels = np.zeros(len(keys), np.uint8)
    key_indices = np.arange(len(keys))
    offsets = starts + _first_word_offsets(keys, sizes)
    for level in range(len(_LEVEL_COUNT_ESTIMATES) - 1):
        patterns = _bit_patterns(keys, table_ids, level)
        present = np.flatnonzero(words[level:][offsets] & patterns == patterns)
        if not present.size:
            break
        keys = keys[present]
        offsets = offsets[present]
        table_ids = table_ids[present]
        key_indices = key_indices[present]
        levels[key_indices] = level + 1
    return levels


def estimate_counts(levels: np.ndarray, error_rate: float = 0.0) -> np.ndarray:
    """Estimate each count as the geometric mean of its level's lower and upper bounds.

    To correct for an overloaded filter, the expected number of levels added by false positives is subtracted, and
    any level that false positives often reach is treated as absent.
    """
    fp_rate = min(error_rate, 0.999)
    raw_levels = np.arange(len(_LEVEL_COUNT_ESTIMATES))
    corrected_levels = np.maximum(raw_levels - round(fp_rate / (1 - fp_rate)), 0) * (
        fp_rate**raw_levels < _FALSE_POSITIVE_THRESHOLD
    )
    return _LEVEL_COUNT_ESTIMATES[corrected_levels][levels]


def _first_word_offsets(keys: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return each key's first word offset. Offsets are monotonic in the key, so sorted keys read sequentially."""
    return (keys >> np.uint64(32)).view(np.int64) * (sizes - PADDING_WORDS) >> 32


def _bit_patterns(
    keys: np.ndarray, table_ids: np.ndarray | int, level: int
) -> np.ndarray:
    return _PATTERNS[
        table_ids,
        (keys * _MULTIPLIERS[level] >> np.uint64(64 - _PATTERN_BITS)).view(np.int64),
    ]
