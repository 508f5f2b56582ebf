"""Utilities for running NumPy and Python code over a text column in blocks of bounded size."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, length, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

T = TypeVar("T")

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = b" \t\n\x0b\x0c\r"
BLOCK_BYTES = 2**20

_WHITESPACE_PATTERN = re.compile(rb"\s")
_IS_SPACE = bytes(byte in WHITE_SPACE for byte in range(256))
LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def to_utf8(text: Column | str) -> Column:
    """Cast text to UTF-8 bytes, treating null as an empty string."""
    return coalesce(text, lit("")).cast("binary")


def estimate_text_bytes(docs: DataFrame) -> int:
    """Estimate the total text size in bytes, adding a small per-row overhead so that empty texts also count."""
    return docs.select(F.sum(length(to_utf8("text")) + 4)).first()[0] or 0


def block_udf(
    func: Callable[[list[bytes]], Sequence], return_ddl: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF from `func`, which maps a block of binary values to one result per value."""
    result_type = DataType.fromDDL(return_ddl)
    arrow_type = to_arrow_type(result_type)

    def evaluate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        release_memory()
        for batch in batches:
            for block in split_into_blocks(
                pc.binary_length(batch).to_numpy(), BLOCK_BYTES
            ):
                yield pa.array(func(batch[block].to_pylist()), arrow_type)
        release_memory()

    return arrow_udf(evaluate, result_type)


def release_memory() -> None:
    """Release unused memory to the OS. Workers are reused across tasks and would otherwise stay at peak usage."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def split_into_blocks(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose sizes sum to at most `limit`. An oversized item gets its own slice."""
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(ends):
        stop = max(
            start + 1,
            int(np.searchsorted(ends, ends[start] - sizes[start] + limit, "right")),
        )
        yield slice(start, stop)
        start = stop


def iter_word_chunks(text: bytes) -> Iterator[list[bytes]]:
    """Yield a text's words in chunks of about `BLOCK_BYTES`, to avoid building one list for a very large text."""
    start = 0
    while separator := _WHITESPACE_PATTERN.search(text, start + BLOCK_BYTES):
        yield text[start : separator.start()].split()
        start = separator.start()
    yield text[start:].split()


def word_spans(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and byte length of each word."""
    is_space = np.frombuffer(b"\1" + text.translate(_IS_SPACE) + b"\1", bool)
    boundaries = np.flatnonzero(is_space[1:] != is_space[:-1])
    return boundaries[::2].copy(), boundaries[1::2] - boundaries[::2]


def word_ids(
    text: bytes, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode words by their exact bytes, returning each word's id and the distinct words they index."""
    bounds = np.append(np.column_stack([starts, starts + lengths]), len(text)).astype(
        np.int32
    )
    spans = pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(text)]
    )
    encoded = spans.take(np.arange(0, len(spans), 2)).dictionary_encode()
    return encoded.indices.to_numpy(), encoded.dictionary


def ngram_ids(ids: np.ndarray, width: int) -> np.ndarray:
    """Return an id for each n-gram of `width` consecutive ids. Two n-grams share an id only if they are equal."""
    current_width = 1
    while step := min(current_width, width - current_width):
        pairs = pa.array(ids[:-step].astype(np.int64) << 32 | ids[step:])
        ids = pairs.dictionary_encode().indices.to_numpy()
        current_width = current_width + step
    return ids


def xxh3_hashes(values: pa.Array) -> np.ndarray:
    """Return the 64-bit XXH3 hash of each string or binary value."""
    as_bytes = values.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, as_bytes), np.uint64, len(values))


def word_hashes(text: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a fast 64-bit hash of each word. It is not collision-resistant, so exact results must not rely on it.

    Hashing is vectorized across words, eight bytes at a time. Only the rare long words are hashed individually.
    """
    uint64_view = np.ndarray(len(text) + 1, "<u8", text + bytes(8), strides=(1,))
    hashes = combine_hashes(
        lengths.view(np.uint64),
        uint64_view[starts] & LOW_BYTE_MASKS.take(lengths, mode="clip"),
    )
    long_idx = np.flatnonzero(lengths > 8)
    for offset in (8, 16):
        chunk = uint64_view[starts[long_idx] + offset] & LOW_BYTE_MASKS.take(
            lengths[long_idx] - offset, mode="clip"
        )
        hashes[long_idx] = combine_hashes(hashes[long_idx], chunk)
        long_idx = long_idx[lengths[long_idx] > offset + 8]
    for i in long_idx:
        hashes[i] = xxhash.xxh3_64_intdigest(text[starts[i] : starts[i] + lengths[i]])
    return hashes


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two arrays of 64-bit hashes element-wise. The operation is not commutative."""
    mixed = (first * _HASH_MULTIPLIER) ^ second
    mixed ^= mixed >> np.uint64(32)
    mixed *= _HASH_MULTIPLIER
    return mixed ^ (mixed >> np.uint64(29))


def is_duplicated(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the values that occur more than once."""
    sorted_values = np.sort(values)
    duplicates = sorted_values[1:][sorted_values[1:] == sorted_values[:-1]]
    if not duplicates.size:
        return np.zeros(len(values), bool)
    return duplicates.take(np.searchsorted(duplicates, values), mode="clip") == values


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. For integers, a plain sort is several times faster than `numpy.unique`."""
    sorted_values = np.sort(values)
    return np.concatenate(
        [sorted_values[:1], sorted_values[1:][sorted_values[1:] != sorted_values[:-1]]]
    )


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + count)` for every (start, count) pair."""
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(
        counts.sum()
    )


def cache_per_worker(
    spark: SparkSession, factory: Callable[[str], T], definition: str
) -> Callable[[], T]:
    """Return a getter for an object that is built lazily once per Python worker and reused across tasks."""
    broadcast_state = spark.sparkContext.broadcast({"definition": definition})

    def get() -> T:
        if "built" not in broadcast_state.value:
            broadcast_state.value["built"] = factory(
                broadcast_state.value["definition"]
            )
        return broadcast_state.value["built"]

    return get


def trim_cache(cache: dict, capacity: int) -> None:
    """Evict the newest quarter of a full cache. Frequent words appear early in a corpus, so they stay cached."""
    if len(cache) >= capacity:
        for _ in range(len(cache) - capacity * 3 // 4):
            cache.popitem()
