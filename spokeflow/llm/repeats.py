"""Exact duplicate detection, using a counting Bloom filter to keep definitely unique texts out of the shuffle.

The filter is blocked: a text's hash selects one segment and three counters within it. Each task counts its own
texts, with one row per incremented counter, and the partial counts are merged by summing. A text is unique if any
of its counters is below two, so probing needs only one bit per counter, and only those bits are broadcast.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bitmap_construct_agg,
    broadcast,
    coalesce,
    col,
    conv,
    explode,
    getbit,
    lit,
    pmod,
    shiftright,
    substring,
    xxhash64,
)

from spokeflow.llm.texts import to_utf8
from spokeflow.sources.workspace import materialize

_NUM_HASHES = 3
_COUNTERS_PER_TEXT = 32

# The size of the bitmaps that Spark's `bitmap_construct_agg` builds.
_SEGMENT_BITS = 2**15


def text_hash(text: Column | str) -> Column:
    """Return the xxHash64 of a text, treating null as empty."""
    return xxhash64(to_utf8(text))


class DuplicateFilter:
    """Counting Bloom filter over the `count` values of `hash` in `hashed_df`, with a 0.1% false positive rate.

    The counters are aggregated at full size across the cluster. If the bitmaps would exceed `max_bytes`, segments
    are ORed together to fit. This raises the false positive rate but never causes a false negative. The bitmaps are
    sparse: for a billion texts with 8% duplicates, the default size still identifies most texts as unique.
    """

    def __init__(self, hashed_df: DataFrame, count: int, max_bytes: int = 64 * 2**20):
        n_segments = max(1, math.ceil(count * _COUNTERS_PER_TEXT / _SEGMENT_BITS))
        n_slots = max(1, 8 * max_bytes // _SEGMENT_BITS)
        segment = pmod("hash", lit(n_segments))
        self._slot = segment % n_slots
        self._counters = [
            pmod(xxhash64("hash", lit(seed)), lit(_SEGMENT_BITS))
            for seed in range(_NUM_HASHES)
        ]
        counter_index = explode(array_distinct(array(*self._counters)))
        counts = (
            hashed_df.select(segment.alias("segment"), counter_index.alias("counter"))
            .groupBy("segment", "counter")
            .count()
        )
        self._bitmaps = materialize(
            counts.filter("count > 1")
            .groupBy((col("segment") % n_slots).alias("slot"))
            .agg(bitmap_construct_agg("counter").alias("bitmap"))
        )

    def probe(self, hashed_df: DataFrame) -> DataFrame:
        """Add `may_repeat` to a DataFrame with a `hash` column, without shuffling it."""
        all_bits_set = reduce(and_, map(_is_bit_set, self._counters))
        joined = hashed_df.join(
            broadcast(self._bitmaps), self._slot == col("slot"), "left"
        )
        return joined.withColumn("may_repeat", coalesce(all_bits_set, lit(False))).drop(
            "slot", "bitmap"
        )


def with_duplicate_flags(
    df: DataFrame, docs: DataFrame, duplicate_filter: DuplicateFilter
) -> DataFrame:
    """Add `is_duplicate` to `df`, which is true if a document with a smaller id has the same text.

    `df` must have the `doc_id` and `hash` of `docs`. Only candidate duplicates are shuffled with their texts, which
    are compared in full. Map-side aggregation and joining the flags by id avoid skew, so no task receives every copy
    of a text. Null ids are never flagged and never cause a flag, and rows with equal ids do not flag each other.
    """
    probed = duplicate_filter.probe(
        docs.select(
            "doc_id", to_utf8("text").alias("text"), text_hash("text").alias("hash")
        )
    )
    first_occurrences = (
        probed.filter("may_repeat")
        .groupBy("hash", "text")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    first_occurrences = first_occurrences.select(
        "doc_id", "hash", lit(True).alias("is_first")
    ).distinct()
    is_duplicate = (
        col("may_repeat") & col("is_first").isNull() & col("doc_id").isNotNull()
    )
    joined = duplicate_filter.probe(df).join(
        first_occurrences, ["doc_id", "hash"], "left"
    )
    return joined.withColumn("is_duplicate", is_duplicate).drop(
        "may_repeat", "is_first"
    )


def _is_bit_set(counter: Column) -> Column:
    byte = substring("bitmap", (shiftright(counter, 3) + 1).cast("int"), 1)
    return getbit(conv(F.hex(byte), 16, 10).cast("int"), (counter % 8).cast("int")) == 1
