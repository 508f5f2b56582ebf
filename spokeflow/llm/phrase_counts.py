"""Count a corpus's frequent phrases exactly, using one FM-index per shard.

Most phrases are rare, but a shard cannot tell which from its own data, so counting takes two passes. The first
hashes phrases into cells and sums the cell counts across shards, one task per cell range, to find the *frequent*
cells: those that reach the minimum count. The second traverses each shard's index, extending only phrases in
frequent cells, and aggregates the counts by phrase text. A cell's count is an upper bound on the count of any
phrase in it, so hash collisions never affect the result.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    lit,
    monotonically_increasing_id,
)

from spokeflow.llm.fm_index import BidirectionalIndex
from spokeflow.llm.packing import (
    pack,
    pack_ascending,
    run_bounds,
    unpack,
    unpack_ascending,
)
from spokeflow.llm.texts import (
    split_into_blocks,
    combine_hashes,
    distinct,
    release_memory,
    xxh3_hashes,
    to_utf8,
    word_ids,
    word_spans,
)
from spokeflow.sources.workspace import IterationCheckpointer

UNKNOWN_LANGUAGE = "und"

# Phrases never span these delimiters.
_SEGMENT_DELIMITERS = b".,;:!?\n\x0b\x0c\r"
_DELIMITERS_TO_NEWLINES = bytes.maketrans(
    _SEGMENT_DELIMITERS, b"\n" * len(_SEGMENT_DELIMITERS)
)
_SEGMENT_DELIMITER_PATTERN = re.compile(b"[%s]" % _SEGMENT_DELIMITERS)

# Expected count of a cell with no frequent phrase, as a fraction of `min_count`.
_CELL_LOAD_FACTOR = 0.05
_MIN_RANGES = 256
_CELLS_PER_RANGE = 2**21
_SHARDS_PER_TASK = 24
_MAX_BUFFERED_ROWS = 2**19

_SHARD_SCHEMA = "languages array<string>, words binary, word_languages binary, symbols binary, size long"
_PHRASE_COUNT_SCHEMA = pa.schema(
    {"lang": pa.string(), "phrase": pa.binary(), "count": pa.int64()}
)


def count_frequent_phrases(
    docs: DataFrame, min_count: int, max_words: int, shard_bytes: int = 4 * 2**20
) -> DataFrame:
    """Return `lang`, `phrase` and `count` for phrases of up to `max_words` with at least `min_count` in a language.

    Texts have A-Z lowercased and are split into segments at line breaks and `.,;:!?`. A phrase is a sequence of
    consecutive words in one segment, joined by spaces. Overlapping occurrences and duplicate rows are counted. The
    empty phrase holds the total word count. A null `lang` becomes `und`, and a null text has no words. Very long
    texts are split at segment boundaries, so memory use is about 30 times `shard_bytes` or the longest segment,
    whichever is larger.
    """
    spark = docs.sparkSession
    texts = docs.select(
        coalesce("lang", lit(UNKNOWN_LANGUAGE)).alias("lang"),
        to_utf8("text").alias("text"),
    )
    encoded = texts.mapInArrow(
        lambda batches: _split_into_shards(batches, shard_bytes), _SHARD_SCHEMA
    )
    shards, metrics = IterationCheckpointer(spark, "word-shards").store(
        encoded.withColumn("shard", monotonically_increasing_id()),
        shards=count("*"),
        size=F.sum("size"),
    )
    target_cells = (
        (metrics["size"] or 1) * max_words / max(_CELL_LOAD_FACTOR * min_count, 1)
    )
    range_width = min(math.ceil(target_cells / _MIN_RANGES), _CELLS_PER_RANGE)
    n_cells = range_width * math.ceil(target_cells / range_width)

    def count_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                _Shard(batch[i : i + 1]).tallies(max_words, n_cells, range_width)
                for i in range(len(batch))
            )
        release_memory()

    def count_candidate_phrases(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (batch[i : i + 1] for batch in batches for i in range(len(batch)))
        return _merge_counts(
            _Shard(row).phrases(max_words, n_cells, row["busy"].flatten())
            for row in rows
        )

    frequent_cells = (
        shards.mapInArrow(
            count_cells, "shard long, range long, cells binary, counts binary"
        )
        .groupBy("range")
        .applyInArrow(
            lambda cell_counts: _find_frequent_cells(
                cell_counts, range_width, min_count
            ),
            "shard long, cells binary",
        )
    )
    # Frequent phrases recur across shards, so giving each task many shards pre-aggregates most rows before the shuffle.
    n_partitions = max(
        2 * spark.sparkContext.defaultParallelism,
        math.ceil(metrics["shards"] / _SHARDS_PER_TASK),
    )
    cells_by_shard = (
        frequent_cells.repartition(n_partitions, "shard")
        .groupBy("shard")
        .agg(collect_list("cells").alias("busy"))
    )
    return (
        shards.repartition(n_partitions, "shard")
        .join(cells_by_shard, "shard", "left")
        .mapInArrow(count_candidate_phrases, "lang string, phrase binary, count long")
        .groupBy("lang", col("phrase").cast("string").alias("phrase"))
        .agg(F.sum("count").alias("count"))
        .filter(col("count") >= min_count)
    )


def _split_into_shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in split_into_blocks(
            pc.binary_length(batch["text"]).to_numpy(), shard_bytes
        ):
            languages, texts = batch["lang"][block], batch["text"][block].to_pylist()
            if len(texts) > 1:
                yield _encode_shard(languages, texts)
            else:
                yield from (
                    _encode_shard(languages, [chunk])
                    for chunk in _split_text(texts[0], shard_bytes)
                )
    release_memory()


def _split_text(text: bytes, chunk_bytes: int) -> Iterator[bytes]:
    start = 0
    while delimiter := _SEGMENT_DELIMITER_PATTERN.search(text, start + chunk_bytes):
        yield text[start : delimiter.start()]
        start = delimiter.start()
    yield text[start:]


def _encode_shard(languages: pa.Array, texts: list[bytes]) -> pa.RecordBatch:
    """Dictionary-encode texts as one shard row. Symbol 0 ends a segment; the rest are (language, word) pairs."""
    joined = b"\n".join([*texts, b""]).lower().translate(_DELIMITERS_TO_NEWLINES)
    starts, lengths = word_spans(joined)
    ids, vocab = word_ids(joined, starts, lengths)
    languages = languages.dictionary_encode()
    vocab_size = max(len(vocab), 1)
    word_counts = np.diff(
        np.searchsorted(starts, np.cumsum([len(text) + 1 for text in texts])), prepend=0
    )
    language_ids = np.repeat(languages.indices.to_numpy().astype(np.int64), word_counts)
    pairs = pa.array(language_ids * vocab_size + ids).dictionary_encode()
    segment_ends = distinct(
        np.searchsorted(
            starts, np.flatnonzero(np.frombuffer(joined, np.uint8) == ord("\n"))
        )
    )
    symbols = np.insert(pairs.indices.to_numpy() + 1, segment_ends, 0)
    word_languages, vocab_ids = np.divmod(pairs.dictionary.to_numpy(), vocab_size)
    return pa.record_batch(
        {
            "languages": [languages.dictionary.to_pylist()],
            "words": pc.binary_join(
                pa.ListArray.from_arrays([0, len(vocab_ids)], vocab.take(vocab_ids)),
                b" ",
            ),
            "word_languages": pack(word_languages),
            "symbols": pack(symbols),
            "size": [len(symbols)],
        }
    )


class _Shard:
    """A decoded shard row. `language_of`, `words` and `hashes` are indexed by symbol."""

    def __init__(self, row: pa.RecordBatch | pa.Table):
        self.number = row["shard"][0]
        self.languages = row["languages"][0].values
        self.symbols = unpack(row["symbols"])[0].astype(np.int32)
        self.language_of = np.append(0, unpack(row["word_languages"])[0])
        self.words = pa.array([b"", *row["words"][0].as_py().split()], pa.binary())
        self.hashes = combine_hashes(
            xxh3_hashes(self.languages)[self.language_of], xxh3_hashes(self.words)
        )

    def tallies(self, max_words: int, n_cells: int, range_width: int) -> pa.RecordBatch:
        """Count the shard's phrase occurrences per hash cell, returning one row per range of `range_width` cells."""
        hashes = self.hashes[self.symbols]
        is_word = self.symbols > 0
        keys, is_valid, cells = hashes, is_word, []
        for length in range(1, max_words + 1):
            cells.append(_cells(keys[is_valid], n_cells))
            keys = combine_hashes(keys[:-1], hashes[length:])
            is_valid = is_valid[:-1] & is_word[length:]
        cells = np.concatenate(cells)
        cells.sort()
        bounds = run_bounds(cells)
        cells = cells[bounds[:-1]]
        counts = np.diff(bounds).astype(np.int32)
        bounds = run_bounds(cells // range_width)
        return pa.record_batch(
            {
                "shard": pa.repeat(self.number, len(bounds) - 1),
                "range": cells[bounds[:-1]] // range_width,
                "cells": pack_ascending(cells, bounds),
                "counts": pack(counts, bounds),
            }
        )

    def phrases(
        self, max_words: int, n_cells: int, packed_frequent_cells: pa.Array
    ) -> pa.Table:
        """Count the shard's candidate frequent phrases in order of increasing length.

        Uses Apriori pruning: a phrase is never more frequent than its subphrases, so each candidate must be both
        a right and a left extension of candidates from the previous length.
        """
        word_counts = np.bincount(
            self.language_of[self.symbols[self.symbols > 0]],
            minlength=len(self.languages),
        )
        results = [
            pa.table(
                [self.languages, [b""] * len(word_counts), word_counts],
                schema=_PHRASE_COUNT_SCHEMA,
            )
        ]
        index = BidirectionalIndex(self.symbols, max_words)
        frequent_cells = np.append(
            np.sort(unpack_ascending(packed_frequent_cells)[0]), n_cells
        )
        patterns = index.empty_pattern()
        keys = None
        phrases = None
        for _ in range(max_words):
            is_left_extension = np.zeros(len(self.symbols), bool)
            is_left_extension[index.extend_left(patterns).patterns.forward] = True
            parents, symbols, extended = index.extend_right(patterns)
            candidates = np.flatnonzero(
                (symbols > 0) & is_left_extension[extended.forward]
            )
            last_word_hashes = self.hashes[symbols[candidates]]
            keys = (
                last_word_hashes
                if keys is None
                else combine_hashes(keys[parents[candidates]], last_word_hashes)
            )
            cells = _cells(keys, n_cells)
            is_frequent = (
                frequent_cells[np.searchsorted(frequent_cells, cells)] == cells
            )
            candidates = candidates[is_frequent]
            keys = keys[is_frequent]

            patterns = extended.take(candidates)
            prefixes = [] if phrases is None else [phrases.take(parents[candidates])]
            phrases = pc.binary_join_element_wise(
                *prefixes, self.words.take(symbols[candidates]), b" "
            )
            languages = self.languages.take(self.language_of[symbols[candidates]])
            results.append(
                pa.table(
                    [languages, phrases, patterns.counts], schema=_PHRASE_COUNT_SCHEMA
                )
            )
        return pa.concat_tables(results)


def _merge_counts(tables: Iterator[pa.Table]) -> Iterator[pa.RecordBatch]:
    """Sum counts by language and phrase, flushing the buffer whenever it exceeds `_MAX_BUFFERED_ROWS`."""
    buffer = _PHRASE_COUNT_SCHEMA.empty_table()
    for table in tables:
        grouped = pa.concat_tables([buffer, table]).group_by(
            ["lang", "phrase"], use_threads=False
        )
        buffer = (
            grouped.aggregate([("count", "sum")])
            .rename_columns({"count_sum": "count"})
            .select(_PHRASE_COUNT_SCHEMA.names)
        )
        if len(buffer) > _MAX_BUFFERED_ROWS:
            yield from buffer.to_batches()
            buffer = _PHRASE_COUNT_SCHEMA.empty_table()
        release_memory()
    yield from buffer.to_batches()


def _cells(keys: np.ndarray, n_cells: int) -> np.ndarray:
    return (keys % np.uint64(n_cells)).view(np.int64)


def _find_frequent_cells(
    cell_counts: pa.Table, range_width: int, min_count: int
) -> pa.Table:
    """For one cell range, return each shard's cells whose total count across shards reaches `min_count`."""
    (cells, bounds), (counts, _) = unpack_ascending(cell_counts["cells"]), unpack(
        cell_counts["counts"]
    )
    cell_offsets = cells - range_width * cell_counts["range"][0].as_py()
    frequent_idx = np.flatnonzero(
        (np.bincount(cell_offsets, counts) >= min_count)[cell_offsets]
    )
    rows = np.searchsorted(bounds, frequent_idx, "right") - 1
    bounds = run_bounds(rows)
    return pa.table(
        {
            "shard": cell_counts["shard"].take(rows[bounds[:-1]]),
            "cells": pack_ascending(cells[frequent_idx], bounds),
        }
    )
