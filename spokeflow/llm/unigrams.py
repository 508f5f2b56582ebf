"""Unigram baseline for language model evaluation, scored from exact token counts.

The corpus vocabulary is unbounded, so it is never broadcast. Texts are hash-partitioned into blocks, each block
sends a count request for its distinct tokens to their hash buckets, and each bucket responds with global counts.
This limits skew: even a frequent word adds only one entry per block to its bucket. Tokens are compared bytewise.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    log10,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from spokeflow.llm.packing import pack, run_bounds, unpack
from spokeflow.llm.texts import (
    xxh3_hashes,
    estimate_text_bytes,
    to_utf8,
    word_ids,
    word_spans,
)

# Uppercase, so it cannot collide with any word after ASCII lowercasing.
_END_TOKEN = b" END "

_MIN_BUCKETS = 256
_BLOCKS_PER_BUCKET = 16

_COUNT_REQUEST_SCHEMA = "block long, bucket long, tokens binary, counts binary"
_COUNT_RESPONSE_SCHEMA = (
    "block long, bucket long, counts binary, train_tokens long, train_types long"
)


class _TokenizedBlock(NamedTuple):
    """Dictionary-encoded texts. `ids` index `tokens`, sorted by `buckets`. `starts` are per-text offsets in `ids`."""

    ids: np.ndarray
    tokens: pa.Array
    buckets: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray


def with_base_scores(
    docs: DataFrame, is_train: Column, block_bytes: int = 4 * 2**20
) -> DataFrame:
    """Replace `text` with `n_tokens`, `n_known`, `train_tokens` and `base_score`, preserving the other columns.

    Tokens are the ASCII-lowercased words plus one end token; a null or empty text has only the end token. Counts
    come from the rows where `is_train` is true, including duplicates. The score is the sum over tokens of
    log10((c + 0.5) / (N + 0.5 (V + 1))), where c is the token's training count, N is the total number of training
    tokens and V is the number of distinct ones.

    A task holds one block, or one oversized text, using about 15x its size in memory. Identical rows share a block.
    """
    other_cols = struct("*").dropFields("text").alias("row")
    rows = docs.select(
        other_cols,
        to_utf8("text").alias("text"),
        coalesce(is_train, lit(False)).alias("teaches"),
    )
    n_blocks = max(
        1 + estimate_text_bytes(docs) // block_bytes,
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    n_buckets = max(_MIN_BUCKETS, n_blocks // _BLOCKS_PER_BUCKET)

    def group_by_block() -> GroupedData:
        """Group rows by block. Spark reuses a single shuffle for both calls."""
        rows_with_block = rows.withColumn(
            "block", pmod(xxhash64("row.doc_id", "text"), lit(n_blocks))
        )
        return rows_with_block.repartition("block").groupBy("block")

    requests = group_by_block().applyInArrow(
        lambda rows: _build_count_requests(rows, n_buckets), _COUNT_REQUEST_SCHEMA
    )
    responses = requests.groupBy("bucket").applyInArrow(
        _build_count_responses, _COUNT_RESPONSE_SCHEMA
    )
    totals = responses.select(
        array(F.sum("train_tokens"), F.sum("train_types"))
    ).scalar()
    schema = StructType(
        [
            rows.schema["row"],
            *StructType.fromDDL("n_tokens long, n_known long, log_counts double"),
        ]
    )
    doc_stats = group_by_block().cogroup(responses.groupBy("block"))
    doc_stats = doc_stats.applyInArrow(
        lambda texts, counts: _aggregate_doc_counts(texts, counts, n_buckets), schema
    )
    score = col("log_counts") - col("n_tokens") * log10(
        totals[0] + 0.5 * (totals[1] + 1)
    )
    return doc_stats.select(
        "row.*",
        "n_tokens",
        "n_known",
        totals[0].alias("train_tokens"),
        score.alias("base_score"),
    )


def _tokenize_block(texts: pa.Table, n_buckets: int) -> _TokenizedBlock:
    joined = b"".join(text.lower() + _END_TOKEN for text in texts["text"].to_pylist())
    ids, tokens = word_ids(joined, *word_spans(joined))
    ends = np.flatnonzero(ids == ids[-1]) + 1
    hashes = xxh3_hashes(tokens)
    # Row order within a block may differ on the second pass, so the sort order must depend only on the tokens.
    order = np.argsort(hashes)
    if (np.diff(hashes[order]) == 0).any():
        order = pc.sort_indices(tokens).to_numpy()
        order = order[np.argsort(hashes[order], kind="stable")]
    buckets = (
        (hashes[order] >> np.uint64(32)) * np.uint64(n_buckets) >> np.uint64(32)
    ).view(np.int64)
    lengths = np.diff(ends, prepend=0)
    return _TokenizedBlock(
        np.argsort(order)[ids], tokens.take(order), buckets, ends - lengths, lengths
    )


def _build_count_requests(texts: pa.Table, n_buckets: int) -> pa.Table:
    block = _tokenize_block(texts, n_buckets)
    train_ids = block.ids[np.repeat(texts["teaches"].to_numpy(), block.lengths)]
    offsets = run_bounds(block.buckets)
    return pa.table(
        {
            "block": pa.repeat(texts["block"][0], len(offsets) - 1),
            "bucket": block.buckets[offsets[:-1]],
            "tokens": pc.binary_join(
                pa.ListArray.from_arrays(offsets, block.tokens), b" "
            ),
            "counts": pack(
                np.bincount(train_ids, minlength=len(block.tokens)), offsets
            ),
        }
    )


def _build_count_responses(asked: pa.Table) -> pa.Table:
    """Return the global token counts for each request in a bucket. Only the first row carries the bucket totals."""
    joined, (counts, offsets) = b" ".join(asked["tokens"].to_pylist()), unpack(
        asked["counts"]
    )
    ids, _ = word_ids(joined, *word_spans(joined))
    totals = np.bincount(ids, counts).astype(np.int64)
    is_first = np.arange(len(asked)) == 0
    return pa.table(
        {
            "block": asked["block"],
            "bucket": asked["bucket"],
            "counts": pack(totals[ids], offsets),
            "train_tokens": is_first * totals.sum(),
            "train_types": is_first * np.count_nonzero(totals),
        }
    )


def _aggregate_doc_counts(
    texts: pa.Table, responses: pa.Table, n_buckets: int
) -> pa.Table:
    block = _tokenize_block(texts, n_buckets)
    counts, _ = unpack(responses.sort_by("bucket")["counts"])
    n_known = np.add.reduceat((counts > 0)[block.ids], block.starts, dtype=np.int64)
    log_counts = np.add.reduceat(np.log10(counts + 0.5)[block.ids], block.starts)
    return pa.table(
        {
            "row": texts["row"],
            "n_tokens": block.lengths,
            "n_known": n_known,
            "log_counts": log_counts,
        }
    )
