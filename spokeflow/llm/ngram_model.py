"""Score texts with an n-gram language model whose counts are stored in a broadcast log-frequency Bloom filter.

A text is tokenised into words, with A-Z lowercased, plus an end token that also serves as the first word's context.
Every n-gram in the corpus is counted and stored. The key space is range-partitioned into shards of bounded size,
each task builds one shard's filter, and the filters are concatenated and broadcast.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg

from spokeflow.llm.bloom import (
    PADDING_WORDS,
    build_filter,
    estimate_counts,
    probe_levels,
)
from spokeflow.llm.packing import (
    pack,
    pack_ascending,
    run_bounds,
    unpack,
    unpack_ascending,
)
from spokeflow.llm.texts import (
    block_udf,
    split_into_blocks,
    combine_hashes,
    xxh3_hashes,
    estimate_text_bytes,
    to_utf8,
    word_ids,
    word_spans,
)
from spokeflow.sources.workspace import materialize_with_metrics

_KEY_BITS = 48
_END_TOKEN_HASH = np.uint64(0x5851F42D4C957F2D)
_ONE = np.uint64(1)
_MIN_SHARDS = 64
_TEXT_BYTES_PER_SHARD = 12 * 2**20
_COUNT_BATCH_BYTES = 4 * 2**20
_WARN_ERROR_RATE = 0.1

_SHARD_SCHEMA = "shard long, filter binary, table long, error_rate double, n_tokens long, n_distinct long"


@dataclass(frozen=True)
class NgramModel:
    """A fitted n-gram language model.

    `n_tokens` and `n_distinct` are the total and distinct training token counts. `error_rate` is the filter's
    false positive rate per probe.
    """

    filter: Broadcast
    order: int
    n_tokens: int
    n_distinct: int
    filter_bytes: int
    error_rate: float

    def log_probability(
        self, text: Column | str, prior_weight: float = 2000.0
    ) -> Column:
        """Return the log10 probability of each text, using only the broadcast filter and no shuffle.

        P(w | h) = (c(hw) + prior_weight * P(w | shorter h)) / (c(h) + prior_weight), with add-0.5 smoothing for
        unigrams. A null or empty text is scored as a single end token. A model fitted on no data returns 0 for every
        text. Texts are not chunked, so scoring one takes about 30 times its size in memory.
        """
        broadcast_filter = self.filter
        order = self.order
        error_rate = self.error_rate
        denominator = self.n_tokens + 0.5 * (self.n_distinct + 1)

        def score_texts(texts: list[bytes]) -> np.ndarray:
            ngrams, lengths = _hash_ngrams(texts, order)
            keys, inverse = np.unique(
                np.concatenate([keys for keys, _ in ngrams]), return_inverse=True
            )
            lower_order_counts, *higher_order_counts = estimate_counts(
                _lookup_levels(broadcast_filter.value, keys), error_rate
            )[inverse].reshape(order, -1)
            probability = (lower_order_counts + 0.5) / denominator
            for (_, is_valid), counts in zip(ngrams[1:], higher_order_counts):
                context_counts = np.roll(lower_order_counts, 1) * is_valid
                # An n-gram is never more frequent than its prefix or suffix, so capping corrects many false positives.
                lower_order_counts = np.minimum(
                    counts, np.minimum(context_counts, lower_order_counts)
                )
                probability = (lower_order_counts + prior_weight * probability) / (
                    context_counts + prior_weight
                )
            return np.add.reduceat(
                np.log10(probability.clip(max=1)), np.cumsum(lengths) - lengths
            )

        return block_udf(score_texts, "double")(to_utf8(text))


def fit_ngram_model(
    docs: DataFrame, order: int = 2, max_bytes: int = 128 * 2**20
) -> NgramModel:
    """Count the n-grams up to length `order` in the `text` column and broadcast them as a Bloom filter.

    The filter grows by 10 bits per entry up to `max_bytes`, and each Python worker holds one copy. Past that limit
    it still stores every n-gram, but the false positive rate rises and rare n-grams become indistinguishable from
    noise, so set `max_bytes` as high as worker memory allows. Counts are pre-aggregated before the shuffle.
    """
    texts = docs.select(to_utf8("text").alias("text"))
    n_shards = max(
        _MIN_SHARDS,
        math.ceil(
            estimate_text_bytes(texts) * max(1, order - 1) / _TEXT_BYTES_PER_SHARD
        ),
    )
    if (max_words := max_bytes // 8 // n_shards) <= PADDING_WORDS:
        raise ValueError(
            f"a filter of {max_bytes} bytes can say nothing about a corpus of this size"
        )

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in split_into_blocks(
                pc.binary_length(batch["text"]).to_numpy(), _COUNT_BATCH_BYTES
            ):
                ngrams, _ = _hash_ngrams(batch["text"][block].to_pylist(), order)
                keys, counts = np.unique(
                    np.concatenate([keys[is_valid] for keys, is_valid in ngrams]),
                    return_counts=True,
                )
                bounds = run_bounds(shard_ids := _shard_index(keys, n_shards))
                columns = [
                    shard_ids[bounds[:-1]],
                    pack_ascending(keys, bounds),
                    pack(counts, bounds),
                ]
                yield pa.record_batch(columns, ["shard", "keys", "counts"])

    shards, metrics = materialize_with_metrics(
        texts.mapInArrow(count_ngrams, "shard long, keys binary, counts binary")
        .groupBy("shard")
        .applyInArrow(
            lambda partial_counts: _build_shard(partial_counts, n_shards, max_words),
            _SHARD_SCHEMA,
        ),
        n_tokens=F.sum("n_tokens"),
        n_distinct=F.sum("n_distinct"),
        filter_bytes=F.sum(F.length("filter")),
        error_rate=avg("error_rate"),
    )
    metrics = {name: value or 0 for name, value in metrics.items()}
    if metrics["error_rate"] > _WARN_ERROR_RATE:
        logging.getLogger(__name__).warning(
            "%.0f%% of the filter's probes err", 100 * metrics["error_rate"]
        )
    broadcast_filter = docs.sparkSession.sparkContext.broadcast(
        _concat_shards(shards, n_shards, metrics["filter_bytes"])
    )
    return NgramModel(broadcast_filter, order, **metrics)


def _hash_ngrams(
    texts: list[bytes], order: int
) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
    """Return a `(keys, is_valid)` pair for each n-gram length, and the token count of each text.

    `keys` holds the hash of the n-gram ending at each token, and `is_valid` is false where that n-gram crosses a
    text boundary. Unigram keys are odd and all other keys are even.
    """
    joined = b" ".join(texts).lower()
    starts, word_lengths = word_spans(joined)
    text_ends = np.searchsorted(starts, np.cumsum([len(text) + 1 for text in texts]))
    ids, vocab = word_ids(joined, starts, word_lengths)
    tokens = np.insert(xxh3_hashes(vocab)[ids], text_ends, _END_TOKEN_HASH)
    lengths = np.diff(text_ends, prepend=0) + 1
    position = np.arange(len(tokens)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    shift = np.uint64(64 - _KEY_BITS)
    ngrams = [(tokens >> shift | _ONE, position >= 0)]
    for length in range(2, order + 1):
        is_valid = position >= length - 2
        ngrams.append(
            (
                combine_hashes(np.roll(ngrams[-1][0], 1), tokens) * is_valid >> shift
                & ~_ONE,
                is_valid,
            )
        )
    return ngrams, lengths


def _shard_index(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Return each key's shard. Shards are key ranges, so sorted keys are also sorted by shard."""
    return (
        (keys >> np.uint64(_KEY_BITS - 32)) * np.uint64(n_shards) >> np.uint64(32)
    ).view(np.int64)


def _rescale_shard_keys(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Rescale keys from their shard's range to the full 64-bit range."""
    return keys * np.uint64(n_shards << 64 - _KEY_BITS)


def _build_shard(partial_counts: pa.Table, n_shards: int, max_words: int) -> pa.Table:
    keys = unpack_ascending(partial_counts["keys"])[0].view(np.uint64)
    counts = unpack(partial_counts["counts"])[0]
    sort_idx = np.argsort(keys)
    run_starts = run_bounds(keys := keys[sort_idx])[:-1]
    keys = keys[run_starts]
    counts = np.add.reduceat(counts[sort_idx], run_starts)
    words, table, error_rate = build_filter(
        _rescale_shard_keys(keys, n_shards), counts, max_words
    )
    unigram_counts = counts[keys & _ONE == _ONE]
    row = dict(
        shard=partial_counts["shard"][0].as_py(),
        filter=words.tobytes(),
        table=table,
        error_rate=error_rate,
    )
    return pa.Table.from_pylist(
        [row | dict(n_tokens=unigram_counts.sum(), n_distinct=len(unigram_counts))]
    )


def _concat_shards(
    shards: DataFrame, n_shards: int, filter_bytes: int
) -> tuple[np.ndarray, ...]:
    """Concatenate the shard filters and return the 64-bit words with each shard's offset, size and table.

    Missing shards point to the empty filter at the start of the array.
    """
    words = np.zeros(PADDING_WORDS + filter_bytes // 8, np.uint64)
    end = PADDING_WORDS
    starts = np.zeros(n_shards, np.int64)
    sizes = np.full(n_shards, PADDING_WORDS)
    tables = np.zeros(n_shards, np.uint8)
    for row in shards.toLocalIterator(prefetchPartitions=True):
        start, end = end, end + len(row["filter"]) // 8
        starts[row.shard], sizes[row.shard], tables[row.shard] = (
            start,
            end - start,
            row.table,
        )
        words[start:end] = np.frombuffer(row["filter"], np.uint64)
    return words, starts, sizes, tables


def _lookup_levels(
    sharded_filter: tuple[np.ndarray, ...], keys: np.ndarray
) -> np.ndarray:
    words, starts, sizes, tables = sharded_filter
    shard_ids = _shard_index(keys, len(starts))
    return probe_levels(
        words,
        starts[shard_ids],
        sizes[shard_ids],
        tables[shard_ids],
        _rescale_shard_keys(keys, len(starts)),
    )
