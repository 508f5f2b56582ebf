"""Nearest neighbour search by inner product, using multi-index hashing (Norouzi, Punjani and Fleet 2012).

Vectors are encoded as 64-bit codes using a rotation learned by iterative quantisation. Each code is split into
substrings, with one hash table per substring. By the pigeonhole principle, two codes within a Hamming radius are
within a fraction of that radius in at least one substring, so probing the tables retrieves every such code. The
candidates are then reranked using the original vectors.

A code captures only direction, and a vector with a large norm can score highest even at a wide angle. Vectors are
therefore bucketed by norm, and each bucket is searched up to the widest angle at which one of its vectors could
still beat the current top results.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from spokeflow.llm.texts import concat_ranges
from spokeflow.operators.ranking import top_n_per_group

CODE_BITS = 64

_ROTATION_STEPS = 25
_CALIBRATION_QUERIES = 256
_ANGLE_STEPS = 180
_MIN_PAIRS = 200
# The initial radius targets this multiple of the requested rows, then grows by at most _EXPANSION_FACTOR bits per step.
_INITIAL_CANDIDATE_FACTOR = 4
_EXPANSION_FACTOR = 8
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class BinaryQuantiser:
    """Encodes a vector by normalising it, subtracting `centre`, applying `rotation` and taking the sign bits.

    `radii` maps each angle bin to the Hamming radius to search. `shares` maps each radius to the fraction of all
    pairs within it. Without them, every search is exhaustive.
    """

    centre: np.ndarray
    rotation: np.ndarray
    radii: np.ndarray | None = None
    shares: np.ndarray | None = None

    def radius_for_cosine(self, cosine: float) -> int:
        if self.radii is None or not cosine > -1:
            return CODE_BITS
        return int(self.radii[_quantise_angles(cosine)])

    def radius_for_share(self, fraction: float) -> int:
        return (
            CODE_BITS
            if self.shares is None
            else min(int(np.searchsorted(self.shares, fraction)), CODE_BITS)
        )

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Return a 64-bit code per vector, ignoring dimensions beyond those the rotation was fitted on."""
        signs = (
            _l2_normalise(vectors)[:, : len(self.centre)] - self.centre
        ) @ self.rotation > 0
        return np.packbits(signs, axis=1).view(np.uint64).ravel()


class MultiIndex:
    """Substring hash tables over a shard's codes. Each substring is about log2(number of codes) bits long."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        n_tables = math.ceil(CODE_BITS / min(16, max(4, len(codes).bit_length())))
        bit_offsets = [CODE_BITS * i // n_tables for i in range(n_tables + 1)]
        self._tables = []
        for shift, end in zip(bit_offsets, bit_offsets[1:]):
            size = 1 << (end - shift)
            keys = (codes >> np.uint64(shift) & np.uint64(size - 1)).astype(np.intp)
            counts = np.bincount(keys, minlength=size)
            xor_masks = np.argsort(np.bitwise_count(np.arange(size)), kind="stable")
            self._tables.append(
                (shift, xor_masks, np.argsort(keys), np.cumsum(counts) - counts, counts)
            )

    def within(self, code: np.uint64, radius: int) -> np.ndarray:
        """Return the sorted indices of all codes within Hamming distance `radius` of `code`."""
        if radius >= CODE_BITS:
            return np.arange(len(self.codes))
        base_radius, remainder = divmod(radius, len(self._tables))
        is_candidate = np.zeros(len(self.codes), bool)
        for table_idx, (shift, xor_masks, rows, starts, counts) in enumerate(
            self._tables
        ):
            table_radius = base_radius if table_idx <= remainder else base_radius - 1
            n_probes = sum(
                math.comb(len(xor_masks).bit_length() - 1, bits)
                for bits in range(table_radius + 1)
            )
            keys = xor_masks[:n_probes] ^ (int(code) >> shift & len(xor_masks) - 1)
            is_candidate[rows[concat_ranges(starts[keys], counts[keys])]] = True
        candidates = np.flatnonzero(is_candidate)
        return candidates[np.bitwise_count(self.codes[candidates] ^ code) <= radius]


def select_valid_vectors(
    df: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """Select `vec_id` and `vector`, dropping null ids and vectors that are null, all zero or not entirely finite."""
    vector = col("vector")
    is_finite = forall(
        vector, lambda value: coalesce(F.abs(value) < math.inf, lit(False))
    )
    renamed = df.select(
        col(id_column).cast("long").alias("vec_id"), col(vector_column).alias("vector")
    )
    return renamed.filter(
        col("vec_id").isNotNull() & is_finite & exists(vector, lambda value: value != 0)
    )


def fit_quantiser(
    vectors: DataFrame, recall: float = 0.95, sample_size: int = 8192
) -> BinaryQuantiser:
    """Fit the rotation and search radii on at most `sample_size` vectors, sampled by a hash of the id.

    Each angle's radius covers the fraction `recall` of the sampled pairs at that angle. Norms are ignored, so the
    sample does not need to include the rare high-norm vectors.
    """
    # Pre-filter so that each task does not send a full-size sample of its own.
    prefiltered = vectors.filter(
        pmod(xxhash64("vec_id"), lit(max(vectors.count(), 1))) < 1.25 * sample_size + 16
    )
    sample = (
        prefiltered.orderBy(xxhash64("vec_id"), "vec_id")
        .limit(sample_size)
        .select("vector")
        .toArrow()
    )
    points = _to_padded_matrix(sample["vector"].combine_chunks(), 1)
    centre = _l2_normalise(points).mean(0) if len(points) else np.zeros(1)
    centred = _l2_normalise(points) - centre
    rotation = np.random.default_rng(0).standard_normal((len(centre), CODE_BITS))
    for _ in range(_ROTATION_STEPS):
        u, _, vt = np.linalg.svd(
            centred.T @ np.sign(centred @ rotation), full_matrices=False
        )
        rotation = u @ vt
    quantiser = BinaryQuantiser(centre, rotation)
    if len(points) < _CALIBRATION_QUERIES:
        return quantiser
    return BinaryQuantiser(
        centre,
        rotation,
        *_calibrate_radii(_l2_normalise(points), quantiser.encode(points), recall),
    )


def find_nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    quantiser: BinaryQuantiser,
    k: int,
    shard_rows: int = 16_384,
) -> DataFrame:
    """Return `query_id`, `rank`, `vec_id` and `score` for each query's approximate top `k`, excluding its own id.

    Both inputs must come from `select_valid_vectors`. Each vector is shuffled, encoded and indexed once, in a shard
    of about `shard_rows` rows, and the queries are replicated to every shard. Each query gets `k` rows unless fewer
    exist. `score` is the exact inner product in double precision, and ties are broken by the smaller id. Shorter
    vectors are zero-padded, and duplicate ids keep their highest score.
    """
    n_shards = math.ceil(vectors.count() / shard_rows) or 1
    shard_id = pmod(xxhash64("vec_id"), lit(n_shards))
    all_shard_ids = explode(sequence(lit(0), lit(n_shards - 1)))
    candidates = (
        vectors.select(
            "vec_id",
            "vector",
            lit(False).alias("is_query"),
            shard_id.cast("int").alias("shard"),
        )
        .union(queries.select("vec_id", "vector", lit(True), all_shard_ids))
        .repartitionById(n_shards, "shard")
        .sortWithinPartitions("is_query")
        .mapInArrow(
            lambda batches: _search_shard(batches, quantiser, k),
            "query_id long, vec_id long, score double",
        )
    )
    deduplicated = candidates.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    ranked = top_n_per_group(
        deduplicated, ["query_id"], [desc("score"), "vec_id"], k, "rank"
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


def _calibrate_radii(
    unit_vectors: np.ndarray, codes: np.ndarray, recall: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the Hamming radius for each angle bin and the fraction of pairs within each radius.

    A bin with too few pairs falls back to the radius of the next wider angle that has enough.
    """
    off_diagonal = ~np.eye(_CALIBRATION_QUERIES, len(codes), dtype=bool)
    angle_bins = _quantise_angles(unit_vectors[:_CALIBRATION_QUERIES] @ unit_vectors.T)[
        off_diagonal
    ]
    distances = np.bitwise_count(codes[:_CALIBRATION_QUERIES, None] ^ codes)[
        off_diagonal
    ]
    histogram = np.bincount(
        angle_bins * (CODE_BITS + 1) + distances,
        minlength=(_ANGLE_STEPS + 1) * (CODE_BITS + 1),
    )
    cumulative = histogram.reshape(-1, CODE_BITS + 1).cumsum(1)
    valid_bins = np.flatnonzero(cumulative[:, -1] >= _MIN_PAIRS)
    radii = np.append(
        np.maximum.accumulate(
            (cumulative < recall * cumulative[:, -1:]).sum(1)[valid_bins]
        ),
        CODE_BITS,
    )
    return radii[
        np.searchsorted(valid_bins, np.arange(len(cumulative)))
    ], cumulative.sum(0) / len(angle_bins)


def _quantise_angles(cosines: np.ndarray | float) -> np.ndarray:
    return (np.arccos(np.clip(cosines, -1, 1)) * _ANGLE_STEPS / math.pi).astype(np.intp)


def _search_shard(
    batches: Iterator[pa.RecordBatch], quantiser: BinaryQuantiser, k: int
) -> Iterator[pa.RecordBatch]:
    """Index one shard and run the queries against it. The shard's vectors must precede the queries in `batches`."""
    vector_batches, shard = [], None
    for batch in batches:
        n_vectors = batch["is_query"].false_count
        vector_batches += [batch[:n_vectors]] if n_vectors else []
        if vector_batches and n_vectors < len(batch):
            shard = shard or _Shard(
                pa.Table.from_batches(vector_batches).combine_chunks().to_batches()[0],
                quantiser,
                k,
            )
            yield shard.search(batch[n_vectors:])


class _Shard:
    """Vectors bucketed by norm, largest first. Each bucket spans at most a factor of two and has its own index."""

    def __init__(self, batch: pa.RecordBatch, quantiser: BinaryQuantiser, k: int):
        self.coder = quantiser
        self.ids = batch["vec_id"].to_numpy()
        self.points = _to_padded_matrix(batch["vector"], len(quantiser.centre))
        self.wanted = k + len(self.ids) - len(np.unique(self.ids))
        norms = _lengths(self.points)
        codes = quantiser.encode(self.points)
        buckets = np.floor(np.log2(norms.max()) - np.log2(norms))
        bucket_rows = [
            np.flatnonzero(buckets == bucket) for bucket in np.unique(buckets)
        ]
        self.bands = [
            (rows, norms[rows].min(), norms[rows].max(), MultiIndex(codes[rows]))
            for rows in bucket_rows
        ]

    def search(self, queries: pa.RecordBatch) -> pa.RecordBatch:
        points = _to_padded_matrix(queries["vector"], self.points.shape[1])
        results = map(
            self._nearest,
            queries["vec_id"].to_numpy(),
            points,
            _lengths(points),
            self.coder.encode(points),
        )
        return pa.record_batch(
            [np.concatenate(column) for column in zip(*results)], schema=_RESULT_SCHEMA
        )

    def _nearest(
        self, query_id: int, query: np.ndarray, query_norm: float, code: np.uint64
    ) -> tuple[np.ndarray, ...]:
        rows = np.zeros(0, np.intp)
        scores = np.zeros(0)
        threshold = -math.inf
        seen = self.ids == query_id
        for bucket_rows, min_norm, max_norm, index in self.bands:
            radius = -1
            radius_limit = self.coder.radius_for_share(
                _INITIAL_CANDIDATE_FACTOR * self.wanted / len(bucket_rows)
            )
            while (
                min_cosine := min(threshold / min_norm, threshold / max_norm)
                / query_norm
            ) < 1 + 1e-9:
                if (
                    required_radius := self.coder.radius_for_cosine(min_cosine)
                ) <= radius:
                    break
                radius = min(required_radius, radius_limit)
                radius_limit = radius_limit + _EXPANSION_FACTOR
                candidates = bucket_rows[index.within(code, radius)]
                candidates = candidates[~seen[candidates]]
                seen[candidates] = True
                # Unlike matmul, einsum sums every row in the same order, so identical vectors get identical scores.
                products = np.einsum(
                    "ij,j->i", self.points[candidates], query[: self.points.shape[1]]
                )
                rows = np.append(rows, candidates)
                scores = np.append(scores, products)
                if len(rows) >= self.wanted:
                    threshold = np.partition(scores, -self.wanted)[-self.wanted]
                    rows = rows[scores >= threshold]
                    scores = scores[scores >= threshold]
        top_idx = np.lexsort((self.ids[rows], -scores))[: self.wanted]
        return np.full(len(top_idx), query_id), self.ids[rows[top_idx]], scores[top_idx]


def _to_padded_matrix(lists: pa.ListArray, min_width: int) -> np.ndarray:
    lengths = lists.value_lengths().to_numpy()
    matrix = np.zeros((len(lists), lengths.max(initial=min_width)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy()
    return matrix


def _lengths(vectors: np.ndarray) -> np.ndarray:
    max_abs = np.abs(vectors).max(1)
    return max_abs * np.linalg.norm(vectors / max_abs[:, None], axis=1)


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / _lengths(vectors)[:, None]
