from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from spokeflow.llm import neighbours, queries


def search(spark, rows: list[tuple], k: int = 20, **options) -> dict[int, list[tuple]]:
    schema = "vec_id long, embedding array<float>, score int, shard int"
    vectors_df = neighbours.select_valid_vectors(
        spark.createDataFrame([(*row, 0, 0) for row in rows], schema)
    )
    quantiser = neighbours.fit_quantiser(vectors_df, sample_size=1000)
    return collect_by_query(
        neighbours.find_nearest_neighbours(
            vectors_df.filter("vec_id % 20 = 0"), vectors_df, quantiser, k, **options
        )
    )


def collect_by_query(result_df) -> dict[int, list[tuple]]:
    results = defaultdict(list)
    for row in sorted(result_df.collect()):
        results[row.query_id].append((row.vec_id, row.score))
        assert row.rank == len(results[row.query_id])
    return results


def compute_recall(results: dict[int, list[tuple]], points: np.ndarray) -> float:
    """Return recall@20, asserting that every query has 20 correctly ordered rows with exact scores."""
    assert sorted(results) == list(range(0, len(points), 20))
    hits, points = [], points.astype(float)
    for query_id, rows in results.items():
        scores = points @ points[query_id]
        scores[query_id] = -np.inf
        assert [score for _, score in rows] == pytest.approx(
            [scores[vec_id] for vec_id, _ in rows], rel=1e-12, abs=1e-12
        )
        assert len(rows) == 20 and rows == sorted(
            rows, key=lambda row: (-row[1], row[0])
        )
        candidate_ids = np.flatnonzero(scores >= np.partition(scores, -20)[-20] - 1e-9)
        top_ids = candidate_ids[
            np.argsort(-scores[candidate_ids].round(9), kind="stable")[:20]
        ]
        hits += [vec_id in top_ids for vec_id, _ in rows]
    return np.mean(hits)


@pytest.mark.parametrize("count", [1, 40, 3000])
def test_probing_retrieves_every_code_within_hamming_radius(count):
    codes = np.random.default_rng(0).integers(0, 2**64, count, np.uint64)
    index = neighbours.MultiIndex(codes)
    for radius in (0, 1, 17, 24, 27, 31, 64):
        for code in codes[:5] ^ np.uint64(1):
            expected = np.flatnonzero(np.bitwise_count(codes ^ code) <= radius)
            assert index.within(code, radius).tolist() == expected.tolist()


@pytest.mark.parametrize("kind", ["noise", "uneven lengths", "clusters", "copies"])
def test_recall_against_brute_force(spark, kind):
    rng = np.random.default_rng(1)
    points = rng.standard_normal((3000, 100 if kind == "clusters" else 24))
    if kind == "uneven lengths":
        points *= rng.lognormal(0, 1, (3000, 1))
    if kind == "clusters":
        points += 2 * points[rng.integers(30, size=3000)]
    if kind == "copies":
        points[::3] = points[0]
    points = points.astype(np.float32)
    assert (
        compute_recall(
            search(spark, list(enumerate(points.tolist())), shard_rows=1000), points
        )
        >= 0.9
    )


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_retrieves_high_norm_outliers_in_any_direction(spark, seed):
    rng = np.random.default_rng(seed)
    points = rng.normal(rng.normal(0, 3, (50, 32))[rng.integers(50, size=40_000)])
    points[rng.integers(40_000, size=40)] *= rng.uniform(10, 30, (40, 1))
    vectors_df = spark.createDataFrame(
        pa.table({"vec_id": np.arange(40_000), "vector": list(points)})
    )
    result_df = neighbours.find_nearest_neighbours(
        vectors_df.filter("vec_id % 20 = 0"),
        vectors_df,
        neighbours.fit_quantiser(vectors_df),
        20,
    )
    assert compute_recall(collect_by_query(result_df), points) >= 0.95


def test_excludes_invalid_vectors_and_breaks_ties_by_smaller_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [(20 * n, vector) for n, vector in enumerate(invalid_vectors, 1)] + [
        (None, [1.0, 1.0])
    ]
    rows += [
        (0, [1.0, 2.0]),
        (3, [2.0, 0.0]),
        (2, [0.0, 1.0]),
        (2, [0.0, 1.0]),
        (1, [-1.0]),
        (4, [3.0, 0.0, 9.0]),
    ]
    assert search(spark, rows) == {0: [(4, 3.0), (2, 2.0), (3, 2.0), (1, -1.0)]}
    assert search(spark, []) == search(spark, [(0, [1.0])]) == {}


def test_recall_on_sample_data(spark, large_dir):
    rows = (
        spark.read.parquet(f"{large_dir}/embeddings.parquet")
        .orderBy("vec_id")
        .collect()
    )
    results = collect_by_query(queries.embedding_neighbours(spark, large_dir))
    assert compute_recall(results, np.array([row.embedding for row in rows])) >= 0.95
