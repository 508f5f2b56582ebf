from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from spokeflow.llm import bktree, simhash
from spokeflow.operators.components import connected_components
from tests.llm.corpus import (
    collect_by_id,
    make_clean_rows,
    documents,
    lower_ascii,
    make_edge_case_rows,
    generate_prose,
    words_of,
)


def reference_fingerprint(text: str | None) -> int:
    words = words_of(lower_ascii(text))
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * (hashes >> np.uint64(bit) & np.uint64(1)).sum() > len(hashes)
    )


def reference_components(fingerprints: np.ndarray, labels: np.ndarray) -> np.ndarray:
    adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 4
    while (
        labels != (min_labels := np.where(adjacency, labels, labels.max()).min(1))
    ).any():
        labels = min_labels
    return labels


def make_clustered_values(
    num_clusters: int, samples_per_cluster: int, max_bit_flips: int
) -> np.ndarray:
    rng, values = random.Random(1), set()
    for centre in [rng.getrandbits(64) for _ in range(num_clusters)]:
        for _ in range(samples_per_cluster):
            values.add(
                centre
                ^ sum(
                    1 << bit
                    for bit in rng.sample(range(64), rng.randint(0, max_bit_flips))
                )
            )
    return np.array(sorted(values), np.uint64)


@pytest.mark.parametrize("radius", [0, 4, 30])
def test_bktree_radius_search_matches_brute_force(radius):
    values = make_clustered_values(40, 20, 6)
    roots = np.zeros(len(values), int)
    parents = bktree.build_trees(values, roots)
    edges = list(zip(parents[1:], np.bitwise_count(values ^ values[parents])[1:]))
    assert len(set(edges)) == len(edges)
    actual = sorted(
        pair
        for batch in bktree.search(values, parents, values, roots, radius)
        for pair in zip(*batch)
    )
    assert actual == list(
        zip(*np.nonzero(np.bitwise_count(values[:, None] ^ values) <= radius))
    )


@pytest.mark.parametrize("count", [0, 10**6, 10**11])
def test_four_bit_flips_preserve_at_least_one_bucket_key(count):
    masks = simhash.bucket_masks(count, 4)
    rng = random.Random(0)
    for _ in range(2000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(not mask & flipped_bits for mask in masks)
    assert count / 2 ** min((mask % 2**64).bit_count() for mask in masks) < 128


@pytest.mark.parametrize("shard_size", [1024, 16])
def test_hamming_edge_components_match_brute_force_with_skewed_buckets(
    spark, shard_size
):
    values = np.unique(
        np.concatenate(
            [make_clustered_values(2, 300, 6), make_clustered_values(100, 4, 5)]
        )
    )
    signed = values.view(np.int64)
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in signed.tolist()], "fingerprint long"
    )
    roots = dict(
        connected_components(
            simhash.find_hamming_edges(fingerprints_df, len(values), 4, shard_size)
        ).collect()
    )
    assert [
        roots.get(value, value) for value in signed.tolist()
    ] == reference_components(values, signed).tolist()


def test_near_duplicate_groups_match_brute_force(spark):
    words = generate_prose(random.Random(2), 900).split()
    near_duplicates = [
        (100 + n, " ".join(words[n * 4 :]), None, None) for n in range(30)
    ]
    rows = (
        make_clean_rows(20)
        + near_duplicates
        + [(200, make_clean_rows(1)[0][1].title(), None, None)]
        + make_edge_case_rows()
    )
    fingerprints = np.array(
        [reference_fingerprint(text) for _, text, *_ in rows], np.uint64
    )
    expected = reference_components(fingerprints, np.array([row[0] for row in rows]))
    groups_df = simhash.near_duplicate_groups(documents(spark, rows + rows[:3]))
    actual = collect_by_id(groups_df)
    assert [
        actual[row[0]]["fingerprint"] % 2**64 for row in rows
    ] == fingerprints.tolist()
    assert [actual[row[0]]["component_id"] for row in rows] == expected.tolist()
    assert (
        groups_df.count() == len(rows) + 3
        and actual[200]["component_id"] == 0
        and actual[101]["component_id"] == 100
    )


@pytest.mark.parametrize("count", [0, 4])
def test_drop_near_duplicates_keeps_one_row_per_group(spark, count):
    rows = make_clean_rows(count)
    extra_rows = (
        [(50 + doc_id, *rest) for doc_id, *rest in rows]
        + rows[:2]
        + [(None, "no id", None, None)] * bool(count)
    )
    docs_df = documents(spark, rows + extra_rows)
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert (
        deduplicated_df.columns == docs_df.columns
        and sorted(row[:4] for row in deduplicated_df.collect()) == rows
    )
