"""Test odd sketches, spanning forests and near-duplicate clusters against all-pairs comparison."""

from __future__ import annotations

import random
from collections.abc import Iterable
from itertools import combinations

import numpy as np
import pytest

from spokeflow.llm import odd_sketches
from spokeflow.llm.forests import build_spanning_edges
from spokeflow.llm.minhash import cluster_near_duplicates
from spokeflow.llm.rare_shingles import split_by_rare_shingles
from tests.llm.corpus import (
    make_clean_rows,
    documents,
    lower_ascii,
    make_edge_case_rows,
    generate_prose,
    words_of,
)


def shingle_set(text: str | None) -> set[tuple]:
    words = words_of(lower_ascii(text))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}


def reference_components(num_nodes: int, edges: Iterable[tuple[int, int]]) -> list[int]:
    """Return the smallest node ID in each node's connected component."""
    labels = list(range(num_nodes))
    for a, b in edges:
        if labels[a] != labels[b]:
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return labels


def make_numbered_text(start: int, stop: int) -> str:
    return " ".join(f"w{number}" for number in range(start, stop))


def reference_similar_pairs(texts: list[str]) -> list[tuple[int, int]]:
    shingles = list(map(shingle_set, texts))
    pairs = combinations(range(len(shingles)), 2)
    return [
        (a, b)
        for a, b in pairs
        if 185 * len(shingles[a] & shingles[b])
        >= 85 * (len(shingles[a]) + len(shingles[b]))
    ]


def make_templated_texts(count: int) -> list[str]:
    """Build texts with a shared template and distinct bodies.

    Some have a near-duplicate, and the shortest are near-duplicates of the template itself.
    """
    bodies = [
        make_numbered_text(1000 * i, 1000 * i + 16 + i % 7) for i in range(1, count + 1)
    ]
    return [
        f"{make_numbered_text(0, 106)} {body}"
        for body in ["", *bodies, *(f"{body} more" for body in bodies[::10])]
    ]


def test_estimates_are_unbiased_and_threshold_pairs_pass_sketch_and_band_checks():
    texts = [
        make_numbered_text(1000 * pair, 1000 * pair + size + 4).encode()
        for pair in range(300)
        for size in (170, 200)
    ]
    minhashes = odd_sketches.compute_minhashes(odd_sketches.build_shingles(texts, 5))
    estimates = odd_sketches.estimate_similarities(
        list(map(bytes, odd_sketches.build_odd_sketches(minhashes)))
    )
    similar_estimates = estimates.diagonal(1)[::2]
    unrelated_estimates = estimates.diagonal(2)
    assert (
        similar_estimates.mean() == pytest.approx(0.85, abs=0.005)
        and similar_estimates.std() < 0.027
    )
    assert (
        unrelated_estimates.max()
        < odd_sketches.min_similarity_estimate(0.85)
        < similar_estimates.min()
    )
    keys = odd_sketches.band_keys(minhashes, odd_sketches.choose_rows_per_band(0.85))
    assert (keys[::2] == keys[1::2]).any(axis=1).all() and not (
        keys[:-2] == keys[2:]
    ).any()


def test_clusters_match_all_pairs_reference(spark):
    rng = random.Random(5)
    base_words = generate_prose(rng, 150).split()
    variants = [
        [f"e{n}" if rng.random() < n / 4000 else word for word in base_words]
        for n in range(90)
    ]
    texts = [" ".join(words) for words in variants] + [
        make_numbered_text(6 * step, 6 * step + 100) for step in range(25)
    ]
    texts += [
        make_numbered_text(1000, 1104),
        make_numbered_text(1000, 1089),
        make_numbered_text(2000, 2104),
        make_numbered_text(2000, 2088),
    ]
    texts += [
        "Two words",
        "two\twords ",
        "two words more",
        "É",
        "é",
        "",
        " ",
        "a " * 5,
        "a " * 50,
        "a " * 4,
    ]
    rows = (
        [(5000 - i, text, None, None) for i, text in enumerate(texts)]
        + make_clean_rows(40)
        + make_edge_case_rows()
    )
    rows += [
        (20_000, rows[-1][1] + " more", None, None),
        rows[0],
        (rows[0][0], "same id", None, None),
    ]
    rows += [(None, "two words", None, None), (None, "no id at all", None, None)]
    shingles = [shingle_set(row[1]) for row in rows]
    sizes = list(map(len, shingles))
    overlaps = {
        (a, b): len(shingles[a] & shingles[b])
        for a, b in combinations(range(len(rows)), 2)
    }
    labels = reference_components(
        len(rows),
        [
            (a, b)
            for (a, b), n in overlaps.items()
            if n and 185 * n >= 85 * (sizes[a] + sizes[b])
        ],
    )
    expected = []
    for row, size, label in zip(rows, sizes, labels):
        min_id = min(
            {
                other[0]
                for other, other_label in zip(rows, labels)
                if other_label == label
            }
            - {None},
            default=None,
        )
        expected.append((row[0], size, min_id, row[0] is not None and row[0] == min_id))
    actual = cluster_near_duplicates(
        documents(spark, rows), min_percent=85, part_size=8
    ).collect()
    assert sorted(map(tuple, actual), key=repr) == sorted(expected, key=repr)


def test_large_similar_group_takes_linear_work_in_small_batches(spark):
    rows_compared = spark.sparkContext.accumulator(0)

    def match_all(values) -> np.ndarray:
        rows_compared.add(len(values) if len(values) < 200 else 10**9)
        return np.ones((len(values),) * 2, bool)

    edges_df = build_spanning_edges(
        spark.range(3000).selectExpr("0L AS group", "id AS node", "id AS value"),
        match_all,
        50,
    )
    assert set(reference_components(3000, edges_df.collect())) == {0}
    assert rows_compared.value < 3 * 3000


def test_large_dissimilar_group_uses_fallback_after_linear_work(spark):
    rows_compared = spark.sparkContext.accumulator(0)

    def match_equal(values) -> np.ndarray:
        rows_compared.add(len(values))
        return np.equal.outer(values.to_numpy(), values.to_numpy())

    members_df = spark.range(3000).selectExpr(
        "0L AS group", "id AS node", "id - id % 2 AS value"
    )
    edges_df = build_spanning_edges(
        members_df,
        match_equal,
        50,
        fallback=lambda df: df.selectExpr("node AS a", "value AS b"),
    )
    assert reference_components(3000, edges_df.collect()) == [
        node - node % 2 for node in range(3000)
    ]
    assert rows_compared.value < 3 * 3000


def test_rare_shingles_separate_texts_that_share_only_a_template(spark):
    texts = make_templated_texts(300)
    rows = [(-1, node, text.encode()) for node, text in enumerate(texts)]
    members_df = spark.createDataFrame(rows, "group long, node long, value binary")
    groups = (
        split_by_rare_shingles(members_df, 5, 85, 32).select("node", "group").collect()
    )
    assert reference_components(len(texts), groups) == reference_components(
        len(texts), reference_similar_pairs(texts)
    )
    assert dict(groups)[1] == 0


def test_templated_text_clusters_match_all_pairs_reference(spark):
    texts = make_templated_texts(300)
    rows = [(doc_id, text, None, None) for doc_id, text in enumerate(texts)]
    actual = (
        cluster_near_duplicates(documents(spark, rows), min_percent=85, part_size=8)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.component_id for row in actual] == reference_components(
        len(texts), reference_similar_pairs(texts)
    )


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []
