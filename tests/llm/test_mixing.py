from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from spokeflow.llm import mixing
from spokeflow.llm.queries import rotating_weights
from tests.llm.corpus import documents, make_edge_case_rows, words_of


def make_skewed_rows() -> list[tuple]:
    """Build rows with skewed sources.

    One source has a third of all rows, one has short texts, one is null, and one is too small for its weight.
    """
    rng = random.Random(0)
    source_specs = {
        "hot": (5000, 80),
        "short": (6000, 20),
        "é": (3000, 60),
        None: (1000, 150),
        "tiny": (10, 30),
    }
    texts = [
        ("w " * rng.randint(1, max_words), source)
        for source, (count, max_words) in source_specs.items()
        for _ in range(count)
    ]
    return [(doc_id, text, None, source) for doc_id, (text, source) in enumerate(texts)]


@pytest.fixture(scope="module")
def plan(spark):
    return (
        mixing.plan_mix(documents(spark, make_skewed_rows()), rotating_weights)
        .toArrow()
        .to_pandas()
    )


def test_excess_is_redistributed_until_no_target_exceeds_its_cap():
    sizes = {"a": 1000, "b": 10, "c": 150, "d": 0, "e": 40}
    targets = mixing.compute_capped_targets(
        sizes, {"a": 1, "b": 2, "c": 1, "d": 5}, 1.0, 3
    )
    assert targets == {"a": 720, "b": 30, "c": 450, "d": 0, "e": 0}


def test_sources_reach_their_targets(plan):
    sources = plan.groupby("source", dropna=False).agg(
        {"target": "first", "taken": "sum", "size": "sum"}
    )
    assert sources.target.sum() == pytest.approx(plan["size"].sum())
    assert sources.target["tiny"] == 3 * sources["size"]["tiny"]
    assert sources.target["short"] == pytest.approx(2 * sources.target["hot"])
    assert np.abs(sources.taken - sources.target).max() <= 20
    assert (np.abs(plan.copies - plan.rate) < 1).all() and plan.copies.max() == 3


def test_exponentially_tilted_rates_reduce_length_bias(plan):
    log_length = np.log1p(plan["size"])
    uniform_mean = np.average(
        log_length, weights=plan["size"] * plan.target / plan.source_size
    )
    tilted_mean = np.average(log_length, weights=plan["size"] * plan.rate)
    original_mean = np.average(log_length, weights=plan["size"])
    assert abs(tilted_mean - original_mean) < 0.2 * abs(uniform_mean - original_mean)
    uncapped = plan[(plan.rate < 3) & (plan["size"] > 5)]
    slopes = [
        np.polyfit(np.log1p(rows["size"]), np.log(rows.rate), 1)[0]
        for _, rows in uncapped.groupby("source")
    ]
    assert len(slopes) == 3 and np.ptp(slopes) < 1e-3 < slopes[0]


def test_rates_match_bisection_reference(plan):
    """Bisection applies because both functions are monotonic.

    The penalised balance increases with the slope, and a source's word count increases with its intercept.
    """

    def find_root(func) -> float:
        low, high = -20.0, 20.0
        for _ in range(35):
            low, high = (
                ((low + high) / 2, high)
                if func((low + high) / 2) < 0
                else (low, (low + high) / 2)
            )
        return high

    strata = plan.groupby(["source", "size"], dropna=False, as_index=False)
    strata = strata.agg(
        words=("size", "sum"), target=("target", "first"), rate=("rate", "first")
    )
    word_counts, feature, targets = (
        strata.words.to_numpy(),
        np.log1p(strata["size"].to_numpy()),
        strata.target.to_numpy(),
    )
    feature -= np.average(feature, weights=word_counts)
    feature /= np.average(feature**2, weights=word_counts) ** 0.5
    source_indices = [
        np.flatnonzero(strata.source.fillna("") == name)
        for name in strata.source.fillna("").unique()
    ]

    def compute_rates(slope: float) -> np.ndarray:
        rates = np.exp(slope * feature)
        for idx in source_indices:
            intercept = find_root(
                lambda intercept: word_counts[idx]
                @ np.minimum(rates[idx] * np.exp(intercept), 3)
                - targets[idx[0]]
            )
            rates[idx] = np.minimum(rates[idx] * np.exp(intercept), 3)
        return rates

    slope = find_root(
        lambda slope: np.average(compute_rates(slope) * feature, weights=word_counts)
        + 0.01 * slope
    )
    assert strata.rate.to_numpy() == pytest.approx(compute_rates(slope), abs=1e-4)


def test_raises_when_rates_do_not_converge(spark, monkeypatch):
    monkeypatch.setattr(mixing, "_MAX_STEPS", 1)
    with pytest.raises(mixing.ConvergenceError):
        mixing.plan_mix(documents(spark, make_skewed_rows()), rotating_weights)


def test_word_counts_match_plan_with_duplicate_ids(spark):
    docs = documents(
        spark,
        [(doc_id % 7 or None, *rest) for doc_id, *rest in make_skewed_rows()[::20]],
    )
    plan_df = mixing.plan_mix(docs, rotating_weights)
    actual, expected = Counter(), Counter()
    for row in mixing.apply_mix(docs, plan_df).collect():
        actual[row.source] += len(words_of(row.text))
    for row in plan_df.collect():
        expected[row.source] += row.taken
    assert actual == expected


def test_plan_is_independent_of_row_order_and_partitioning(spark, plan):
    rerun_rows = mixing.plan_mix(
        documents(spark, make_skewed_rows()[::-1]).repartition(7), rotating_weights
    ).collect()
    assert {row.doc_id: row.copies for row in rerun_rows} == dict(
        zip(plan.doc_id, plan.copies)
    )


@pytest.mark.parametrize("traits", [mixing.log_length, lambda size: []])
def test_handles_edge_case_rows(spark, traits):
    rows = (
        make_edge_case_rows()
        + [(1, "a b c", None, "x")] * 2
        + [(None, "d e", None, "x"), (2, "", None, "empty")]
    )
    docs = documents(spark, rows)
    plan_df = mixing.plan_mix(docs, rotating_weights, traits=traits)
    sizes = Counter((doc_id, len(words_of(text))) for doc_id, text, *_ in rows)
    assert Counter((row.doc_id, row.size) for row in plan_df.collect()) == sizes
    mixed_df = mixing.apply_mix(docs, plan_df)
    copies = Counter(row.doc_id for row in mixed_df.collect())
    assert mixed_df.columns == docs.columns
    assert (
        copies[1],
        copies[None],
        copies[2],
        copies[rows[0][0]],
        copies[make_edge_case_rows()[-1][0]],
    ) == (6, 3, 0, 0, 1)


@pytest.mark.parametrize("rows", [[], [(1, None, None, None)]])
def test_corpus_without_words_produces_empty_mix(spark, rows):
    docs = documents(spark, rows)
    plan_df = mixing.plan_mix(docs, rotating_weights)
    assert [(row.target, row.taken) for row in plan_df.collect()] == [(0, 0)] * len(
        rows
    )
    assert mixing.apply_mix(docs, plan_df).count() == 0
