"""Test the learned quality rules and the attention classifier."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from spokeflow.llm import attention, quality_rules, queries
from spokeflow.llm.decision_lists import first_matching_rule, learn_rules
from spokeflow.llm.passages import NUM_FEATURES, extract_passages
from tests.llm.corpus import (
    collect_by_id,
    make_clean_rows,
    documents,
    generate_junk,
    make_labels,
    make_edge_case_rows,
    generate_prose,
    words_of,
)

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
EDGE_CASE_LABELS = [(None, 0), (1, None), (2, 7), (3, 1), (3, 1), (77_777, 0)]


def reference_counts(text: str | None) -> list[int]:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return [
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    ]


def make_labelled_corpus(seed: int, corrupt_text) -> tuple[list[tuple], list[tuple]]:
    """Return rows and quality labels, with every fifth document corrupted and labelled 0."""
    rng, rows = random.Random(seed), make_clean_rows(200, seed, (100, 900))
    rows = [
        (n, corrupt_text(rng, text) if n % 5 == 0 else text, *rest)
        for n, text, *rest in rows
    ]
    return rows, [(n, int(n % 5 > 0)) for n in range(200)]


def test_statistics_match_brute_force(spark):
    passage, filler = (
        generate_prose(random.Random(seed), count) for seed, count in ((1, 15), (2, 70))
    )
    texts = [
        f"{passage} {filler} {passage}",
        f"{passage} {filler[:-9]} {passage}",
        "a " * 8,
        "a " * 9,
        "a " * 20,
    ]
    rows = (
        make_clean_rows(10)
        + make_edge_case_rows()
        + [(100 + n, text, None, None) for n, text in enumerate(texts)]
    )
    actual = collect_by_id(quality_rules.evaluate_quality(documents(spark, rows), []))
    for doc_id, text, *_ in rows:
        row, expected = actual[doc_id], reference_counts(text)
        assert [row[name] for name in COUNT_COLUMNS] == expected
        assert (
            row["base_failed"]
            == (expected[0] < 20 or 100 * expected[4] > 30 * expected[0])
            != row["kept"]
        )
    assert actual[100]["kept"] and not actual[101]["kept"]


def test_conjunctions_are_recovered_from_noisy_labels_and_run_in_spark(spark):
    rng = np.random.default_rng(0)
    features = dict(zip("abcd", rng.random((4, 4000))))
    true_labels = (features["a"] > 0.7) & (features["b"] <= 0.4) | (features["c"] > 0.9)
    rules = learn_rules(features, true_labels ^ (rng.random(4000) < 0.02))
    assert {
        frozenset(condition.feature for condition in rule.conditions) >= {"a", "b"}
        for rule in rules
    } == {True, False}
    features_df = spark.createDataFrame(
        np.column_stack(list(features.values())).tolist(), list(features)
    )
    matches = [
        row[0]
        for row in features_df.select(
            first_matching_rule(rules, {name: col(name) for name in features})
        ).collect()
    ]
    assert (np.not_equal(matches, None) == true_labels).mean() > 0.98
    examples = [dict(zip(features, values)) for values in zip(*features.values())]
    assert matches == [
        next((str(rule) for rule in rules if rule.holds(example)), None)
        for example in examples
    ]


def test_prefers_first_of_equally_predictive_features():
    values = np.random.default_rng(0).random(500)
    rules = learn_rules({"z": values, "a": values}, values > 0.8)
    assert {condition.feature for rule in rules for condition in rule.conditions} == {
        "z"
    }


def test_rules_reject_unseen_junk_and_keep_clean_text_of_any_length(spark):
    (train_rows, train_labels), (test_rows, test_labels) = (
        make_labelled_corpus(seed, lambda rng, _: generate_junk(rng, 80))
        for seed in (1, 2)
    )
    rules = quality_rules.fit_quality_rules(
        documents(spark, train_rows + train_rows[:9]),
        make_labels(spark, train_labels + EDGE_CASE_LABELS),
    )
    docs = documents(spark, test_rows + make_edge_case_rows())
    filtered_df = quality_rules.filter_by_quality_rules(docs, rules)
    assert filtered_df.columns == docs.columns
    assert sorted(collect_by_id(filtered_df)) == [
        doc_id for doc_id, is_clean in test_labels if is_clean
    ] + [make_edge_case_rows()[-1][0]]


@pytest.mark.parametrize(
    ("count", "marks"), [(0, []), (5, []), (5, [(0, 1), (1, 1)]), (5, [(0, 0), (1, 0)])]
)
def test_empty_or_single_class_labels_produce_no_rules(spark, count, marks):
    assert (
        quality_rules.fit_quality_rules(
            documents(spark, make_clean_rows(count)), make_labels(spark, marks)
        )
        == []
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    sizes = np.array([1, 4, 2])
    labels = np.array([1, 0, 1])
    inputs = rng.standard_normal((7, 5)), rng.integers(9, size=(7, 3))
    weights = {
        name: rng.standard_normal(w.shape) / 2
        for name, w in attention.init_weights(5, rng).items()
    }

    def compute_loss(name: str, delta: np.ndarray) -> float:
        scores, _ = attention.forward(
            weights | {name: weights[name] + delta}, *inputs, sizes
        )
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for name, gradient in attention.compute_gradients(
        weights, *inputs, sizes, labels
    ).items():
        delta = 1e-6 * rng.standard_normal(gradient.shape)
        assert (
            compute_loss(name, delta) - compute_loss(name, -delta)
        ) / 2 == pytest.approx((gradient * delta).sum(), rel=1e-4)


def test_passages_cover_the_whole_text():
    for _, text, *_ in make_edge_case_rows():
        passages = extract_passages((text or "").encode())
        features = passages["features"]
        assert np.count_nonzero(passages["words"]) == len(words_of(text))
        assert (
            features.shape == (max(1, -(-len(words_of(text)) // 64)), NUM_FEATURES)
            and np.isfinite(features).all()
        )
        assert round(float((features[:, -1].astype(float) ** 2).sum() * 64)) == len(
            words_of(text)
        )


def test_attention_focuses_on_trailing_junk_passage(spark):
    def append_junk(rng, text):
        return f"{text} {generate_junk(rng, 50)}"

    (train_rows, train_labels), (test_rows, test_labels) = (
        make_labelled_corpus(seed, append_junk) for seed in (1, 2)
    )
    model = attention.fit_attention_model(
        documents(spark, train_rows + train_rows[:9]),
        make_labels(spark, train_labels + EDGE_CASE_LABELS),
    )
    scored_df = documents(spark, test_rows + make_edge_case_rows()).select(
        "doc_id", model.score("text").alias("found")
    )
    predictions = collect_by_id(scored_df.select("doc_id", "found.*"))
    assert [int(predictions[doc_id]["score"] >= 0.5) for doc_id, _ in test_labels] == [
        is_clean for _, is_clean in test_labels
    ]
    assert (
        np.mean(
            [
                sum(predictions[doc_id]["attention"][-2:])
                for doc_id, is_clean in test_labels
                if not is_clean
            ]
        )
        > 0.8
    )
    assert all(
        0 <= row["score"] <= 1 and sum(row["attention"]) == pytest.approx(1)
        for row in predictions.values()
    )


def test_distinguishes_classes_that_differ_only_in_vocabulary(spark):
    def make_corpus(seed: int) -> list[tuple]:
        rng = random.Random(seed)
        swap_table = str.maketrans("krtmns", "rkmtsn")
        return [
            (
                n,
                generate_prose(rng, 200).translate({} if n % 2 else swap_table),
                None,
                None,
            )
            for n in range(200)
        ]

    model = attention.fit_attention_model(
        documents(spark, make_corpus(1)),
        make_labels(spark, [(n, n % 2) for n in range(200)]),
    )
    scores = (
        documents(spark, make_corpus(2))
        .select("doc_id", model.score("text")["score"])
        .collect()
    )
    assert all((score >= 0.5) == doc_id % 2 for doc_id, score in scores)


@pytest.mark.parametrize("count", [0, 3])
def test_scores_default_to_one_half_without_labels(spark, count):
    docs = documents(spark, make_clean_rows(count))
    model = attention.fit_attention_model(docs, make_labels(spark, []))
    assert [row[0] for row in docs.select(model.score("text")["score"]).collect()] == [
        0.5
    ] * count


def test_classifier_and_rule_accuracy_on_sample_data(spark, sample_dir):
    labels_df = queries.read_labels(spark, sample_dir)
    classifier_results = (
        queries.quality_scores(spark, sample_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    assert np.mean([row.predicted == row.quality for row in classifier_results]) >= 0.97
    rule_results = (
        queries.quality_verdicts(spark, sample_dir)
        .filter("NOT base_failed")
        .join(labels_df, "doc_id")
        .collect()
    )
    assert np.mean([row.kept == row.quality for row in rule_results]) >= 0.99
