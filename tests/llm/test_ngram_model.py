from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from spokeflow.llm import bloom, queries
from spokeflow.llm.ngram_model import fit_ngram_model
from spokeflow.llm.unigrams import with_base_scores
from tests.llm.corpus import (
    HASH_COLLISION_PAIR,
    collect_by_id,
    make_clean_rows,
    documents,
    lower_ascii,
    make_edge_case_rows,
    words_of,
)

END_TOKEN = "\n"
TRAINING_ROWS = make_clean_rows(60) + make_clean_rows(5) + make_edge_case_rows()[:-1]
SCORING_ROWS = (
    make_clean_rows(10)
    + [(100 + row[0], *row[1:]) for row in make_clean_rows(20, seed=1)]
    + make_edge_case_rows()
)


def tokens(text: str | None) -> list[str]:
    return [*words_of(lower_ascii(text)), END_TOKEN]


def exact_log_probability(
    text: str | None, counts: Counter, order: int, denominator: float, prior: float
) -> float:
    sequence, total = [END_TOKEN, *tokens(text)], 0.0
    for end in range(2, len(sequence) + 1):
        probability = (counts[sequence[end - 1],] + 0.5) / denominator
        for length in range(2, min(order, end) + 1):
            ngram = tuple(sequence[end - length : end])
            probability = (counts[ngram] + prior * probability) / (
                counts[ngram[:-1]] + prior
            )
        total += math.log10(probability)
    return total


@pytest.mark.parametrize(("max_words", "most_errors"), [(2**30, 0.03), (1000, 0.55)])
def test_bloom_filter_never_undercounts_and_reports_its_error_rate(
    max_words, most_errors
):
    rng = np.random.default_rng(0)
    keys = rng.integers(0, 2**64, 40_000, np.uint64)
    counts = rng.zipf(2.0, 20_000)
    words, table, error_rate = bloom.build_filter(keys[:20_000], counts, max_words)
    levels = bloom.probe_levels(
        words, *(np.full(len(keys), value) for value in (0, len(words), table)), keys
    )
    true_levels = np.searchsorted(
        bloom.LEVEL_LOWER_BOUNDS, np.append(counts, np.zeros(20_000)), "right"
    )
    assert len(words) <= max_words and (levels >= true_levels).all()
    assert (
        pytest.approx(error_rate, abs=0.01)
        == (levels > true_levels).mean()
        < most_errors
    )
    assert np.abs(
        np.log(bloom.estimate_counts(true_levels[:20_000]) / counts)
    ).max() < math.log(1.25)


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_approximate_exact_count_reference(spark, order):
    counts = Counter()
    for _, text, *_ in TRAINING_ROWS:
        sequence = [END_TOKEN, *tokens(text)]
        for end in range(2, len(sequence) + 1):
            counts.update(
                tuple(sequence[end - length : end])
                for length in range(1, min(order, end) + 1)
            )
    unigram_counts = {
        ngram[0]: count for ngram, count in counts.items() if len(ngram) == 1
    }
    denominator = sum(unigram_counts.values()) + 0.5 * (len(unigram_counts) + 1)

    model = fit_ngram_model(documents(spark, TRAINING_ROWS), order)
    assert (model.n_tokens, model.n_distinct) == (
        sum(unigram_counts.values()),
        len(unigram_counts),
    )
    actual = collect_by_id(
        documents(spark, SCORING_ROWS).select(
            "doc_id", model.log_probability("text", 50).alias("score")
        )
    )
    for doc_id, text, *_ in SCORING_ROWS:
        expected = exact_log_probability(text, counts, order, denominator, 50)
        assert actual[doc_id]["score"] == pytest.approx(expected, rel=0.03, abs=0.5)


def test_undersized_filter_respects_memory_budget_and_score_tolerance(spark):
    docs = documents(spark, TRAINING_ROWS + make_edge_case_rows()[-1:])
    full_model = fit_ngram_model(docs, 3)
    small_model = fit_ngram_model(docs, 3, max_bytes=150_000)
    assert (
        small_model.filter_bytes <= 150_000 < full_model.filter_bytes / 3
        and full_model.error_rate < 0.03 < 0.3 < small_model.error_rate
    )
    scores_df = documents(spark, make_clean_rows(20, seed=1)).select(
        *(m.log_probability("text") for m in (full_model, small_model))
    )
    assert all(
        small_score == pytest.approx(full_score, rel=0.1)
        for full_score, small_score in scores_df.collect()
    )


def test_base_scores_use_exact_counts_and_shuffle_texts_once(spark):
    rows = (
        SCORING_ROWS
        + SCORING_ROWS[:2]
        + [
            (None, "no id end", None, "s1"),
            (-1, f"END {HASH_COLLISION_PAIR[0]}", None, "s1"),
        ]
    )
    counts = Counter(
        (token,)
        for row in rows
        if row[3] in ("s1", "s2", "s3")
        for token in tokens(row[1])
    )
    denominator = counts.total() + 0.5 * (len(counts) + 1)
    docs = documents(spark, rows).withColumn("copy", col("text"))
    scored_df = with_base_scores(docs, col("source") > "s0", block_bytes=50_000)
    assert Counter((row.doc_id, row.copy) for row in scored_df.collect()) == Counter(
        row[:2] for row in rows
    )
    for row in scored_df.collect():
        in_vocabulary = [(token,) in counts for token in tokens(row.copy)]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (
            len(in_vocabulary),
            sum(in_vocabulary),
            counts.total(),
        )
        assert row.base_score == pytest.approx(
            exact_log_probability(row.copy, counts, 1, denominator, 0), rel=1e-9
        )
    assert (
        "ReusedExchange [row"
        in scored_df._jdf.queryExecution().executedPlan().toString()
    )


def test_empty_input_returns_no_base_scores_and_model_scores_zero(spark):
    empty_df = documents(spark, [])
    assert with_base_scores(empty_df, lit(True)).collect() == []
    assert documents(spark, SCORING_ROWS[:1]).select(
        fit_ngram_model(empty_df).log_probability("text")
    ).collect() == [(0,)]


def test_ngram_model_beats_unigram_baseline_on_held_out_documents(spark, sample_dir):
    held_out = (
        queries.document_log_probabilities(spark, sample_dir)
        .filter("held_out")
        .collect()
    )
    assert (
        sum(row.base_score for row in held_out) < sum(row.score for row in held_out) < 0
    )
