from __future__ import annotations

import random

import numpy as np
import pytest

from spokeflow.llm import language, queries
from tests.llm.corpus import (
    collect_by_id,
    make_clean_rows,
    documents,
    make_edge_case_rows,
    generate_prose,
)


@pytest.fixture(scope="module")
def model(spark):
    rows = make_clean_rows(90)
    return language.fit_language_model(
        documents(
            spark, rows + rows[:5] + make_edge_case_rows() + [(None, "ka", "zz", None)]
        )
    )


def collect_predictions(spark, model, rows) -> dict:
    predictions_df = documents(spark, rows).select(
        "doc_id", model.predict("text").alias("found")
    )
    return collect_by_id(predictions_df.select("doc_id", "found.*"))


def test_kernel_matches_ngram_cosine_similarity():
    texts = ["kari tomi", "Tomi nasu kari", "ловаст", "a"]
    ngram_sets = [
        {
            f" {t.lower()} "[i : i + n]
            for n in range(1, 5)
            for i in range(len(t) + 3 - n)
        }
        for t in texts
    ]
    expected = [
        [len(a & b) / (len(a) * len(b)) ** 0.5 for b in ngram_sets[:3]]
        for a in ngram_sets
    ]
    spectra = [language.spectrum(text) for text in texts]
    assert language.LandmarkKernel(spectra[:3])(spectra) == pytest.approx(
        np.array(expected), abs=1e-6
    )


def test_fit_matches_reference_kernel_ridge_regression_on_landmarks(spark, monkeypatch):
    rows = make_clean_rows(12, words=(5, 30))
    monkeypatch.setattr(language, "_snippet", lambda text, draw: text[:9])
    model = language.fit_language_model(documents(spark, rows), ridge=0.5)

    def compute_kernel(texts: list[str]) -> np.ndarray:
        text_ngrams, landmark_ngrams = (
            [set(language.spectrum(text)) for text in batch]
            for batch in (texts, [row[1] for row in rows])
        )
        return np.array(
            [
                [len(a & b) / (len(a) * len(b)) ** 0.5 for b in landmark_ngrams]
                for a in text_ngrams
            ]
        )

    train_kernel = compute_kernel(
        [row[1] for row in rows] + [row[1][:9] for row in rows]
    )
    targets = np.array(
        [[row[2] == lang for lang in model.languages] for row in rows * 2]
    )
    coefficients = np.linalg.solve(
        train_kernel.T @ train_kernel + 0.5 * train_kernel[:12],
        train_kernel.T @ targets,
    )
    test_texts = [row[1] for row in make_clean_rows(6, seed=1)]
    actual = language.presence_matmul(
        list(map(language.spectrum, test_texts)), model.weights
    )
    assert actual == pytest.approx(compute_kernel(test_texts) @ coefficients, abs=1e-4)


def test_tie_resolves_to_first_language(spark):
    uniform_model = language.LanguageModel(
        ["aa", "bb"], np.ones((2**language.NGRAM_BITS, 2), np.float32)
    )
    assert collect_predictions(spark, uniform_model, [(1, "kari", None, None)])[
        1
    ] == dict(doc_id=1, lang="aa", score=0.5)


def test_spectrum_does_not_truncate_long_text():
    assert set(language.spectrum("ab" * 2**20 + "xyz")) == set(
        language.spectrum("ab" * 4 + "xyz")
    )


def test_identifies_unseen_short_texts(spark, model):
    rows = make_clean_rows(60, seed=1, words=(2, 40))
    predictions = collect_predictions(spark, model, rows)
    assert model.languages == ["aa", "bb", "cc"]
    assert [predictions[doc_id]["lang"] for doc_id, *_ in rows] == [
        lang for _, _, lang, _ in rows
    ]


def test_texts_without_letters_are_undetermined(spark, model):
    predictions = [
        row
        for _, row in sorted(
            collect_predictions(spark, model, make_edge_case_rows()).items()
        )
    ]
    assert [(row["lang"], row["score"]) for row in predictions[:4]] == [("und", 0)] * 4
    assert all(
        row["lang"] in model.languages and 0 < row["score"] <= 1
        for row in predictions[4:]
    )
    assert predictions[-1]["lang"] == "aa"


def test_filter_selects_requested_languages_and_preserves_columns(spark, model):
    docs = documents(spark, make_clean_rows(9, seed=2) + make_edge_case_rows()[:4])
    assert language.filter_by_predicted_language(docs, model).columns == docs.columns
    assert sorted(
        collect_by_id(language.filter_by_predicted_language(docs, model))
    ) == list(range(9))
    assert sorted(
        collect_by_id(language.filter_by_predicted_language(docs, model, ["bb"]))
    ) == [1, 4, 7]


@pytest.mark.parametrize("rows", [[], [(1, "kari", None, None), (2, None, "aa", None)]])
def test_predicts_undetermined_without_training_examples(spark, rows):
    model = language.fit_language_model(documents(spark, rows))
    assert (
        collect_predictions(
            spark, model, [(1, generate_prose(random.Random(0), 30), "aa", None)]
        )[1]["lang"]
        == "und"
    )
    assert list(
        collect_by_id(
            language.filter_by_predicted_language(
                documents(spark, make_edge_case_rows()[:5]), model
            )
        )
    ) == [make_edge_case_rows()[4][0]]


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    predictions_df = queries.document_languages(spark, sample_dir).join(
        queries.read_documents(spark, sample_dir), "doc_id"
    )
    held_out = predictions_df.filter("held_out").select("lang", "lang_pred").collect()
    assert (
        len(held_out) > 200
        and np.mean([row.lang == row.lang_pred for row in held_out]) >= 0.98
    )
