"""Language identification by kernel ridge regression with a string kernel.

The kernel is a blended spectrum kernel over binary presence features: the number of character n-grams of lengths
1 to 4 that two texts share, divided by the geometric mean of their n-gram counts. The Nyström method restricts
the regression to a few landmark texts, and a one-vs-rest regression is fitted for each language.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, octet_length, pmod, xxhash64

from spokeflow.llm.texts import BLOCK_BYTES, block_udf, distinct, to_utf8
from spokeflow.operators.ranking import top_n_per_group
from spokeflow.sources.workspace import broadcast_if_small, materialize

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
NGRAM_BITS = 18
MAX_LANDMARKS = 1024

_LETTER = regex.compile(r"\p{L}")
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_MATMUL_BATCH_SIZE = 32
_SCORE_SCALE = 8.0
# Pre-sample each language to about this multiple of the requested examples, to bound the input of the top-N task.
_OVERSAMPLING_FACTOR = 1.25


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier. `weights` is the landmark presence matrix times the coefficients, one row per n-gram hash."""

    languages: list[str]
    weights: np.ndarray

    def predict(self, text: Column | str) -> Column:
        """Return a struct of the predicted `lang` and its `score`, the softmax probability over the regression outputs.

        Null texts and texts without letters get `und` with score 0, as do all texts if the model is empty.
        Ties go to the first language in code point order.
        """
        languages, weights = self.languages, self.weights

        def classify(block: list[bytes]) -> list[tuple[str, float]]:
            texts = _decode_texts(block)
            results = [(UNDETERMINED, 0.0)] * len(texts)
            rows = [
                row
                for row, text in enumerate(texts)
                if languages and _LETTER.search(text)
            ]
            if rows:
                outputs = presence_matmul(
                    [spectrum(texts[row]) for row in rows], weights
                )
                scores = 1 / np.exp(
                    _SCORE_SCALE * (outputs - outputs.max(1, keepdims=True))
                ).sum(1)
                for row, best, score in zip(rows, outputs.argmax(1), scores):
                    results[row] = (languages[best], round(float(score), 5))
            return results

        return block_udf(classify, "struct<lang: string, score: double>")(to_utf8(text))


def fit_language_model(
    docs: DataFrame,
    examples_per_language: int = 1000,
    landmarks: int = 256,
    ridge: float = 0.01,
) -> LanguageModel:
    """Fit a model on `text` and `lang`, sampling up to `examples_per_language` IDs per language by hash.

    Rows with a null `doc_id` or `lang`, or without letters, are ignored. Each example is used once in full and
    once as a short snippet, so that the model also handles short texts. Only the landmarks, which are split evenly
    across languages, and sums of kernel products are collected to the driver.
    """
    id_hash = xxhash64("doc_id")
    labelled = docs.select("doc_id", "lang").dropna()
    with_counts = labelled.join(
        broadcast_if_small(labelled.groupBy("lang").count()), "lang"
    )
    candidates = with_counts.filter(
        pmod(id_hash, "count") < _OVERSAMPLING_FACTOR * examples_per_language + 16
    )
    sampled_ids = top_n_per_group(
        candidates, ["lang"], [id_hash, "doc_id"], examples_per_language, "rank"
    ).select("doc_id")
    examples = materialize(
        docs.select("doc_id", "lang", "text")
        .join(broadcast_if_small(sampled_ids), "doc_id", "left_semi")
        .filter(col("lang").isNotNull() & col("text").rlike(_LETTER.pattern))
        .select("lang", to_utf8("text").alias("text"), id_hash.alias("draw"))
    )
    languages = sorted(
        row.lang for row in examples.select("lang").distinct().take(MAX_LANDMARKS + 1)
    )
    if max(landmarks, len(languages)) > MAX_LANDMARKS:
        raise ValueError(
            f"there can be at most {MAX_LANDMARKS} landmarks, and so as many languages"
        )
    if not languages:
        return LanguageModel([], np.zeros((0, 0), np.float32))

    spectra = _select_landmark_spectra(examples, max(1, landmarks // len(languages)))
    gram, moments = np.hsplit(
        _compute_normal_equations(examples, spectra, languages), [len(spectra)]
    )
    penalty = ridge * LandmarkKernel(spectra)(spectra) + 1e-6 * np.eye(len(spectra))
    weights = np.zeros((2**NGRAM_BITS, len(languages)), np.float32)
    for ngrams, coefficients in zip(spectra, np.linalg.solve(gram + penalty, moments)):
        weights[ngrams] += coefficients / len(ngrams) ** 0.5
    return LanguageModel(languages, weights)


def filter_by_predicted_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Keep rows predicted to be in one of `languages` (default: any) with a score of at least `min_score`.

    All columns are preserved. If `languages` is None and the model is empty, only texts without letters are dropped.
    """
    if languages is None and not model.languages:
        return docs.filter(col("text").rlike(_LETTER.pattern))
    prediction = model.predict(col("text"))
    allowed_languages = model.languages if languages is None else list(languages)
    return docs.filter(
        prediction["lang"].isin(allowed_languages) & (prediction["score"] >= min_score)
    )


def spectrum(text: str) -> np.ndarray:
    """Return the sorted, distinct n-gram hashes of the full text, lowercased and padded with a space at each end."""
    padded, distinct_hashes = f" {text.lower()} ", []
    for start in range(0, len(padded), BLOCK_BYTES):
        chunk = padded[start : start + BLOCK_BYTES + MAX_NGRAM_LENGTH - 1]
        code_points = np.frombuffer(chunk.encode("utf-32-le"), np.uint32)
        hashes = [code_points * _HASH_MULTIPLIER]
        for length in range(1, MAX_NGRAM_LENGTH):
            hashes.append((hashes[-1][:-1] + code_points[length:]) * _HASH_MULTIPLIER)
        distinct_hashes = [
            distinct(
                np.concatenate(
                    [
                        *distinct_hashes,
                        np.concatenate(hashes) >> np.uint32(32 - NGRAM_BITS),
                    ]
                )
            )
        ]
    return distinct_hashes[0]


def presence_matmul(spectra: Sequence[np.ndarray], matrix: np.ndarray) -> np.ndarray:
    """Multiply the texts' L2-normalized presence vectors by `matrix`, using one dense product per batch of texts.

    Each batch uses only the rows of `matrix` for the n-grams it contains.
    """
    products = []
    column_index = np.empty(len(matrix), np.intp)
    for start in range(0, len(spectra), _MATMUL_BATCH_SIZE):
        batch = spectra[start : start + _MATMUL_BATCH_SIZE]
        batch_ngrams = distinct(np.concatenate(batch))
        column_index[batch_ngrams] = np.arange(len(batch_ngrams))
        presence = np.zeros((len(batch), len(batch_ngrams)), np.float32)
        for row, ngrams in zip(presence, batch):
            row[column_index[ngrams]] = len(ngrams) ** -0.5
        products.append(presence @ matrix[batch_ngrams].astype(np.float32, copy=False))
    return np.concatenate(products).astype(np.float64)


class LandmarkKernel:
    """Computes kernel values between text spectra and every landmark."""

    def __init__(self, landmarks: Sequence[np.ndarray]):
        vocabulary = distinct(np.concatenate(landmarks))
        self._row_of = np.full(2**NGRAM_BITS, len(vocabulary), np.uint32)
        self._row_of[vocabulary] = np.arange(len(vocabulary))
        self._present = np.zeros((len(vocabulary) + 1, len(landmarks)), bool)
        for column, ngrams in enumerate(landmarks):
            self._present[self._row_of[ngrams], column] = True
        self._scale = np.array([len(ngrams) for ngrams in landmarks]) ** -0.5

    def __call__(self, spectra: Sequence[np.ndarray]) -> np.ndarray:
        """Return the kernel matrix. Out-of-vocabulary n-grams map to the last presence row, which is all zeros."""
        return (
            presence_matmul([self._row_of[ngrams] for ngrams in spectra], self._present)
            * self._scale
        )


def _select_landmark_spectra(
    examples: DataFrame, per_language: int
) -> list[np.ndarray]:
    """Collect landmark spectra, preferring texts of up to 4000 bytes. The hash width bounds each spectrum's size."""
    order_by = [octet_length("text") > 4000, "draw", "text"]
    spectrum_udf = block_udf(
        lambda block: [spectrum(text).tobytes() for text in _decode_texts(block)],
        "binary",
    )
    rows = (
        top_n_per_group(examples, ["lang"], order_by, per_language, "rank")
        .select(spectrum_udf("text"))
        .collect()
    )
    return [
        np.frombuffer(packed, np.uint32)
        for packed in sorted({bytes(row[0]) for row in rows})
    ]


def _compute_normal_equations(
    examples: DataFrame, spectra: list[np.ndarray], languages: list[str]
) -> np.ndarray:
    """Return [K'K | K'Y], where K is the example-by-landmark kernel matrix and Y holds the one-hot language labels."""
    broadcast_spectra = examples.sparkSession.sparkContext.broadcast(spectra)
    num_rows = len(spectra)
    num_cols = len(spectra) + len(languages)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        landmark_kernel, sums = None, np.zeros((num_rows, num_cols))
        for batch in batches:
            landmark_kernel = landmark_kernel or LandmarkKernel(broadcast_spectra.value)
            texts = _decode_texts(batch["text"].to_pylist())
            snippets = [
                _snippet(text, seed)
                for text, seed in zip(texts, batch["draw"].to_pylist())
            ]
            kernel = landmark_kernel([spectrum(text) for text in texts + snippets])
            targets = np.array(batch["lang"].to_pylist() * 2, object)[
                :, None
            ] == np.array(languages, object)
            sums += kernel.T @ np.hstack([kernel, targets])
        if landmark_kernel:
            yield pa.record_batch(
                {"row": np.arange(num_rows), "sums": [row.tobytes() for row in sums]}
            )

    def merge_partial_sums(rows: pa.Table) -> pa.Table:
        total = sum(
            np.frombuffer(packed) for packed in sorted(rows["sums"].to_pylist())
        )
        return pa.table({"row": rows["row"][:1], "sums": [total.tobytes()]})

    schema = "row long, sums binary"
    num_partitions = examples.sparkSession.sparkContext.defaultParallelism
    partial_sums = examples.repartition(num_partitions, "draw").mapInArrow(
        compute_partial_sums, schema
    )
    totals = sorted(
        partial_sums.groupBy("row").applyInArrow(merge_partial_sums, schema).collect()
    )
    return np.array([np.frombuffer(row.sums) for row in totals])


def _snippet(text: str, seed: int) -> str:
    """Return one to eight consecutive words, with the offset and length determined by `seed`."""
    start = seed % len(text)
    words = text[start : start + 200].split()[1:] or text[:200].split()
    return " ".join(words[: 1 + (seed >> 32) % 8])


def _decode_texts(block: list[bytes]) -> list[str]:
    return [data.decode(errors="replace") for data in block]
