"""A quality classifier using attention-based multiple-instance learning (Ilse, Tomczak and Welling 2018).

A document is a bag of passages, and only the bag is labelled. One layer encodes each passage from its surface
features and the mean of its learned word embeddings. Gated attention pools the passages into a weighted mean, which
a logistic output layer scores. This lets the model learn that one bad passage makes a long document low quality,
which averaging over the whole text would hide.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, xxhash64

from spokeflow.llm.examples import sample_labelled_texts
from spokeflow.llm.passages import (
    NUM_FEATURES,
    PASSAGE_DTYPE,
    WORD_BUCKETS,
    extract_passages,
)
from spokeflow.llm.texts import block_udf, to_utf8

Weights = dict[str, np.ndarray]

_EMBEDDING_DIM = 4
_ENCODING_DIM = 32
_ATTENTION_DIM = 16
_BATCH_SIZE = 64
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 1e-4
_MIN_FEATURE_SCALE = 0.05


@dataclass(frozen=True)
class AttentionModel:
    """A trained attention classifier. Input features are standardised as `(features - centre) / spread`."""

    centre: np.ndarray
    spread: np.ndarray
    weights: Weights

    def score(self, text: Column | str) -> Column:
        """Return a struct of `score`, the probability of label 1, and `attention`, the weight of each passage.

        Null or empty text is scored as one empty passage. Each text is scored without chunking, which takes about
        20 times its size in memory.
        """
        mean = self.centre
        scale = self.spread
        weights = self.weights

        def classify(block: list[bytes]) -> list[tuple[float, np.ndarray]]:
            features, word_ids, bag_sizes = _collate_bags(
                [extract_passages(text) for text in block]
            )
            scores, activations = forward(
                weights, (features - mean) / scale, word_ids, bag_sizes
            )
            attention = np.split(
                activations["attention"].astype(np.float32), np.cumsum(bag_sizes)[:-1]
            )
            return list(zip(scores.round(9).tolist(), attention))

        return block_udf(classify, "score double, attention array<float>")(
            to_utf8(text)
        )


def fit_attention_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = 12_000,
    max_passages: int = 300_000,
    num_steps: int = 1500,
) -> AttentionModel:
    """Fit a model for `label_col` on a hash sample of up to `max_examples` full texts and `max_passages` passages.

    Passages are featurised in Spark and collected to the driver at 228 bytes each. With no labels, every score is 0.5.
    """
    featurise_udf = block_udf(
        lambda block: [extract_passages(text).tobytes() for text in block], "binary"
    )
    sort_keys = [xxhash64("doc_id"), "bag"]
    num_passages = length("bag") / PASSAGE_DTYPE.itemsize
    examples = (
        sample_labelled_texts(docs, labels, label_col, max_examples)
        .select("doc_id", "label", featurise_udf(to_utf8("text")).alias("bag"))
        .orderBy(*sort_keys)
        .limit(max_examples)
        .withColumn(
            "so_far",
            F.sum(num_passages).over(
                Window.orderBy(*sort_keys).rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .filter(col("so_far") <= max_passages)
        .toArrow()
        .sort_by("so_far")
    )
    bags = [np.frombuffer(bag, PASSAGE_DTYPE) for bag in examples["bag"].to_pylist()]
    return train(bags, examples["label"].to_numpy(), num_steps)


def train(bags: list[np.ndarray], labels: np.ndarray, num_steps: int) -> AttentionModel:
    """Minimise log loss with Adam, using fixed-seed mini-batches and a learning rate that decays linearly to 0."""
    rng = np.random.default_rng(0)
    weights = init_weights(NUM_FEATURES, rng)
    if not bags:
        return AttentionModel(np.zeros(NUM_FEATURES), np.ones(NUM_FEATURES), weights)
    all_features = _collate_bags(bags)[0]
    mean = all_features.mean(0, dtype=float)
    scale = np.maximum(all_features.std(0, dtype=float), _MIN_FEATURE_SCALE)
    first_moment, second_moment = (
        {name: np.zeros_like(param) for name, param in weights.items()}
        for _ in range(2)
    )
    for step in range(1, num_steps + 1):
        batch_indices = rng.integers(len(bags), size=_BATCH_SIZE)
        features, word_ids, bag_sizes = _collate_bags([bags[i] for i in batch_indices])
        grads = compute_gradients(
            weights,
            (features - mean) / scale,
            word_ids,
            bag_sizes,
            labels[batch_indices],
        )
        step_size = (
            _LEARNING_RATE
            * (1 - step / (num_steps + 1))
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for name, param in weights.items():
            grad = grads[name] + _WEIGHT_DECAY * param
            first_moment[name] += 0.1 * (grad - first_moment[name])
            second_moment[name] += 0.001 * (grad**2 - second_moment[name])
            param -= (
                step_size * first_moment[name] / (np.sqrt(second_moment[name]) + 1e-8)
            )
    return AttentionModel(mean, scale, weights)


def init_weights(num_features: int, rng: np.random.Generator) -> Weights:
    def init_layer(*shape: int) -> np.ndarray:
        return rng.standard_normal(shape) / np.sqrt(shape[0])

    return {
        "embeddings": np.zeros((_EMBEDDING_DIM, WORD_BUCKETS)),
        "encoder": init_layer(num_features + _EMBEDDING_DIM, _ENCODING_DIM),
        "encoder_bias": np.zeros(_ENCODING_DIM),
        "signal": init_layer(_ENCODING_DIM, _ATTENTION_DIM),
        "gate": init_layer(_ENCODING_DIM, _ATTENTION_DIM),
        "relevance": init_layer(_ATTENTION_DIM),
        "output": np.zeros(_ENCODING_DIM),
        "output_bias": np.zeros(1),
    }


def forward(
    weights: Weights, features: np.ndarray, word_ids: np.ndarray, bag_sizes: np.ndarray
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Return the bag scores and intermediate activations, given the concatenated passages of all bags."""
    bag_offsets = np.cumsum(bag_sizes) - bag_sizes
    inputs = np.column_stack(
        [
            features,
            *(
                dim_weights.take(word_ids).mean(1)
                for dim_weights in weights["embeddings"]
            ),
        ]
    )
    encoded = np.tanh(inputs @ weights["encoder"] + weights["encoder_bias"])
    signal = np.tanh(encoded @ weights["signal"])
    gate = _sigmoid(encoded @ weights["gate"])
    attention_logits = (signal * gate) @ weights["relevance"]
    attention = np.exp(
        attention_logits
        - np.repeat(np.maximum.reduceat(attention_logits, bag_offsets), bag_sizes)
    )
    attention /= np.repeat(np.add.reduceat(attention, bag_offsets), bag_sizes)
    pooled = np.add.reduceat(attention[:, None] * encoded, bag_offsets)
    activations = dict(
        inputs=inputs,
        encoded=encoded,
        signal=signal,
        gate=gate,
        attention=attention,
        pooled=pooled,
    )
    return _sigmoid(pooled @ weights["output"] + weights["output_bias"]), activations


def compute_gradients(
    weights: Weights,
    features: np.ndarray,
    word_ids: np.ndarray,
    bag_sizes: np.ndarray,
    labels: np.ndarray,
) -> Weights:
    """Return the gradients of the bags' mean log loss with respect to each weight array."""
    scores, activations = forward(weights, features, word_ids, bag_sizes)
    inputs, encoded, signal, gate, attention, pooled = activations.values()
    error = (scores - labels) / len(bag_sizes)
    weighted_error = np.repeat(error, bag_sizes) * attention
    d_attention_logits = weighted_error * (
        encoded @ weights["output"] - np.repeat(pooled @ weights["output"], bag_sizes)
    )
    d_gated = np.outer(d_attention_logits, weights["relevance"])
    d_signal = d_gated * gate * (1 - signal**2)
    d_gate = d_gated * signal * gate * (1 - gate)
    d_encoded = (
        np.outer(weighted_error, weights["output"])
        + d_signal @ weights["signal"].T
        + d_gate @ weights["gate"].T
    )
    d_preactivation = d_encoded * (1 - encoded**2)
    d_words = np.repeat(
        weights["encoder"][-_EMBEDDING_DIM:] @ d_preactivation.T / word_ids.shape[1],
        word_ids.shape[1],
        axis=1,
    )
    return {
        "embeddings": np.array(
            [
                np.bincount(word_ids.ravel(), dim_grads, WORD_BUCKETS)
                for dim_grads in d_words
            ]
        ),
        "encoder": inputs.T @ d_preactivation,
        "encoder_bias": d_preactivation.sum(0),
        "signal": encoded.T @ d_signal,
        "gate": encoded.T @ d_gate,
        "relevance": d_attention_logits @ (signal * gate),
        "output": error @ pooled,
        "output_bias": error.sum(keepdims=True),
    }


def _collate_bags(bags: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated features and word ids of all passages, and the size of each bag."""
    passages = np.frombuffer(b"".join(bag.tobytes() for bag in bags), PASSAGE_DTYPE)
    return (
        passages["features"],
        passages["words"].astype(np.intp),
        np.array([len(bag) for bag in bags]),
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
