"""Interpretable quality filtering: two base rules, followed by a decision list learned from labelled documents."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit, xxhash64

from spokeflow.llm.decision_lists import Rule, first_matching_rule, learn_rules
from spokeflow.llm.examples import sample_labelled_texts
from spokeflow.llm.texts import (
    BLOCK_BYTES,
    WHITE_SPACE,
    block_udf,
    combine_hashes,
    is_duplicated,
    to_utf8,
    ngram_ids,
    word_hashes,
    word_ids,
    word_spans,
)

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8

# Byte values counted by each statistic. UTF-8 continuation bytes are excluded so each character counts once.
_BYTE_CLASSES = {
    "word_chars": set(range(256)) - set(range(0x80, 0xC0)) - set(WHITE_SPACE),
    "n_symbols": set(b"#*$%&|<>"),
    "n_capitals": set(range(ord("A"), ord("Z") + 1)),
    "n_digits": set(b"0123456789"),
    "n_stops": set(b".!?"),
}
_BYTE_CLASS_MATRIX = np.array(
    [[byte in members for byte in range(256)] for members in _BYTE_CLASSES.values()],
    np.int64,
)
STATISTICS = ["n_words", "n_repeat_words", "n_lines", "n_dup_lines", *_BYTE_CLASSES]


def text_statistics(text: Column | str) -> Column:
    """Return a struct of the `STATISTICS` counts for a text. All counts are 0 for null or empty text.

    Lines are split on line feeds and blank lines are ignored; `n_dup_lines` counts lines that duplicate an earlier
    one. `n_repeat_words` counts the words covered by any 8-word window that occurs more than once. Each text is
    processed whole, which needs about 15 times its size in memory.
    """
    schema = ", ".join(f"{name} long" for name in STATISTICS)
    return block_udf(lambda batch: [_count(text) for text in batch], schema)(
        to_utf8(text)
    )


def build_quality_features(statistics: Column) -> dict[str, Column]:
    """Build the features that rules can test. All are length-independent ratios, so rules apply to any text."""

    def ratio(numerator: str, denominator: str) -> Column:
        return statistics[numerator] / greatest(statistics[denominator], lit(1))

    return {
        "symbols_per_word": ratio("n_symbols", "n_words"),
        "repeat_word_share": ratio("n_repeat_words", "n_words"),
        "dup_line_share": ratio("n_dup_lines", "n_lines"),
        "capital_share": ratio("n_capitals", "word_chars"),
        "digit_share": ratio("n_digits", "word_chars"),
        "mean_word_length": ratio("word_chars", "n_words"),
        "stops_per_word": ratio("n_stops", "n_words"),
        "words_per_line": ratio("n_words", "n_lines"),
    }


def fit_quality_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = 30_000
) -> list[Rule]:
    """Learn rules that reject documents whose `labels.quality` is 0, using at most `max_examples` documents.

    Returns no rules if the labels are empty or contain only one class.
    """
    examples = sample_labelled_texts(docs, labels, "quality", max_examples)
    with_statistics = examples.select(
        "doc_id", "label", text_statistics("text").alias("statistics")
    )
    features = build_quality_features(col("statistics"))
    table = (
        with_statistics.select(
            "doc_id",
            "label",
            *(column.alias(name) for name, column in features.items()),
        )
        .orderBy(xxhash64("doc_id"), *features)
        .limit(max_examples)
        .toArrow()
    )
    return learn_rules(
        {name: table[name].to_numpy() for name in features},
        table["label"].to_numpy() == 0,
    )


def evaluate_quality(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """Return `doc_id`, the statistics, `base_failed`, `kept` and `rule` (the first learned rule to reject the text).

    A text fails the base rules if it is null, has fewer than 20 words, or has over 30% of them in repeated windows.
    """
    statistics = col("statistics")
    return docs.select("doc_id", text_statistics("text").alias("statistics")).select(
        "doc_id",
        "statistics.*",
        _fails_base_rules(statistics).alias("base_failed"),
        _passes_all_rules(statistics, rules).alias("kept"),
        first_matching_rule(rules, build_quality_features(statistics)).alias("rule"),
    )


def filter_by_quality_rules(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """Return the rows that `evaluate_quality` marks as kept, with all their columns. Requires no shuffle."""
    return docs.filter(_passes_all_rules(text_statistics("text"), rules))


def _fails_base_rules(statistics: Column) -> Column:
    n_words = statistics["n_words"]
    return (n_words < MIN_WORDS) | (
        100 * statistics["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
    )


def _passes_all_rules(statistics: Column, rules: list[Rule]) -> Column:
    return (
        ~_fails_base_rules(statistics)
        & first_matching_rule(rules, build_quality_features(statistics)).isNull()
    )


def _count(text: bytes) -> tuple[int, ...]:
    spans = word_spans(text)
    lines = [line for line in text.split(b"\n") if line.strip()]
    data = np.frombuffer(text, np.uint8)
    histogram = np.zeros(256, np.int64)
    for start in range(0, len(data), BLOCK_BYTES):
        histogram += np.bincount(data[start : start + BLOCK_BYTES], minlength=256)
    n_repeat_words = 0
    n_dup_lines = len(lines) - len(set(lines))
    # Use hashes as a fast pre-check, and compare the actual words only if they indicate a repeat.
    if in_repeated_window(word_hashes(text, *spans)).any():
        n_repeat_words = int(
            _window_coverage_mask(
                is_duplicated(ngram_ids(word_ids(text, *spans)[0], REPEAT_WINDOW))
            ).sum()
        )
    return (
        len(spans[0]),
        n_repeat_words,
        len(lines),
        n_dup_lines,
        *(_BYTE_CLASS_MATRIX @ histogram).tolist(),
    )


def in_repeated_window(hashes: np.ndarray) -> np.ndarray:
    """Given a text's word hashes, return a mask of the words covered by a window that occurs more than once."""
    window_hashes, width = hashes, 1
    while width < REPEAT_WINDOW:
        window_hashes = combine_hashes(window_hashes[:-width], window_hashes[width:])
        width = 2 * width
    is_repeated = is_duplicated(window_hashes)
    return (
        _window_coverage_mask(is_repeated)
        if is_repeated.any()
        else np.zeros(len(hashes), bool)
    )


def _window_coverage_mask(window_mask: np.ndarray) -> np.ndarray:
    return np.convolve(window_mask, np.ones(REPEAT_WINDOW, bool))
