"""Test the FM-index, phrase counts and phrase ranking against brute-force reference implementations."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spokeflow.llm.collocations import mine_collocations, rank_phrases
from spokeflow.llm.fm_index import BidirectionalIndex
from spokeflow.llm.packing import pack, pack_ascending, unpack, unpack_ascending
from spokeflow.llm.phrase_counts import count_frequent_phrases
from tests.llm.corpus import (
    make_clean_rows,
    documents,
    lower_ascii,
    make_edge_case_rows,
    words_of,
)


def reference_counts(rows: list[tuple], max_words: int = 5) -> Counter:
    counts = Counter()
    for _, text, lang, _ in rows:
        lang = "und" if lang is None else lang
        for words in map(words_of, re.split(r"[.,;:!?\x0A-\x0D]", lower_ascii(text))):
            counts[lang, ""] += len(words)
            for size in range(1, max_words + 1):
                counts.update(
                    (lang, " ".join(words[i : i + size]))
                    for i in range(len(words) - size + 1)
                )
    return counts


def reference_ranking(
    counts: Counter, min_count: int, limit: int, covered_percent: int
) -> list[tuple]:
    candidates = {
        key: count
        for key, count in counts.items()
        if " " in key[1] and count >= min_count
    }
    scored = []
    for (lang, phrase), freq in candidates.items():
        containing_counts = [
            n
            for (other_lang, other), n in candidates.items()
            if other_lang == lang and f" {phrase} " in f" {other} "
        ]
        if (
            sum(100 * count >= covered_percent * freq for count in containing_counts)
            == 1
        ):
            words, total = phrase.split(" "), counts[lang, ""]
            splits = [
                [counts[lang, " ".join(part)] for part in (words[:k], words[k:])]
                for k in range(1, len(words))
            ]
            left, right = min(
                splits, key=lambda split: 1000 * freq * total // (split[0] * split[1])
            )
            scored.append(
                (
                    lang,
                    phrase,
                    freq,
                    left,
                    right,
                    total,
                    1000 * freq * total // (left * right),
                )
            )
    ranks, ranked = Counter(), []
    for lang, *rest in sorted(
        scored, key=lambda row: (row[0], -row[6], -row[2], row[1].encode())
    ):
        ranks[lang] += 1
        ranked.append((lang, ranks[lang], *rest))
    return [row for row in ranked if row[1] <= limit]


def make_phrase_rows() -> list[tuple]:
    rng = random.Random(3)
    phrases = [
        "New York",
        "of the",
        "a a a a a a",
        "É b",
        "\uffff z",
        "😀 z",
        "1 2 3 4 5 6",
        "x\ty",
        "it",
    ]
    texts = [
        "".join(rng.choice(phrases) + rng.choice("    ,.\n\r!") for _ in range(30))
        for _ in range(60)
    ]
    return [
        (i % 50, text, rng.choice(["aa", "", "und", None]), None)
        for i, text in enumerate(texts)
    ]


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.lists(st.integers(0, 2**62), min_size=1, max_size=5), max_size=5))
def test_pack_unpack_round_trip(runs):
    values = np.array([n for run in runs for n in sorted(run)], np.int64)
    bounds = np.cumsum([0, *map(len, runs)])
    for encode, decode in ((pack, unpack), (pack_ascending, unpack_ascending)):
        assert [part.tolist() for part in decode(encode(values, bounds))] == [
            values.tolist(),
            bounds.tolist(),
        ]
        assert decode(encode(values, bounds)[1:])[0].tolist() == [
            n for run in runs[1:] for n in sorted(run)
        ]


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=60),
    st.lists(st.booleans(), min_size=1, max_size=6),
)
def test_index_counts_all_patterns_extended_in_either_direction(
    text, extend_left_flags
):
    index = BidirectionalIndex(np.array(text, np.int32), len(extend_left_flags))
    patterns, sequences = index.empty_pattern(), [()]
    for size, is_left in enumerate(extend_left_flags, 1):
        parents, symbols, patterns = (
            index.extend_left if is_left else index.extend_right
        )(patterns)
        sequences = [
            (s, *sequences[p]) if is_left else (*sequences[p], s)
            for p, s in zip(parents, symbols.tolist())
        ]
        expected = Counter(tuple((text * 7)[i : i + size]) for i in range(len(text)))
        assert sorted(zip(sequences, patterns.counts.tolist())) == sorted(
            expected.items()
        )


def test_counts_are_exact_across_shards_and_edge_case_rows(spark):
    rows = make_phrase_rows() + make_clean_rows(150) + make_edge_case_rows()
    counts_df = count_frequent_phrases(
        documents(spark, rows), min_count=4, max_words=5, shard_bytes=20_000
    )
    assert sorted(counts_df.collect()) == sorted(
        (*key, n) for key, n in reference_counts(rows).items() if n >= 4
    )


@pytest.mark.parametrize(("limit", "covered_percent"), [(2000, 100), (7, 60)])
def test_collocations_match_reference_ranking(spark, limit, covered_percent):
    rows = make_phrase_rows()
    actual = sorted(
        mine_collocations(
            documents(spark, rows), 3, 5, limit, covered_percent
        ).collect()
    )
    counts = reference_counts(rows)
    assert [row[:8] for row in actual] == reference_ranking(
        counts, 3, limit, covered_percent
    )
    suffix_counts = Counter(
        (lang, phrase.partition(" ")[2])
        for (lang, phrase), n in counts.items()
        if n >= 3
    )
    assert [row.left_extensions for row in actual] == [
        suffix_counts[row.lang, row.phrase] for row in actual
    ]


def test_scores_are_exact_beyond_64_bits(spark):
    freq = 10**13 + 7
    left = 3 * 10**13 + 1
    right = 2 * 10**13 + 3
    total = 10**15 - 1
    counts = [
        ("aa", "x y", freq),
        ("aa", "x", left),
        ("aa", "y", right),
        ("aa", "", total),
    ]
    (row,) = rank_phrases(
        spark.createDataFrame(counts, ["lang", "phrase", "count"]), 10
    ).collect()
    assert row.score == 1000 * freq * total // (left * right)


@pytest.mark.parametrize(
    "rows", [[], make_edge_case_rows()[:3]], ids=["no rows", "no words"]
)
def test_corpus_without_words_returns_no_rows(spark, rows):
    assert mine_collocations(documents(spark, rows), min_count=1).collect() == []
