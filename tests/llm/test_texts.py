from __future__ import annotations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from spokeflow.llm.texts import (
    BLOCK_BYTES,
    split_into_blocks,
    word_hashes,
    iter_word_chunks,
    word_spans,
)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [
                b"a",
                b"b",
                b"\0",
                b"a" * 7,
                b"a" * 16,
                b" ",
                b"\x0b",
                b"\x1c",
                b"\xc3\xa9",
            ]
        )
    )
)
def test_word_hashes_match_iff_words_are_equal(parts):
    text = b"".join(parts)
    words, (starts, lengths) = text.split(), word_spans(text)
    hashes = word_hashes(text, starts, lengths).tolist()
    assert [
        text[start : start + length] for start, length in zip(starts, lengths)
    ] == words
    assert len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes)))


def test_chunks_split_on_word_boundaries():
    text = b"some words\n" * (BLOCK_BYTES // 4) + b"x" * 2 * BLOCK_BYTES + b" end"
    chunks = list(iter_word_chunks(text))
    assert (
        len(chunks) > 2 and [word for chunk in chunks for word in chunk] == text.split()
    )


def test_blocks_respect_size_limit_except_for_oversized_items():
    sizes = np.array([0, 3, 2, 9, 0, 5, 1])
    assert [sizes[block].tolist() for block in split_into_blocks(sizes, 5)] == [
        [0, 3, 2],
        [9],
        [0, 5],
        [1],
    ]
