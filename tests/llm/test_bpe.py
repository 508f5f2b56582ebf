from __future__ import annotations

import random
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from spokeflow.llm.bpe import BytePairCodec, unpack_ids
from spokeflow.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from spokeflow.llm.tokenizing import read_tokenizer_json, resolve_tokenizer_path
from spokeflow.llm.transducer import (
    StreamingDecoder,
    StreamingEncoder,
    Vocabulary,
    compute_lookahead_bound,
)
from tests.llm.corpus import make_clean_rows, documents, make_edge_case_rows

FRAGMENTS = [
    *"al1 '\n\t!<é 漢😀\x1c՘Ɤ",
    "'ll",
    "'re",
    "     ",
    "!!!!!'",
    "ingest",
    "<|endoftext|>",
    "<|end",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(resolve_tokenizer_path(BYTE_TOKENIZER))


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary(read_tokenizer_json(resolve_tokenizer_path(BYTE_TOKENIZER)))


def encode_in_chunks(vocabulary, text: str, chunk_size: int) -> tuple[list[int], int]:
    """Encode `text` in chunks of `chunk_size` characters and return the token ids and peak buffer size."""
    encoder = StreamingEncoder(vocabulary)
    packed_chunks = []
    peak_buffer_size = 0
    for start in range(0, len(text), chunk_size):
        packed_chunks.append(encoder.feed(text[start : start + chunk_size]))
        peak_buffer_size = max(peak_buffer_size, encoder.held)
    return (
        np.frombuffer(
            b"".join(packed_chunks) + encoder.feed("", last=True), "<u4"
        ).tolist(),
        peak_buffer_size,
    )


@settings(max_examples=1500, deadline=None, database=None)
@given(
    st.lists(st.sampled_from(FRAGMENTS), min_size=8).map("".join) | st.text(),
    st.sampled_from([1, 2, 3, 7, 1000]),
)
def test_encoding_matches_reference_for_any_chunk_size(
    library, vocabulary, text, chunk_size
):
    assert (
        encode_in_chunks(vocabulary, text, chunk_size)[0]
        == library.encode(text, add_special_tokens=False).ids
    )


@pytest.mark.parametrize(
    "alphabet", ["a", "etaoinsr", " ", " \n", "0123456789", "-=*'", "ÃÂ漢"]
)
@pytest.mark.parametrize("step", [97, 10**6])
def test_encodes_long_pretoken_in_constant_memory(library, vocabulary, alphabet, step):
    text = "".join(random.Random(0).choices(alphabet, k=30_000)) + "s end"
    ids, peak_buffer_size = encode_in_chunks(vocabulary, text, step)
    assert ids == library.encode(text, add_special_tokens=False).ids
    assert peak_buffer_size < 11 * vocabulary.lookahead


@pytest.mark.parametrize("seed", range(20))
def test_lookahead_bound_holds_for_any_merge_list(seed):
    rng = random.Random(seed)
    token_bytes = [b"a", b"b", b"c"]
    merges = []
    while len(merges) < 5:
        left, right = rng.randrange(len(token_bytes)), rng.randrange(len(token_bytes))
        if token_bytes[left] + token_bytes[right] not in token_bytes:
            merges.append((left, right, len(token_bytes)))
            token_bytes.append(token_bytes[left] + token_bytes[right])
    lookahead = compute_lookahead_bound(merges, token_bytes)

    def get_token_boundaries(symbols: tuple[int, ...]) -> set[tuple[int, int]]:
        tokens = list(symbols)
        for left, right, merged in merges:
            index = 0
            while index < len(tokens) - 1:
                if tokens[index : index + 2] == [left, right]:
                    tokens[index : index + 2] = [merged]
                index += 1
        return set(
            zip(
                np.cumsum([len(token_bytes[token]) for token in tokens]).tolist(),
                tokens,
            )
        )

    for prefix in [tuple(rng.choices(range(3), k=lookahead + 4)) for _ in range(60)]:
        stable_boundaries = {
            (end, token)
            for end, token in get_token_boundaries(prefix)
            if end <= len(prefix) - lookahead
        }
        assert all(
            stable_boundaries <= get_token_boundaries(prefix + suffix)
            for suffix in product(range(3), repeat=3)
        )


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.integers(0, 255) | st.integers(0, 50_300)))
def test_incremental_decoding_matches_reference(library, vocabulary, ids):
    decoder, text = StreamingDecoder(vocabulary), ""
    for token in ids:
        text += decoder.feed(token.to_bytes(4, "little"))
        assert len(decoder.unfinished) <= 3
    assert text + decoder.feed(b"", last=True) == library.decode(
        ids, skip_special_tokens=False
    )


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError):
        Vocabulary(read_tokenizer_json(resolve_tokenizer_path(WORD_TOKENIZER)))


@pytest.mark.parametrize(
    "rows",
    [[], make_clean_rows(10) + make_clean_rows(2) + make_edge_case_rows()],
    ids=["empty", "odd"],
)
def test_columns_round_trip(spark, library, rows):
    codec = BytePairCodec(spark, resolve_tokenizer_path(BYTE_TOKENIZER))
    encoded_df = documents(spark, rows).withColumns(
        {"ids": codec.encode("text"), "both": codec.round_trip("text")}
    )
    ids_match_expr = col("both.ids") == col("ids")
    actual_rows = encoded_df.select(
        "text", unpack_ids("ids"), codec.decode("ids"), "both.decoded", ids_match_expr
    ).collect()
    assert len(actual_rows) == len(rows)
    for text, ids, decoded, round_trip_text, ids_match in actual_rows:
        assert (
            ids == library.encode(text or "", add_special_tokens=False).ids
            and ids_match
        )
        assert decoded == round_trip_text == (text or "")
