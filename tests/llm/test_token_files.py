from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from spokeflow.llm import rans
from spokeflow.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from spokeflow.llm.token_files import read_token_files, write_token_files
from spokeflow.llm.tokenizing import (
    CachingTokenizer,
    read_tokenizer_json,
    resolve_tokenizer_path,
)
from tests.llm.corpus import make_clean_rows, documents, make_edge_case_rows

TEXT_FRAGMENTS = [
    *"aZ1 ,.'\n\t!é́ ̌漢😀Σ\x00",
    "'s",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "ing",
]


def generate_zipf_symbols(count: int) -> np.ndarray:
    return (np.random.default_rng(count).zipf(1.3, count) % 70_000).astype("<u4")


@pytest.mark.parametrize(
    "count", [1, 31, 33, rans.BLOCK_SYMBOLS, rans.BLOCK_SYMBOLS + 1, 3_000_000]
)
def test_rans_round_trip_preserves_symbols(count):
    for symbols in (generate_zipf_symbols(count), np.full(count, 5, "<u4")):
        table = rans.build_frequency_table(symbols)
        assert (rans.decode(rans.encode(symbols, table), table) == symbols).all()


def test_blocks_compress_near_entropy_and_decode_independently():
    symbols = generate_zipf_symbols(500_000)
    table = rans.build_frequency_table(symbols)
    probabilities = np.unique(symbols, return_counts=True)[1] / len(symbols)
    blocks = rans.encode(symbols, table)
    bits_per_symbol = (
        8
        * sum(len(block.words) + len(block.checkpoint) for block in blocks)
        / len(symbols)
    )
    assert bits_per_symbol < 1.02 * -(probabilities * np.log2(probabilities)).sum()
    assert (
        rans.decode(blocks[7:8], table)
        == symbols[7 * rans.BLOCK_SYMBOLS : 8 * rans.BLOCK_SYMBOLS]
    ).all()


@pytest.mark.parametrize("field", ["words", "checkpoint"])
def test_decode_raises_on_corrupt_block(field):
    symbols = generate_zipf_symbols(5000)
    table = rans.build_frequency_table(symbols)
    (block,) = rans.encode(symbols, table)
    data = getattr(block, field)
    # Simulate two kinds of corruption: a single bit flip and truncation.
    for corrupted in (bytes([data[0] ^ 1]) + data[1:], data[: len(data) // 4 * 2]):
        with pytest.raises(rans.CorruptBlockError):
            rans.decode([block._replace(**{field: corrupted})], table)


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
def test_caching_tokenizer_matches_reference(name):
    path = resolve_tokenizer_path(name)
    reference_tokenizer = Tokenizer.from_file(path)
    caching_tokenizer = CachingTokenizer(read_tokenizer_json(path))

    @settings(max_examples=300, deadline=None, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(),
            min_size=1,
        )
    )
    def assert_encodings_match(texts):
        expected = [
            reference_tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts
        ]
        ids, lengths = caching_tokenizer.encode([text.encode() for text in texts])
        assert (ids.tolist(), lengths.tolist()) == (
            sum(expected, []),
            list(map(len, expected)),
        )

    assert_encodings_match()


@pytest.fixture
def several_files(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_token_files_contain_all_documents_in_order(spark, tmp_path, several_files):
    long_rows = [(-1 - n, f"{n} " * 600_000, None, None) for n in range(2)]
    rows = (
        make_clean_rows(80)
        + make_edge_case_rows()
        + long_rows
        + make_clean_rows(2)
        + [(None, "no id", None, None)]
    )
    path = str(tmp_path / "tokens")
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(WORD_TOKENIZER))
    write_token_files(
        documents(spark, rows),
        path,
        resolve_tokenizer_path(WORD_TOKENIZER),
        2,
        segment_tokens=2000,
    )
    expected, offset = [], 0
    for doc_id, text, *_ in sorted(rows, key=lambda row: (row[0] is not None, row[0])):
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        expected.append((doc_id, offset, len(ids), ids.tobytes()))
        offset += len(ids)
    assert [
        tuple(row) for row in read_token_files(spark, path).orderBy("start").collect()
    ] == expected
    files = sorted(Path(path, "segments").glob("*.parquet"))
    stored_doc_ids = [
        doc_id
        for file in files
        for ids in pq.read_table(file)["doc_ids"].to_pylist()
        for doc_id in ids
    ]
    assert len(files) > 1 and stored_doc_ids == [row[0] for row in expected]


def test_empty_store_is_readable_and_rejects_overwrite(spark, tmp_path):
    args = (
        documents(spark, []),
        str(tmp_path / "tokens"),
        resolve_tokenizer_path(WORD_TOKENIZER),
        2,
    )
    write_token_files(*args)
    assert read_token_files(spark, args[1]).count() == 0
    with pytest.raises(AnalysisException):
        write_token_files(*args)
