"""Check corpus query columns on edge-case rows against plain Python and tokenizers reference results."""

from __future__ import annotations

import hashlib
import math
import struct
import zlib
from collections import Counter

import pytest
import xxhash
from tokenizers import Tokenizer

from spokeflow.llm import queries
from spokeflow.llm.tokenizing import resolve_tokenizer_path
from tests.llm.corpus import collect_by_id, lower_ascii, make_mixed_rows, words_of

ROWS = sorted(make_mixed_rows())
TEXTS = {doc_id: text or "" for doc_id, text, *_ in ROWS}


@pytest.fixture
def columns(spark, odd_corpus_dir):
    """Return a helper that runs a query and collects the given columns, keyed by document ID."""

    def collect_columns(query, *column_names: str) -> dict[int, tuple]:
        return {
            doc_id: tuple(map(row.get, column_names))
            for doc_id, row in collect_by_id(query(spark, odd_corpus_dir)).items()
        }

    return collect_columns


def in_fold(doc_id: int, num_folds: int, fold: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % num_folds == fold


def encode_with_reference_tokenizer(
    tokenizer_name: str,
) -> tuple[Tokenizer, dict[int, list[int]]]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer, {
        doc_id: tokenizer.encode(text, add_special_tokens=False).ids
        for doc_id, text in TEXTS.items()
    }


def pack_token_ids(token_ids: list[int]) -> bytes:
    return struct.pack(f"<{len(token_ids)}I", *token_ids)


def test_document_languages_flags_held_out_and_undetermined_documents(columns):
    actual = columns(queries.document_languages, "held_out", "lang_pred")
    assert {
        doc_id: (held_out, lang == "und") for doc_id, (held_out, lang) in actual.items()
    } == {
        doc_id: (in_fold(doc_id, 4, 2), not any(map(str.isalpha, text)))
        for doc_id, text in TEXTS.items()
    }


def test_log_probabilities_match_reference(columns):
    tokens_by_doc = {
        doc_id: [*words_of(lower_ascii(text)), None] for doc_id, text in TEXTS.items()
    }
    counts = Counter(
        token
        for doc_id in TEXTS
        if not in_fold(doc_id, 5, 1)
        for token in tokens_by_doc[doc_id]
    )
    total = counts.total()
    column_names = "held_out", "n_tokens", "n_known", "train_tokens", "base_score"
    actual = columns(queries.document_log_probabilities, *column_names)
    for doc_id, tokens in tokens_by_doc.items():
        base_score = sum(
            math.log10((counts[token] + 0.5) / (total + 0.5 * (len(counts) + 1)))
            for token in tokens
        )
        n_known = sum(token in counts for token in tokens)
        assert actual[doc_id] == (
            in_fold(doc_id, 5, 1),
            len(tokens),
            n_known,
            total,
            pytest.approx(base_score, rel=1e-9),
        )


def test_simhash_fingerprints_match_reference(columns):
    actual = columns(queries.simhash_groups, "fingerprint")
    for doc_id, text in TEXTS.items():
        words = words_of(lower_ascii(text))
        shingles = [
            " ".join(words[start : start + 4])
            for start in range(max(len(words) - 3, 1))
            if words
        ]
        hashes = [
            f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}"
            for shingle in shingles
        ]
        bits = "".join(
            str(int(2 * column.count("1") > len(hashes))) for column in zip(*hashes)
        )
        assert actual[doc_id] == (f"{int(bits or '0', 2):016x}",)


def test_stored_token_ids_match_reference_tokenizer(columns):
    actual = columns(queries.stored_token_ids, "start", "n_tokens", "ids_crc32")
    offset = 0
    for doc_id, ids in encode_with_reference_tokenizer(queries.WORD_TOKENIZER)[
        1
    ].items():
        assert actual[doc_id] == (
            offset,
            len(ids) + 1,
            zlib.crc32(pack_token_ids([*ids, 2])),
        )
        offset += len(ids) + 1


def test_source_mix_caps_upsampling(columns):
    actual = columns(queries.source_mix, "size", "source_size", "target", "taken")
    source_sizes = Counter()
    for _, text, _, source in ROWS:
        source_sizes[source] += len(words_of(text))
    # The null source contains the only very long text, so every other source hits the upsampling cap.
    targets = {source: 3 * size for source, size in source_sizes.items() if source}
    targets[None] = source_sizes.total() - sum(targets.values())
    for doc_id, text, _, source in ROWS:
        size = len(words_of(text))
        assert actual[doc_id][:3] == (size, source_sizes[source], targets[source])
        assert actual[doc_id][3] in (
            [3 * size] if source else [0, size, 2 * size, 3 * size]
        )


def test_quality_scores_are_in_range_and_consistent_with_predictions(columns):
    actual = columns(queries.quality_scores, "held_out", "score", "predicted")
    for doc_id in TEXTS:
        held_out, score, predicted = actual[doc_id]
        assert (
            held_out == in_fold(doc_id, 5, 0)
            and 0 <= score <= 1
            and predicted == (score >= 0.3)
        )


def test_bpe_digests_match_reference_tokenizer(columns):
    actual = columns(queries.bpe_digests, "n_tokens", "ids_sha256", "decoded_sha256")
    tokenizer, expected = encode_with_reference_tokenizer(queries.BYTE_TOKENIZER)
    for doc_id, ids in expected.items():
        decoded = tokenizer.decode(ids, skip_special_tokens=False).encode()
        assert actual[doc_id] == (
            len(ids),
            *(
                hashlib.sha256(data).hexdigest()
                for data in (pack_token_ids(ids), decoded)
            ),
        )
