"""Column functions that encode and decode with the streaming BPE transducer.

Token ids are packed as little-endian unsigned 32-bit integers, and match those of the `tokenizers` library without
added special tokens, truncation or padding. A special token that appears literally in the text gets its own id. Rows
are processed independently, with no shuffle; null text encodes to no ids, and null ids decode to an empty string.
"""

from __future__ import annotations

import codecs

import numpy as np
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import coalesce, lit

from spokeflow.llm.texts import block_udf, cache_per_worker, to_utf8
from spokeflow.llm.tokenizing import read_tokenizer_json
from spokeflow.llm.transducer import StreamingDecoder, StreamingEncoder, Vocabulary

_CHUNK_BYTES = 2**16


class BytePairCodec:
    """A byte-level BPE encoder and decoder loaded from a tokenizer JSON file."""

    def __init__(self, spark: SparkSession, tokenizer_path: str):
        self._vocabulary = cache_per_worker(
            spark, Vocabulary, read_tokenizer_json(tokenizer_path)
        )

    def encode(self, text: Column | str) -> Column:
        get_vocabulary = self._vocabulary
        return block_udf(
            lambda block: [_encode(get_vocabulary(), text) for text in block], "binary"
        )(to_utf8(text))

    def decode(self, ids: Column | str) -> Column:
        get_vocabulary = self._vocabulary
        decode_udf = block_udf(
            lambda block: [_decode(get_vocabulary(), ids) for ids in block], "string"
        )
        return decode_udf(coalesce(ids, lit(b"")))

    def round_trip(self, text: Column | str) -> Column:
        """Return a struct of the encoded `ids` and their `decoded` text, computed in a single Python UDF."""
        get_vocabulary = self._vocabulary

        def encode_and_decode(block: list[bytes]) -> list[tuple[bytes, str]]:
            encoded = [_encode(get_vocabulary(), text) for text in block]
            return [(ids, _decode(get_vocabulary(), ids)) for ids in encoded]

        return block_udf(encode_and_decode, "ids binary, decoded string")(to_utf8(text))


def unpack_ids(ids: Column | str) -> Column:
    """Convert packed token ids to an array of integers."""
    unpack_udf = block_udf(
        lambda block: [np.frombuffer(ids, "<i4") for ids in block], "array<int>"
    )
    return unpack_udf(coalesce(ids, lit(b"")))


def _split_chunks(data: bytes) -> list[tuple[memoryview, bool]]:
    """Split `data` into views of bounded size, returned as (chunk, is_last) pairs."""
    starts = range(0, len(data), _CHUNK_BYTES)
    view = memoryview(data)
    return [
        (view[start : start + _CHUNK_BYTES], start == starts[-1]) for start in starts
    ]


def _encode(vocabulary: Vocabulary, text: bytes) -> bytes:
    encoder = StreamingEncoder(vocabulary)
    utf8_decoder = codecs.getincrementaldecoder("utf-8")("replace")
    return b"".join(
        encoder.feed(utf8_decoder.decode(chunk, is_last), is_last)
        for chunk, is_last in _split_chunks(text)
    )


def _decode(vocabulary: Vocabulary, ids: bytes) -> str:
    decoder = StreamingDecoder(vocabulary)
    return "".join(
        decoder.feed(chunk, is_last) for chunk, is_last in _split_chunks(ids)
    )
