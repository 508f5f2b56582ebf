"""Compressed storage for a corpus's token ids, ordered by `doc_id` and decodable by any number of parallel tasks.

A store is a directory with two Parquet tables. Parquet is only a container for the bytes, so that Spark's commit
protocol handles task retries on any file system.

- `segments`: one row per range of documents, with their ids and lengths, one rANS frequency table, and the blocks
  encoded with it, each with a checkpoint and checksum. Files and rows are sorted by `doc_id`.
- `index`: one row per segment, with its document range and starting token offset. It is written last, so it
  also marks the store as complete.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, shiftright
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from spokeflow.llm import rans
from spokeflow.llm.texts import (
    BLOCK_BYTES,
    split_into_blocks,
    cache_per_worker,
    to_utf8,
)
from spokeflow.llm.tokenizing import CachingTokenizer, read_tokenizer_json
from spokeflow.operators.ranking import with_running_totals
from spokeflow.sources.workspace import broadcast_if_small

SEGMENT_TOKENS = 2**21

_SEGMENT_SCHEMA = """segment long, first_doc_id long, last_doc_id long, n_tokens long, doc_ids array<long>,
    lengths array<long>, symbols binary, frequencies binary,
    blocks array<struct<length: int, checkpoint: binary, words: binary, crc32: long>>"""
_INDEX_SCHEMA = (
    "segment long, first_doc_id long, last_doc_id long, n_tokens long, start long"
)
# Rows are megabytes in size and already compressed.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 * 2**20),
    "parquet.page.size.row.check.min": "1",
}


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    eos_id: int,
    segment_tokens: int = SEGMENT_TOKENS,
) -> None:
    """Tokenize each `text` without truncation, append `eos_id`, and write the ids to `path`, which must be new.

    A null or empty text produces only `eos_id`. Rows with a null `doc_id` sort first, and ties are broken by
    text. A segment is flushed after the block of texts that brings it to at least `segment_tokens` tokens.
    One file is written per shuffle partition.
    """
    spark = docs.sparkSession
    get_tokenizer = cache_per_worker(
        spark, CachingTokenizer, read_tokenizer_json(tokenizer_path)
    )
    schema = to_arrow_schema(DataType.fromDDL(_SEGMENT_SCHEMA))

    def encode_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenized = _tokenize_segments(batches, get_tokenizer, eos_id, segment_tokens)
        for segment_idx, (doc_ids, lengths, token_ids) in enumerate(tokenized):
            table = rans.build_frequency_table(token_ids)
            row = {
                "segment": TaskContext.get().partitionId() << 32 | segment_idx,
                "first_doc_id": doc_ids[0],
                "last_doc_id": doc_ids[-1],
                "n_tokens": len(token_ids),
                "doc_ids": doc_ids,
                "lengths": lengths,
                "symbols": table.symbols.astype("<u4").tobytes(),
                "frequencies": table.frequencies.astype("<u4").tobytes(),
                "blocks": [block._asdict() for block in rans.encode(token_ids, table)],
            }
            yield pa.RecordBatch.from_pylist([row], schema)

    texts = docs.select(col("doc_id").cast("long"), to_utf8("text").alias("text"))
    sorted_texts = texts.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    segments = sorted_texts.mapInArrow(encode_segments, _SEGMENT_SCHEMA)
    segments.write.options(**_PARQUET_OPTIONS).parquet(f"{path}/segments")

    metadata = _read_segments(spark, path).select(
        "segment", "first_doc_id", "last_doc_id", "n_tokens"
    )
    offsets = with_running_totals(
        metadata, [], shiftright("segment", 32), ["segment"], end=col("n_tokens")
    )
    offsets.withColumn("start", col("end") - col("n_tokens")).drop("end").write.parquet(
        f"{path}/index"
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per document: `doc_id`, `start` (global token offset), `n_tokens` and `ids` (packed integers).

    Corrupt data raises `CorruptBlockError` in the task that reads it.
    """
    index = (
        spark.read.schema(_INDEX_SCHEMA)
        .parquet(f"{path}/index")
        .select("segment", "start")
    )
    segments = _read_segments(spark, path).join(broadcast_if_small(index), "segment")
    return segments.mapInArrow(
        _decode_segments, "doc_id long, start long, n_tokens long, ids binary"
    )


def _read_segments(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_SEGMENT_SCHEMA).parquet(f"{path}/segments")


def _tokenize_segments(
    batches: Iterator[pa.RecordBatch], get_tokenizer, eos_id: int, segment_tokens: int
) -> Iterator[tuple[list, np.ndarray, np.ndarray]]:
    """Yield the document ids, per-document token counts and token ids of each segment."""
    doc_ids, lengths, token_ids = [], [], []
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy() + 1
        for block in split_into_blocks(sizes, min(BLOCK_BYTES // 2, segment_tokens)):
            tokens, counts = get_tokenizer().encode(batch["text"][block].to_pylist())
            doc_ids += batch["doc_id"][block].to_pylist()
            lengths.append(counts + 1)
            token_ids.append(np.insert(tokens, np.cumsum(counts), eos_id))
            if sum(map(len, token_ids)) >= segment_tokens:
                yield doc_ids, np.concatenate(lengths), np.concatenate(token_ids)
                doc_ids, lengths, token_ids = [], [], []
    if doc_ids:
        yield doc_ids, np.concatenate(lengths), np.concatenate(token_ids)


def _decode_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(len(batch)):
            (row,) = batch[i : i + 1].to_pylist()
            table = rans.FrequencyTable(
                np.frombuffer(row["symbols"], "<u4"),
                np.frombuffer(row["frequencies"], "<u4"),
            )
            token_ids = rans.decode(
                [rans.EncodedBlock(**block) for block in row["blocks"]], table
            )
            offsets = np.cumsum([0, *row["lengths"]])
            if offsets[-1] != len(token_ids):
                raise rans.CorruptBlockError(
                    "the lengths of a segment's documents do not match its ids"
                )
            buffers = [
                None,
                pa.py_buffer((4 * offsets).astype(np.int32)),
                pa.py_buffer(token_ids),
            ]
            yield pa.record_batch(
                {
                    "doc_id": pa.array(row["doc_ids"], pa.int64()),
                    "start": row["start"] + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": pa.Array.from_buffers(
                        pa.binary(), len(offsets) - 1, buffers
                    ),
                }
            )
