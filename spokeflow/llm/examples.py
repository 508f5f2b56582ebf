"""Sampling of labelled documents for classifier training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, xxhash64


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether the CRC32 of `doc_id` as a string, modulo `num_folds`, equals `fold`. A null id is in no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, limit: int
) -> DataFrame:
    """Return `doc_id`, `text` and `label` for at most `limit` labelled ids in `docs`, sampled by a hash of the id.

    Labels other than 0 and 1 are ignored, and conflicting labels resolve to the minimum. The limit also
    bounds the size of the broadcast join, so the texts are never shuffled.
    """
    valid_labels = labels.filter(col(label_col).isin(0, 1)).select(
        "doc_id", col(label_col).cast("int").alias("label")
    )
    sampled_labels = (
        valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(limit)
    )
    return docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
