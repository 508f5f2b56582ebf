"""Five-stage pipeline that turns raw documents into the token ids of a training mix.

Each stage takes a Spark session, the previous stage's output and the data directory. All stages except the last
preserve the input columns, including extra ones, and empty input yields empty output. No stage truncates text:
a very long document is filtered, counted and encoded in full, using up to 30 times its size in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spokeflow.llm import language, mixing, quality_rules, queries, simhash
from spokeflow.llm.bpe import BytePairCodec
from spokeflow.llm.tokenizing import resolve_tokenizer_path
from spokeflow.sources.workspace import make_work_path


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, and texts that fail the quality rules fitted on the labels in `sf_dir`.

    The rules are based on ratios, so a very long text is never rejected for its length alone.
    """
    return quality_rules.filter_by_quality_rules(
        docs, quality_rules.fit_quality_rules(docs, queries.read_labels(spark, sf_dir))
    )


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that have no letters or are not confidently classified as one of the languages in `lang`.

    A row's `lang` is only used as a training label and may be null. If all labels are null, every text that
    contains a letter is kept. All n-grams of a very long text are counted.
    """
    return language.filter_by_predicted_language(
        docs, language.fit_language_model(docs)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each cluster of SimHash fingerprints linked by a Hamming distance of at most 4.

    All shingles of a very long text contribute to its fingerprint, block by block. Rows with a null id are dropped.
    """
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row 0 to 3 times so that every source, including null, approximates its target weight.

    Texts are never split, so a source may miss its target by half the length of a very long text.
    """
    return mixing.apply_mix(docs, mixing.plan_mix(docs, queries.rotating_weights))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, including duplicates, into `doc_id`, `n_tokens`, digests of the ids and decoded text, and `ids`.

    Null text is treated as empty. A very long text produces a single very large row.
    """
    codec = BytePairCodec(spark, resolve_tokenizer_path(queries.BYTE_TOKENIZER))
    encoded = docs.select("doc_id", codec.round_trip("text").alias("coded"))
    return encoded.select("doc_id", *queries.digest_columns(col("coded")), "coded.ids")


STAGES = [
    ("quality_rules", filter_by_quality),
    ("language_id", filter_by_language),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result in the shared work directory."""
    docs = queries.read_documents(spark, sf_dir)
    work_dir = make_work_path(spark, "corpus")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{work_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{work_dir}/{name}")
    return docs
