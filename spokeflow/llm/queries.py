"""Queries that run the corpus operators with production settings. Each takes a SparkSession and a data directory.

The directory contains `documents` (doc_id, text, lang, source), `labels` (doc_id, quality, toxic) and `embeddings`
(vec_id, embedding), each stored as `<name>.parquet`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, length, lit, lower, lpad, sha2

from spokeflow.llm import (
    attention,
    language,
    mixing,
    neighbours,
    ngram_model,
    quality_rules,
    simhash,
    token_files,
)
from spokeflow.llm.bpe import BytePairCodec
from spokeflow.llm.collocations import mine_collocations
from spokeflow.llm.examples import in_fold
from spokeflow.llm.filter_audit import (
    audit_filter_orders,
    count_filter_failures,
    surface_counts,
)
from spokeflow.llm.minhash import cluster_near_duplicates
from spokeflow.llm.tokenizing import resolve_tokenizer_path
from spokeflow.llm.unigrams import with_base_scores
from spokeflow.sources.files import StoragePath
from spokeflow.sources.tables import table_path
from spokeflow.sources.workspace import make_work_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_TOKEN_ID = 2
NUM_NEIGHBOURS = 20
GOOD_SCORE_THRESHOLD = 0.3

# In bytes of compressed text: the smallest input split Spark creates by itself, and the smallest worthwhile task.
_SPLIT_BYTES = 3 * 2**20
_TASK_BYTES = 2**20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning it if it has too few input splits to use all cores."""
    path = table_path(data_dir, "documents")
    docs = spark.read.parquet(path)
    cores = spark.sparkContext.defaultParallelism
    size_bytes = StoragePath(spark, path).size()
    should_repartition = 2 * _TASK_BYTES <= size_bytes < cores * _SPLIT_BYTES
    return (
        docs.repartition(min(cores, size_bytes // _TASK_BYTES), "doc_id")
        if should_repartition
        else docs
    )


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "labels"))


def rotating_weights(sources: list[mixing.Source]) -> dict[mixing.Source, float]:
    """Assign the weights 1, 2 and 3 to the sources in round-robin order."""
    return {source: 1 + index % 3 for index, source in enumerate(sources)}


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one of four folds from training."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(4, 2)
    model = language.fit_language_model(docs.filter(~held_out))
    return docs.select(
        "doc_id", held_out.alias("held_out"), model.predict("text").alias("found")
    ).select("doc_id", "held_out", col("found.lang").alias("lang_pred"), "found.score")


def document_log_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability, holding out one of five folds from training."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(5, 1)
    model = ngram_model.fit_ngram_model(docs.filter(~held_out))
    scored = docs.select(
        "doc_id",
        held_out.alias("held_out"),
        model.log_probability("text").alias("score"),
        "text",
    )
    return with_base_scores(scored, ~col("held_out")).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint, in hex, and its near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics, whether it is kept, and the learned rule that rejects it, if any."""
    docs = read_documents(spark, data_dir)
    rules = quality_rules.fit_quality_rules(docs, read_labels(spark, data_dir))
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return quality_rules.evaluate_quality(docs, rules).select(
        "doc_id", *count_columns, "base_failed", "kept", "rule"
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, read them back, and return each document's offset, length and checksum."""
    path = make_work_path(spark, "tokens")
    token_files.write_token_files(
        read_documents(spark, data_dir),
        path,
        resolve_tokenizer_path(WORD_TOKENIZER),
        END_TOKEN_ID,
    )
    stored = token_files.read_token_files(spark, path)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of each embedding whose id is divisible by 20."""
    vectors = neighbours.select_valid_vectors(
        spark.read.parquet(table_path(data_dir, "embeddings"))
    )
    quantiser = neighbours.fit_quantiser(vectors)
    return neighbours.find_nearest_neighbours(
        vectors.filter("vec_id % 20 = 0"), vectors, quantiser, NUM_NEIGHBOURS
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a data mix the same size as the corpus."""
    plan = mixing.plan_mix(read_documents(spark, data_dir), rotating_weights)
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "rate", "copies"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's quality score, holding out the labels of one of five folds from training."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(5, 0)
    model = attention.fit_attention_model(
        docs, read_labels(spark, data_dir).filter(~held_out)
    )
    scored = docs.select(
        "doc_id",
        held_out.alias("held_out"),
        model.score("text")["score"].alias("score"),
    )
    return scored.withColumn(
        "predicted", (col("score") >= GOOD_SCORE_THRESHOLD).cast("int")
    )


def bpe_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and the digests of its token ids and decoded text."""
    codec = BytePairCodec(spark, resolve_tokenizer_path(BYTE_TOKENIZER))
    round_trips = read_documents(spark, data_dir).select(
        "doc_id", codec.round_trip("text").alias("coded")
    )
    return round_trips.select("doc_id", *digest_columns(col("coded")))


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 collocations per language, among phrases of two to five words occurring at least 100 times."""
    return mine_collocations(read_documents(spark, data_dir)).drop(
        "left_extensions", "right_extensions"
    )


def minhash_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking pairs with at least 85% Jaccard similarity on five-word shingles."""
    return cluster_near_duplicates(read_documents(spark, data_dir), min_percent=85)


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit every ordering of five filters per language: length, repetition, capitalization, markup and duplicates."""
    counts = surface_counts("text", symbols="#$%&*|")
    failure_conditions = {
        "A": counts["words"] < 100,
        "B": 100 * counts["distinct_words"] < 80 * counts["words"],
        "C": 100 * counts["capitals"] > 10 * counts["code_points"],
        "D": counts["symbols"] > 0,
    }
    docs = read_documents(spark, data_dir)
    labels = read_labels(spark, data_dir)
    return audit_filter_orders(
        count_filter_failures(
            docs, failure_conditions, coalesce("lang", lit("")), labels
        ),
        "ABCDE",
    )


def digest_columns(round_trip: Column) -> list[Column]:
    """Build the `n_tokens`, `ids_sha256` and `decoded_sha256` columns from an encode/decode round trip."""
    return [
        (length(round_trip["ids"]) / 4).cast("long").alias("n_tokens"),
        sha2(round_trip["ids"], 256).alias("ids_sha256"),
        sha2(round_trip["decoded"], 256).alias("decoded_sha256"),
    ]
