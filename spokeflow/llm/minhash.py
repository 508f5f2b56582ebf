"""Near-duplicate detection with MinHash LSH, using odd sketches to filter the candidates.

1. Exact duplicates are collapsed into one node, which holds the LSH band keys and a 64-byte odd sketch.
2. Nodes that share a band are compared by sketch. Likely matches are connected into candidate clusters.
3. Texts are fetched only for candidate clusters. Within each cluster, edges are verified on the full shingle sets.

Dissimilar texts that share a long template cause skewed buckets. Such a bucket is added to a candidate cluster in
full, and that cluster is then split by its texts' rarest shingles to avoid an all-pairs comparison.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    sha2,
    sort_array,
    unhex,
    when,
    xxhash64,
)

from spokeflow.llm import odd_sketches
from spokeflow.llm.forests import build_spanning_edges
from spokeflow.llm.rare_shingles import split_by_rare_shingles
from spokeflow.llm.texts import block_udf, to_utf8
from spokeflow.operators.components import connected_components
from spokeflow.operators.skew import salted_join
from spokeflow.sources.workspace import IterationCheckpointer, broadcast_if_small

# Texts are weighted by length, so longer texts count proportionally more toward `part_size`.
_BYTES_PER_WEIGHT_UNIT = 4096

# Each split detects only the templates found in one part's texts, so rarer templates need another round. Whatever
# remains after the last round is compared exhaustively.
_SPLITS = 3


def minhash_signature(
    text: Column | str, shingle_words: int, min_percent: int
) -> Column:
    """Return a struct of the full text's distinct shingle count, odd `sketch` and LSH band keys (`bands`)."""
    rows_per_band = odd_sketches.choose_rows_per_band(min_percent / 100)

    def compute_signatures(texts: list[bytes]) -> list[tuple]:
        shingles = odd_sketches.build_shingles(texts, shingle_words)
        shingle_counts = np.bincount(shingles.sets()[1], minlength=len(texts))
        minhashes = odd_sketches.compute_minhashes(shingles)
        sketches = map(bytes, odd_sketches.build_odd_sketches(minhashes))
        return list(
            zip(
                shingle_counts.tolist(),
                sketches,
                odd_sketches.band_keys(minhashes, rows_per_band).tolist(),
            )
        )

    return block_udf(
        compute_signatures, "n_shingles long, sketch binary, bands array<long>"
    )(to_utf8(text))


def cluster_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 80, part_size: int = 128
) -> DataFrame:
    """Cluster near-duplicate documents, returning `doc_id`, `n_shingles`, `component_id` and `kept` for each row.

    `component_id` is the minimum ID in the connected component, and `kept` is true for rows with that ID.

    Two texts match if the Jaccard similarity of their shingle sets is at least `min_percent` percent. There are no
    false positives, and a pair exactly at the threshold is missed with a probability of at most about 1 in 100,000.
    No task compares more than two parts of about `part_size` texts at once, regardless of bucket or cluster size.

    Null texts and texts without words have no shingles and match nothing. Repeated input rows are exact duplicates
    and each produce an output row. A null ID is never kept, and is the `component_id` only if its component has no
    other ID. Each text is shingled in one piece, which takes about 20 times its size in memory.
    """

    def checkpoint(df: DataFrame) -> DataFrame:
        return IterationCheckpointer(docs.sparkSession, "minhash").store(df)[0]

    texts = docs.select(
        "doc_id", "text", unhex(sha2(to_utf8("text"), 256)).alias("digest")
    )
    signatures = texts.select(
        "doc_id",
        "digest",
        minhash_signature("text", shingle_words, min_percent).alias("signature"),
    )
    signatures = checkpoint(signatures.select("doc_id", "digest", "signature.*"))
    nodes = checkpoint(
        signatures.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("first_id"),
            *(any_value(name).alias(name) for name in ("sketch", "bands")),
        )
        .withColumn("node", monotonically_increasing_id())
    )
    min_estimate = odd_sketches.min_similarity_estimate(min_percent / 100)

    def compare_sketches(sketches: pa.ChunkedArray) -> np.ndarray:
        return odd_sketches.estimate_similarities(sketches.to_pylist()) >= min_estimate

    def compare_shingles(block_texts: pa.ChunkedArray) -> np.ndarray:
        shared = odd_sketches.count_shared_shingles(
            odd_sketches.build_shingles(block_texts.to_pylist(), shingle_words)
        )
        return 100 * shared >= min_percent * (
            np.add.outer(shared.diagonal(), shared.diagonal()) - shared
        )

    weight = ceil(length("value") / _BYTES_PER_WEIGHT_UNIT)

    def verify_candidates(candidates: DataFrame, splits_left: int) -> DataFrame:
        fallback = (
            partial(split_and_verify, splits_left=splits_left) if splits_left else None
        )
        return build_spanning_edges(
            checkpoint(candidates), compare_shingles, part_size, weight, fallback
        )

    def split_and_verify(large_clusters: DataFrame, splits_left: int) -> DataFrame:
        subclusters = split_by_rare_shingles(
            checkpoint(large_clusters), shingle_words, min_percent, part_size, weight
        )
        return verify_candidates(subclusters, splits_left - 1)

    buckets = checkpoint(_find_candidate_buckets(nodes, part_size))
    clusters = connected_components(
        build_spanning_edges(
            buckets, compare_sketches, part_size, fallback=_connect_all_members
        )
    )
    roots = connected_components(
        verify_candidates(_join_cluster_texts(clusters, nodes, texts), _SPLITS)
    )

    members = nodes.join(roots, "node", "left").select(
        "digest", "first_id", coalesce("root", "node").alias("root")
    )
    min_ids = members.groupBy("root").agg(F.min("first_id").alias("least"))
    digest_components = checkpoint(
        salted_join(members, min_ids, "root", "digest").select("digest", "least")
    )
    assigned = salted_join(
        signatures.select("doc_id", "digest", "n_shingles"),
        digest_components,
        "digest",
        "doc_id",
        "left",
    )
    component_id = coalesce("least", "doc_id")
    is_canonical = coalesce(col("doc_id") == component_id, lit(False))
    return assigned.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        is_canonical.alias("kept"),
    )


def _find_candidate_buckets(nodes: DataFrame, part_size: int) -> DataFrame:
    """Return the sketches in each bucket with at least two nodes, joining them only after singletons are dropped.

    Near duplicates collide in most of their bands, so small buckets with identical members are deduplicated.
    """
    node_buckets = nodes.select("node", explode("bands").alias("bucket"))
    large_buckets = (
        node_buckets.groupBy("bucket")
        .agg(ceil(count("*") / part_size).alias("parts"))
        .filter("parts > 1")
    )
    part = pmod(xxhash64("node"), col("parts"))
    group = when(col("part").isNull(), xxhash64("nodes")).otherwise(col("bucket"))
    return (
        node_buckets.join(broadcast_if_small(large_buckets), "bucket", "left")
        .repartition("bucket", part)
        .groupBy("bucket", part.alias("part"))
        .agg(sort_array(collect_list("node")).alias("nodes"))
        .filter("part IS NOT NULL OR size(nodes) > 1")
        .select(group.alias("group"), explode("nodes").alias("node"))
        .groupBy("node")
        .agg(collect_set("group").alias("groups"))
        .join(nodes, "node")
        .select(explode("groups").alias("group"), "node", col("sketch").alias("value"))
    )


def _connect_all_members(members: DataFrame) -> DataFrame:
    min_nodes = members.groupBy("group").agg(F.min("node").alias("b"))
    return members.join(broadcast_if_small(min_nodes), "group").select(
        col("node").alias("a"), "b"
    )


def _join_cluster_texts(
    clusters: DataFrame, nodes: DataFrame, texts: DataFrame
) -> DataFrame:
    """Return one text for each node in each candidate cluster."""
    members = clusters.select(
        col("root").alias("group"), explode(array("node", "root")).alias("node")
    ).distinct()
    lookup_keys = members.join(nodes, "node").select(
        "group", "node", "first_id", col("digest").alias("wanted")
    )
    join_condition = col("doc_id").eqNullSafe(col("first_id")) & (
        col("digest") == col("wanted")
    )
    matched = texts.join(broadcast_if_small(lookup_keys), join_condition)
    return matched.select("group", "node", to_utf8("text").alias("value")).distinct()
