"""Near-duplicate detection using SimHash fingerprints and BK-tree search.

A single BK-tree over the whole corpus would prune poorly, so fingerprints are first bucketed under several bit
masks, chosen so that any two within the Hamming radius share a bucket. Each bucket is a shard with its own tree.
An oversized bucket is split into several shards, whose trees are broadcast for cross-shard search.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    min_by,
    pmod,
    size,
    sort_array,
    struct,
    to_json,
    xxhash64,
)

from spokeflow.llm import bktree
from spokeflow.llm.forests import union_pairs
from spokeflow.llm.texts import block_udf, split_into_blocks, to_utf8, iter_word_chunks
from spokeflow.operators.components import connected_components
from spokeflow.operators.skew import salted_join
from spokeflow.sources.workspace import (
    broadcast_if_small,
    materialize,
    materialize_with_metrics,
)

SEED = 42

_MEAN_BUCKET_SIZE = 64
_NODES_PER_FOREST = 2**15


def fingerprint(text: Column | str, shingle_words: int = 4) -> Column:
    """Return the SimHash of the full text as a signed long.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's shingles, including duplicates.
    A shingle is `shingle_words` words, ASCII-lowercased and joined by spaces. A shorter text is treated as a
    single shingle, and a text with no words has fingerprint 0.
    """
    return block_udf(
        lambda block: [_simhash(text, shingle_words) for text in block], "long"
    )(to_utf8(text))


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4, shard_size: int = 1024
) -> DataFrame:
    """Cluster near-duplicate documents, returning `doc_id`, `fingerprint` and `component_id`.

    `component_id` is the minimum `doc_id` reachable through edges with a Hamming distance of at most `radius`.
    Fingerprints are deduplicated before the search, and each task emits only a spanning forest of the edges it
    finds. Joins back to group members are salted, since one group may contain much of the corpus.

    Texts with no words form one group. `component_id` is null only if every id in the group is null.
    """
    hashed = materialize(
        docs.select("doc_id", fingerprint("text", shingle_words).alias("fingerprint"))
    )
    deduped, metrics = materialize_with_metrics(
        hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")),
        count=F.count("*"),
    )
    edges = find_hamming_edges(
        deduped.select("fingerprint"), metrics["count"], radius, shard_size
    )
    roots = connected_components(edges).withColumnRenamed("node", "fingerprint")
    members = deduped.join(roots, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    min_ids = members.groupBy("root").agg(F.min("first_id").alias("component_id"))
    components = materialize(
        salted_join(members, min_ids, "root", "fingerprint").select(
            "fingerprint", "component_id"
        )
    )
    return salted_join(hashed, components, "fingerprint", "doc_id").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Keep the row with the minimum `doc_id` in each near-duplicate group, preserving all columns.

    Rows with a null id are dropped, and rows that share an id are deduplicated. Texts are not shuffled as long
    as the set of ids to drop is small enough to broadcast.
    """
    groups = near_duplicate_groups(docs, shingle_words, radius)
    is_canonical = col("doc_id") == col("component_id")
    id_stats = materialize(
        groups.groupBy("doc_id")
        .agg(bool_or(is_canonical).alias("stays"), F.count("*").alias("rows"))
        .dropna()
    )
    rows = docs.select("doc_id", struct("*").alias("row")).filter(
        col("doc_id").isNotNull()
    )
    excluded_ids = broadcast_if_small(
        id_stats.filter("NOT stays OR rows > 1").select("doc_id")
    )
    deduped = rows.join(excluded_ids, "doc_id", "left_anti")
    duplicate_ids = id_stats.filter("stays AND rows > 1").select("doc_id")
    if not duplicate_ids.isEmpty():
        duplicate_rows = rows.join(
            broadcast_if_small(duplicate_ids), "doc_id", "left_semi"
        )
        deduped = deduped.union(
            duplicate_rows.groupBy("doc_id").agg(min_by("row", to_json("row")))
        )
    return deduped.select("row.*")


def find_hamming_edges(
    fingerprints: DataFrame, count: int, radius: int, shard_size: int
) -> DataFrame:
    """Return edges (`a`, `b`) that connect, directly or transitively, all fingerprints within `radius` bits.

    The `fingerprint` column must contain `count` distinct values.
    """
    masks = bucket_masks(count, radius)
    buckets = array(
        *(xxhash64(lit(mask), col("fingerprint").bitwiseAND(mask)) for mask in masks)
    )
    bucketed = fingerprints.select("fingerprint", explode(buckets).alias("bucket"))
    oversized = (
        bucketed.groupBy("bucket")
        .agg(ceil(F.count("*") / shard_size).alias("shards"))
        .filter("shards > 1")
    )
    shard = pmod(xxhash64("fingerprint"), col("shards"))
    trees, metrics = materialize_with_metrics(
        bucketed.join(broadcast_if_small(oversized), "bucket", "left")
        .groupBy("bucket", shard.alias("shard"))
        .agg(sort_array(collect_list("fingerprint")).alias("nodes"))
        .filter("shard IS NOT NULL OR size(nodes) > 1")
        .mapInArrow(
            _build_bk_trees,
            "bucket long, shard long, nodes array<long>, parents array<long>",
        ),
        crowded=F.count("shard"),
    )
    searches = trees.select("nodes", "parents", col("nodes").alias("queries"))
    if metrics["crowded"]:
        shards = trees.filter("shard IS NOT NULL")
        members = shards.select(
            "bucket", col("shard").alias("home"), col("nodes").alias("queries")
        )
        shard_pairs = members.join(
            broadcast_if_small(shards, 1 + size("nodes") / 4), "bucket"
        ).filter("shard < home")
        searches = searches.unionByName(
            shard_pairs.repartition("bucket", "home", "shard").select(searches.columns)
        )
    return materialize(
        searches.mapInArrow(
            lambda batches: _search_bk_trees(batches, radius), "a long, b long"
        )
    )


def bucket_masks(count: int, radius: int) -> list[int]:
    """Return signed bit masks such that any two values within `radius` bits match under at least one mask.

    `radius` differing bits affect at most `radius` blocks, so there is one mask per combination of the remaining
    blocks. A larger `count` uses more blocks, and therefore longer keys, which keeps buckets small.
    """
    if not 0 <= radius < 64:
        raise ValueError("the radius must be from 0 to 63")
    key_bits = math.log2(max(count / _MEAN_BUCKET_SIZE, 1))
    n_blocks = max(
        radius + 1, min(radius + 4, 64, math.ceil(64 * radius / (64 - key_bits)))
    )
    block_masks = [
        sum(1 << bit for bit in range(block, 64, n_blocks)) for block in range(n_blocks)
    ]
    return [
        (sum(subset) + 2**63) % 2**64 - 2**63
        for subset in combinations(block_masks, n_blocks - radius)
    ]


def _simhash(text: bytes, shingle_words: int) -> int:
    bit_counts, total, words = np.zeros(64, np.int64), 0, []
    for chunk in iter_word_chunks(text.lower()):
        words = words[max(0, len(words) - shingle_words + 1) :] + chunk
        shingles = map(
            b" ".join, zip(*(words[start:] for start in range(shingle_words)))
        )
        digests = np.frombuffer(
            b"".join(map(xxhash.xxh64_digest, shingles, repeat(SEED))), np.uint8
        )
        bit_counts += np.unpackbits(digests).reshape(-1, 64).sum(0, dtype=np.int32)
        total += len(digests) // 8
    digest = (
        xxhash.xxh64_digest(b" ".join(words), SEED)
        if words and not total
        else np.packbits(2 * bit_counts > total)
    )
    return int.from_bytes(digest, signed=True)


def _flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the flattened values, and the start offset and length of each list."""
    lengths = lists.value_lengths().to_numpy().astype(np.int64)
    return lists.flatten().to_numpy(), np.cumsum(lengths) - lengths, lengths


def _split_forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in split_into_blocks(
            batch["nodes"].value_lengths().to_numpy(), _NODES_PER_FOREST
        ):
            yield batch[block]


def _build_bk_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for forest in _split_forests(batches):
        nodes, starts, sizes = _flatten_lists(forest["nodes"])
        roots = np.repeat(starts, sizes)
        parents = bktree.build_trees(nodes.view(np.uint64), roots) - roots
        yield forest.append_column(
            "parents", pa.ListArray.from_arrays(np.append(starts, len(nodes)), parents)
        )


def _search_bk_trees(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for forest in _split_forests(batches):
        nodes, starts, sizes = _flatten_lists(forest["nodes"])
        parents = forest["parents"].flatten().to_numpy() + np.repeat(starts, sizes)
        queries, _, counts = _flatten_lists(forest["queries"])
        values, inverse = np.unique(
            np.concatenate([nodes, queries]), return_inverse=True
        )
        representatives = np.arange(len(values))
        roots = np.repeat(starts, counts)
        for query, node in bktree.search(
            nodes.view(np.uint64), parents, queries.view(np.uint64), roots, radius
        ):
            representatives = union_pairs(
                representatives, inverse[len(nodes) + query], inverse[node]
            )
        has_edge = representatives != np.arange(len(values))
        yield pa.record_batch(
            {"a": values[has_edge], "b": values[representatives[has_edge]]}
        )
