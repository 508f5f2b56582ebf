"""Split large groups of texts that share little beyond a template, without separating any near-duplicate pair.

Implements the prefix and positional filters of exact similarity joins (Xiao et al. 2008). Under a global shingle
order, two texts can only match if enough shingles remain in both from their first common shingle onwards.
Any order is correct, but sorting rarest first puts template shingles last, where they generate no candidate pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, struct, xxhash64

from spokeflow.llm.forests import apply_per_block, assign_first_part_blocks
from spokeflow.llm.odd_sketches import build_shingles
from spokeflow.operators.components import connected_components
from spokeflow.operators.skew import salted_join
from spokeflow.sources.workspace import IterationCheckpointer


def split_by_rare_shingles(
    members: DataFrame,
    shingle_words: int,
    min_percent: int,
    part_size: int,
    weight: Column | None = None,
) -> DataFrame:
    """Regroup a materialized table of `group`, `node` and `value` (the text), at a cost linear in the texts.

    Any two texts in a group that share at least `min_percent` of their shingles end up in the same new group, and
    texts with no candidate match are dropped. A new group's id is the node of its shortest text, which is the most
    likely to match the others. Shingle frequencies are estimated from each group's first part; this affects how
    well the group splits, but not correctness.
    """
    prefixes = apply_per_block(
        assign_first_part_blocks(members, part_size, weight),
        lambda block: _select_prefix_shingles(block, shingle_words, min_percent),
        "group long, node long, shingle long, size long, remaining long",
    )
    keyed = prefixes.select(
        xxhash64("group", "shingle").alias("key"), "node", "size", "remaining"
    )
    prefixes, _ = IterationCheckpointer(members.sparkSession, "rare-shingles").store(
        keyed
    )
    shortest = F.min(struct("size", "node"))
    shared_keys = (
        prefixes.groupBy("key")
        .agg(shortest.alias("shortest"), count("*").alias("texts"))
        .filter("texts > 1")
    )
    # Positional filter: an overlap too small for the shortest text with this shingle is too small for any other.
    can_match = col("remaining") * (100 + min_percent) >= min_percent * (
        col("size") + col("shortest.size")
    )
    edges = (
        salted_join(prefixes, shared_keys, "key", "node")
        .filter(can_match)
        .selectExpr("node AS a", "shortest.node AS b")
    )

    components = (
        connected_components(edges)
        .select("root", explode(array("node", "root")).alias("node"))
        .distinct()
    )
    with_sizes = components.join(prefixes.select("node", "size").distinct(), "node")
    group_ids = with_sizes.groupBy("root").agg(shortest["node"].alias("group"))
    groups = salted_join(components, group_ids, "root", "node")
    return groups.join(members.drop("group"), "node").select("group", "node", "value")


def _select_prefix_shingles(
    block: pa.Table, shingle_words: int, min_percent: int
) -> pa.Table:
    """Return each text's prefix: its rarest shingles, for which `remaining` is at least `min_percent` of `size`."""
    shingles = build_shingles(block["value"].to_pylist(), shingle_words)
    in_first_part = block["part"].to_numpy() == 0
    hash_by_id = np.zeros(shingles.ids.max(initial=0) + 1, np.uint64)
    hash_by_id[shingles.ids] = shingles.hashes
    shingle_ids, text_ids = shingles.sets()
    hashes = hash_by_id[shingle_ids].view(np.int64)
    first_part_hashes = np.sort(hashes[in_first_part[text_ids]])
    frequencies = np.searchsorted(first_part_hashes, hashes, "right") - np.searchsorted(
        first_part_hashes, hashes
    )
    order = np.lexsort((hashes, frequencies, text_ids))
    text_ids, hashes, sizes = (
        text_ids[order],
        hashes[order],
        np.bincount(text_ids, minlength=len(block)),
    )
    remaining = np.cumsum(sizes)[text_ids] - np.arange(len(text_ids))
    # The first part is replicated to every block of its group, so emit it only from the first block.
    should_emit = ~in_first_part | (block["meeting"].to_numpy() <= 1)
    selected = should_emit[text_ids] & (
        100 * remaining >= min_percent * sizes[text_ids]
    )
    text_ids = text_ids[selected]
    key_columns = {name: block[name].take(text_ids) for name in ("group", "node")}
    return pa.table(
        key_columns
        | {
            "shingle": hashes[selected],
            "size": sizes[text_ids],
            "remaining": remaining[selected],
        }
    )
