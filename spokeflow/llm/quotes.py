"""Reconstruct conversations from email and forum messages, using only quoted text to identify replies.

Hashes of quoted passages are joined to the hashes of passages authored in earlier messages. The resulting links
form conversations in reply order, with the quotes removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    floor,
    inline,
    lit,
    ltrim,
    max_by,
    rtrim,
    sort_array,
    struct,
)

from spokeflow.llm.originals import with_originals
from spokeflow.llm.quote_parsing import (
    ALL_BLOCKS,
    FULL_CONTEXT,
    PARSED_SCHEMA,
    parse_message,
)
from spokeflow.llm.texts import WHITE_SPACE, block_udf, to_utf8
from spokeflow.operators.ranking import last_row_per_group
from spokeflow.sources.workspace import (
    IterationCheckpointer,
    broadcast_if_small,
    materialize,
)


def link_replies(messages: DataFrame) -> DataFrame:
    """Return each message's `message_id`, `sent_ts`, `role` and `text`, with quotes removed and `parent_id` added.

    Each block of `>`-prefixed lines is matched independently to its original: a message that authored the whole
    block, preferring one that also quotes the block's deeper levels. The fallback is a message that authored at
    least half of a level's text. The parent is the original of the shallowest matched level, so if the direct parent
    is missing, a deeper quote links to an earlier ancestor. Replies to duplicate messages are assigned to the copies
    in turn; see `with_originals`.

    Prefixed lines may be code or remarks, so they stay in the text unless they match an original or are attributed.
    Timestamp ties are broken by id, and null timestamps sort first. Rows are deduplicated by id, keeping the latest,
    and rows with a null id are dropped. Null text is treated as empty, and an empty message can still be a parent.
    """
    parse_udf = block_udf(
        lambda batch: [parse_message(text.decode(errors="replace")) for text in batch],
        PARSED_SCHEMA,
    )
    valid_messages = messages.filter(col("message_id").isNotNull())
    parsed = valid_messages.select(
        "message_id", "sent_ts", "role", parse_udf(to_utf8("text")).alias("parsed")
    )
    parsed = _deduplicate_by_id(
        _materialize(parsed.select(*parsed.columns[:-1], "parsed.*"))
    )
    passages = parsed.select("message_id", "sent_ts", inline("passages"))
    full_context_passages = passages.filter(f"level <= 1 AND context = {FULL_CONTEXT}")
    candidates = _materialize(
        _find_candidate_originals(full_context_passages.withColumn("open", lit(True)))
    )

    # Join on sentences and deeper levels only for blocks that are still unmatched.
    block_keys = ["message_id", "block"]
    unmatched = broadcast_if_small(
        passages.select(*block_keys)
        .dropna()
        .distinct()
        .join(candidates, block_keys, "left_anti")
    )
    if not unmatched.isEmpty():
        quoted = passages.join(unmatched, block_keys, "left_semi")
        authored = passages.filter("level = 0").join(
            broadcast_if_small(quoted.select("passage").distinct()), "passage"
        )
        answered = candidates.select(
            "original.message_id", lit(False).alias("open")
        ).distinct()
        authored = authored.join(answered, "message_id", "left").fillna({"open": True})
        candidates = candidates.union(
            _find_candidate_originals(
                quoted.unionByName(authored, allowMissingColumns=True)
            )
        )

    priority = struct(
        "attributed", -col("level"), "context", F.round("weight", 5), "original"
    )
    parent_id = max_by("original.message_id", priority).alias("parent_id")
    parents = _materialize(
        candidates.groupBy("message_id").agg(
            parent_id, collect_set("block").alias("quotes")
        )
    )
    quoted_blocks = coalesce("quotes", array())
    all_quoted = array_contains(quoted_blocks, ALL_BLOCKS)
    unquoted_parts = F.filter(
        "parts",
        lambda part: part.block.isNull()
        | ~(all_quoted | array_contains(quoted_blocks, part.block)),
    )
    text = rtrim(
        ltrim(array_join(unquoted_parts["text"], "\n"), lit("\r\n")),
        lit(WHITE_SPACE.decode()),
    )
    linked = parsed.join(parents, "message_id", "left")
    return linked.select(
        "message_id", "sent_ts", "role", text.alias("text"), "parent_id"
    )


def order_replies(linked: DataFrame) -> DataFrame:
    """Add `conversation_id` and `turn` to the result of `link_replies`.

    A message's first reply continues its conversation. Each later reply starts a new conversation identified by
    that reply's id, so every message belongs to exactly one conversation. Turns are numbered by pointer jumping,
    which takes O(log n) joins, where n is the length of the longest conversation.
    """
    links = materialize(linked.select("message_id", "sent_ts", "parent_id"))
    first_replies = (
        links.filter(col("parent_id").isNotNull())
        .groupBy("parent_id")
        .agg(F.min(struct("sent_ts", "message_id"))["message_id"].alias("message_id"))
    )
    chains = (
        links.select("message_id")
        .join(first_replies, "message_id", "left")
        .select(
            "message_id",
            coalesce("parent_id", "message_id").alias("conversation_id"),
            col("parent_id").isNotNull().cast("long").alias("turn"),
            col("parent_id").isNull().alias("placed"),
        )
    )
    checkpointer = IterationCheckpointer(linked.sparkSession, "replies")
    while True:
        chains, metrics = checkpointer.store(chains, open=count_if(~col("placed")))
        if not metrics["open"]:
            return linked.join(chains.drop("placed"), "message_id")
        ancestors = chains.select(
            col("message_id").alias("conversation_id"), struct("*").alias("above")
        )
        advanced = (
            chains.filter("NOT placed")
            .join(ancestors, "conversation_id")
            .select(
                "message_id",
                "above.conversation_id",
                (col("turn") + col("above.turn")).alias("turn"),
                "above.placed",
            )
        )
        chains = chains.filter("placed").unionByName(advanced)


def format_conversations(turns: DataFrame, turns_per_part: int = 64) -> DataFrame:
    """Aggregate the result of `order_replies` into `conversation_id`, `part`, `replies_to`, `message_ids` and `chat`.

    `chat` holds the turns in ChatML format, with `unknown` for a null role. Long conversations are split into
    multiple parts to bound the row size. `replies_to` is the parent of the part's first turn.
    """
    role = coalesce("role", lit("unknown"))
    rendered = concat(lit("<|im_start|>"), role, lit("\n"), "text", lit("<|im_end|>\n"))
    turn = struct("turn", "message_id", "parent_id", rendered.alias("rendered"))
    return (
        turns.groupBy(
            "conversation_id", floor(col("turn") / turns_per_part).alias("part")
        )
        .agg(sort_array(collect_list(turn)).alias("turns"))
        .select(
            "conversation_id",
            "part",
            col("turns")[0]["parent_id"].alias("replies_to"),
            col("turns.message_id").alias("message_ids"),
            array_join("turns.rendered", "").alias("chat"),
        )
    )


def _deduplicate_by_id(parsed: DataFrame) -> DataFrame:
    """Keep the latest row for each `message_id`, shuffling only the rows with duplicate ids."""
    duplicate_ids = broadcast_if_small(
        parsed.groupBy("message_id").count().filter("count > 1").select("message_id")
    )
    columns = parsed.columns[1:]
    latest = last_row_per_group(
        parsed.join(duplicate_ids, "message_id", "left_semi"),
        ["message_id"],
        columns,
        columns,
    )
    return parsed.join(duplicate_ids, "message_id", "left_anti").unionByName(
        materialize(latest)
    )


def _materialize(df: DataFrame) -> DataFrame:
    return IterationCheckpointer(df.sparkSession, "messages").store(df)[0]


def _find_candidate_originals(passages: DataFrame) -> DataFrame:
    """For each block and quote level, return every `original` that authored at least half of the text."""
    return (
        with_originals(passages)
        .groupBy("message_id", "block", "attributed", "level", "original")
        .agg(F.sum("weight").alias("weight"), F.max("context").alias("context"))
        .filter("weight >= 0.5")
    )
