"""Audit how corpus filters interact: what each removes under every ordering, and what no other filter catches.

All metrics derive from the number of documents that fail each combination of filters. These counts are additive
across tasks and corpora, and take only a few rows regardless of corpus size.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import permutations
from string import ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    bool_or,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    explode,
    instr,
    lit,
    sequence,
    split,
    substring,
    when,
)

from spokeflow.llm.repeats import DuplicateFilter, text_hash, with_duplicate_flags
from spokeflow.llm.texts import block_udf, to_utf8, iter_word_chunks
from spokeflow.sources.workspace import IterationCheckpointer

MAX_FILTERS = 7

_CAPITALS = ascii_uppercase.encode()
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


def surface_counts(text: Column | str, symbols: str) -> Column:
    """Return a struct counting the `words`, `distinct_words`, `code_points`, `capitals` (A-Z) and ASCII `symbols`.

    Counts cover the whole text and are 0 for null. Memory use is the text plus one copy of each distinct word.
    """
    symbol_bytes = symbols.encode("ascii")

    def compute_counts(text: bytes) -> tuple[int, ...]:
        num_words, distinct_words = 0, set()
        for chunk in iter_word_chunks(text):
            num_words += len(chunk)
            distinct_words.update(chunk)
        stripped_lengths = [
            len(text.translate(None, to_delete))
            for to_delete in (_CONTINUATION_BYTES, _CAPITALS, symbol_bytes)
        ]
        return (
            num_words,
            len(distinct_words),
            stripped_lengths[0],
            len(text) - stripped_lengths[1],
            len(text) - stripped_lengths[2],
        )

    schema = (
        "words long, distinct_words long, code_points long, capitals long, symbols long"
    )
    return block_udf(lambda block: list(map(compute_counts, block)), schema)(
        to_utf8(text)
    )


def count_filter_failures(
    docs: DataFrame,
    failure_conditions: Mapping[str, Column],
    group_key: Column,
    labels: DataFrame,
) -> DataFrame:
    """Count all `documents`, and those labelled `good` and `toxic`, per `part` (the `group_key`) and `mask`.

    The bitmask has one bit per entry of `failure_conditions`, in order; null counts as a pass. The next bit is set if
    a smaller id in any group has the same text. Duplicate rows are all counted, and each id takes its maximum label.
    """
    failure_bits = [
        coalesce(condition, lit(False)).cast("int") * 2**bit
        for bit, condition in enumerate(failure_conditions.values())
    ]
    flags_df = docs.select(
        "doc_id", text_hash("text"), group_key, sum(failure_bits, lit(0))
    ).toDF("doc_id", "hash", "part", "mask")
    flags_df, metrics = IterationCheckpointer(docs.sparkSession, "flags").store(
        flags_df, count=count("*")
    )
    flags_df = with_duplicate_flags(
        flags_df, docs, DuplicateFilter(flags_df, metrics["count"])
    )
    doc_labels = labels.groupBy("doc_id").agg(
        *(bool_or(col(name) == 1).alias(name) for name in ("quality", "toxic"))
    )
    mask = col("mask") + col("is_duplicate").cast("int") * 2 ** len(failure_conditions)
    return (
        flags_df.join(doc_labels, "doc_id", "left")
        .groupBy("part", mask.alias("mask"))
        .agg(
            count("*").alias("documents"),
            count_if("quality").alias("good"),
            count_if("toxic").alias("toxic"),
        )
    )


def audit_filter_orders(counts: DataFrame, filter_codes: str) -> DataFrame:
    """Expand the output of `count_filter_failures` to one row per `part`, `filter_order` and `step`.

    `filter_codes` has one letter per mask bit. `kept` counts the documents remaining after the step and `removed`
    those it drops, of which `good_lost` and `toxic_lost` have those labels. `redundant` counts documents that fail the
    step's filter but were removed earlier, and `unique_fails` those that fail only this filter. `shapley` is the
    filter's removals summed over all orderings, which equals its Shapley value times the number of orderings.
    """
    if not (
        filter_codes.isalnum()
        and len(filter_codes) == len(set(filter_codes)) <= MAX_FILTERS
    ):
        raise ValueError(
            f"name each of at most {MAX_FILTERS} filters by a letter of its own"
        )

    def filter_bit(step: Column) -> Column:
        return call_function(
            "shiftleft",
            lit(1),
            instr(lit(filter_codes), substring("filter_order", step, 1)) - 1,
        )

    def sum_if(condition: Column, count_col: str = "documents") -> Column:
        return F.sum(when(condition, col(count_col)).otherwise(0))

    orderings = split(lit(" ".join(map("".join, permutations(filter_codes)))), " ")
    steps = sequence(lit(1), lit(len(filter_codes)))
    step = col("step")
    mask = col("mask")
    first_failure = array_min(
        F.filter(steps, lambda pos: mask.bitwiseAND(filter_bit(pos)) > 0)
    )
    removal_step = col("goes_at")
    return (
        counts.withColumn("filter_order", explode(orderings))
        .withColumn("goes_at", coalesce(first_failure, lit(len(filter_codes) + 1)))
        .withColumn("step", explode(steps))
        .groupBy("part", "filter_order", "step")
        .agg(
            sum_if(removal_step > step).alias("kept"),
            sum_if(removal_step == step).alias("removed"),
            sum_if(
                (removal_step < step) & (mask.bitwiseAND(filter_bit(step)) > 0)
            ).alias("redundant"),
            sum_if(mask == filter_bit(step)).alias("unique_fails"),
            sum_if(removal_step == step, "good").alias("good_lost"),
            sum_if(removal_step == step, "toxic").alias("toxic_lost"),
        )
        .withColumn(
            "shapley",
            F.sum("removed").over(Window.partitionBy("part", filter_bit(step))),
        )
    )
