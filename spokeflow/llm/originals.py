"""Match quoted passages to their source messages, without skew from heavily duplicated passages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    lead,
    least,
    lit,
    pmod,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from spokeflow.sources.workspace import IterationCheckpointer


def with_originals(passages: DataFrame) -> DataFrame:
    """Return quotes (`level` > 0) that have an earlier source message, with its timestamp and id as `original`.

    The `open` copies of each `passage` form a FIFO queue ordered by `sent_ts` and `message_id`, and each level 1
    quote dequeues one, so the k-th reply matches the k-th unanswered copy. Deeper quotes, and quotes that arrive
    when the queue is empty, fall back to the latest copy.

    The queue length is a running sum, clamped at zero using its running minimum. Both are computed within range
    partitions of roughly equal size and then combined across partitions, so no task sorts all rows of one passage.
    """
    partitioned = passages.repartitionByRange("sent_ts", "message_id").withColumn(
        "range", spark_partition_id()
    )
    checkpointed, _ = IterationCheckpointer(passages.sparkSession, "passages").store(
        partitioned
    )
    level = col("level")
    range_window = Window.partitionBy("passage", "range").orderBy(
        "sent_ts", "message_id", level.desc(), "block"
    )
    running_window = range_window.rowsBetween(Window.unboundedPreceding, 0)
    local_totals = checkpointed.withColumns(
        {
            "offers": count_if((level == 0) & col("open")).over(running_window),
            "claims": count_if(level == 1).over(running_window),
            "latest": F.max(_source_message()).over(running_window),
            "is_last": lead(level).over(range_window).isNull(),
        }
    )
    balance = col("offers") - col("claims")
    local_totals = local_totals.withColumn(
        "low", least(F.min(balance).over(_preceding_rows(range_window)), lit(0))
    )
    global_totals = local_totals.join(
        _compute_range_carry_over(local_totals.filter("is_last"), balance),
        ["passage", "range"],
    ).withColumns(
        {
            "offers": expr("offers + carried.offers"),
            "claims": expr("claims + carried.claims"),
            "latest": coalesce("latest", "carried.latest"),
            "low": expr("least(low + carried.offers - carried.claims, carried.low)"),
        }
    )
    # An open copy and the quote that dequeues it share a key. Other rows get a negative hashed key to avoid skew.
    match_key = (
        when((level == 0) & col("open"), col("offers"))
        .when((level == 1) & (balance >= col("low")), col("claims") + col("low"))
        .otherwise(-1 - pmod(xxhash64("message_id"), lit(2**62)))
    )
    matched_source = F.max(when(col("ticket") > 0, _source_message())).over(
        Window.partitionBy("passage", "ticket")
    )
    keyed = global_totals.select(*passages.columns, "latest", match_key.alias("ticket"))
    resolved = keyed.select(
        *passages.columns, coalesce(matched_source, "latest").alias("original")
    )
    return resolved.filter("level > 0 AND original IS NOT NULL")


def _source_message() -> Column:
    return when(col("level") == 0, struct("sent_ts", "message_id"))


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _compute_range_carry_over(last_rows: DataFrame, balance: Column) -> DataFrame:
    """Compute the running aggregates carried over from earlier ranges, given each passage's last row per range."""
    preceding_ranges = _preceding_rows(Window.partitionBy("passage").orderBy("range"))
    prefix_sums = {
        f"earlier_{name}": coalesce(F.sum(name).over(preceding_ranges), lit(0))
        for name in ("offers", "claims")
    }
    min_balance = least("low", balance) + col("earlier_offers") - col("earlier_claims")
    carry_over = struct(
        col("earlier_offers").alias("offers"),
        col("earlier_claims").alias("claims"),
        F.min(min_balance).over(preceding_ranges).alias("low"),
        F.max("latest").over(preceding_ranges).alias("latest"),
    )
    return last_rows.withColumns(prefix_sums).select(
        "passage", "range", carry_over.alias("carried")
    )
