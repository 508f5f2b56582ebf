"""Simulate queueing delay for a rate-limited stream that triggers once per second."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    lit,
    row_number,
    struct,
    unix_micros,
)

from spokeflow.functions.columns import floor_div
from spokeflow.functions.times import SECOND, micros_to_date

BATCH_LIMITS = (1, 10, 100, 1000)


def simulate_batch_waits(
    messages: DataFrame, limits: Sequence[int] = BATCH_LIMITS, chunk_size: int = 2**18
) -> DataFrame:
    """Compute wait times and counts (`messages`, `delayed` over 1s) per `batch_limit`, partition and arrival day.

    A batch triggers every whole second and reads up to its limit of already arrived messages from each partition,
    in offset order. With slots numbered consecutively across batches, a message takes the later of the first slot
    of the second after its arrival and the slot after its predecessor's. Its slot minus its row number in the
    partition is therefore a running maximum. This is computed within chunks of offsets and then across per-chunk
    aggregates, so no task sorts a whole partition.
    """
    keys = ["msg_partition", "chunk"]
    shift_columns = {limit: f"ahead_{limit}" for limit in limits}
    chunk_window = Window.partitionBy(*keys).orderBy("msg_offset")
    numbered = messages.select(
        "msg_partition",
        "msg_offset",
        floor_div("msg_offset", chunk_size).alias("chunk"),
        unix_micros("msg_ts").alias("t"),
    ).withColumn("number", row_number().over(chunk_window).cast("bigint"))
    earliest_batch = floor_div("t", SECOND) + 1
    numbered = numbered.withColumns(
        {
            name: limit * earliest_batch - col("number")
            for limit, name in shift_columns.items()
        }
    )

    preceding_window = (
        Window.partitionBy("msg_partition")
        .orderBy("chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rows_before = col("before")
    chunk_carryover = (
        numbered.groupBy(*keys)
        .agg(
            count("*").alias("size"),
            *[F.max(name).alias(name) for name in shift_columns.values()],
        )
        .withColumn("before", coalesce(F.sum("size").over(preceding_window), lit(0)))
        .select(
            *keys,
            *[
                (
                    F.max(col(n) - rows_before).over(preceding_window) + rows_before
                ).alias(f"left_{n}")
                for n in shift_columns.values()
            ],
        )
    )
    waits = []
    for limit, name in shift_columns.items():
        batch_start = (
            floor_div(col("number") + greatest(name, f"left_{name}"), limit) * SECOND
        )
        waits.append(
            struct(
                lit(limit).alias("batch_limit"), (batch_start - col("t")).alias("wait")
            )
        )
    return (
        numbered.withColumns(
            {name: F.max(name).over(chunk_window) for name in shift_columns.values()}
        )
        .join(chunk_carryover, keys)
        .select(
            "msg_partition",
            micros_to_date("t").alias("arrival_day"),
            inline(array(*waits)),
        )
        .groupBy("batch_limit", "msg_partition", "arrival_day")
        .agg(
            count("*").alias("messages"),
            count_if(col("wait") > SECOND).alias("delayed"),
            (avg("wait") / SECOND).alias("mean_wait_s"),
            (F.max("wait") / SECOND).alias("max_wait_s"),
        )
    )
