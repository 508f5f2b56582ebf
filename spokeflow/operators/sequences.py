"""Lag/lead and sessionization over per-key sequences, without sorting a whole key in one task.

A window partitioned by key sends all of a key's rows to one task. These operators split each
sequence into chunks, such as days, process the chunks in parallel, and group only the few rows at
chunk boundaries by key. The results match those of a single window over the key.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    when,
)

from spokeflow.functions.columns import floor_div


def with_neighbours(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    chunk: Column,
    columns: Sequence[str],
    wanted: Column | None = None,
    **offsets: int,
) -> DataFrame:
    """Add a struct of `columns` for each named row offset, e.g. `before=-1` for the previous row.

    The struct is null if the offset falls outside the key's sequence. `order_col` must be unique within
    a key, and `chunk` must be non-decreasing in it. Only rows matching the `wanted` predicate are
    returned; the rest are filtered out as soon as their neighbours are resolved.
    """
    wanted = lit(True) if wanted is None else wanted
    span = max(0, *offsets.values()) - min(0, *offsets.values())
    chunk_window = Window.partitionBy(*keys, "_chunk").orderBy(order_col)
    near_boundary = (
        lag(order_col, span).over(chunk_window).isNull()
        | lead(order_col, span).over(chunk_window).isNull()
    )
    # Only boundary rows have neighbours in other chunks. Their null `_inside` puts them in one partition per key.
    boundary_window = Window.partitionBy(*keys, "_inside").orderBy(order_col)
    local_neighbours = {
        name: lead(struct(*columns), offset).over(chunk_window)
        for name, offset in offsets.items()
    }
    global_neighbours = {
        name: coalesce(name, lead(struct(*columns), n).over(boundary_window))
        for name, n in offsets.items()
    }
    return (
        df.withColumn("_chunk", chunk)
        .withColumns(
            local_neighbours | {"_inside": when(~near_boundary, col("_chunk"))}
        )
        .filter(col("_inside").isNull() | wanted)
        .withColumns(global_neighbours)
        .filter(wanted)
        .drop("_chunk", "_inside")
    )


def with_bounded_neighbour(
    df: DataFrame,
    key: str,
    order_col: str,
    chunk_width: int,
    max_gap: int,
    columns: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add the next row as the struct `output_col`, or null if its `order_col` is more than `max_gap` away.

    A negative `max_gap` selects the previous row. Unlike `with_neighbours`, this takes a single pass:
    chunks span `chunk_width`, and rows within `max_gap` of another chunk are replicated into it.
    """
    source_chunk = floor_div(order_col, chunk_width)
    window = Window.partitionBy(key, "_chunk").orderBy(order_col)
    neighbour = lead(struct(order_col, *columns), 1 if max_gap > 0 else -1).over(window)
    return (
        df.withColumn(
            "_chunk",
            explode(
                sequence(source_chunk, floor_div(col(order_col) - max_gap, chunk_width))
            ),
        )
        .withColumn(output_col, neighbour)
        .filter(col("_chunk") == source_chunk)
        .withColumn(
            output_col,
            when(
                F.abs(col(output_col)[order_col] - col(order_col)) <= abs(max_gap),
                col(output_col),
            ),
        )
        .drop("_chunk")
    )


def longest_gaps(
    df: DataFrame, key: str, order_col: str, chunk_width: int
) -> DataFrame:
    """Return each key's `last` value of `order_col` and longest `gap` between values (null for a single value)."""

    def gap_before(start_col: str, end_col: str, *partition_cols: str) -> Column:
        return col(start_col) - lag(end_col).over(
            Window.partitionBy(key, *partition_cols).orderBy(start_col)
        )

    chunk_stats = (
        df.select(key, order_col)
        .distinct()
        .withColumn("_chunk", floor_div(order_col, chunk_width))
        .withColumn("gap", gap_before(order_col, order_col, "_chunk"))
        .groupBy(key, "_chunk")
        .agg(
            F.min(order_col).alias("first"),
            F.max(order_col).alias("last"),
            F.max("gap").alias("gap"),
        )
    )
    gaps = chunk_stats.withColumn("gap", greatest("gap", gap_before("first", "last")))
    return gaps.groupBy(key).agg(F.max("last").alias("last"), F.max("gap").alias("gap"))


@dataclass(frozen=True)
class StepAggregate:
    """A 'sum', 'min' or 'max' over the steps (consecutive row pairs) of a session. Nulls are ignored."""

    fold: str
    of_step: Callable[[Column, Column], Column]

    def over_rows(self, column: str) -> Column:
        return {"sum": F.sum, "min": F.min, "max": F.max}[self.fold](column)

    def of_pair(self, a: Column, b: Column) -> Column:
        if self.fold == "sum":
            return coalesce(a + b, a, b)
        return least(a, b) if self.fold == "min" else greatest(a, b)


@dataclass(frozen=True)
class Sessionizer:
    """Group rows into sessions: maximal runs in which each row is `linked` to the previous one.

    Every row belongs to exactly one session, possibly a single-row one. A session has its key, `first`
    and `last` structs of `order` and `columns`, its row count in `points`, the next session's starting
    `order` value in `following`, and the step aggregates in `totals`. `linked` and the aggregates
    receive the previous and current row as such structs. `order` must be unique within a key.
    """

    key: str
    order: str
    columns: Sequence[str]
    linked: Callable[[Column, Column], Column]
    totals: Mapping[str, StepAggregate] = field(default_factory=dict)

    def find(
        self, df: DataFrame, chunk: Column, wanted: Column | None = None
    ) -> DataFrame:
        """Return the sessions matching `wanted`, filtering out the rest as soon as they are known to be complete."""
        partial_sessions = self.pieces(df, chunk)
        if wanted is None:
            return self.join(partial_sessions)
        return self.join(partial_sessions.filter(col("at_end") | wanted)).filter(wanted)

    def pieces(self, df: DataFrame, chunk: Column) -> DataFrame:
        """Sessionize each `chunk` separately. Sessions flagged `at_end` may continue across a chunk boundary."""
        window = Window.partitionBy(self.key, "chunk").orderBy(self.order)
        point = struct(self.order, *self.columns)
        steps = df.select(
            self.key, chunk.alias("chunk"), self.order, *self.columns
        ).withColumns(
            {
                "first": point,
                "last": point,
                "previous": lag(point).over(window),
                "following": lead(self.order).over(window),
                "points": lit(1),
            }
        )
        at_boundary = F.max(col("previous").isNull() | col("following").isNull())
        return self._merge(
            steps.withColumns(self._step), "chunk", window, at_boundary.alias("at_end")
        )

    def join(self, partial_sessions: DataFrame) -> DataFrame:
        """Merge partial sessions across chunks. Only those at chunk boundaries are grouped by key alone."""
        start = col("first")[self.order]
        window = Window.partitionBy(self.key, "_inside").orderBy(start)
        previous = when(
            lag("chunk").over(window) != col("chunk"), lag("last").over(window)
        )
        steps = partial_sessions.withColumn(
            "_inside", when(~col("at_end"), col("chunk"))
        ).withColumns(
            {
                "previous": previous,
                "following": coalesce("following", lead(start).over(window)),
            }
        )
        totals = {
            name: agg.of_pair(col(name), self._step[name])
            for name, agg in self.totals.items()
        }
        return self._merge(
            steps.withColumns(self._step | totals), "_inside", window
        ).drop("_inside")

    def _merge(
        self,
        steps: DataFrame,
        partition_col: str,
        window: WindowSpec,
        *extra_aggs: Column,
    ) -> DataFrame:
        session_id = F.sum("_starts").over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return (
            steps.withColumn("_run", session_id)
            .groupBy(self.key, partition_col, "_run")
            .agg(*self._summary, *extra_aggs)
            .drop("_run")
        )

    @cached_property
    def _step(self) -> dict[str, Column]:
        """Columns for the step from `previous` to `first`: the new-session flag `_starts`, and its totals if linked."""
        previous = col("previous")
        first = col("first")
        is_linked = coalesce(
            previous.isNotNull() & self.linked(previous, first), lit(False)
        )
        totals = {
            name: when(is_linked, agg.of_step(previous, first))
            for name, agg in self.totals.items()
        }
        return totals | {"_starts": (~is_linked).cast("int")}

    @cached_property
    def _summary(self) -> list[Column]:
        start = f"first.{self.order}"
        fields = [self.order, *self.columns]
        # Aggregate each field separately to keep the buffers fixed-width and avoid a second sort.
        return [
            struct(
                *[min_by(f"first.{name}", start).alias(name) for name in fields]
            ).alias("first"),
            struct(
                *[max_by(f"last.{name}", start).alias(name) for name in fields]
            ).alias("last"),
            F.sum("points").alias("points"),
            max_by("following", start).alias("following"),
            *[agg.over_rows(name).alias(name) for name, agg in self.totals.items()],
        ]
