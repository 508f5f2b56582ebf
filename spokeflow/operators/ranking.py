"""Top-N, ranking and median operators for groups that may be too large for a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    lit,
    max_by,
    row_number,
    shiftright,
    struct,
)

from spokeflow.functions.columns import ColumnOrName


def last_row_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    columns: Sequence[str],
) -> DataFrame:
    """Return `keys` and `columns` of each group's last row by `order_by`, using map-side partial aggregation."""
    last_row = max_by(struct(*columns), struct(*order_by))
    return df.groupBy(*keys).agg(last_row.alias("_last")).select(*keys, "_last.*")


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `limit` rows of each group, with their row number in `rank_col`.

    For limits up to 1000, Spark applies the limit in every task before the shuffle.
    """
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(rank_col, row_number().over(window)).filter(
        col(rank_col) <= limit
    )


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    order_by: Sequence[ColumnOrName],
    **weights: Column,
) -> DataFrame:
    """Add per-group running sums of `weights`, sorting each bucket separately rather than the whole group.

    `bucket` must be non-decreasing in `order_by`. Neither `bucket` nor the keys may be null.
    """
    df = df.withColumn("_bucket", bucket)
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_bucket")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_totals = struct(
        *[F.sum(name).over(preceding_window).alias(name) for name in weights]
    )
    bucket_offsets = (
        df.groupBy(*keys, "_bucket")
        .agg(*[F.sum(weight).alias(name) for name, weight in weights.items()])
        .select(*keys, "_bucket", preceding_totals.alias("_offset"))
    )
    running_window = (
        Window.partitionBy(*keys, "_bucket")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        df.withColumns(
            {
                name: F.sum(weight).over(running_window)
                for name, weight in weights.items()
            }
        )
        .join(bucket_offsets, [*keys, "_bucket"])
        .withColumns(
            {name: col(name) + coalesce(f"_offset.{name}", lit(0)) for name in weights}
        )
        .drop("_bucket", "_offset")
    )


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    order_by: Sequence[ColumnOrName],
    rank_col: str,
) -> DataFrame:
    """Add a per-group `row_number` as `rank_col`, computed with `with_running_totals`."""
    return with_running_totals(df, keys, bucket, order_by, **{rank_col: lit(1)})


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, bucket_bits: int
) -> DataFrame:
    """Compute each group's `median` of an integer column, averaging the two middle values for an even count.

    Spark's built-in `median` collects a group's values in one task. This uses a histogram to find the
    buckets containing the median and sorts only those, each with at most 2 ** bucket_bits distinct values.
    """
    value_counts = (
        df.groupBy(*keys, value_col)
        .count()
        .withColumn("_bucket", shiftright(value_col, bucket_bits))
    )

    def contains_median(preceding_count: Column, size: Column) -> Column:
        return (2 * preceding_count <= col("_total")) & (
            2 * (preceding_count + size) >= col("_total")
        )

    group_window = Window.partitionBy(*keys)
    histogram = (
        value_counts.groupBy(*keys, "_bucket")
        .agg(F.sum("count").alias("_size"))
        .withColumns(
            {
                "_before": F.sum("_size").over(group_window.orderBy("_bucket"))
                - col("_size"),
                "_total": F.sum("_size").over(group_window),
            }
        )
    )
    median_buckets = histogram.filter(contains_median(col("_before"), col("_size")))
    running_count = F.sum("count").over(
        Window.partitionBy(*keys, "_bucket").orderBy(value_col)
    )
    return (
        value_counts.join(median_buckets, [*keys, "_bucket"])
        .withColumn("_before", col("_before") + running_count - col("count"))
        .filter(contains_median(col("_before"), col("count")))
        .groupBy(*keys)
        .agg(avg(value_col).alias("median"))
    )
