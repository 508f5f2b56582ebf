"""Salting helpers for joins and shuffles on skewed keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, count, lit, pmod, xxhash64

from spokeflow.sources.workspace import broadcast_if_small, text_row_weight

NUM_SALTS = 64


def salted_join(
    df: DataFrame, lookup: DataFrame, key: str, salt_by: str, how: str = "inner"
) -> DataFrame:
    """Inner- or left-join `df` to a `lookup` of any size, salting the join key to spread hot keys across tasks.

    Each key's rows are hashed on `salt_by` into `NUM_SALTS` buckets. Lookup rows are replicated only for the
    salts that occur in `df`, which avoids unnecessary copies for rare keys.
    """
    salted_df = df.withColumn("_salt", pmod(xxhash64(salt_by), lit(NUM_SALTS)))
    salted_lookup = salted_df.select(key, "_salt").distinct().join(lookup, key)
    return salted_df.join(salted_lookup, [key, "_salt"], how).drop("_salt")


def with_skew_salt(
    df: DataFrame, key: str, salt_by: str, rows_per_salt: int
) -> DataFrame:
    """Add a salt column `part`, hashed from `salt_by`, that splits hot keys into groups of about `rows_per_salt`.

    `key` is a nullable string column, and the only one scanned to find hot keys. `part` is null for other keys.
    """
    salt_counts = df.groupBy(col(key).alias("_key")).agg(
        ceil(count("*") / rows_per_salt).alias("_parts")
    )
    hot_keys = broadcast_if_small(
        salt_counts.filter("_parts > 1"), text_row_weight("_key")
    )
    joined_df = df.join(hot_keys, col(key).eqNullSafe(col("_key")), "left")
    return joined_df.withColumn("part", pmod(xxhash64(salt_by), col("_parts"))).drop(
        "_key", "_parts"
    )
