"""Parse each payload once, regardless of how many filters and columns use the result."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, struct

from spokeflow.functions import payloads
from spokeflow.functions.payloads import JsonType


def with_columns_no_pushdown(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like `withColumns`, but prevent predicate pushdown from recomputing them in downstream filters.

    The optimiser inlines a column's expression into every filter that it pushes down. It cannot push a
    filter on a generator's output, so a generator that yields exactly one row per input row acts as a barrier.
    """
    passthrough_columns = [name for name in df.columns if name not in columns]
    values = struct(*[column.alias(name) for name, column in columns.items()])
    return df.select(*passthrough_columns, values.alias("_values")).select(
        *passthrough_columns, inline(array("_values"))
    )


def with_json_struct(messages: DataFrame, fields: Mapping[str, JsonType]) -> DataFrame:
    """Parse the payload into `body`, a struct of `fields` in which values of the wrong type are null.

    `body` itself is null unless the payload is exactly one standard JSON object.
    """
    parsed = _parse_payloads(messages, payloads.object_of(fields).spark_type)
    return with_columns_no_pushdown(
        parsed,
        body=payloads.validate_or_reparse_fields(col("body"), "msg_value", fields),
    )


def with_json_map(messages: DataFrame) -> DataFrame:
    """Parse the payload like `with_json_struct`, but with `body` as a map from each key to its variant value."""
    return with_columns_no_pushdown(
        _parse_payloads(messages, payloads.ANY_OBJECT_SCHEMA), body=col("body")
    )


def _parse_payloads(messages: DataFrame, schema: str) -> DataFrame:
    parsed = messages.withColumn("body", payloads.parse_framed("msg_value", schema))
    return parsed.withColumn(
        "body", payloads.extract_framed_object("body", "msg_value")
    )
