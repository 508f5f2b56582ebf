"""Remove denylisted keys from documents of any schema, in a single pass that runs entirely in the JVM.

Payloads are validated as JSON and then edited as text, so the remaining content is preserved verbatim.
"""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    json_object_keys,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    right,
    sort_array,
    struct,
    when,
)

from spokeflow.functions.payloads import VARIANT
from spokeflow.operators.parsing import with_json_struct
from spokeflow.telemetry.decode import MALFORMED_JSON, is_accepted

# Keys that no consumer needs. The spelling matches the source feed.
DENYLISTED_KEYS = ("Speed", "qrcode", "Batery", "rangeEstimated")

_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'

# This character cannot appear unescaped in valid JSON, so it is safe to use as a marker.
_REMOVAL_MARKER = "\x01"
_UP_TO_BRACKET_PATTERN = rf'(?:[^"\[\]{{}}]++|{_JSON_STRING_PATTERN})*+[\[\]{{}}]?'


def with_stripped_documents(
    messages: DataFrame, keys: Iterable[str] = DENYLISTED_KEYS
) -> DataFrame:
    """Add `document`, the payload with `keys` stripped at any depth, and `removed`, the number of fields stripped.

    Fields nested in a removed value are not counted. A payload that is not a single JSON object gets a
    `reject_reason` and a null document. Keys match exactly, regardless of escaping. Supports streaming DataFrames.
    """
    name_pattern = "|".join(
        ["".join(map(_json_char_pattern, name)) for name in sorted(set(keys))]
        or ["(?!)"]
    )
    key_pattern = rf'\s*+"(?:{name_pattern})"\s*+:\s*+'
    nested_key_pattern = key_pattern + r"(?=[\[{])"

    validated = with_json_struct(messages, {"any_key": VARIANT})
    validated = validated.withColumn(
        "reject_reason", when(col("body").isNull(), MALFORMED_JSON)
    )
    has_nested_value = is_accepted() & col("msg_value").rlike(
        "[{,]" + nested_key_pattern
    )
    marked = regexp_replace(
        "msg_value",
        _key_prefix_pattern("{,", nested_key_pattern),
        f"$0{_REMOVAL_MARKER}",
    )
    tokens = when(
        has_nested_value, regexp_extract_all(marked, lit(_UP_TO_BRACKET_PATTERN), 0)
    )
    flattened = when(
        is_accepted(),
        coalesce(_replace_marked_values_with_zero(col("_pieces")), "msg_value"),
    )

    scalar_pattern = rf"(?:{_JSON_STRING_PATTERN}|[^\s,}}]++)"
    non_leading_stripped = regexp_replace(
        "_flat", _key_prefix_pattern(",", key_pattern) + scalar_pattern, "$1"
    )
    document = regexp_replace(
        non_leading_stripped,
        _key_prefix_pattern("{", key_pattern) + scalar_pattern + r"\s*+,?",
        "$1{",
    )
    return (
        validated.withColumn("_pieces", tokens)
        .withColumn("_flat", flattened)
        .withColumns(
            {
                "document": document,
                "removed": regexp_count(
                    "_flat", lit(_key_prefix_pattern("{,", key_pattern))
                ),
            }
        )
        .drop("body", "_pieces", "_flat")
    )


def strip_keys(messages: DataFrame, keys: Iterable[str] = DENYLISTED_KEYS) -> DataFrame:
    """Return the partition, offset, `document`, top-level `kept_keys` and `removed` for each JSON object payload."""
    stripped = with_stripped_documents(messages, keys).filter(is_accepted())
    return stripped.select(
        "msg_partition",
        "msg_offset",
        "document",
        top_level_keys("document").alias("kept_keys"),
        "removed",
    )


def top_level_keys(column: str) -> Column:
    """Return a JSON object's distinct keys as a comma-separated string, sorted by code point."""
    return array_join(sort_array(array_distinct(json_object_keys(column))), ",")


def _key_prefix_pattern(delimiters: str, key_pattern: str) -> str:
    """Build a regex that scans from the previous match to a key after one of `delimiters`, skipping string literals."""
    return rf'\G((?:[^"{delimiters}]++|{_JSON_STRING_PATTERN}|[{delimiters}](?!{key_pattern}))*+)[{delimiters}]{key_pattern}'


def _json_char_pattern(character: str) -> str:
    """Build a regex matching every literal or escaped form of a character in a JSON string."""
    code_units = character.encode("utf-16-be").hex(" ", 2).split()
    forms = {
        json.dumps(character, ensure_ascii=False)[1:-1],
        *(["\\/"] if character == "/" else []),
    }
    literal_patterns = [
        "".join(rf"\x{{{ord(char):x}}}" for char in form) for form in sorted(forms)
    ]
    return (
        "(?:"
        + "|".join(
            [*literal_patterns, "".join(rf"\\u(?i:{unit})" for unit in code_units)]
        )
        + ")"
    )


def _replace_marked_values_with_zero(tokens: Column) -> Column:
    """Concatenate bracket-terminated tokens, replacing every marked object or array with 0.

    A regex cannot find the end of an arbitrarily nested value, so this tracks bracket depth.
    """

    def make_state(
        index: Column, depth: Column, consumed: Column, output: Column
    ) -> Column:
        return struct(
            index.alias("at"),
            depth.alias("depth"),
            consumed.alias("done"),
            output.alias("kept"),
        )

    def flush_tokens(acc: Column, end_index: Column) -> Column:
        return concat(
            acc.kept,
            array_join(F.slice(tokens, acc.done + 1, end_index - acc.done), ""),
        )

    def consume_token(acc: Column, token: Column) -> Column:
        index = acc.at + 1
        depth_delta = when(right(token, lit(1)).isin("[", "{"), 1).otherwise(-1)
        return (
            when(
                acc.depth > 0,
                make_state(index, acc.depth + depth_delta, index, acc.kept),
            )
            .when(
                token.contains(_REMOVAL_MARKER),
                make_state(index, lit(1), index, flush_tokens(acc, index)),
            )
            .otherwise(make_state(index, acc.depth, acc.done, acc.kept))
        )

    initial_state = make_state(lit(0), lit(0), lit(0), lit(""))
    return regexp_replace(
        aggregate(
            tokens, initial_state, consume_token, lambda acc: flush_tokens(acc, acc.at)
        ),
        f"{_REMOVAL_MARKER}.",
        "0",
    )
