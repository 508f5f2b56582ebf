"""Reparse rejected reports leniently, tolerating only formatting differences."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat,
    lit,
    map_entries,
    regexp_extract,
    regexp_replace,
    rpad,
    size,
    struct,
    try_element_at,
    when,
)

from spokeflow.functions.columns import is_finite
from spokeflow.functions.payloads import NUMBER, STRING, extract_variant_fields
from spokeflow.functions.text import ascii_lower
from spokeflow.operators.parsing import with_columns_no_pushdown, with_json_map
from spokeflow.telemetry.decode import (
    validate_times,
    extract_report_fields,
    report_field_types,
)

_QUOTED_NUMBER_PATTERN = r"\A-?\d+(\.\d+)?\z"
_LENIENT_TIME_PATTERN = (
    r"\A(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(?:\.(\d{1,6}))?Z?\z"
)


def decode_leniently(messages: DataFrame) -> DataFrame:
    """Decode like `decode_typed_reports`, with three repairs.

    Missing keys fall back to an unambiguous case-insensitive match; numbers may be quoted; and timestamps
    may have a space instead of T, fewer fractional digits or a trailing Z. Nulls, invalid dates, time zone
    offsets and malformed JSON are still rejected, because repairing them would require guessing.
    """
    field_types = report_field_types(NUMBER._replace(exact=_parse_lenient_number))
    matched_fields = struct(
        *[_find_member(map_entries("body"), key).alias(key) for key in field_types]
    )
    parsed = with_json_map(messages).withColumn("body", matched_fields)
    body = extract_variant_fields(field_types, lambda key: col("body")[key])
    reports = extract_report_fields(with_columns_no_pushdown(parsed, body=body))
    normalized_times = {
        "date_position": _normalize_timestamp("date_position", keep_fraction=False),
        "last_update": _normalize_timestamp("last_update", keep_fraction=True),
    }
    return validate_times(reports.withColumns(normalized_times))


def _find_member(entries: Column, key: str) -> Column:
    exact_matches = F.filter(entries, lambda entry: entry.key == key)
    case_insensitive_matches = F.filter(
        entries, lambda entry: ascii_lower(entry.key) == key.lower()
    )
    is_unambiguous = size(array_distinct(case_insensitive_matches.key)) == 1
    matches = when(size(exact_matches) > 0, exact_matches).when(
        is_unambiguous, case_insensitive_matches
    )
    return try_element_at(matches, lit(-1)).value


def _parse_lenient_number(value: Column) -> Column:
    text = STRING.exact(value)
    quoted_number = when(text.rlike(_QUOTED_NUMBER_PATTERN), text.try_cast("double"))
    return coalesce(NUMBER.exact(value), when(is_finite(quoted_number), quoted_number))


def _normalize_timestamp(column: str, keep_fraction: bool) -> Column:
    parts = [regexp_replace(column, _LENIENT_TIME_PATTERN, "$1T$2")]
    if keep_fraction:
        parts += [
            lit("."),
            rpad(regexp_extract(column, _LENIENT_TIME_PATTERN, 3), 6, "0"),
        ]
    return when(col(column).rlike(_LENIENT_TIME_PATTERN), concat(*parts)).otherwise(
        col(column)
    )
