"""Strict parsing of JSON payloads, at close to the speed of a plain `from_json`.

`from_json` alone is too permissive: it ignores trailing content after the first value and coerces
objects and booleans to strings. Each payload is therefore wrapped in a JSON frame that only parses
correctly around exactly one value. The few payloads whose first parse is ambiguous are reparsed as
variants, which preserve the original JSON type.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    concat,
    crc32,
    from_json,
    get,
    lit,
    schema_of_variant,
    to_json,
    transform,
    try_variant_get,
    when,
)

from spokeflow.functions.columns import ColumnOrName, as_column, is_finite

ANY_OBJECT_SCHEMA = "map<string, variant>"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unparsed",
}

# Match non-string JSON values that `from_json` has coerced to strings. It also reformats floating-point numbers.
_NON_STRING_PATTERN = r'[\[{]|(?:true|false|"-?Infinity"|-?\d++\.\d++(?:E-?\d++)?)\z'
_INTEGER_PATTERN = r"-?\d++\z"


class JsonType(NamedTuple):
    """Parsing rules for an expected JSON type. Values of any other type become null.

    spark_type: the Spark type used in the first parse.
    doubtful: checks whether a value from the first parse may have been coerced from another JSON type.
    exact: extracts the value from a variant with strict type checking.
    """

    spark_type: str
    doubtful: Callable[[Column], Column]
    exact: Callable[[Column], Column]


def json_type(value: ColumnOrName) -> Column:
    """Return a variant's JSON type: 'null', 'boolean', 'number', 'string', 'array' or 'object'."""
    variant_schema = schema_of_variant(value)
    return (
        when(variant_schema == "STRING", "string")
        .when(variant_schema == "BOOLEAN", "boolean")
        .when(variant_schema.startswith("ARRAY"), "array")
        .when(variant_schema.startswith("OBJECT"), "object")
        .when(variant_schema != "VOID", "number")
        .otherwise("null")
    )


def _always_false(value: Column) -> Column:
    return lit(False)


def _variant_to_number(value: Column) -> Column:
    # Anything but a finite number serialises to non-numeric text, so the cast returns null.
    return to_json(value).try_cast("double")


def _variant_to_integer(value: Column) -> Column:
    return when(~to_json(value).contains("."), to_json(value).try_cast("int"))


def _variant_to_string(value: Column) -> Column:
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def _variant_to_string_or_number(value: Column) -> Column:
    text = when(json_type(value).isin("string", "number"), value.try_cast("string"))
    # A variant drops the ".0" from 42.0, but its DECIMAL type still distinguishes it from 42.
    is_whole_decimal = schema_of_variant(value).startswith("DECIMAL") & text.rlike(
        r"\A-?\d{1,18}\z"
    )
    return when(is_whole_decimal, concat(text, lit(".0"))).otherwise(text)


VARIANT = JsonType("variant", _always_false, lambda value: value)
NUMBER = JsonType("double", lambda value: ~is_finite(value), _variant_to_number)
INTEGER = JsonType("int", _always_false, _variant_to_integer)
STRING = JsonType(
    "string",
    lambda text: text.rlike(rf"\A(?:{_NON_STRING_PATTERN}|{_INTEGER_PATTERN})"),
    _variant_to_string,
)
STRING_OR_NUMBER = JsonType(
    "string",
    lambda text: text.rlike(rf"\A(?:{_NON_STRING_PATTERN})"),
    _variant_to_string_or_number,
)


def array_of(element_type: JsonType) -> JsonType:
    """Build the `JsonType` for an array of numbers. Non-numeric elements become null."""
    return JsonType(
        f"array<{element_type.spark_type}>",
        lambda array: element_type.doubtful(array_min(array))
        | element_type.doubtful(array_max(array)),
        lambda value: transform(value.try_cast("array<variant>"), element_type.exact),
    )


def object_of(fields: Mapping[str, JsonType]) -> JsonType:
    """Build the `JsonType` for an object, keeping only `fields`. Keys are matched case-sensitively."""

    def from_variant(value: Column) -> Column:
        return extract_variant_fields(
            fields, lambda key: try_variant_get(value, f"$.{key}", "variant")
        )

    return JsonType(
        "struct<"
        + ", ".join(
            f"{key}: {field_type.spark_type}" for key, field_type in fields.items()
        )
        + ">",
        lambda struct: reduce(
            or_,
            [field_type.doubtful(struct[key]) for key, field_type in fields.items()],
        ),
        from_variant,
    )


def extract_variant_fields(
    fields: Mapping[str, JsonType], get_variant: Callable[[str], Column]
) -> Column:
    """Build a struct of `fields`, extracting each from the variant that `get_variant` returns for its key."""
    return F.struct(
        *[
            field_type.exact(get_variant(key)).alias(key)
            for key, field_type in fields.items()
        ]
    )


def parse_framed(payload: ColumnOrName, object_type: str) -> Column:
    """Wrap a payload in a JSON frame and parse it for `extract_framed_object`.

    The frame ends with the payload's checksum, so a payload cannot accidentally supply a valid ending itself.
    """
    checksum = crc32(payload).cast("string")
    framed = concat(lit('{"body":'), payload, lit(',"seal":'), checksum, lit("}"))
    return from_json(
        framed,
        f"body {object_type}, seal bigint, unparsed string",
        _STRICT_JSON_OPTIONS,
    )


def extract_framed_object(parsed: ColumnOrName, payload: ColumnOrName) -> Column:
    """Return the parsed object, or null unless the payload is exactly one valid JSON object matching the schema."""
    parsed = as_column(parsed)
    return when(parsed.unparsed.isNull() & (parsed.seal == crc32(payload)), parsed.body)


def validate_or_reparse_fields(
    first_parse: Column, payload: ColumnOrName, fields: Mapping[str, JsonType]
) -> Column:
    """Return `first_parse` unless it is null or ambiguous, in which case reparse `fields` strictly as variants."""

    def extract_fields(parsed: Column) -> Column:
        is_valid_object = extract_framed_object(parsed, payload).isNotNull()
        return when(
            is_valid_object,
            extract_variant_fields(fields, lambda key: parsed.body[key]),
        )

    variants = parse_framed(
        payload, object_of(dict.fromkeys(fields, VARIANT)).spark_type
    )
    # Transforming a one-element array parses the payload once instead of once per field.
    reparsed = get(transform(F.array(variants), extract_fields), 0)
    needs_reparse = first_parse.isNull() | object_of(fields).doubtful(first_parse)
    return when(needs_reparse, reparsed).otherwise(first_parse)
