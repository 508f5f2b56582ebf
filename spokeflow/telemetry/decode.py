"""Decode and validate the payloads of the raw, stage and record topics.

Every decoder preserves all input rows and columns. It adds the fields that could be parsed and a
`reject_reason` that is null for valid messages. Decoders support both batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_contains, coalesce, col, concat, get, size, when

from spokeflow.functions.payloads import (
    INTEGER,
    NUMBER,
    STRING,
    STRING_OR_NUMBER,
    VARIANT,
    JsonType,
    array_of,
    object_of,
)
from spokeflow.functions.times import parse_position_time, parse_update_time
from spokeflow.operators.parsing import with_columns_no_pushdown, with_json_struct

MALFORMED_JSON = "malformed_json"


def report_field_types(number_type: JsonType = NUMBER) -> dict[str, JsonType]:
    """Return the JSON type of each required report field, keyed by its name in the source feed."""
    return {
        "bike_in_station": number_type,
        "DeviceName": STRING_OR_NUMBER,
        "porcBattery": number_type,
        "geometry": object_of({"coordinates": array_of(number_type)}),
        "Address": STRING_OR_NUMBER,
        "datePosition": STRING_OR_NUMBER,
        "lastUpdate": STRING_OR_NUMBER,
    }


# Stage document fields, in the order in which they are published.
DOCUMENT_FIELD_TYPES = {
    "bikeNum": STRING,
    "battery": INTEGER,
    "location": object_of({"lat": NUMBER, "lon": NUMBER}),
    "coordX": NUMBER,
    "coordY": NUMBER,
    "address": STRING,
    "datePosition": STRING,
    "lastUpdate": STRING,
}

# Maps each required field's reject reason to its decoded column, in validation order.
_REQUIRED_FIELDS = {
    "bike_in_station": "bike_in_station",
    "DeviceName": "bike_num",
    "porcBattery": "battery",
    "coordinates": "coord_x",
    "Address": "address",
    "datePosition": "date_position",
    "lastUpdate": "last_update",
}


def is_accepted() -> Column:
    return col("reject_reason").isNull()


def rejected() -> Column:
    return col("reject_reason").isNotNull()


def clear_accepted_payloads(decoded: DataFrame) -> DataFrame:
    """Null out accepted payloads before caching; only the quarantine needs the raw payload after decoding."""
    return decoded.withColumn("msg_value", when(rejected(), col("msg_value")))


def decode_reports(messages: DataFrame) -> DataFrame:
    """Add a raw report's seven fields. Both timestamps remain unvalidated strings, and no ranges are checked."""
    return extract_report_fields(with_json_struct(messages, report_field_types()))


def extract_report_fields(parsed: DataFrame) -> DataFrame:
    """Flatten `body`, a struct matching `report_field_types`, into report columns and a reject reason."""
    body = col("body")
    coordinates = body.geometry.coordinates
    # For an absent value, `array_contains` returns null rather than false if the array contains a null.
    all_numeric = array_contains(coordinates, float("inf")).isNotNull()
    position = when((size(coordinates) >= 2) & all_numeric, coordinates)
    reports = parsed.withColumns(
        {
            "bike_in_station": body.bike_in_station.try_cast("int"),
            "bike_num": body.DeviceName,
            "battery": body.porcBattery.try_cast("int"),
            "coord_x": get(position, 0),
            "coord_y": get(position, 1),
            "address": body.Address,
            "date_position": body.datePosition,
            "last_update": body.lastUpdate,
        }
    )
    field_errors = [
        when(col(column).isNull(), reason)
        for reason, column in _REQUIRED_FIELDS.items()
    ]
    all_fields_invalid = concat(*field_errors).isNotNull()
    reason = when(all_fields_invalid, MALFORMED_JSON).otherwise(coalesce(*field_errors))
    return reports.withColumn("reject_reason", reason).drop("body")


def decode_documents(messages: DataFrame) -> DataFrame:
    """Add a stage document's fields. A field of the wrong type becomes null without affecting the others."""
    body = col("body")
    # Bike numbers look numeric, so reading them as strings would force a second parse of every row.
    parsed = with_json_struct(messages, DOCUMENT_FIELD_TYPES | {"bikeNum": VARIANT})
    return parsed.withColumns(
        {
            "bike_num": STRING.exact(body.bikeNum),
            "battery": body.battery,
            "location": when(
                coalesce(body.location.lat, body.location.lon).isNotNull(),
                body.location,
            ),
            "coord_x": body.coordX,
            "coord_y": body.coordY,
            "address": body.address,
            "date_position": body.datePosition,
            "last_update": body.lastUpdate,
            "reject_reason": when(body.isNull(), MALFORMED_JSON),
        }
    ).drop("body")


def with_parsed_times(df: DataFrame) -> DataFrame:
    """Add `position_time` and `update_time`, each null if its source string is malformed."""
    return with_columns_no_pushdown(
        df,
        position_time=parse_position_time("date_position"),
        update_time=parse_update_time("last_update"),
    )


def reject_where(decoded: DataFrame, **conditions: Column) -> DataFrame:
    """Set `reject_reason` to the name of the first matching condition, unless the message is already rejected."""
    reasons = [when(condition, reason) for reason, condition in conditions.items()]
    return decoded.withColumn("reject_reason", coalesce("reject_reason", *reasons))


def validate_times(decoded: DataFrame) -> DataFrame:
    """Parse both timestamps and reject messages in which either is malformed."""
    return reject_where(
        with_parsed_times(decoded),
        datePosition_format=col("position_time").isNull(),
        lastUpdate_format=col("update_time").isNull(),
    )


def decode_typed_reports(messages: DataFrame) -> DataFrame:
    """Decode raw reports and validate their timestamps for conversion to typed records."""
    return validate_times(decode_reports(messages))


def decode_for_fanout(messages: DataFrame) -> DataFrame:
    """Decode like `decode_typed_reports`, adding `stage_reason`: the reject reason before timestamp validation."""
    return validate_times(
        decode_reports(messages).withColumn("stage_reason", col("reject_reason"))
    )
