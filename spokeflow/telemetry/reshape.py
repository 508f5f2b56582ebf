"""Convert decoded reports to the two downstream formats: stage documents and typed records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    from_json,
    lit,
    replace,
    shiftleft,
    struct,
    to_json,
)

from spokeflow.telemetry.decode import DOCUMENT_FIELD_TYPES

DOCUMENT_COLUMNS = (
    "bike_num",
    "battery",
    "location",
    "coord_x",
    "coord_y",
    "address",
    "date_position",
    "last_update",
)

# Maps each JSON key of a published record to its column name and type, in serialization order.
RECORD_FIELDS = {
    "bikeInStation": ("bike_in_station", "int"),
    "bikeNum": ("bike_num", "string"),
    "battery": ("battery", "int"),
    "coordX": ("coord_x", "double"),
    "coordY": ("coord_y", "double"),
    "address": ("address", "string"),
    "datePosition": ("date_position", "timestamp_ntz"),
    "lastUpdate": ("last_update", "timestamp_ntz"),
}
RECORD_COLUMNS = tuple(column for column, _ in RECORD_FIELDS.values())

# Spark's default format truncates timestamps to milliseconds.
_RECORD_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def to_documents(reports: DataFrame) -> DataFrame:
    """Add the geo point used by the map, and replace commas in the address with spaces."""
    return reports.withColumns(
        {
            "location": struct(
                col("coord_y").alias("lat"), col("coord_x").alias("lon")
            ),
            "address": replace("address", lit(","), lit(" ")),
        }
    )


def as_records(reports: DataFrame) -> DataFrame:
    """Replace both timestamp strings with their parsed `timestamp_ntz` values."""
    return reports.withColumns(
        {"date_position": col("position_time"), "last_update": col("update_time")}
    )


def message_id() -> Column:
    """Pack a message's offset and partition into a single ID. Supports up to 65,536 partitions."""
    return shiftleft("msg_offset", 16).bitwiseOR(col("msg_partition"))


def to_archived_reports(reports: DataFrame) -> DataFrame:
    """Build archive rows: typed records with their message ID and arrival time."""
    metadata_columns = [
        message_id().alias("report_id"),
        col("msg_ts").alias("received_ts"),
    ]
    return as_records(reports).select(
        *metadata_columns, *RECORD_COLUMNS, "msg_partition", "msg_offset"
    )


def stage_messages(reports: DataFrame) -> DataFrame:
    """Serialize each report as an unkeyed message containing its stage document as compact JSON."""
    fields = [
        col(column).alias(key)
        for key, column in zip(DOCUMENT_FIELD_TYPES, DOCUMENT_COLUMNS)
    ]
    return _to_messages(
        to_documents(reports), "stage", lit(None), to_json(struct(*fields))
    )


def record_messages(reports: DataFrame) -> DataFrame:
    """Serialize each report as a message keyed by bike and containing the full typed record."""
    fields = [col(column).alias(key) for key, (column, _) in RECORD_FIELDS.items()]
    value = to_json(struct(*fields), _RECORD_JSON_OPTIONS)
    return _to_messages(as_records(reports), "records", col("bike_num"), value)


def _to_messages(df: DataFrame, topic: str, key: Column, value: Column) -> DataFrame:
    return df.select(
        "msg_offset",
        "msg_partition",
        lit(topic).alias("topic"),
        "msg_ts",
        key.cast("string").alias("msg_key"),
        value.alias("msg_value"),
    )


def parse_stage_messages(messages: DataFrame) -> DataFrame:
    """Add the document columns to messages from `stage_messages`, which need no validation."""
    spark_types = [
        field_type.spark_type for field_type in DOCUMENT_FIELD_TYPES.values()
    ]
    return _parse_json_fields(
        messages,
        dict(zip(DOCUMENT_FIELD_TYPES, zip(DOCUMENT_COLUMNS, spark_types))),
        {},
    )


def parse_record_messages(messages: DataFrame) -> DataFrame:
    """Add the record columns to messages from `record_messages`."""
    return _parse_json_fields(messages, RECORD_FIELDS, _RECORD_JSON_OPTIONS)


def _parse_json_fields(
    messages: DataFrame, fields: dict[str, tuple[str, str]], options: dict
) -> DataFrame:
    schema = ", ".join(f"{key} {data_type}" for key, (_, data_type) in fields.items())
    # Selecting fields directly from `from_json` would parse the payload once per field.
    parsed = messages.withColumn("body", from_json("msg_value", schema, options))
    return parsed.withColumns(
        {column: col("body")[key] for key, (column, _) in fields.items()}
    ).drop("body")
