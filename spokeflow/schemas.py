"""Explicit schemas for all data that the jobs read or write. Schema inference is not used."""

from pyspark.sql.types import StructType

MESSAGE_SCHEMA = (
    "msg_offset bigint, msg_partition int, topic string, msg_ts timestamp, "
    "msg_key string, msg_value string"
)

QUARANTINED_MESSAGE_SCHEMA = f"{MESSAGE_SCHEMA}, reject_reason string"

TYPED_RECORD_SCHEMA = (
    "bike_in_station int, bike_num string, battery int, coord_x double, coord_y double, "
    "address string, date_position timestamp_ntz, last_update timestamp_ntz"
)

ARCHIVED_REPORT_SCHEMA = (
    f"report_id bigint, received_ts timestamp, {TYPED_RECORD_SCHEMA}"
)

INDEXED_DOCUMENT_SCHEMA = (
    "document_id bigint, index_name string, ingest_ts timestamp, bike_num string, battery int, "
    "location struct<lat: double, lon: double>, coord_x double, coord_y double, "
    "address string, date_position string, last_update string"
)

MAP_REQUEST_SCHEMA = (
    "request_id bigint, request_ts timestamp, zoom int, "
    "west double, south double, east double, north double, "
    "from_ts timestamp_ntz, to_ts timestamp_ntz, index_names array<string>, search_text string"
)

DOCK_STATION_SCHEMA = (
    "station_id bigint, station_name string, lon double, lat double, docks int"
)

WORKSHOP_CHECK_SCHEMA = (
    "check_id bigint, bike_num string, check_day date, finding string"
)

MAP_ZONE_SCHEMA = (
    "zone_id bigint, zone_name string, zone_kind string, "
    "boundary array<struct<lon: double, lat: double>>"
)


def column_names(schema: str) -> list[str]:
    return StructType.fromDDL(schema).names
