"""DuckDB reference SQL for the queries in `ingest`."""

from spokeflow.plans.common_sql import (
    MICROSECONDS_PATTERN,
    PARSED_TIME_COLUMNS,
    daily_index_name,
    to_utc,
    parse_timestamp,
)
from spokeflow.telemetry.denylist import DENYLISTED_KEYS

_NUMERIC_JSON_TYPES = "('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')"


def _json_objects_subquery(table: str) -> str:
    return f"""(
    SELECT *, {to_utc("msg_ts")} AS arrived,
           CASE WHEN json_valid(msg_value) AND regexp_matches(msg_value, '^\\s*[{{]') THEN msg_value END AS doc
    FROM {table})"""


def _finite_or_null(number: str) -> str:
    return f"CASE WHEN isfinite({number}) THEN {number} END"


def _json_number(value: str) -> str:
    return f"CASE WHEN json_type({value}) IN {_NUMERIC_JSON_TYPES} THEN {_finite_or_null(f'TRY_CAST({value} AS DOUBLE)')} END"


def _json_string(value: str) -> str:
    return f"CASE WHEN json_type({value}) = 'VARCHAR' THEN {value} ->> '$' END"


def _json_string_or_number(value: str) -> str:
    return f"CASE WHEN json_type({value}) = 'VARCHAR' OR json_type({value}) IN {_NUMERIC_JSON_TYPES} THEN {value} ->> '$' END"


def _json_extract(path: str) -> str:
    return f"json_extract(doc, '$.{path}')"


def _report_fields(extract, parse_number) -> str:
    return f"""
    TRY_CAST(trunc({parse_number(extract("bike_in_station"))}) AS INT) AS bike_in_station,
    {_json_string_or_number(extract("DeviceName"))} AS bike_num,
    TRY_CAST(trunc({parse_number(extract("porcBattery"))}) AS INT) AS battery,
    list_transform(json_extract({extract("geometry")}, '$.coordinates[*]'), lambda axis: {parse_number("axis")}) AS axes,
    CASE WHEN len(axes) >= 2 AND list_count(axes) = len(axes) THEN axes[1] END AS coord_x,
    axes[2] AS coord_y,
    {_json_string_or_number(extract("Address"))} AS address,
    {_json_string_or_number(extract("datePosition"))} AS date_position,
    {_json_string_or_number(extract("lastUpdate"))} AS last_update"""


def reports_cte(table: str) -> str:
    """Build the `reports` CTE: the table's messages with parsed fields and stage and typed rejection reasons."""
    return f"""
reports AS (
    SELECT *, {PARSED_TIME_COLUMNS},
           CASE WHEN coalesce(bike_in_station, battery, coord_x) IS NULL
                 AND coalesce(bike_num, address, date_position, last_update) IS NULL THEN 'malformed_json'
                WHEN bike_in_station IS NULL THEN 'bike_in_station'
                WHEN bike_num IS NULL THEN 'DeviceName'
                WHEN battery IS NULL THEN 'porcBattery'
                WHEN coord_x IS NULL THEN 'coordinates'
                WHEN address IS NULL THEN 'Address'
                WHEN date_position IS NULL THEN 'datePosition'
                WHEN last_update IS NULL THEN 'lastUpdate' END AS stage_reason,
           CASE WHEN stage_reason IS NOT NULL THEN stage_reason
                WHEN position_time IS NULL THEN 'datePosition_format'
                WHEN update_time IS NULL THEN 'lastUpdate_format' END AS typed_reason
    FROM (SELECT *, {_report_fields(_json_extract, _json_number)} FROM {_json_objects_subquery(table)})
)"""


RAW_REPORTS_CTE = reports_cte("raw_messages")

STAGE_DOCUMENTS_CTE = f"""
documents AS (
    SELECT *, {PARSED_TIME_COLUMNS} FROM (
        SELECT *, {_json_string(_json_extract("bikeNum"))} AS bike_num,
               CASE WHEN json_type(doc, '$.battery') IN ('BIGINT', 'UBIGINT')
                    THEN TRY_CAST({_json_extract("battery")} AS INT) END AS battery,
               {_json_number(_json_extract("location.lat"))} AS lat, {_json_number(_json_extract("location.lon"))} AS lon,
               {_json_number(_json_extract("coordX"))} AS coord_x, {_json_number(_json_extract("coordY"))} AS coord_y,
               {_json_string(_json_extract("address"))} AS address,
               {_json_string(_json_extract("datePosition"))} AS date_position, {_json_string(_json_extract("lastUpdate"))} AS last_update
        FROM {_json_objects_subquery("stage_messages")} WHERE doc IS NOT NULL)
)"""

RECORD_COLUMNS = (
    "bike_in_station, bike_num, battery, coord_x, coord_y, address, "
    "position_time AS date_position, update_time AS last_update"
)

_PUBLISHED_CTE = f"""{RAW_REPORTS_CTE},
published AS (
    SELECT *, CAST(json_object(
               'bikeNum', bike_num, 'battery', battery, 'location', json_object('lat', coord_y, 'lon', coord_x),
               'coordX', coord_x, 'coordY', coord_y, 'address', address,
               'datePosition', date_position, 'lastUpdate', last_update) AS VARCHAR) AS stage_json
    FROM (SELECT * REPLACE (replace(address, ',', ' ') AS address) FROM reports WHERE stage_reason IS NULL)
)"""

STAGE_JSON_SQL = (
    f"WITH {_PUBLISHED_CTE} SELECT msg_partition, msg_offset, stage_json FROM published"
)

TYPED_RECORDS_SQL = f"""
WITH {RAW_REPORTS_CTE} SELECT msg_partition, msg_offset, {RECORD_COLUMNS} FROM reports WHERE typed_reason IS NULL
"""

PUBLISHED_DOCUMENTS_SQL = f"""
WITH {_PUBLISHED_CTE}
SELECT bike_num, battery, coord_y AS lat, coord_x AS lon, coord_x, coord_y, address, date_position, last_update,
       stage_json
FROM published
"""

ARCHIVED_REPORTS_SQL = f"""
WITH {RAW_REPORTS_CTE}
SELECT msg_offset * 65536 + msg_partition AS report_id, arrived AS received_ts, {RECORD_COLUMNS}
FROM reports WHERE typed_reason IS NULL
"""

KEYED_RECORDS_SQL = f"""
WITH {RAW_REPORTS_CTE} SELECT bike_num AS record_key, {RECORD_COLUMNS} FROM reports WHERE typed_reason IS NULL
"""

DIRECT_INDEX_SQL = f"""
WITH {RAW_REPORTS_CTE}
SELECT 'bike-data-2024.03.25' AS index_name, {RECORD_COLUMNS} FROM reports WHERE typed_reason IS NULL
"""

INDEXED_STAGE_DOCUMENTS_SQL = f"""
WITH {STAGE_DOCUMENTS_CTE}
SELECT {daily_index_name("arrived")} AS index_name, arrived AS ingest_ts, bike_num, battery, lat, lon,
       coord_x, coord_y, address, date_position, last_update
FROM documents
"""

INDEXED_RAW_REPORTS_SQL = f"""
WITH {RAW_REPORTS_CTE}
SELECT {daily_index_name("arrived")} AS index_name, arrived AS ingest_ts, bike_num, battery, coord_y AS lat,
       coord_x AS lon, replace(address, ',', ' ') AS address, date_position, last_update
FROM reports WHERE stage_reason IS NULL
"""

SINK_COUNTS_SQL = f"""
WITH {RAW_REPORTS_CTE}, delivered AS (
    SELECT 'stage' AS sink, arrived, bike_num FROM reports WHERE stage_reason IS NULL
    UNION ALL
    SELECT CASE WHEN typed_reason IS NULL THEN 'typed' ELSE 'quarantine' END, arrived, bike_num FROM reports
)
SELECT sink, CAST(arrived AS DATE) AS arrival_day, count(*) AS records,
       CASE WHEN sink <> 'quarantine' THEN count(DISTINCT bike_num) END AS bikes
FROM delivered GROUP BY 1, 2
"""

REJECT_REASONS_SQL = f"""
WITH {RAW_REPORTS_CTE}
SELECT msg_partition, msg_offset, msg_value, stage_reason, typed_reason FROM reports WHERE typed_reason IS NOT NULL
"""

BLOCKED_PARTITIONS_SQL = f"""
WITH {RAW_REPORTS_CTE}, halts AS (
    SELECT *, min(msg_offset) FILTER (stage_reason IS NOT NULL) OVER (PARTITION BY msg_partition) AS halt_offset
    FROM reports
)
SELECT msg_partition, halt_offset,
       count(*) FILTER (halt_offset IS NULL OR msg_offset < halt_offset) AS deliverable,
       count(*) FILTER (msg_offset >= halt_offset) AS blocked, count(stage_reason) AS invalid
FROM halts GROUP BY 1, 2
"""


def _json_extract_ignore_case(key: str) -> str:
    matching_keys = f"list_filter(json_keys(doc), lambda key: lower(key) = '{key.lower()}' AND strlen(key) = {len(key)})"
    unique_match = f"CASE WHEN len({matching_keys}) = 1 THEN json_extract(doc, '$.' || {matching_keys}[1]) END"
    return f"(CASE WHEN json_exists(doc, '$.{key}') THEN {_json_extract(key)} ELSE {unique_match} END)"


def _json_number_lenient(value: str) -> str:
    quoted_number = f"CASE WHEN regexp_full_match({_json_string(value)}, '-?\\d+(\\.\\d+)?') THEN CAST({_json_string(value)} AS DOUBLE) END"
    return f"coalesce({_json_number(value)}, {_finite_or_null(quoted_number)})"


def _parse_timestamp_lenient(text: str, fraction_pattern: str) -> str:
    parts = f"regexp_extract({text}, '^(.{{10}})[T ](.{{8}})(?:\\.(\\d{{1,6}}))?Z?$', ['day', 'time', 'fraction'])"
    fraction_suffix = (
        f" || '.' || rpad({parts}.fraction, 6, '0')" if fraction_pattern else ""
    )
    return parse_timestamp(
        f"({parts}.day || 'T' || {parts}.time{fraction_suffix})", fraction_pattern
    )


RECOVERED_RECORDS_SQL = f"""
WITH {RAW_REPORTS_CTE}, retried AS (
    SELECT *, {_parse_timestamp_lenient("date_position", "")} AS position_time,
           {_parse_timestamp_lenient("last_update", MICROSECONDS_PATTERN)} AS update_time
    FROM (SELECT msg_partition, msg_offset, {_report_fields(_json_extract_ignore_case, _json_number_lenient)}
          FROM (SELECT msg_partition, msg_offset, doc FROM reports WHERE typed_reason IS NOT NULL))
)
SELECT * FROM (SELECT msg_partition, msg_offset, {RECORD_COLUMNS} FROM retried) WHERE COLUMNS(*) IS NOT NULL
"""

PREVIEW_LINES_SQL = f"""
WITH {RAW_REPORTS_CTE}, valid AS (
    SELECT *, date_trunc('second', arrived) AS batch_ts FROM reports WHERE stage_reason IS NULL
)
SELECT batch_ts, CAST(row_number() OVER (PARTITION BY batch_ts ORDER BY msg_partition, msg_offset) AS INT) AS line_no,
       msg_partition, msg_offset, bike_num, battery, replace(address, ',', ' ') AS address,
       count(*) OVER (PARTITION BY batch_ts) AS batch_size
FROM valid QUALIFY line_no <= 10
"""

HOURLY_DELIVERIES_SQL = f"""
WITH {RAW_REPORTS_CTE}
SELECT msg_partition, date_trunc('hour', arrived) AS hour_ts, count(*) AS received,
       count(*) FILTER (stage_reason IS NULL) AS published, count(stage_reason) AS rejected,
       CAST(sum(coalesce(strlen(msg_value), 0)) AS BIGINT) AS payload_bytes,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset
FROM reports GROUP BY 1, 2
"""

OFFSET_GAPS_SQL = f"""
WITH gaps AS (
    SELECT *, lead(msg_offset) OVER (PARTITION BY layer, msg_partition ORDER BY msg_offset) - msg_offset - 1 AS gap
    FROM (SELECT 'raw' AS layer, * FROM raw_messages UNION ALL SELECT 'stage', * FROM stage_messages)
)
SELECT layer, msg_partition, count(*) AS messages, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       count(*) FILTER (gap > 0) AS holes, CAST(coalesce(sum(gap), 0) AS BIGINT) AS missing_offsets,
       count(*) FILTER (msg_value IS NULL OR msg_value = '') AS empty_payloads,
       {to_utc("min(msg_ts)")} AS first_ts, {to_utc("max(msg_ts)")} AS last_ts
FROM gaps GROUP BY 1, 2
"""

KEY_TYPES_SQL = f"""
WITH payloads AS (SELECT CAST(arrived AS DATE) AS arrival_day, doc FROM {_json_objects_subquery("raw_messages")}),
members AS (
    SELECT arrival_day, key AS field,
           CASE WHEN type IN {_NUMERIC_JSON_TYPES} THEN 'number' WHEN type = 'VARCHAR' THEN 'string'
                ELSE lower(type) END AS json_type
    FROM (SELECT arrival_day, unnest(json_keys(doc)) AS key, unnest(json_type(doc, '$.*')) AS type FROM payloads)
    UNION ALL SELECT arrival_day, '$', 'malformed' FROM payloads WHERE doc IS NULL
)
SELECT arrival_day, field, json_type, count(*) AS messages, count(*) / any_value(total) AS share,
       min(arrival_day) OVER (PARTITION BY field, json_type) AS first_day
FROM members JOIN (SELECT arrival_day, count(*) AS total FROM payloads GROUP BY 1) USING (arrival_day)
GROUP BY 1, 2, 3
"""

OUTAGES_SQL = f"""
WITH arrivals AS (SELECT date_trunc('minute', {to_utc("msg_ts")}) AS minute FROM raw_messages),
clock AS (SELECT unnest(generate_series(min(minute), max(minute), INTERVAL 1 MINUTE)) AS minute FROM arrivals),
rates AS (
    SELECT hour(minute) AS hour, count(*) / 60 / greatest((SELECT count(*) FROM clock) / 1440, 1) AS rate
    FROM arrivals GROUP BY 1
), minutes AS (
    SELECT *, count(messages) OVER (ORDER BY minute DESC) AS stretch
    FROM clock LEFT JOIN (SELECT minute, count(*) AS messages FROM arrivals GROUP BY 1) USING (minute)
    LEFT JOIN rates ON hour = hour(minute)
)
SELECT min(minute) AS start_ts, max(minute) AS end_ts, count(*) - 1 AS minutes,
       sum(rate) FILTER (messages IS NULL) AS missed, max(messages) AS burst
FROM minutes GROUP BY stretch HAVING missed >= 30
"""

BATCH_WAITS_SQL = f"""
WITH queued AS (
    SELECT *, CAST({to_utc("msg_ts")} AS DATE) AS arrival_day, CAST(floor(epoch_us(msg_ts) / 1e6) AS BIGINT) + 1 AS ready,
           row_number() OVER (PARTITION BY batch_limit, msg_partition ORDER BY msg_offset) AS n
    FROM raw_messages, (VALUES (1), (10), (100), (1000)) AS limits(batch_limit)
), placed AS (
    SELECT *, n + max(batch_limit * ready - n) OVER (PARTITION BY batch_limit, msg_partition ORDER BY n) AS place,
           (place // batch_limit * 1000000 - epoch_us(msg_ts)) / 1e6 AS wait_s
    FROM queued
)
SELECT batch_limit, msg_partition, arrival_day, count(*) AS messages, count(*) FILTER (wait_s > 1) AS delayed,
       avg(wait_s) AS mean_wait_s, max(wait_s) AS max_wait_s
FROM placed GROUP BY 1, 2, 3
"""

RETAINED_KEYS_SQL = f"""
SELECT msg_partition, msg_offset,
       coalesce(array_to_string(list_sort(list_distinct(
           list_filter(json_keys(doc), lambda key: key NOT IN {DENYLISTED_KEYS}))), ','), '') AS kept_keys,
       0 AS unwanted_left
FROM {_json_objects_subquery("raw_messages")} WHERE doc IS NOT NULL
"""
