"""DuckDB SQL equivalents of the queries in `storage`."""

from spokeflow.plans.common_sql import (
    BIKE_WINDOW,
    HAS_FIX,
    PARSED_TIME_COLUMNS,
    is_valid_fix,
    daily_index_name,
    readings,
    tile,
    tile_x,
    tile_y,
    to_utc,
    parse_timestamp,
    containing_zones_cte,
)
from spokeflow.plans.ingest_sql import (
    RAW_REPORTS_CTE,
    RECORD_COLUMNS,
    STAGE_DOCUMENTS_CTE,
)

LATEST_MESSAGE_ORDER = (
    "position_time DESC, update_time DESC, msg_partition DESC, msg_offset DESC"
)

_LATEST_REPORTS_CTE = f"""{RAW_REPORTS_CTE},
newest AS (
    SELECT {RECORD_COLUMNS} FROM reports WHERE typed_reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY bike_num ORDER BY {LATEST_MESSAGE_ORDER}) = 1
)"""

LIVE_LAYER_SQL = f"""
WITH {_LATEST_REPORTS_CTE}
SELECT CAST(z AS INT) AS z, {tile("z", "coord_x", "coord_y")}, count(*) AS bikes,
       count(*) FILTER (bike_in_station = 1) AS docked, avg(battery) AS mean_battery
FROM (SELECT *, unnest(range(21)) AS z FROM newest) GROUP BY 1, 2, 3
"""

TRUSTED_CENTRE_TILES_SQL = f"""
WITH {RAW_REPORTS_CTE}, newest AS (
    SELECT {RECORD_COLUMNS}, {tile(16, "coord_x", "coord_y")} FROM reports
    WHERE typed_reason IS NULL AND {is_valid_fix("coord_x", "coord_y")} AND position_time <= arrived + INTERVAL 5 MINUTE
    QUALIFY row_number() OVER (PARTITION BY bike_num ORDER BY {LATEST_MESSAGE_ORDER}) = 1
)
SELECT 16 AS z, x, y, count(*) AS bikes, count(*) FILTER (bike_in_station = 1) AS docked, avg(battery) AS mean_battery
FROM newest
WHERE x BETWEEN {tile_x("-3.72", 16)} AND {tile_x("-3.68", 16)}
  AND y BETWEEN {tile_y("40.44", 16)} AND {tile_y("40.40", 16)}
GROUP BY x, y
"""

CURRENT_POSITIONS_SQL = f"""
WITH {_LATEST_REPORTS_CTE}, archived AS (
    SELECT * EXCLUDE (report_id, received_ts) FROM bike_reports WHERE bike_num IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY bike_num ORDER BY date_position DESC, last_update DESC, report_id DESC) = 1
)
SELECT * FROM (SELECT *, 'archive' AS origin FROM archived UNION ALL BY NAME SELECT *, 'stream' AS origin FROM newest)
QUALIFY row_number() OVER (PARTITION BY bike_num ORDER BY date_position DESC, last_update DESC, origin) = 1
"""

LIVE_ZONES_SQL = f"""
WITH standing AS (SELECT *, coord_x AS lon, coord_y AS lat FROM ({CURRENT_POSITIONS_SQL}) WHERE {HAS_FIX}),
{containing_zones_cte("standing", "bike_num, bike_in_station, battery")}
SELECT zone_id, count(*) AS bikes, count(*) FILTER (bike_in_station = 1) AS docked, avg(battery) AS mean_battery
FROM around GROUP BY zone_id
"""

REPORT_VERSIONS_SQL = f"""
WITH {STAGE_DOCUMENTS_CTE}
SELECT bike_num, position_time AS date_position, {daily_index_name("position_time")} AS index_name,
       update_time AS last_update, battery, lat, lon, address,
       count(*) OVER (PARTITION BY bike_num, position_time) AS versions
FROM documents WHERE bike_num IS NOT NULL AND position_time IS NOT NULL AND update_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY bike_num, position_time ORDER BY {LATEST_MESSAGE_ORDER}) = 1
"""

BACKFILL_COUNTS_SQL = f"""
WITH {RAW_REPORTS_CTE}
SELECT {daily_index_name("arrived")} AS index_name, count(*) AS messages,
       count(*) FILTER (stage_reason IS NULL) AS documents, count(stage_reason) AS rejected,
       count(DISTINCT bike_num) FILTER (stage_reason IS NULL) AS bikes,
       CAST(coalesce(sum(battery) FILTER (stage_reason IS NULL), 0) AS BIGINT) AS battery_sum
FROM reports GROUP BY 1
"""

DAILY_RECONCILIATION_SQL = f"""
WITH {RAW_REPORTS_CTE}, sides AS (
    SELECT {daily_index_name("arrived")} AS index_name, bike_num, battery, coord_y AS lat, coord_x AS lon, coord_x, coord_y,
           replace(address, ',', ' ') AS address, date_position, last_update, true AS in_topic
    FROM reports WHERE stage_reason IS NULL
    UNION ALL
    SELECT index_name, bike_num, battery, location.lat, location.lon, coord_x, coord_y,
           address, date_position, last_update, false
    FROM indexed_docs
), contents AS (
    SELECT * EXCLUDE (in_topic), count(*) FILTER (in_topic) AS sent, count(*) FILTER (NOT in_topic) AS held
    FROM sides GROUP BY ALL
), days AS (
    SELECT index_name, CAST(sum(sent) AS BIGINT) AS expected, CAST(sum(held) AS BIGINT) AS stored,
           CAST(sum(greatest(sent - held, 0)) AS BIGINT) AS missing,
           CAST(sum(greatest(held - sent, 0)) AS BIGINT) AS surplus
    FROM contents GROUP BY 1
)
SELECT *, missing > 0 AND surplus = 0 AS rebuilt, CASE WHEN rebuilt THEN expected ELSE stored END AS stored_after
FROM days
"""

DISTINCT_DOCUMENTS_SQL = f"""
SELECT document_id, index_name, {to_utc("ingest_ts")} AS ingest_ts, bike_num, date_position, count(*) OVER alike AS copies
FROM indexed_docs d
WINDOW alike AS (
    PARTITION BY index_name, bike_num, battery, location, coord_x, coord_y, address, date_position, last_update
    ORDER BY d.ingest_ts, document_id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
QUALIFY row_number() OVER alike = 1
"""

EXPIRED_SUMMARY_SQL = f"""
SELECT index_name, coalesce(bike_num, 'unknown') AS bike_num, count(*) AS documents,
       min(level) AS min_battery, max(level) AS max_battery, avg(level) AS mean_battery,
       {to_utc("min(ingest_ts)")} AS first_ingest, {to_utc("max(ingest_ts)")} AS last_ingest
FROM (SELECT *, CASE WHEN battery BETWEEN 0 AND 100 THEN battery END AS level FROM indexed_docs
      QUALIFY dense_rank() OVER (ORDER BY index_name DESC) > 7)
GROUP BY 1, 2
"""

REINDEXED_COUNTS_SQL = f"""
SELECT new_index, index_name AS old_index, count(*) AS documents, count(DISTINCT bike_num) AS bikes,
       new_index <> index_name AS moved
FROM (SELECT *, coalesce({daily_index_name(parse_timestamp("date_position"))}, 'bike-data-undated') AS new_index FROM indexed_docs)
GROUP BY 1, 2
"""

DOCK_HISTORY_SQL = f"""
WITH {readings("flags", "true")},
changes AS (SELECT *, bike_in_station IS DISTINCT FROM lag(bike_in_station) OVER {BIKE_WINDOW} AS changed FROM flags),
runs AS (
    SELECT bike_num, min(ts) AS valid_from, bike_in_station, count(*) AS reports
    FROM (SELECT *, count(*) FILTER (changed) OVER {BIKE_WINDOW} AS run FROM changes)
    GROUP BY bike_num, run, bike_in_station
)
SELECT bike_num, valid_from, lead(valid_from) OVER (PARTITION BY bike_num ORDER BY valid_from) AS valid_to,
       bike_in_station, reports
FROM runs
"""

_DELIVERIES_CTE = f"""{RAW_REPORTS_CTE}, {STAGE_DOCUMENTS_CTE},
delivered AS (
    SELECT DISTINCT 'archive' AS source, 1 AS place, 0 AS part, report_id AS id, {to_utc("received_ts")} AS received,
           bike_num, date_position, last_update, bike_in_station, battery, coord_x AS lon, coord_y AS lat, address
    FROM bike_reports
    UNION ALL
    SELECT 'raw', 2, msg_partition, msg_offset, arrived, CASE WHEN stage_reason IS NULL THEN bike_num END,
           position_time, update_time, bike_in_station, battery, coord_x, coord_y, address
    FROM reports
    UNION ALL
    SELECT 'stage', 3, msg_partition, msg_offset, arrived, bike_num,
           position_time, update_time, NULL, battery, lon, lat, address
    FROM documents
    UNION ALL
    SELECT 'index', 4, 0, document_id, {to_utc("ingest_ts")}, bike_num,
           {PARSED_TIME_COLUMNS}, NULL, battery, location.lon, location.lat, address
    FROM indexed_docs
), usable AS (
    SELECT *, count(*) OVER report AS deliveries, min(received) OVER report AS first_received,
           row_number() OVER (report ORDER BY last_update DESC, place, part DESC, id DESC) = 1 AS wins
    FROM delivered WHERE bike_num IS NOT NULL AND date_position IS NOT NULL AND last_update IS NOT NULL
    WINDOW report AS (PARTITION BY bike_num, date_position)
)"""

MERGED_HISTORY_SQL = f"""
WITH {_DELIVERIES_CTE}
SELECT bike_num, date_position, source, last_update, bike_in_station, battery, lon, lat, address, deliveries,
       first_received
FROM usable WHERE wins
"""

SOURCE_RECONCILIATION_SQL = f"""
WITH {_DELIVERIES_CTE}, sources AS (
    SELECT 'archive' AS source, count(*) AS read, count(*) - count(DISTINCT report_id) AS doubled FROM bike_reports
    UNION ALL SELECT 'raw', count(*), 0 FROM raw_messages
    UNION ALL SELECT 'stage', count(*), 0 FROM stage_messages
    UNION ALL SELECT 'index', count(*), 0 FROM indexed_docs
)
SELECT source, read, doubled, read - doubled - count(wins) AS quarantined,
       count(*) FILTER (NOT wins) AS superseded, count(*) FILTER (wins) AS stored
FROM sources LEFT JOIN usable USING (source) WHERE read > 0 GROUP BY source, read, doubled
"""
