"""DuckDB SQL equivalents of the queries in `live`."""

from spokeflow.plans.common_sql import (
    BIKE_WINDOW,
    HAS_FIX,
    RIDES_CTE,
    STEPS_CTE,
    readings,
    seconds_between,
    tile,
    to_utc,
    containing_zones_cte,
)
from spokeflow.plans.ingest_sql import (
    RAW_REPORTS_CTE,
    RECORD_COLUMNS,
    STAGE_DOCUMENTS_CTE,
)
from spokeflow.plans.storage_sql import LATEST_MESSAGE_ORDER

_ON_TIME = f"{seconds_between('date_position', 'received_ts')} BETWEEN 0 AND 7200"
_ON_TIME_TRACK = readings("track", f"{_ON_TIME} AND {HAS_FIX}")
_QUARTER_HOUR_BUCKET = "time_bucket(INTERVAL 15 MINUTE, date_position)"

LATEST_DOCUMENTS_SQL = f"""
WITH {STAGE_DOCUMENTS_CTE}
SELECT bike_num, msg_partition, msg_offset, lat, lon, battery, address,
       position_time AS date_position, update_time AS last_update
FROM documents WHERE COLUMNS(['bike_num', 'lat', 'lon', 'position_time', 'update_time']) IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY bike_num ORDER BY {LATEST_MESSAGE_ORDER}) = 1
"""

DISTINCT_RECORDS_SQL = f"""
WITH {RAW_REPORTS_CTE}
SELECT DISTINCT {RECORD_COLUMNS} FROM reports
WHERE typed_reason IS NULL AND abs({seconds_between("update_time", "arrived")}) <= 6 * 3600
"""

TILE_WINDOWS_SQL = f"""
SELECT {_QUARTER_HOUR_BUCKET} AS window_start, {tile(15, "coord_x", "coord_y")}, count(*) AS reports,
       count(DISTINCT bike_num) AS bikes, min(battery) FILTER (battery BETWEEN 0 AND 100) AS min_battery
FROM bike_reports WHERE {_ON_TIME} AND {HAS_FIX} GROUP BY 1, 2, 3
"""

ACTIVE_BIKES_SQL = f"""
SELECT {_QUARTER_HOUR_BUCKET} - to_minutes(15 * back) AS window_start, count(DISTINCT bike_num) AS bikes,
       count(DISTINCT bike_num) FILTER (bike_in_station = 1) AS docked_bikes,
       count(DISTINCT bike_num) FILTER (battery BETWEEN 0 AND 20) AS low_bikes
FROM (SELECT *, unnest(range(4)) AS back FROM bike_reports WHERE {_ON_TIME} AND bike_num IS NOT NULL)
GROUP BY 1
"""

ON_TIME_RIDES_SQL = f"""
WITH {_ON_TIME_TRACK}, {STEPS_CTE}, {RIDES_CTE}
SELECT bike_num, start_ts, end_ts, points, distance_m FROM rides
"""

LOW_BATTERY_ALERTS_SQL = f"""
WITH {readings("levels", f"{_ON_TIME} AND battery BETWEEN 0 AND 100")},
switches AS (
    SELECT * FROM levels WHERE battery <= 15 OR battery >= 30
    QUALIFY (battery <= 15) <> coalesce(lag(battery) OVER {BIKE_WINDOW} <= 15, false)
)
SELECT bike_num, ts AS raised_ts, report_id, battery, lead(ts) OVER {BIKE_WINDOW} AS cleared_ts
FROM switches QUALIFY battery <= 15
"""

SILENT_BIKE_ALERTS_SQL = f"""
WITH signs AS (SELECT DISTINCT bike_num, {to_utc("received_ts")} AS ts FROM bike_reports)
SELECT bike_num, ts AS last_heard, ts + INTERVAL 12 HOUR AS alert_ts, lead(ts) OVER {BIKE_WINDOW} AS heard_again
FROM signs WHERE bike_num IS NOT NULL
QUALIFY coalesce(heard_again, (SELECT max(ts) FROM signs)) > alert_ts
"""

ZONE_CROSSINGS_SQL = f"""
WITH {_ON_TIME_TRACK}, {containing_zones_cte("track", "bike_num, ts")},
presence AS (
    SELECT t.bike_num, z.zone_id, t.ts, t.report_id, a.zone_id IS NOT NULL AS inside
    FROM track t CROSS JOIN map_zones z
    LEFT JOIN around a ON a.bike_num = t.bike_num AND a.ts = t.ts AND a.zone_id = z.zone_id
    WHERE z.zone_kind IN ('service_area', 'no_parking')
)
SELECT bike_num, zone_id, ts AS date_position, report_id, CASE WHEN inside THEN 'enter' ELSE 'exit' END AS crossing
FROM presence QUALIFY inside <> lag(inside) OVER (PARTITION BY bike_num, zone_id ORDER BY ts)
"""

VIEW_UPDATES_SQL = f"""
SELECT request_id, document_id, {to_utc("ingest_ts")} AS ingest_ts, bike_num, location.lat, location.lon
FROM map_requests JOIN indexed_docs d
  ON epoch_us(d.ingest_ts) >= epoch_us(request_ts) AND epoch_us(d.ingest_ts) < epoch_us(request_ts) + 600000000
WHERE location.lon BETWEEN west AND east AND location.lat BETWEEN south AND north
  AND NOT isnan(east) AND NOT isnan(north)
"""
