"""DuckDB SQL equivalents of the queries in `maps`."""

from spokeflow.plans.common_sql import (
    BIKE_WINDOW,
    HAS_FIX,
    HOURLY_STATES_CTE,
    STEPS_CTE,
    PARSED_TIME_COLUMNS,
    TRACK_CTE,
    mercator_x,
    is_valid_fix,
    haversine_m,
    readings,
    mercator_y,
    tile,
    to_utc,
    containing_zones_cte,
)

_DOCS_CTE = f"docs AS (SELECT *, location.lon, location.lat, {PARSED_TIME_COLUMNS} FROM indexed_docs)"
_FIXES_CTE = (
    f"{_DOCS_CTE}, fixes AS (SELECT * FROM docs WHERE {is_valid_fix('lon', 'lat')})"
)
_HAS_VALID_TIMES = "position_time IS NOT NULL AND update_time IS NOT NULL"


def _latest_documents_sql(condition: str) -> str:
    return f"""
WITH {_DOCS_CTE}
SELECT bike_num, document_id, index_name, battery, lat, lon, address,
       position_time AS date_position, update_time AS last_update
FROM docs WHERE bike_num IS NOT NULL AND {_HAS_VALID_TIMES} AND {condition}
QUALIFY row_number() OVER (PARTITION BY bike_num ORDER BY position_time DESC, update_time DESC, document_id DESC) = 1
"""


LATEST_POSITIONS_SQL = _latest_documents_sql("lat IS NOT NULL AND lon IS NOT NULL")

TRUSTED_POSITIONS_SQL = _latest_documents_sql(
    f"{is_valid_fix('lon', 'lat')} AND position_time <= {to_utc('ingest_ts')} + INTERVAL 5 MINUTE"
)

VIEWPORT_REPORTS_SQL = f"""
WITH {_DOCS_CTE}
SELECT document_id, index_name, bike_num, battery, lat, lon, address, position_time AS date_position
FROM docs
WHERE lon BETWEEN -3.72 AND -3.68 AND lat BETWEEN 40.40 AND 40.44 AND {_HAS_VALID_TIMES}
  AND position_time >= TIMESTAMP '2024-02-18' AND position_time < TIMESTAMP '2024-02-23'
  AND index_name IN ('bike-data-2024.02.19', 'bike-data-2024.02.20', 'bike-data-2024.02.22', 'bike-data-2024.02.23')
"""

REQUEST_TILES_SQL = f"""
WITH {_DOCS_CTE}, views AS (
    SELECT *, least(greatest(zoom, 0), 20) AS z FROM map_requests
    WHERE zoom IS NOT NULL AND NOT isnan(east) AND NOT isnan(north)
)
SELECT request_id, z, {tile("z")}, count(*) AS reports, count(DISTINCT bike_num) AS bikes,
       avg(lon) AS centre_lon, avg(lat) AS centre_lat
FROM views JOIN docs ON lon BETWEEN west AND east AND lat BETWEEN south AND north
WHERE {_HAS_VALID_TIMES} AND coalesce(from_ts <= position_time, true) AND coalesce(position_time < to_ts, true)
  AND (index_names IS NULL OR list_contains(index_names, index_name))
GROUP BY 1, 2, 3, 4
"""

NEAREST_BIKES_SQL = f"""
WITH {_FIXES_CTE}, standing AS (
    SELECT * FROM map_requests JOIN fixes
      ON ingest_ts <= request_ts AND epoch_us(ingest_ts) > epoch_us(request_ts) - 21600000000
    WHERE bike_num IS NOT NULL AND isfinite(west) AND isfinite(south) AND isfinite(east) AND isfinite(north)
    QUALIFY row_number() OVER (PARTITION BY request_id, bike_num ORDER BY ingest_ts DESC, document_id DESC) = 1
), charged AS (
    SELECT *, {haversine_m("lon", "lat", "(west + east) / 2", "(south + north) / 2")} AS distance_m
    FROM standing WHERE battery BETWEEN 20 AND 100
)
SELECT request_id, CAST(row_number() OVER (PARTITION BY request_id ORDER BY distance_m, bike_num) AS INT) AS near_no,
       bike_num, document_id, battery, distance_m
FROM charged QUALIFY near_no <= 5
"""

TILE_PYRAMID_SQL = f"""
WITH {_DOCS_CTE}
SELECT CAST(z AS INT) AS z, {tile("z")}, count(*) AS reports, count(DISTINCT bike_num) AS bikes,
       avg(battery) AS mean_battery
FROM (SELECT lon, lat, bike_num, battery, unnest(range(21)) AS z FROM docs WHERE isfinite(lon) AND isfinite(lat))
GROUP BY 1, 2, 3
"""

ADAPTIVE_TILES_SQL = f"""
WITH {_FIXES_CTE}, pyramid AS (
    SELECT CAST(z AS INT) AS z, {tile("z")}, count(*) AS reports, count(DISTINCT bike_num) AS bikes
    FROM (SELECT lon, lat, bike_num, unnest(range(21)) AS z FROM fixes) GROUP BY 1, 2, 3
), judged AS (SELECT *, z < 20 AND reports * 200 > (SELECT count(*) FROM fixes) AS split FROM pyramid)
SELECT child.z, child.x, child.y, child.reports, child.bikes
FROM judged child
LEFT JOIN judged parent ON parent.z = child.z - 1 AND parent.x = child.x // 2 AND parent.y = child.y // 2
WHERE NOT child.split AND coalesce(parent.split, true)
"""

GEOHASH_CELLS_SQL = f"""
WITH RECURSIVE {_FIXES_CTE},
halved(document_id, lon, lat, step, bits, west, east, south, north) AS (
    SELECT document_id, lon, lat, 0, 0::BIGINT, -180::DOUBLE, 180::DOUBLE, -90::DOUBLE, 90::DOUBLE FROM fixes
    UNION ALL
    SELECT document_id, lon, lat, step + 1, bits * 2 + upper::INT,
           if(across AND upper, middle, west), if(across AND NOT upper, middle, east),
           if(NOT across AND upper, middle, south), if(NOT across AND NOT upper, middle, north)
    FROM (SELECT *, step % 2 = 0 AS across, if(across, west + east, south + north) / 2 AS middle,
                 if(across, lon, lat) >= middle AS upper
          FROM halved WHERE step < 35)
)
SELECT array_to_string(list_transform(range(step - 5, -1, -5),
           lambda shift: '0123456789bcdefghjkmnpqrstuvwxyz'[((bits >> shift) & 31) + 1]), '') AS geohash,
       CAST(step // 5 AS INT) AS cell_length, count(*) AS reports, count(DISTINCT bike_num) AS bikes,
       avg(halved.lon) AS centre_lon, avg(halved.lat) AS centre_lat
FROM halved JOIN fixes USING (document_id) WHERE step IN (25, 30, 35) GROUP BY 1, 2
"""

HEATMAP_SQL = f"""
WITH {_FIXES_CTE}, tiles AS (
    SELECT {tile(17)}, count(DISTINCT (bike_num, index_name)) AS days
    FROM fixes WHERE bike_num IS NOT NULL GROUP BY 1, 2
)
SELECT CAST(x + dx AS INT) AS x, CAST(y + dy AS INT) AS y,
       CAST(coalesce(sum(days) FILTER (dx = 0 AND dy = 0), 0) AS BIGINT) AS bike_days,
       sum(days * (2 - abs(dx)) * (2 - abs(dy))) / 16 AS heat
FROM tiles, range(-1, 2) across(dx), range(-1, 2) down(dy)
WHERE tiles.x + dx BETWEEN 0 AND 131071 AND tiles.y + dy BETWEEN 0 AND 131071 GROUP BY 1, 2
"""


def _tokenize_sql(text: str) -> str:
    return rf"regexp_extract_all(lower(strip_accents({text})), '[\pL\p{{Nd}}]+')"


ADDRESS_HITS_SQL = f"""
WITH searches AS (SELECT request_id, {_tokenize_sql("search_text")} AS wanted FROM map_requests WHERE len(wanted) > 0),
docs AS (SELECT *, {_tokenize_sql("address")} AS words FROM indexed_docs)
SELECT request_id,
       CAST(row_number() OVER (PARTITION BY request_id ORDER BY ingest_ts DESC, document_id DESC) AS INT) AS hit_no,
       document_id, bike_num, count(*) OVER (PARTITION BY request_id) AS total_hits
FROM searches JOIN docs ON list_has_all(words, wanted) QUALIFY hit_no <= 10
"""

TOP_ADDRESSES_SQL = r"""
WITH counts AS (
    SELECT index_name, trim(regexp_replace(lower(nfc_normalize(address)), '[ \t\r\n]+', ' ', 'g'), ' ') AS place,
           count(DISTINCT bike_num) AS bikes, count(*) AS reports
    FROM indexed_docs GROUP BY 1, 2
)
SELECT index_name,
       CAST(row_number() OVER (PARTITION BY index_name ORDER BY bikes DESC, reports DESC, place) AS INT) AS place_no,
       place AS address, bikes, reports
FROM counts WHERE place <> '' QUALIFY place_no <= 10
"""

HOURLY_INGEST_SQL = f"""
WITH docs AS (SELECT *, date_trunc('hour', {to_utc("ingest_ts")}) AS hour_ts FROM indexed_docs),
hours AS (SELECT unnest(generate_series(min(hour_ts), max(hour_ts), INTERVAL 1 HOUR)) AS hour_ts FROM docs)
SELECT hour_ts, count(document_id) AS documents, count(DISTINCT bike_num) AS bikes,
       avg(count(document_id)) OVER (ORDER BY hour_ts ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS mean_before
FROM hours LEFT JOIN docs USING (hour_ts) GROUP BY 1
"""

BATTERY_BANDS_SQL = """
WITH levels AS (
    SELECT index_name, least(battery // 10 * 10, 90) AS level FROM indexed_docs
    WHERE bike_num IS NOT NULL AND battery BETWEEN 0 AND 100
    QUALIFY row_number() OVER (PARTITION BY index_name, bike_num ORDER BY ingest_ts DESC, document_id DESC) = 1
)
SELECT index_name, CAST(band AS INT) AS band, count(*) FILTER (level = band) AS bikes,
       count(*) FILTER (level <= band) / count(*) AS share_up_to
FROM levels, range(0, 100, 10) bands(band) GROUP BY 1, 2
"""

ZONE_COUNTS_SQL = f"""
WITH {_FIXES_CTE}, {containing_zones_cte("fixes", "document_id, bike_num, battery")}
SELECT zone_id, map_zones.zone_kind, count(document_id) AS reports, count(DISTINCT bike_num) AS bikes,
       avg(battery) FILTER (battery BETWEEN 0 AND 100) AS mean_battery
FROM map_zones LEFT JOIN around USING (zone_id) GROUP BY 1, 2
"""

PLAYBACK_FRAMES_SQL = f"""
WITH {HOURLY_STATES_CTE}
SELECT hour_ts AS frame_ts, bike_num, report_id, coord_x, coord_y, battery, bike_in_station, date_position FROM states
"""

DAILY_LINES_SQL = f"""
WITH {TRACK_CTE}
SELECT bike_num, day AS track_day, count(*) AS points,
       min(lon) AS west, min(lat) AS south, max(lon) AS east, max(lat) AS north,
       CAST(json_object(
           'type', 'Feature',
           'geometry', json_object('type', 'LineString', 'coordinates', list([lon, lat] ORDER BY ts)),
           'properties', json_object('bikeNum', bike_num, 'day', CAST(day AS VARCHAR))) AS VARCHAR) AS feature
FROM track GROUP BY bike_num, day HAVING count(*) >= 2
"""

HOTSPOTS_SQL = f"""
WITH RECURSIVE tiles AS (
    SELECT {tile(18, "coord_x", "coord_y")}, count(DISTINCT (bike_num, CAST(date_position AS DATE))) AS bike_days
    FROM bike_reports WHERE bike_num IS NOT NULL AND bike_in_station = 0 AND {HAS_FIX} GROUP BY 1, 2
), dense AS (SELECT * FROM tiles QUALIFY bike_days * count(*) OVER () >= 2 * sum(bike_days) OVER ()),
touching AS (
    SELECT a.x, a.y, b.x AS next_x, b.y AS next_y
    FROM dense a JOIN dense b ON b.x BETWEEN a.x - 1 AND a.x + 1 AND b.y BETWEEN a.y - 1 AND a.y + 1
), reached(x, y, origin) AS (
    SELECT x, y, [x, y] FROM touching GROUP BY x, y HAVING min([next_x, next_y]) = [x, y]
    UNION
    SELECT next_x, next_y, origin FROM reached JOIN touching USING (x, y)
)
SELECT x, y, bike_days, root[1] AS cluster_x, root[2] AS cluster_y, count(*) OVER (PARTITION BY root) AS cluster_tiles,
       CAST(sum(bike_days) OVER (PARTITION BY root) AS BIGINT) AS cluster_bike_days
FROM dense JOIN (SELECT x, y, min(origin) AS root FROM reached GROUP BY 1, 2) USING (x, y)
"""


def _clip_bound_sql(axis: str, func: str, default: int) -> str:
    t_lower, t_upper = (
        f"({axis} + {offset} - {axis}0) / ({axis}1 - {axis}0)" for offset in (0, 1)
    )
    return f"CASE WHEN {axis}0 = {axis}1 THEN {default} ELSE {func}({t_lower}, {t_upper}) END"


def _bbox_tiles_sql(axis: str) -> str:
    first, last = (
        f"CAST(least(floor({func}({axis}0, {axis}1)), 262143) AS INT)"
        for func in ("least", "greatest")
    )
    return f"CAST(unnest(generate_series({first}, {last})) AS INT) AS {axis}"


RIDE_TRAFFIC_SQL = f"""
WITH {readings("track", HAS_FIX, "(FROM bike_reports UNION ALL BY NAME FROM town_reports)")}, {STEPS_CTE},
points AS (
    SELECT *, {mercator_x("lon")} * 262144 AS x1, least(greatest({mercator_y("lat")}, 0), 1) * 262144 AS y1 FROM steps
), lines AS (
    SELECT *, lag(x1) OVER {BIKE_WINDOW} AS x0, lag(y1) OVER {BIKE_WINDOW} AS y0,
           count(*) FILTER (NOT moving) OVER {BIKE_WINDOW} AS ride
    FROM points QUALIFY moving
), shares AS (
    SELECT *, least(1, {_clip_bound_sql("x", "greatest", 1)}, {_clip_bound_sql("y", "greatest", 1)})
              - greatest(0, {_clip_bound_sql("x", "least", 0)}, {_clip_bound_sql("y", "least", 0)}) AS share
    FROM (SELECT *, {_bbox_tiles_sql("y")} FROM (SELECT *, {_bbox_tiles_sql("x")} FROM lines))
)
SELECT x, y, count(DISTINCT (bike_num, ride)) AS rides, count(DISTINCT bike_num) AS bikes,
       sum(share * step_m) AS distance_m, sum(share * step_s) AS duration_s, distance_m / duration_s AS speed_mps
FROM shares WHERE share > 0 GROUP BY x, y
"""
