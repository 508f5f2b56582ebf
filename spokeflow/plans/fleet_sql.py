"""DuckDB reference SQL for the queries in `fleet`."""

from spokeflow.plans.common_sql import (
    BIKE_WINDOW,
    HAS_FIX,
    HOURLY_STATES_CTE,
    RIDES_WITH_DEPS,
    STEPS_WITH_DEPS,
    TRACK_CTE,
    is_valid_fix,
    haversine_m,
    readings,
    seconds_between,
    tile,
    tile_x,
    tile_y,
    to_utc,
    containing_zones_cte,
)

_DISTRICTS_CTE = f"""{containing_zones_cte("track", "bike_num, ts")},
placed AS (
    SELECT track.*, coalesce(district, -1) AS zone_id FROM track
    LEFT JOIN (SELECT bike_num, ts, min(zone_id) AS district FROM around WHERE zone_kind = 'district' GROUP BY 1, 2)
    USING (bike_num, ts)
)"""

_QUALIFY_LAST_OF_DAY = (
    "QUALIFY row_number() OVER (PARTITION BY bike_num, day ORDER BY ts DESC) = 1"
)
_STATIONS_SUBQUERY = f"(SELECT station_id, docks, lon AS site_lon, lat AS site_lat FROM dock_stations WHERE {is_valid_fix('lon', 'lat')})"
_STATION_DISTANCE_M = haversine_m("coord_x", "coord_y", "site_lon", "site_lat")
_DELIVERIES_CTE = f"""deliveries AS (
    SELECT *, count(*) AS copies, CAST({to_utc("received_ts")} AS DATE) AS arrival_day,
           {seconds_between("date_position", "received_ts")} AS delay_s
    FROM bike_reports GROUP BY ALL
)"""

RIDES_SQL = f"WITH {RIDES_WITH_DEPS} SELECT * FROM rides"

DISTRICT_FLOWS_SQL = f"""
WITH {RIDES_WITH_DEPS}, {_DISTRICTS_CTE}
SELECT a.zone_id AS from_zone, b.zone_id AS to_zone, count(*) AS rides, count(DISTINCT r.bike_num) AS bikes,
       avg(distance_m) AS mean_distance_m, count(*) / sum(count(*)) OVER (PARTITION BY a.zone_id) AS share
FROM rides r
JOIN placed a ON a.bike_num = r.bike_num AND a.ts = start_ts
JOIN placed b ON b.bike_num = r.bike_num AND b.ts = end_ts
GROUP BY 1, 2
"""

NET_FLOW_SQL = f"""
WITH {RIDES_WITH_DEPS}, ends AS (
    SELECT start_lon AS lon, start_lat AS lat, start_ts AS ts, true AS pickup FROM rides
    UNION ALL SELECT end_lon, end_lat, end_ts, false FROM rides
), flows AS (
    SELECT {tile(15)}, CAST(hour(ts) AS INT) AS hour_of_day,
           count(*) FILTER (pickup) AS pickups, count(*) FILTER (NOT pickup) AS dropoffs
    FROM ends GROUP BY 1, 2, 3
)
SELECT *, dropoffs - pickups AS net,
       CAST(sum(dropoffs - pickups) OVER (PARTITION BY x, y ORDER BY hour_of_day) AS BIGINT) AS running_net
FROM flows
"""

USAGE_CUBE_SQL = f"""
WITH {RIDES_WITH_DEPS}
SELECT CAST(coalesce(day_no, -1) AS INT) AS weekday, CAST(coalesce(hour_no, -1) AS INT) AS hour_of_day,
       count(*) AS rides, count(DISTINCT bike_num) AS bikes, sum(distance_m) / 1000 AS km,
       median({seconds_between("start_ts", "end_ts")}) AS median_seconds
FROM (SELECT *, isodow(start_ts) AS day_no, hour(start_ts) AS hour_no FROM rides)
GROUP BY CUBE (day_no, hour_no) HAVING count(*) > 0
"""

BIKE_DAYS_SQL = f"""
WITH {STEPS_WITH_DEPS}
SELECT bike_num, day AS report_day, count(*) AS points, min(ts) AS first_ts, max(ts) AS last_ts,
       coalesce(sum(step_m) FILTER (moving), 0) AS distance_m,
       coalesce(sum(step_s) FILTER (moving), 0) AS moving_seconds,
       min(battery) FILTER (battery BETWEEN 0 AND 100) AS min_battery,
       max(battery) FILTER (battery BETWEEN 0 AND 100) AS max_battery,
       arg_max(bike_in_station, ts) = 1 AS ends_docked
FROM steps GROUP BY 1, 2
"""

IDLE_SPELLS_SQL = f"""
WITH {STEPS_WITH_DEPS}, numbered AS (
    SELECT *, count(*) FILTER (NOT coalesce(step_m < 50 AND step_m / step_s < 1, false)) OVER {BIKE_WINDOW} AS run,
           lead(ts) OVER {BIKE_WINDOW} IS NULL AS is_last
    FROM steps
)
SELECT bike_num, min(ts) AS since_ts, max(ts) AS until_ts, {seconds_between("min(ts)", "max(ts)")} / 3600 AS hours,
       count(*) AS points, arg_min(lon, ts) AS coord_x, arg_min(lat, ts) AS coord_y,
       arg_min(bike_in_station, ts) AS bike_in_station, bool_or(is_last) AS ongoing
FROM numbered GROUP BY bike_num, run HAVING hours >= 24
"""

SPIKES_SQL = f"""
WITH {STEPS_WITH_DEPS}, around AS (
    SELECT *, lead(step_m) OVER w AS next_m, lag(lon) OVER w AS lon1, lag(lat) OVER w AS lat1,
           lead(lon) OVER w AS lon2, lead(lat) OVER w AS lat2
    FROM steps WINDOW w AS {BIKE_WINDOW}
)
SELECT report_id, bike_num, date_position, coord_x, coord_y, least(step_m, next_m) AS jump_m
FROM around WHERE step_m > 2000 AND next_m > 2000 AND {haversine_m("lon1", "lat1", "lon2", "lat2")} <= 1000
"""

UNRIDDEN_MOVES_SQL = f"""
WITH {STEPS_WITH_DEPS}
SELECT bike_num, lag(ts) OVER w AS left_ts, ts AS found_ts, lag(lon) OVER w AS from_lon, lag(lat) OVER w AS from_lat,
       lon AS to_lon, lat AS to_lat, step_m AS distance_m, bike_in_station = 1 AS to_dock
FROM steps WINDOW w AS {BIKE_WINDOW}
QUALIFY step_s > 600 AND step_m > 300 AND lag(step_m) OVER w <= 100 AND lead(step_m) OVER w <= 100
"""

RECHARGES_SQL = f"""
WITH {readings("levels", "battery BETWEEN 0 AND 100")},
changes AS (SELECT * FROM levels QUALIFY battery IS DISTINCT FROM lag(battery) OVER {BIKE_WINDOW}),
compared AS (SELECT *, lag(battery) OVER {BIKE_WINDOW} AS before, coalesce(battery > before, false) AS rises FROM changes)
SELECT bike_num, min(ts) AS start_ts, max(ts) AS end_ts, min(before) AS battery_from, max(battery) AS battery_to,
       bool_or(bike_in_station = 1) AS docked
FROM (SELECT *, count(*) FILTER (NOT rises) OVER {BIKE_WINDOW} AS run FROM compared)
WHERE rises GROUP BY bike_num, run HAVING battery_to - battery_from >= 20
"""

BATTERY_DRAIN_SQL = f"""
WITH {STEPS_WITH_DEPS}, bikes AS (
    SELECT bike_num, sum(step_m) / 1000 AS km, CAST(sum(battery_before - battery) AS BIGINT) AS battery_used
    FROM steps WHERE moving AND battery BETWEEN 0 AND 100 AND battery_before BETWEEN 0 AND 100 GROUP BY 1
)
SELECT *, battery_used / km AS per_km, sum(battery_used) OVER () / sum(km) OVER () AS fleet_per_km,
       per_km > 1.5 * fleet_per_km AS worn
FROM bikes QUALIFY km >= 5
"""

NEAREST_STATIONS_SQL = f"""
SELECT report_id, bike_num, station_id, {_STATION_DISTANCE_M} AS distance_m, coalesce(distance_m <= 50, false) AS at_station
FROM (SELECT DISTINCT * FROM bike_reports WHERE bike_in_station = 1 AND {HAS_FIX}) LEFT JOIN {_STATIONS_SUBQUERY} ON true
QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY distance_m, station_id) = 1
"""

OCCUPANCY_SQL = f"""
WITH {HOURLY_STATES_CTE}, docked AS (
    SELECT *, {_STATION_DISTANCE_M} AS distance_m FROM states JOIN {_STATIONS_SUBQUERY} ON site_lat BETWEEN lat - 0.001 AND lat + 0.001
    WHERE bike_in_station = 1 AND distance_m <= 50
    QUALIFY row_number() OVER (PARTITION BY bike_num, hour_ts ORDER BY distance_m, station_id) = 1
)
SELECT station_id, hour_ts, count(*) AS bikes, CASE WHEN docks > 0 THEN count(*) / docks END AS fill
FROM docked GROUP BY station_id, hour_ts, docks
"""

CATCHMENT_SQL = f"""
WITH near AS (
    SELECT * FROM (SELECT * FROM bike_reports WHERE bike_in_station = 0 AND {HAS_FIX})
    JOIN {_STATIONS_SUBQUERY} ON site_lat BETWEEN coord_y - 0.003 AND coord_y + 0.003 WHERE {_STATION_DISTANCE_M} <= 300
)
SELECT station_id, count(DISTINCT report_id) AS reports, count(DISTINCT bike_num) AS bikes,
       count(DISTINCT (bike_num, CAST(date_position AS DATE))) FILTER (bike_num IS NOT NULL) AS bike_days
FROM dock_stations LEFT JOIN near USING (station_id) GROUP BY 1
"""

PARKING_VIOLATIONS_SQL = f"""
WITH {TRACK_CTE}, day_ends AS (SELECT * FROM track {_QUALIFY_LAST_OF_DAY}), {containing_zones_cte("day_ends", "bike_num, ts")},
judged AS (
    SELECT bike_num, ts, bool_or(zone_kind = 'service_area') AS served,
           min(zone_id) FILTER (zone_kind = 'no_parking') AS forbidden
    FROM around GROUP BY 1, 2
)
SELECT bike_num, day AS report_day, CASE WHEN served THEN 'no_parking' ELSE 'outside' END AS violation,
       CASE WHEN served THEN forbidden END AS zone_id, report_id, coord_x, coord_y
FROM day_ends LEFT JOIN judged USING (bike_num, ts)
WHERE bike_in_station <> 1 AND (served IS NOT TRUE OR forbidden IS NOT NULL)
"""

DISTRICT_SUPPLY_SQL = f"""
WITH {TRACK_CTE}, {_DISTRICTS_CTE},
stays AS (SELECT *, least(lead(ts) OVER {BIKE_WINDOW}, ts + INTERVAL 6 HOUR) AS until FROM placed),
parts AS (
    SELECT *, CAST(supply_day AS TIMESTAMP) AS midnight,
           {seconds_between("greatest(ts, midnight)", "least(until, midnight + INTERVAL 1 DAY)")} / 3600 AS held
    FROM (SELECT *, unnest([day, day + 1]) AS supply_day FROM stays)
)
SELECT zone_id, supply_day, sum(held) AS bike_hours,
       coalesce(sum(held) FILTER (battery BETWEEN 20 AND 100), 0) AS charged_hours, count(DISTINCT bike_num) AS bikes
FROM parts WHERE held > 0 GROUP BY 1, 2
"""

WORKLIST_SQL = f"""
WITH {TRACK_CTE}, {_DISTRICTS_CTE}
SELECT day AS work_day, bike_num, zone_id,
       CAST(row_number() OVER (PARTITION BY day, zone_id ORDER BY battery, ts, bike_num) AS INT) AS urgency,
       battery, coord_x, coord_y, address
FROM (SELECT * FROM placed {_QUALIFY_LAST_OF_DAY}) WHERE battery BETWEEN 0 AND 20 AND bike_in_station <> 1
"""

QUALITY_PROFILE_SQL = f"""
WITH {_DELIVERIES_CTE}
SELECT arrival_day, CAST(sum(copies) AS BIGINT) AS stored_rows, count(*) AS reports,
       count(*) FILTER (bike_num IS NOT NULL AND report_id > first_id) AS resent,
       count(*) FILTER (bike_num IS NULL) AS no_bike,
       count(*) FILTER (NOT {HAS_FIX}) AS no_fix,
       count(*) FILTER (battery NOT BETWEEN 0 AND 100) AS bad_battery,
       count(*) FILTER (bike_in_station NOT IN (0, 1)) AS odd_flag,
       count(*) FILTER (address IS NULL OR trim(address, ' ') = '') AS no_address,
       count(*) FILTER (delay_s < 0) AS ahead, count(*) FILTER (delay_s > 3600) AS late
FROM (SELECT *, min(report_id) OVER (PARTITION BY bike_num, date_position) AS first_id FROM deliveries)
GROUP BY 1
"""

TRACKER_HEALTH_SQL = f"""
WITH {_DELIVERIES_CTE}
SELECT bike_num, count(*) AS reports, count(*) - count(DISTINCT date_position) AS resent,
       count(*) FILTER (NOT {HAS_FIX}) AS no_fix, median(delay_s) AS median_delay_s,
       max({seconds_between("heard_before", "received_ts")}) AS longest_silence_s,
       {seconds_between("max(received_ts)", "(SELECT max(received_ts) FROM bike_reports)")} AS silent_for_s
FROM (SELECT *, lag(received_ts) OVER (PARTITION BY bike_num ORDER BY received_ts) AS heard_before FROM deliveries)
WHERE bike_num IS NOT NULL GROUP BY 1
"""

COVERAGE_SQL = f"""
WITH {HOURLY_STATES_CTE}, bounds AS (
    SELECT {tile_x("min(p.lon)", 17)} AS x1, {tile_x("max(p.lon)", 17)} AS x2,
           {tile_y("max(p.lat)", 17)} AS y1, {tile_y("min(p.lat)", 17)} AS y2
    FROM (SELECT zone_id, unnest(boundary) AS p FROM map_zones WHERE zone_kind = 'service_area')
    WHERE isfinite(p.lon) AND isfinite(p.lat) GROUP BY zone_id
), centres AS (
    SELECT DISTINCT CAST(x AS INT) AS x, CAST(y AS INT) AS y, (x + 0.5) / 131072 * 360 - 180 AS lon,
           degrees(atan(sinh(pi() * (1 - 2 * (y + 0.5) / 131072)))) AS lat
    FROM bounds, generate_series(x1, x2) AS xs(x), generate_series(y1, y2) AS ys(y)
), {containing_zones_cte("centres", "x, y")}, served AS (
    SELECT * FROM centres SEMI JOIN (FROM around WHERE zone_kind = 'service_area') USING (x, y)
), hours AS (
    SELECT unnest(generate_series(date_trunc('hour', min({to_utc("received_ts")}) + to_microseconds(3599999999)),
                                  max({to_utc("received_ts")}), INTERVAL 1 HOUR)) AS hour_ts
    FROM bike_reports
), reached AS (
    SELECT DISTINCT x, y, hour_ts, true AS covered
    FROM served JOIN states ON states.lat BETWEEN served.lat - 0.003 AND served.lat + 0.003
    WHERE battery BETWEEN 20 AND 100 AND {haversine_m("served.lon", "served.lat", "states.lon", "states.lat")} <= 300
), spells AS (
    SELECT x, y, count(covered) AS covered, count(*) - count(covered) AS uncovered
    FROM (SELECT *, count(covered) OVER (PARTITION BY x, y ORDER BY hour_ts) AS spell
          FROM served CROSS JOIN hours LEFT JOIN reached USING (x, y, hour_ts))
    GROUP BY x, y, spell
)
SELECT x, y, CAST(sum(covered) AS BIGINT) AS covered_hours, CAST(sum(uncovered) AS BIGINT) AS uncovered_hours,
       max(uncovered) AS longest_gap_hours
FROM spells GROUP BY x, y
"""


def _trips_at_zoom_cte(zoom: int, rides: str) -> str:
    """Build a CTE flagging which remaining `rides` are in a publishable group (five or more bikes) at `zoom`."""
    return f"""
at_{zoom} AS (
    SELECT *, count(DISTINCT bike_num) OVER (PARTITION BY week_start, day_part, from_x, from_y, to_x, to_y) >= 5 AS safe
    FROM (SELECT bike_num, start_ts, start_lon, start_lat, end_lon, end_lat, distance_m, {zoom} AS z,
                 CAST(date_trunc('week', start_ts) AS DATE) AS week_start,
                 CAST(hour(start_ts) // 6 * 6 AS INT) AS day_part,
                 {tile_x("start_lon", zoom)} AS from_x, {tile_y("start_lat", zoom)} AS from_y,
                 {tile_x("end_lon", zoom)} AS to_x, {tile_y("end_lat", zoom)} AS to_y
          FROM {rides})
)"""


OPEN_TRIPS_SQL = f"""
WITH {RIDES_WITH_DEPS}, {_trips_at_zoom_cte(16, "rides")}, {_trips_at_zoom_cte(14, "at_16 WHERE NOT safe")},
{_trips_at_zoom_cte(12, "at_14 WHERE NOT safe")}, {_trips_at_zoom_cte(10, "at_12 WHERE NOT safe")}
SELECT week_start, day_part, z, from_x, from_y, to_x, to_y, count(*) AS rides, avg(distance_m) AS mean_distance_m
FROM (FROM at_16 UNION ALL FROM at_14 UNION ALL FROM at_12 UNION ALL FROM at_10) WHERE safe GROUP BY ALL
"""
