"""Shared SQL fragments for the DuckDB reference queries.

The reference queries favour simplicity, using unchunked windows and all-pairs joins. They are only
suitable for small tables, and the tests use them to validate the output of the Spark jobs.
"""


def to_utc(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))"


def seconds_between(start: str, end: str) -> str:
    return f"((epoch_us({end}) - epoch_us({start})) / 1e6)"


def is_valid_fix(lon: str, lat: str) -> str:
    return f"({lon} BETWEEN -180 AND 180 AND {lat} BETWEEN -90 AND 90 AND NOT ({lon} = 0 AND {lat} = 0))"


def haversine_m(lon1: str, lat1: str, lon2: str, lat2: str) -> str:
    haversine = (
        f"pow(sin(radians({lat2} - {lat1}) / 2), 2)"
        f" + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2)"
    )
    return f"(2 * 6371000 * asin(sqrt(CASE WHEN {haversine} > 1 THEN 1 ELSE {haversine} END)))"


def mercator_x(lon: str) -> str:
    return f"({lon} + 180) / 360"


def mercator_y(lat: str) -> str:
    lat_rad = f"radians(least(greatest({lat}, -85.05112878), 85.05112878))"
    return f"(1 - ln(tan({lat_rad}) + 1 / cos({lat_rad})) / pi()) / 2"


def tile_x(lon: str, zoom: int | str) -> str:
    return _to_tile_index(mercator_x(lon), zoom)


def tile_y(lat: str, zoom: int | str) -> str:
    return _to_tile_index(mercator_y(lat), zoom)


def _to_tile_index(fraction: str, zoom: int | str) -> str:
    return f"CAST(least(greatest(floor({fraction} * pow(2, {zoom})), 0), pow(2, {zoom}) - 1) AS INT)"


def tile(zoom: int | str, lon: str = "lon", lat: str = "lat") -> str:
    return f"{tile_x(lon, zoom)} AS x, {tile_y(lat, zoom)} AS y"


def parse_timestamp(text: str, fraction_pattern: str = "") -> str:
    pattern = rf"\d{{4}}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d{fraction_pattern}"
    return (
        f"CASE WHEN regexp_full_match({text}, '{pattern}') AND {text} NOT LIKE '0000%'"
        f" THEN TRY_CAST({text} AS TIMESTAMP) END"
    )


MICROSECONDS_PATTERN = r"\.\d{6}"

PARSED_TIME_COLUMNS = f"{parse_timestamp('date_position')} AS position_time, {parse_timestamp('last_update', MICROSECONDS_PATTERN)} AS update_time"


def daily_index_name(timestamp: str) -> str:
    return f"('bike-data-' || strftime({timestamp}, '%Y.%m.%d'))"


def containing_zones_cte(points_table: str, key_cols: str) -> str:
    """Build the `around` CTE, which pairs each point's key columns with every zone that contains the point."""
    return f"""
edges AS (
    SELECT zone_id, zone_kind, boundary[i].lon AS x1, boundary[i].lat AS y1,
           boundary[i % len(boundary) + 1].lon AS x2, boundary[i % len(boundary) + 1].lat AS y2
    FROM (SELECT *, unnest(generate_series(1, len(boundary))) AS i FROM map_zones WHERE len(boundary) >= 3)
    QUALIFY bool_and(coalesce(isfinite(x1) AND isfinite(y1), false)) OVER (PARTITION BY zone_id)
), around AS (
    SELECT {key_cols}, zone_id, zone_kind
    FROM {points_table} JOIN edges ON lat BETWEEN least(y1, y2) AND greatest(y1, y2)
    GROUP BY {key_cols}, zone_id, zone_kind
    HAVING bool_or((x2 - x1) * (lat - y1) = (y2 - y1) * (lon - x1) AND lon BETWEEN least(x1, x2) AND greatest(x1, x2))
        OR count(*) FILTER ((y1 > lat) <> (y2 > lat) AND lon < x1 + (x2 - x1) * (lat - y1) / (y2 - y1)) % 2 = 1
)"""


def readings(cte_name: str, condition: str, table: str = "bike_reports") -> str:
    return f"""
{cte_name} AS (
    SELECT *, coord_x AS lon, coord_y AS lat, date_position AS ts, CAST(date_position AS DATE) AS day
    FROM {table} WHERE bike_num IS NOT NULL AND {condition}
    QUALIFY row_number() OVER (PARTITION BY bike_num, date_position ORDER BY last_update DESC, report_id DESC) = 1
)"""


BIKE_WINDOW = "(PARTITION BY bike_num ORDER BY ts)"
HAS_FIX = is_valid_fix("coord_x", "coord_y")
TRACK_CTE = readings("track", HAS_FIX)

STEPS_CTE = f"""
steps AS (
    SELECT *, {haversine_m(f"lag(lon) OVER {BIKE_WINDOW}", f"lag(lat) OVER {BIKE_WINDOW}", "lon", "lat")} AS step_m,
           {seconds_between(f"lag(ts) OVER {BIKE_WINDOW}", "ts")} AS step_s,
           lag(battery) OVER {BIKE_WINDOW} AS battery_before,
           coalesce(step_s <= 600 AND step_m / step_s BETWEEN 1 AND 15, false) AS moving
    FROM track
)"""

RIDES_CTE = f"""
rides AS (
    SELECT bike_num, min(ts) AS start_ts, max(ts) AS end_ts,
           arg_min(lon, ts) AS start_lon, arg_min(lat, ts) AS start_lat,
           arg_max(lon, ts) AS end_lon, arg_max(lat, ts) AS end_lat,
           count(*) AS points, sum(step_m) FILTER (moving) AS distance_m,
           CASE WHEN arg_min(battery, ts) BETWEEN 0 AND 100 AND arg_max(battery, ts) BETWEEN 0 AND 100
                THEN arg_min(battery, ts) - arg_max(battery, ts) END AS battery_used
    FROM (SELECT *, count(*) FILTER (NOT moving) OVER {BIKE_WINDOW} AS run FROM steps)
    GROUP BY bike_num, run HAVING count(*) > 1
)"""

STEPS_WITH_DEPS = f"{TRACK_CTE}, {STEPS_CTE}"
RIDES_WITH_DEPS = f"{STEPS_WITH_DEPS}, {RIDES_CTE}"

HOURLY_STATES_CTE = f"""{TRACK_CTE},
states AS (
    SELECT *, date_trunc('hour', ts) + to_hours(ahead) AS hour_ts
    FROM (SELECT *, unnest(range(7)) AS ahead FROM track)
    WHERE hour_ts >= ts AND hour_ts < ts + INTERVAL 6 HOUR
    QUALIFY row_number() OVER (PARTITION BY bike_num, hour_ts ORDER BY ts DESC) = 1
)"""
