"""Generate small tables that cover the edge cases of every rule. All data is synthetic,
including the corrupted payloads."""

from __future__ import annotations

import json
import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from spokeflow.sources.tables import table_path

NAN, INF = float("nan"), float("inf")

_INSTANT = pa.timestamp("us", "UTC")
_LOCAL = pa.timestamp("us")
_TEXT = pa.string()
_INT = pa.int32()
_LONG = pa.int64()
_REAL = pa.float64()
_MESSAGE_FIELDS = dict(
    msg_offset=_LONG,
    msg_partition=_INT,
    topic=_TEXT,
    msg_ts=_INSTANT,
    msg_key=_TEXT,
    msg_value=_TEXT,
)

ARROW_SCHEMAS = {
    "raw_messages": _MESSAGE_FIELDS,
    "stage_messages": _MESSAGE_FIELDS,
    "indexed_docs": dict(
        document_id=_LONG,
        index_name=_TEXT,
        ingest_ts=_INSTANT,
        bike_num=_TEXT,
        battery=_INT,
        location=pa.struct({"lat": _REAL, "lon": _REAL}),
        coord_x=_REAL,
        coord_y=_REAL,
        address=_TEXT,
        date_position=_TEXT,
        last_update=_TEXT,
    ),
    "bike_reports": dict(
        report_id=_LONG,
        received_ts=_INSTANT,
        bike_in_station=_INT,
        bike_num=_TEXT,
        battery=_INT,
        coord_x=_REAL,
        coord_y=_REAL,
        address=_TEXT,
        date_position=_LOCAL,
        last_update=_LOCAL,
    ),
    "map_requests": dict(
        request_id=_LONG,
        request_ts=_INSTANT,
        zoom=_INT,
        west=_REAL,
        south=_REAL,
        east=_REAL,
        north=_REAL,
        from_ts=_LOCAL,
        to_ts=_LOCAL,
        index_names=pa.list_(_TEXT),
        search_text=_TEXT,
    ),
    "dock_stations": dict(
        station_id=_LONG, station_name=_TEXT, lon=_REAL, lat=_REAL, docks=_INT
    ),
    "map_zones": dict(
        zone_id=_LONG,
        zone_name=_TEXT,
        zone_kind=_TEXT,
        boundary=pa.list_(pa.struct({"lon": _REAL, "lat": _REAL})),
    ),
    "workshop_checks": dict(
        check_id=_LONG, bike_num=_TEXT, check_day=pa.date32(), finding=_TEXT
    ),
}
ARROW_SCHEMAS["town_reports"] = ARROW_SCHEMAS["bike_reports"]

BIKES = [
    "000001",
    "1",
    " 1",
    "",
    "unknown",
    "000013",
    "000013",
    "000013",
    "ñ7",
    "\U0001f6b2",
    "～",
]
ADDRESSES = [
    None,
    "",
    "  ",
    "Calle Ñandú, 1, Town",
    "calle  Ñandú,\t1, town ",
    "CALLE NANDU 1",
    ", 2, Town",
    'The "Long"\r\nWalk \U0001f6b2',
    "{not an object}",
    "true",
    "42",
]
EDGE_CASE_COORDINATES = [
    (0.0, 0.0),
    (0.0, 45.0),
    (180.0, 90.0),
    (-180.0, -90.0),
    (179.9999, 10.0),
    (-179.9999, 10.0),
    (40.4, -3.7),
    (214.7, 40.4),
    (-3.7, 404.0),
    (NAN, 40.4),
    (-3.7, INF),
    (-3.6875, 40.40625),
    (-3.71875, 40.421875),
    (-3.72, 40.44),
]
EDGE_CASE_TIMES = [
    None,
    "",
    "2024-02-30T10:00:00",
    "2024-02-19T24:00:00",
    "2024-02-19T23:59:60",
    "2024-02-19 10:00:00",
    "2024-02-19T10:00:00Z",
    "2024-02-19T10:00:00\n",
    "2024-02-19T10:00:00.5",
    "2024-02-19 10:00:00.12345Z",
    "2024-02-19T10:00:00.1234567",
    "2024-02-19T10:00:00+01:00",
    "２０２４-02-19T10:00:00",
    "0000-01-01T00:00:00",
    "1969-12-31T23:59:59",
    "2024-03-31T02:30:00",
    "2024-03-31T02:30:00.000001",
    "9999-12-31T23:59:59",
]
EDGE_CASE_VALUES = [
    None,
    True,
    "",
    "87",
    "-3.5",
    "1e3",
    " 7",
    87.9,
    -0.9,
    2147483647.5,
    2147483648,
    42,
    [],
    [1],
    {"a": 1},
]
EDGE_CASE_PAYLOADS = [
    None,
    "",
    "   ",
    "null",
    "7",
    '"text"',
    "{}",
    "[]",
    "<html>down</html>",
    '{"code":97}',
    "�\x00sr",
]


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    for name, rows in tables.items():
        table = pa.Table.from_pylist(rows, pa.schema(ARROW_SCHEMAS[name]))
        pq.write_table(table, table_path(str(data_dir), name))
    return str(data_dir)


def generate_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    tables = {
        "raw_messages": _generate_messages(
            rng, _raw_payload, datetime(2024, 3, 27, 22)
        ),
        "stage_messages": _generate_messages(
            rng, _stage_payload, datetime(2024, 2, 27, 22)
        ),
        "indexed_docs": _generate_documents(rng),
        "bike_reports": _reports(rng),
        "dock_stations": _generate_stations(rng),
        "map_zones": _zones(),
    }
    tables["map_requests"] = _generate_requests(rng, tables["indexed_docs"])
    for rows in tables.values():
        rng.shuffle(rows)
    return tables | {"town_reports": _generate_town_reports(rng)}


def _maybe_edge_case(
    chance: random.Random, default, edge_cases: list, probability: float = 0.1
):
    return chance.choice(edge_cases) if chance.random() < probability else default


def _random_coordinates(chance: random.Random) -> tuple[float, float]:
    return round(chance.gauss(-3.70, 0.012), 6), round(chance.gauss(40.42, 0.01), 6)


def _random_battery(chance: random.Random) -> int:
    return _maybe_edge_case(
        chance,
        chance.randint(0, 100),
        [-1, 0, 15, 16, 20, 21, 29, 30, 100, 101, 255],
        0.3,
    )


def _random_time_strings(
    chance: random.Random, arrival: datetime
) -> tuple[str | None, str | None]:
    position_ts = arrival.replace(minute=0, second=0, microsecond=0) - timedelta(
        hours=chance.choice([0, 0, 1, 30])
    )
    offset = chance.choice([0, 0, 6 * 3600, -6 * 3600, 6 * 3600 + 1e-6])
    update_ts = _maybe_edge_case(
        chance, position_ts, [arrival + timedelta(seconds=offset)], 0.4
    )
    return (
        _maybe_edge_case(chance, position_ts.isoformat(), EDGE_CASE_TIMES),
        _maybe_edge_case(
            chance, update_ts.isoformat(timespec="microseconds"), EDGE_CASE_TIMES
        ),
    )


def _random_finite_coordinates(chance: random.Random) -> tuple[float, float]:
    return _maybe_edge_case(
        chance,
        _random_coordinates(chance),
        [p for p in EDGE_CASE_COORDINATES if all(map(math.isfinite, p))],
    )


def _raw_payload(chance: random.Random, arrival: datetime) -> dict:
    position_ts, update_ts = _random_time_strings(chance, arrival)
    lon, lat = _random_finite_coordinates(chance)
    coordinate_variants = [
        [lon],
        [lon, lat, 600],
        [lon, lat, "high"],
        [str(lon), str(lat)],
        [None, lat],
        [[lon], lat],
        {"0": 1},
    ]
    return {
        "qrcode": "Speed",
        "bike_in_station": chance.choice([0, 1, 1.5, 2]),
        "DeviceName": chance.choice(BIKES),
        "porcBattery": _random_battery(chance),
        "geometry": {
            "type": "Point",
            "coordinates": _maybe_edge_case(chance, [lon, lat], coordinate_variants),
        },
        "Address": chance.choice(ADDRESSES[1:]),
        "datePosition": position_ts,
        "lastUpdate": update_ts,
        "tracker": [
            {"Speed": {"Batery": 1}, "speed": 2},
            {"note": '"Speed":1,'},
            {"rangeEstimated": None},
        ],
    }


def _stage_payload(chance: random.Random, arrival: datetime) -> dict:
    position_ts, update_ts = _random_time_strings(chance, arrival)
    lon, lat = _random_finite_coordinates(chance)
    return {
        "bikeNum": chance.choice(BIKES),
        "battery": _random_battery(chance),
        "location": {
            "lat": _maybe_edge_case(chance, lat, EDGE_CASE_VALUES),
            "lon": lon,
        },
        "coordX": lon,
        "coordY": lat,
        "address": chance.choice(ADDRESSES),
        "datePosition": position_ts,
        "lastUpdate": update_ts,
    }


def _maybe_corrupt_payload(chance: random.Random, payload: dict) -> str | None:
    key = chance.choice(list(payload))
    mutation = chance.randrange(16)
    if mutation < 3:
        payload[key] = chance.choice(EDGE_CASE_VALUES)
    elif mutation < 6:
        value = payload.pop(key)
        payload.update(
            dict.fromkeys([key.upper(), key.swapcase().title()][: mutation - 3], value)
        )
    text = json.dumps(
        payload,
        indent=chance.choice([None, None, 1]),
        ensure_ascii=chance.random() < 0.5,
    )
    malformed = [
        text[: len(text) // 2],
        f"[{text}]",
        text + " x",
        text + text,
        text + "}",
        text.replace('"', "'"),
    ]
    return _maybe_edge_case(
        chance, text, malformed + EDGE_CASE_PAYLOADS + [f" {text}\n"], 0.12
    )


def _generate_messages(
    chance: random.Random, payload_factory, arrival: datetime
) -> list[dict]:
    offsets = {0: 0, 1: 60, 7: 2**33}
    rows = []
    value = None
    for index in range(1500):
        if not 700 < index < 730:
            arrival += timedelta(seconds=chance.choice([0, 0.001, 1, 60, 600, 1800]))
        if index == 1100:
            arrival += timedelta(hours=9)
        partition = chance.choice([0, 0, 1, 7])
        offsets[partition] += chance.choice([1] * 12 + [2, 64, 200])
        value = _maybe_edge_case(
            chance,
            _maybe_corrupt_payload(chance, payload_factory(chance, arrival)),
            [value],
            0.15,
        )
        msg_ts = _maybe_edge_case(
            chance, arrival, [arrival - timedelta(hours=3)], 0.02
        ).replace(tzinfo=UTC)
        metadata = dict(
            topic="t", msg_partition=partition, msg_offset=offsets[partition]
        )
        rows.append(metadata | dict(msg_ts=msg_ts, msg_value=value))
    return rows


def _generate_documents(chance: random.Random) -> list[dict]:
    arrival, rows = datetime(2024, 2, 16, 23), []
    for index in range(1500):
        arrival += timedelta(
            seconds=chance.choice([0, 0, 1, 60, 600, 3000])
            + (30 * 3600 if index == 900 else 0)
        )
        lon, lat = _maybe_edge_case(
            chance,
            _random_coordinates(chance),
            EDGE_CASE_COORDINATES + [(None, 40.4)] + [(-3.7001, 40.4201)] * 8,
            0.25,
        )
        position_ts, update_ts = _random_time_strings(chance, arrival)
        content = dict(
            bike_num=_maybe_edge_case(chance, chance.choice(BIKES), [None]),
            battery=_maybe_edge_case(chance, _random_battery(chance), [None]),
            location=_maybe_edge_case(chance, {"lat": lat, "lon": lon}, [None], 0.03),
            coord_x=lon,
            coord_y=lat,
            address=_maybe_edge_case(
                chance,
                chance.choice(ADDRESSES),
                [f"Street {chance.randrange(20)}"],
                0.3,
            ),
            date_position=position_ts,
            last_update=update_ts,
        )
        metadata = dict(
            document_id=(index * 7919) % 1501 - 700,
            index_name=_maybe_edge_case(
                chance, f"bike-data-{arrival:%Y.%m.%d}", ["", "a/b=c %41*"], 0.02
            ),
            ingest_ts=arrival.replace(tzinfo=UTC),
        )
        rows.append(
            _maybe_edge_case(chance, content, rows[-1:] or [content], 0.15) | metadata
        )
    return rows


def _generate_requests(chance: random.Random, documents: list[dict]) -> list[dict]:
    rows = []
    for request_id in range(120):
        lon, lat = _maybe_edge_case(
            chance,
            _random_coordinates(chance),
            [(179.9999, 10.0), (100.0, -60.0), (-3.7, 140.0)],
        )
        half_width = chance.choice([0.0, 0.001, 0.02, 0.02, 1, 60, 500])
        bbox = dict(
            west=lon - half_width,
            south=lat - half_width,
            east=lon + half_width,
            north=lat + half_width,
        )
        bbox = _maybe_edge_case(
            chance, bbox, [dict(west=-3.72, south=40.40625, east=-3.6875, north=40.44)]
        )
        bbox = {
            side: _maybe_edge_case(chance, value, [None, NAN, INF, -INF, 0.0], 0.04)
            for side, value in bbox.items()
        }
        request_ts = chance.choice(documents)["ingest_ts"] + timedelta(
            minutes=chance.choice([0, -10, -5, 360, 77])
        )
        hour = request_ts.replace(tzinfo=None, minute=0, second=0)
        index_filters = [
            [],
            [None],
            [f"bike-data-{request_ts:%Y.%m.%d}"] * 2 + ["other", None],
        ]
        search_texts = [
            "",
            "!!",
            "NANDU",
            "ñandú  calle calle",
            "1 town",
            "long-walk",
            "street",
            "street 7",
            "stree",
        ]
        rows.append(
            bbox
            | dict(
                request_id=request_id,
                request_ts=request_ts,
                zoom=chance.choice([None, -3, 0, 12, 15, 20, 25]),
                from_ts=chance.choice([None, hour, hour - timedelta(days=1)]),
                to_ts=chance.choice([None, hour, hour + timedelta(hours=5)]),
                index_names=_maybe_edge_case(chance, None, index_filters, 0.4),
                search_text=_maybe_edge_case(chance, None, search_texts, 0.5),
            )
        )
    return rows


def _generate_journey(
    chance: random.Random, bike_num: str | None, position_ts: datetime, endless: bool
) -> list[dict]:
    """Simulate a bike's rides, stops, position jumps and reporting gaps, with steps at the thresholds."""
    (lon, lat), battery, rows = _random_coordinates(chance), 60, []
    while len(rows) < (450 if endless else 170):
        is_riding = endless or chance.random() < 0.5
        in_station = 0 if is_riding else chance.choice([0, 0, 1, 1, 2])
        if not is_riding and chance.random() < 0.3:
            lon, lat = chance.choice(
                [(-3.70, 40.42), (-3.69, 40.41), _random_coordinates(chance)]
            )
        for _ in range(chance.randint(1, 9)):
            intervals = (
                [600]
                if endless
                else (
                    [1, 120, 120, 600, 601]
                    if is_riding
                    else [30, 3600, 7200, 21600, 43200]
                )
            )
            seconds = chance.choice(intervals)
            position_ts += timedelta(seconds=seconds)
            distance_m = (
                seconds * (2 if endless else chance.choice([0.9, 3, 3, 5, 16]))
                if is_riding
                else chance.choice([0, 9])
            )
            angle = math.atan2(40.42 - lat, -3.70 - lon) + chance.uniform(-1.5, 1.5)
            lon = lon + distance_m * math.cos(angle) / 84_700
            lat = lat + distance_m * math.sin(angle) / 111_200
            battery = min(
                100,
                max(
                    0,
                    battery
                    + (
                        -chance.randint(0, 6)
                        if is_riding
                        else chance.choice([0, 0, 0, 5, 20])
                    ),
                ),
            )
            x, y = (
                (lon, lat)
                if endless
                else _maybe_edge_case(chance, (lon, lat), EDGE_CASE_COORDINATES, 0.05)
            )
            reported_battery = _maybe_edge_case(chance, battery, [-1, 255], 0.04)
            rows.append(
                dict(
                    bike_in_station=in_station,
                    bike_num=bike_num,
                    battery=reported_battery,
                    coord_x=x,
                    coord_y=y,
                    date_position=position_ts,
                )
            )
    return rows


def _reports(chance: random.Random) -> list[dict]:
    start = datetime(2024, 3, 29, 21)
    points = _generate_journey(chance, "endless", start, endless=True)
    for bike_num in [*dict.fromkeys(BIKES), None]:
        points += _generate_journey(
            chance,
            bike_num,
            start - timedelta(days=chance.choice([0, 13])),
            endless=False,
        )
    # Clamp arrival times to one week to keep daily incremental loads fast.
    arrival_bounds = (datetime(2024, 3, 28), datetime(2024, 4, 3))
    points.append(points[0] | dict(bike_num="once"))
    points.append(
        points[0] | dict(bike_num="1", date_position=datetime(1969, 12, 31, 23))
    )
    rows = []
    for point in points:
        for resend in range(1 + (chance.random() < 0.15) + (chance.random() < 0.05)):
            delay = chance.choice(
                [0, 0.25, 3, 3, 3, 3, 3600, 3600.000001, 7200, 7200.5, -1, 90_000]
            )
            delay = 3 if point["bike_num"] == "endless" else delay
            arrival = min(
                max(
                    point["date_position"] + timedelta(seconds=delay), arrival_bounds[0]
                ),
                arrival_bounds[1],
            )
            row = point | dict(
                report_id=(len(rows) * 7919) % 100_003,
                received_ts=arrival.replace(tzinfo=UTC),
                address=chance.choice(ADDRESSES),
                last_update=point["date_position"]
                + timedelta(seconds=chance.choice([0, 1])),
            )
            if resend:
                row |= dict(
                    battery=_random_battery(chance),
                    bike_in_station=chance.choice([0, 1]),
                )
            rows += [row] * (2 if chance.random() < 0.03 else 1)
    return rows


def _generate_town_reports(chance: random.Random) -> list[dict]:
    """Generate reports around the prime meridian, plus rides along it, across the antimeridian and outside the map bounds."""
    rows = [
        row
        | dict(
            bike_num=row["bike_num"] and f"town-{row['bike_num']}",
            coord_x=row["coord_x"] + 3.7,
        )
        for row in _reports(chance)
    ]
    routes = [
        [(0.0, 50.001), (0.0, 50.003)],
        [(179.9995, 10.0), (-179.9995, 10.0001)],
        [(1.0, 88.0), (1.02, 88.001)],
    ]
    for index, route in enumerate(routes):
        for step, (lon, lat) in enumerate(route):
            position_ts = datetime(2024, 3, 30, 12, step)
            rows.append(
                rows[0]
                | dict(
                    bike_num=f"line-{index}",
                    coord_x=lon,
                    coord_y=lat,
                    date_position=position_ts,
                )
            )
    return [row | dict(report_id=200_000 + index) for index, row in enumerate(rows)]


def _generate_stations(chance: random.Random) -> list[dict]:
    coordinates = [
        (-3.70, 40.42),
        (-3.70, 40.42),
        (-3.7003, 40.42),
        (-3.69, 40.41),
        (-179.9999, 10.0),
        (0.0, 0.0),
    ]
    coordinates += [(None, 40.4), (NAN, 40.4), (10.0, 89.99)] + [
        _random_coordinates(chance) for _ in range(40)
    ]
    return [
        dict(
            station_id=100 - index,
            lon=lon,
            lat=lat,
            docks=chance.choice([None, 0, -1, 2, 24]),
        )
        for index, (lon, lat) in enumerate(coordinates)
    ]


def _zones() -> list[dict]:
    square = [
        (-3.71875, 40.40625),
        (-3.6875, 40.40625),
        (-3.6875, 40.4375),
        (-3.71875, 40.4375),
    ]
    concave = [
        (-3.74, 40.39),
        (-3.66, 40.39),
        (-3.66, 40.45),
        (-3.70, 40.425),
        (-3.74, 40.45),
        (-3.74, 40.39),
    ]
    self_intersecting = [
        (-3.72, 40.40),
        (-3.68, 40.44),
        (-3.68, 40.401),
        (-3.72, 40.439),
    ]
    rings = [
        ("service_area", concave),
        ("service_area", [(179.0, 9.0), (180.0, 9.0), (180.0, 90.0), (179.0, 11.0)]),
        ("district", square),
        ("district", square[::-1]),
        ("district", [(-3.6875, 40.38), (-3.6, 40.40625), (-3.6875, 40.46)]),
        ("District", concave),
        ("no_parking", self_intersecting),
        (
            "no_parking",
            [(-3.701, 40.419), (-3.699, 40.419), (-3.699, 40.421), (-3.701, 40.421)],
        ),
        ("no_parking", [(-3.69, 40.41)] * 3),
        ("no_parking", square[:2]),
        ("no_parking", [*square, (NAN, 40.4)]),
        ("district", [*square, (None, 40.4)]),
        ("district", None),
        (None, square),
    ]
    return [
        dict(
            zone_id=50 - index,
            zone_kind=kind,
            boundary=ring and [dict(lon=lon, lat=lat) for lon, lat in ring],
        )
        for index, (kind, ring) in enumerate(rings)
    ]
