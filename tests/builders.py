"""Build small test inputs. All values are synthetic."""

from __future__ import annotations

import json
from datetime import UTC, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from spokeflow.sources.tables import SCHEMAS
from tests.awkward import ARROW_SCHEMAS

START = datetime(2024, 1, 15, 10, 30)

GOLDEN_REPORT = {
    "bike_in_station": 0,
    "DeviceName": "000042",
    "porcBattery": 87,
    "geometry": {"coordinates": [-3.7038, 40.4168]},
    "Address": "Calle del Álamo, 1, Town",
    "datePosition": "2024-01-15T10:30:00",
    "lastUpdate": "2024-01-15T10:30:05.123456",
    "Speed": 0,
    "qrcode": "Q42",
}


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, pa.schema(ARROW_SCHEMAS[name])), SCHEMAS[name]
    )


def make_payload(without: str | None = None, **overrides) -> str:
    return json.dumps(
        {
            key: value
            for key, value in (GOLDEN_REPORT | overrides).items()
            if key != without
        }
    )


def make_messages(
    spark: SparkSession,
    payloads: list[str | None],
    first_offset: int = 0,
    at: datetime = START,
) -> DataFrame:
    arrival = at.replace(tzinfo=UTC)
    rows = [
        dict(
            msg_offset=first_offset + index,
            msg_partition=0,
            topic="raw",
            msg_ts=arrival,
            msg_value=value,
        )
        for index, value in enumerate(payloads)
    ]
    return table(spark, "raw_messages", rows)


def make_report(
    number: int,
    seconds: float,
    lon: float = -3.7,
    lat: float = 40.42,
    delay: float = 1,
    **overrides,
) -> dict:
    """Build an archived report with a position time `seconds` after `START`."""
    position_ts = START + timedelta(seconds=seconds)
    return (
        dict(
            report_id=number,
            received_ts=(position_ts + timedelta(seconds=delay)).replace(tzinfo=UTC),
            bike_in_station=0,
            bike_num="b",
            battery=80,
            coord_x=lon,
            coord_y=lat,
            date_position=position_ts,
            last_update=position_ts,
        )
        | overrides
    )


def column(df: DataFrame, name: str) -> list:
    """Collect a column's values into a sorted list."""
    return sorted(df.select(name).toArrow().column(0).to_pylist())


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()
