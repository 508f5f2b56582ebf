"""Timestamp helpers that are independent of the session time zone.

Arrival times are instants, while position and update times are TIMESTAMP_NTZ values treated as UTC.
Spark's casts between the two, `date_trunc` and `date_format` all depend on the session time
zone, so the jobs do their arithmetic on epoch microseconds instead.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    expr,
    lit,
    pmod,
    timestamp_add,
    timestamp_micros,
    unix_micros,
    weekday,
    when,
)

from spokeflow.functions.columns import ColumnOrName, as_column, floor_div

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# The feed's two timestamp formats: yyyy-MM-ddTHH:mm:ss, and the same with exactly six fractional digits.
_ISO_DATETIME_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}T(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
POSITION_TIME_PATTERN = rf"\A{_ISO_DATETIME_PATTERN}\z"
UPDATE_TIME_PATTERN = rf"\A{_ISO_DATETIME_PATTERN}\.\d{{6}}\z"


def parse_position_time(text: ColumnOrName) -> Column:
    """Parse a position time as TIMESTAMP_NTZ. Returns null unless the format matches exactly and the date is valid."""
    return _parse_timestamp(as_column(text), POSITION_TIME_PATTERN)


def parse_update_time(text: ColumnOrName) -> Column:
    """Parse an update time like `parse_position_time`, using the format with microseconds."""
    return _parse_timestamp(as_column(text), UPDATE_TIME_PATTERN)


def _parse_timestamp(text: Column, pattern: str) -> Column:
    return when(text.rlike(pattern), text.try_cast("timestamp_ntz"))


def _epoch() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def ntz_to_micros(timestamp_ntz: ColumnOrName) -> Column:
    """Convert a TIMESTAMP_NTZ to epoch microseconds."""
    seconds = (as_column(timestamp_ntz) - _epoch()).cast("decimal(18,6)")
    return (seconds * SECOND).cast("bigint")


def micros_to_ntz(micros: ColumnOrName) -> Column:
    """Convert epoch microseconds to a TIMESTAMP_NTZ; the inverse of `ntz_to_micros`."""
    return timestamp_add("MICROSECOND", micros, _epoch())


def micros_to_date(micros: ColumnOrName) -> Column:
    """Convert epoch microseconds to a date."""
    return date_from_unix_date(floor_div(micros, DAY).cast("int"))


def hour_of_day(micros: ColumnOrName) -> Column:
    return floor_div(pmod(micros, lit(DAY)), HOUR).cast("int")


def is_weekend(micros: ColumnOrName) -> Column:
    return weekday(micros_to_date(micros)) >= 5


def utc_day(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return micros_to_date(unix_micros(timestamp))


def utc_floor(timestamp: ColumnOrName, interval_micros: int) -> Column:
    """Round a timestamp down to a multiple of `interval_micros` since the epoch."""
    return timestamp_micros(
        floor_div(unix_micros(timestamp), interval_micros) * interval_micros
    )


def epoch_micros(value: date | datetime) -> int:
    """Convert a Python date or naive datetime, treated as UTC, to epoch microseconds."""
    if not isinstance(value, datetime):
        value = datetime.combine(value, time())
    return (value - datetime(1970, 1, 1)) // timedelta(microseconds=1)
