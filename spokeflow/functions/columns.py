"""Small helpers shared by the column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, greatest, least, lit, pmod

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return col(column) if isinstance(column, str) else column


def is_finite(value: ColumnOrName) -> Column:
    """Return false for NaN and both infinities. Relies on Spark ordering NaN above infinity."""
    return F.abs(value) < float("inf")


def clamp(value: ColumnOrName, low: float, high: float) -> Column:
    """Limit a value to a closed range. Null and NaN must be filtered out beforehand."""
    return least(greatest(value, lit(low)), lit(high))


def floor_div(value: ColumnOrName, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    value = as_column(value)
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))
