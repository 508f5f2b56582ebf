"""Distances, Web Mercator tiles and geohashes. Coordinates are in degrees, longitude first."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    atan,
    call_function,
    conv,
    cos,
    floor,
    least,
    lit,
    log,
    lpad,
    nanvl,
    radians,
    shiftleft,
    sin,
    sinh,
    sqrt,
    tan,
    translate,
)

from spokeflow.functions.columns import ColumnOrName, as_column, clamp

EARTH_RADIUS_M = 6_371_000.0
MAX_ZOOM = 20
MERCATOR_LATITUDE_LIMIT = 85.05112878
GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"


def has_fix(lon: ColumnOrName, lat: ColumnOrName) -> Column:
    """Check that coordinates are in range and not (0, 0), which trackers send when they have no GPS signal."""
    lon, lat = as_column(lon), as_column(lat)
    return lon.between(-180, 180) & lat.between(-90, 90) & ((lon != 0) | (lat != 0))


def distance_m(
    lon1: ColumnOrName, lat1: ColumnOrName, lon2: ColumnOrName, lat2: ColumnOrName
) -> Column:
    """Return the great-circle distance in metres, using the haversine formula."""
    sin_half_dlon = sin(radians(as_column(lon2) - as_column(lon1)) / 2)
    sin_half_dlat = sin(radians(as_column(lat2) - as_column(lat1)) / 2)
    haversine = (
        sin_half_dlat**2 + cos(radians(lat1)) * cos(radians(lat2)) * sin_half_dlon**2
    )
    # For antipodal points, floating-point error can push the sine just above 1, making asin return NaN.
    return nanvl(asin(sqrt(haversine)), lit(math.pi / 2)) * (2 * EARTH_RADIUS_M)


def between_points(a: Column, b: Column) -> Column:
    """Return the distance in metres between two structs with `lon` and `lat` fields."""
    return distance_m(a.lon, a.lat, b.lon, b.lat)


def to_cartesian(lon: ColumnOrName, lat: ColumnOrName) -> list[Column]:
    """Convert to Earth-centred x, y and z in metres, which are continuous at the poles and the antimeridian."""
    lon, lat = radians(lon), radians(lat)
    xy_radius = cos(lat) * EARTH_RADIUS_M
    return [xy_radius * cos(lon), xy_radius * sin(lon), sin(lat) * EARTH_RADIUS_M]


def tile_x(lon: ColumnOrName, zoom: int) -> Column:
    """Return the tile x index, increasing eastward and clamped to the grid."""
    return _tile_index(_mercator_x(lon), zoom)


def tile_y(lat: ColumnOrName, zoom: int) -> Column:
    """Return the tile y index, increasing southward and clamped to the grid."""
    return _tile_index(_mercator_y(lat), zoom)


def fractional_tile_x(lon: ColumnOrName, zoom: int) -> Column:
    """Return the fractional tile x coordinate, measured from the map's western edge."""
    return clamp(_mercator_x(lon), 0.0, 1.0) * float(2**zoom)


def fractional_tile_y(lat: ColumnOrName, zoom: int) -> Column:
    """Return the fractional tile y coordinate, measured from the map's northern edge."""
    return clamp(_mercator_y(lat), 0.0, 1.0) * float(2**zoom)


def _mercator_x(lon: ColumnOrName) -> Column:
    return (as_column(lon) + 180) / 360


def _mercator_y(lat: ColumnOrName) -> Column:
    lat_rad = radians(clamp(lat, -MERCATOR_LATITUDE_LIMIT, MERCATOR_LATITUDE_LIMIT))
    return (1 - log(tan(lat_rad) + 1 / cos(lat_rad)) / math.pi) / 2


def _tile_index(fraction: Column, zoom: int) -> Column:
    return clamp(fraction * float(2**zoom), 0.0, 2**zoom - 1.0).cast("int")


def tile_xy(
    lon: ColumnOrName, lat: ColumnOrName, zoom: int, prefix: str = ""
) -> list[Column]:
    """Return the `x` and `y` columns of the tile containing a position."""
    return [
        tile_x(lon, zoom).alias(f"{prefix}x"),
        tile_y(lat, zoom).alias(f"{prefix}y"),
    ]


def tile_centre(x: ColumnOrName, y: ColumnOrName, zoom: int) -> list[Column]:
    """Return the `lon` and `lat` columns of a tile's centre."""
    norm_x, norm_y = ((as_column(index) + 0.5) / 2**zoom for index in (x, y))
    return [
        (norm_x * 360 - 180).alias("lon"),
        F.degrees(atan(sinh(math.pi * (1 - 2 * norm_y)))).alias("lat"),
    ]


def parent_tile_index(index: ColumnOrName, levels: Column) -> Column:
    """Return the x or y index of the ancestor tile `levels` zoom levels out."""
    return call_function("shiftright", index, levels)


def interleave_bits(high: ColumnOrName, low: ColumnOrName) -> Column:
    """Interleave two 31-bit integers into a Z-order (Morton) code, in which every tile is a contiguous range."""
    return shiftleft(_spread_bits(high), 1).bitwiseOR(_spread_bits(low))


def _spread_bits(value: ColumnOrName) -> Column:
    # Parsing the binary digits as base 4 moves bit i to bit 2i.
    return conv(F.bin(value), 4, 10).cast("bigint")


def geohash_cell(lon: ColumnOrName, lat: ColumnOrName, length: int) -> list[Column]:
    """Return the x and y indices of a position in the grid of `length`-character geohashes."""
    lat_bits = 5 * length // 2
    return [
        _quantise_degrees(lon, 180.0, 5 * length - lat_bits),
        _quantise_degrees(lat, 90.0, lat_bits),
    ]


def _quantise_degrees(degrees: ColumnOrName, limit: float, bits: int) -> Column:
    degrees = as_column(degrees)
    cell_width = 2 * limit / 2**bits
    approx_index = floor(degrees / cell_width)
    exact_index = approx_index - (approx_index * cell_width > degrees).cast("int")
    return least(exact_index + 2 ** (bits - 1), lit(2**bits - 1))


def geohash(cell_x: ColumnOrName, cell_y: ColumnOrName, length: int) -> Column:
    """Encode a cell from `geohash_cell` as a base-32 geohash. The most significant bit is always longitude."""
    bits = (
        interleave_bits(cell_y, cell_x)
        if length % 2
        else interleave_bits(cell_x, cell_y)
    )
    digits = lpad(conv(bits.cast("string"), 10, 32), length, "0")
    return translate(digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", GEOHASH_ALPHABET)
