"""Point-in-polygon lookup using a single join, without shuffling the points when the index can be broadcast."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    exists,
    explode,
    forall,
    get,
    greatest,
    least,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from spokeflow.functions.columns import clamp, is_finite
from spokeflow.operators.spatial import grid_cell, with_point_cell
from spokeflow.sources.workspace import broadcast_if_small, materialize_with_metrics

_MIN_GRID_CELLS = 8192
_GRID_CELLS_PER_ZONE = 16


class ZoneIndex:
    """A spatial grid index over zones, each with a `zone_id` of any sortable type and a `boundary` ring of `lon`, `lat`.

    A zone contains the points on its boundary and those inside it by the even-odd rule. A ring with
    fewer than three points, or with a null or non-finite coordinate, contains no points.

    Each cell lists the zones fully `covering` it, which need no per-point test, and the zones whose boundary
    is `crossing` it. The latter store only the edges that a ray cast eastward from the cell could intersect.
    """

    def __init__(self, zones: DataFrame):
        ring = col("boundary")
        extent = greatest(_span(ring.lon), _span(ring.lat))
        rings, metrics = materialize_with_metrics(
            zones.filter(is_valid_ring(ring)).select("zone_id", ring),
            zones=count("*"),
            area=F.sum(extent * extent),
        )
        num_cells = max(_MIN_GRID_CELLS, _GRID_CELLS_PER_ZONE * metrics["zones"])
        cell_width = max(math.sqrt((metrics["area"] or 0) / num_cells), 1e-6)
        # A power-of-two cell size avoids floating-point error when mapping coordinates to cells.
        self._size = 2.0 ** math.ceil(math.log2(cell_width))
        row_weight = aggregate(
            "crossing", size("covering"), lambda acc, zone: acc + size(zone.edges)
        )
        self._cells = broadcast_if_small(self._grid(rings), weight=row_weight)
        containing_zones = F.filter(
            "crossing", lambda zone: _contains(zone.edges, col("lon"), col("lat"))
        )
        self._zone_ids = coalesce(
            sort_array(concat("covering", containing_zones.zone_id)), array()
        )

    def locate(self, points: DataFrame) -> DataFrame:
        """Add the sorted `zone_ids` of the zones containing each point. `lon` and `lat` must be a valid GPS fix."""
        return (
            with_point_cell(points, self._size)
            .join(self._cells, ["cell_x", "cell_y"], "left")
            .withColumn("zone_ids", self._zone_ids)
            .drop("cell_x", "cell_y", "covering", "crossing")
        )

    def _grid(self, rings: DataFrame) -> DataFrame:
        def to_cell(degrees: Column) -> Column:
            return grid_cell(degrees, self._size)

        def explode_cell_range(lower_bounds: Column, upper_bounds: Column) -> Column:
            return explode(
                sequence(
                    to_cell(array_min(lower_bounds)), to_cell(array_max(upper_bounds))
                )
            )

        edges = col("edges")
        x = col("cell_x")
        y = col("cell_y")
        endpoint_lons = concat(edges.x1, edges.x2)
        is_crossed = exists(edges, lambda e: to_cell(least(e.x1, e.x2)) <= x)
        contains_centre = _contains(
            edges, (x + 0.5) * self._size, (y + 0.5) * self._size
        )
        return (
            rings.select("zone_id", _upward_edges(col("boundary")).alias("edges"))
            .withColumn("cell_y", explode_cell_range(edges.y1, edges.y2))
            .withColumn(
                "edges",
                F.filter(edges, lambda e: y.between(to_cell(e.y1), to_cell(e.y2))),
            )
            .withColumn("cell_x", explode_cell_range(endpoint_lons, endpoint_lons))
            .withColumn(
                "edges", F.filter(edges, lambda e: to_cell(greatest(e.x1, e.x2)) >= x)
            )
            .withColumn("crossed", is_crossed)
            .filter(col("crossed") | contains_centre)
            .groupBy(x, y)
            .agg(
                collect_list(when(~col("crossed"), col("zone_id"))).alias("covering"),
                collect_list(when(col("crossed"), struct("zone_id", "edges"))).alias(
                    "crossing"
                ),
            )
        )


def is_valid_ring(points: Column) -> Column:
    """Return whether a ring has at least three points and only finite coordinates."""
    return (size(points) >= 3) & forall(
        points, lambda p: is_finite(p.lon) & is_finite(p.lat)
    )


def _span(values: Column) -> Column:
    return clamp(array_max(values), -360.0, 360.0) - clamp(
        array_min(values), -360.0, 360.0
    )


def _upward_edges(ring: Column) -> Column:
    """Return the ring's edges oriented from south to north, so that results are independent of winding order."""

    def make_edge(a: Column, b: Column) -> Column:
        return struct(
            a.lon.alias("x1"), a.lat.alias("y1"), b.lon.alias("x2"), b.lat.alias("y2")
        )

    def orient_upward(a: Column, b: Column) -> Column:
        return when(a.lat <= b.lat, make_edge(a, b)).otherwise(make_edge(b, a))

    return transform(
        ring, lambda point, i: orient_upward(point, get(ring, (i + 1) % size(ring)))
    )


def _contains(edges: Column, lon: Column, lat: Column) -> Column:
    def cross_product(e: Column) -> Column:
        return (e.x2 - e.x1) * (lat - e.y1) - (e.y2 - e.y1) * (lon - e.x1)

    def crosses_ray(e: Column) -> Column:
        return (e.y1 <= lat) & (lat < e.y2) & (cross_product(e) > 0)

    def is_on_edge(e: Column) -> Column:
        in_lon_range = lon.between(least(e.x1, e.x2), greatest(e.x1, e.x2))
        return lat.between(e.y1, e.y2) & in_lon_range & (cross_product(e) == 0)

    return (size(F.filter(edges, crosses_ray)) % 2 == 1) | exists(edges, is_on_edge)
