"""Live aggregates over current bike positions, stored as additive deltas."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit

from spokeflow.functions.geo import MAX_ZOOM, has_fix, tile_xy, tile_x, tile_y
from spokeflow.maps.tiles import explode_zoom_levels
from spokeflow.operators.polygons import ZoneIndex
from spokeflow.sources.sinks import Batch
from spokeflow.sources.snapshots import KeyedTable

_TOTAL_COLUMNS = ("bikes", "docked", "charge")

# Largest folder a micro-batch may rewrite, regardless of fleet size. Larger folders are left to `compact`.
_COMPACTION_BYTES = 4 * 2**20

_NO_BATCH = -1


def open_live_table(
    spark: SparkSession, path: str, schema: str, merge: Callable[[DataFrame], DataFrame]
) -> KeyedTable:
    """Open a keyed table whose compaction reads at most a few small folders per micro-batch."""
    return KeyedTable(spark, path, schema, merge, combined_bytes=_COMPACTION_BYTES)


class LiveTotals(ABC):
    """Bike count, docked count and mean battery per area. Acts as a sink for position changes."""

    keys: dict[str, str]

    def __init__(self, spark: SparkSession, path: str):
        column_types = self.keys | dict.fromkeys(_TOTAL_COLUMNS, "bigint")
        schema = ", ".join(f"{name} {dtype}" for name, dtype in column_types.items())
        self.table = open_live_table(
            spark, path, schema, lambda deltas: _aggregate_deltas(deltas, *self.keys)
        )

    @abstractmethod
    def placed(self, deltas: DataFrame) -> DataFrame:
        """Explode each delta into one keyed row per area that contains its `coord_x` and `coord_y`."""

    def read(self) -> DataFrame:
        """Return the totals for areas with at least one bike."""
        mean_battery = (col("charge") / col("bikes")).alias("mean_battery")
        return self.table.read().select(*self.keys, "bikes", "docked", mean_battery)

    def write(self, moves: DataFrame, batch_id: Batch) -> None:
        signed = moves.selectExpr(
            "stack(2, before, -1, after, 1) AS (position, sign)"
        ).filter("position IS NOT NULL")
        self.table.write(self._changes(signed.select("position.*", "sign")), batch_id)

    def catch_up(self, positions: KeyedTable) -> None:
        """Rebuild the totals from `positions`, unless both tables have committed the same batches and loads."""
        current_marks = self.table.marks()
        source_marks = positions.marks()
        target_marks = dict.fromkeys(current_marks, _NO_BATCH) | source_marks
        if current_marks != target_marks:
            old_folders = self.table.folders()
            new_folders = []
            if positions.folders():
                new_folders = self.table.stage(
                    self._changes(positions.read().withColumn("sign", lit(1)))
                )
            self.table.commit(new_folders, old_folders, target_marks)

    def _changes(self, positions: DataFrame) -> DataFrame:
        sign = col("sign").cast("bigint")
        docked = sign * (col("bike_in_station") == 1).cast("int")
        deltas = positions.select(
            "coord_x", "coord_y", sign, docked, sign * col("battery")
        )
        return self.placed(deltas.toDF("coord_x", "coord_y", *_TOTAL_COLUMNS))


class LiveLayer(LiveTotals):
    """Live totals per occupied tile, at every zoom level."""

    keys = {"z": "int", "x": "int", "y": "int"}

    def placed(self, deltas: DataFrame) -> DataFrame:
        return explode_zoom_levels(
            deltas.select(*tile_xy("coord_x", "coord_y", MAX_ZOOM), *_TOTAL_COLUMNS)
        )

    def in_view(
        self, west: float, south: float, east: float, north: float, zoom: int
    ) -> DataFrame:
        """Return whole-tile totals for the occupied tiles that intersect a bounding box, reading only their deltas.

        If `west` is greater than `east`, the box crosses the antimeridian. `zoom` is clamped to the supported range.
        """
        zoom, x = min(max(zoom, 0), MAX_ZOOM), col("x")
        within_west = x >= tile_x(lit(west), zoom)
        within_east = x <= tile_x(lit(east), zoom)
        in_x_range = (
            within_west & within_east if west <= east else within_west | within_east
        )
        in_y_range = col("y").between(
            tile_y(lit(north), zoom), tile_y(lit(south), zoom)
        )
        return self.read().filter((col("z") == zoom) & in_x_range & in_y_range)


class LiveZones(LiveTotals):
    """Live totals per zone for bikes with a GPS fix. Writing requires `zones`; use a new path if they change."""

    keys = {"zone_id": "bigint"}

    def __init__(self, spark: SparkSession, path: str, zones: DataFrame | None = None):
        super().__init__(spark, path)
        self._zones = None if zones is None else ZoneIndex(zones)

    def placed(self, deltas: DataFrame) -> DataFrame:
        points = deltas.withColumnsRenamed({"coord_x": "lon", "coord_y": "lat"}).filter(
            has_fix("lon", "lat")
        )
        return self._zones.locate(points).select(
            explode("zone_ids").alias("zone_id"), *_TOTAL_COLUMNS
        )


def _aggregate_deltas(deltas: DataFrame, *keys: str) -> DataFrame:
    """Sum the deltas by key, dropping keys whose totals are all zero."""
    totals = deltas.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in _TOTAL_COLUMNS]
    )
    return totals.filter(" OR ".join(f"{name} != 0" for name in _TOTAL_COLUMNS))
