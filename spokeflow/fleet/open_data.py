"""Weekly k-anonymous open data on rides: every published row aggregates at least five bikes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_sub,
    floor,
    lit,
    shiftright,
    weekday,
    when,
)

from spokeflow.functions.geo import tile_xy
from spokeflow.functions.times import micros_to_date, hour_of_day
from spokeflow.sources.snapshots import SnapshotTable
from spokeflow.sources.workspace import materialize, materialize_with_metrics
from spokeflow.telemetry.tracks import rides

MIN_BIKES = 5
ZOOMS = (16, 14, 12, 10)

RELEASE_SCHEMA = (
    "week_start date, day_part int, z int, from_x int, from_y int, to_x int, to_y int, "
    "rides bigint, mean_distance_m double"
)

_TILE_COLUMNS = ["from_x", "from_y", "to_x", "to_y"]
_GROUP_KEYS = ["week_start", "day_part", *_TILE_COLUMNS]


class UnsafeReleaseError(RuntimeError):
    """Raised when a group to be published has fewer than `MIN_BIKES` bikes."""


def build_trip_groups(reports: DataFrame, min_bikes: int = MIN_BIKES) -> DataFrame:
    """Group rides by week, day part, and origin and destination tile, counting the distinct `bikes` in each group.

    Each ride is assigned to one group, at the finest zoom `z` where the unassigned rides cover at least `min_bikes`
    bikes. Rides that cannot be anonymized at any zoom are returned in groups with a null `z`.
    """
    ride_date = micros_to_date("first.t")
    unassigned = rides(reports).select(
        date_sub(ride_date, weekday(ride_date)).alias("week_start"),
        (floor(hour_of_day("first.t") / 6) * 6).cast("int").alias("day_part"),
        *tile_xy("first.lon", "first.lat", ZOOMS[0], "from_"),
        *tile_xy("last.lon", "last.lat", ZOOMS[0], "to_"),
        "bike_num",
        lit(1).alias("rides"),
        "distance_m",
    )
    agg_exprs = [F.sum("rides").alias("rides"), F.sum("distance_m").alias("distance_m")]
    groups_per_zoom = []
    for prev_zoom, zoom in zip((ZOOMS[0], *ZOOMS), ZOOMS):
        coarsened = unassigned.withColumns(
            {column: shiftright(column, prev_zoom - zoom) for column in _TILE_COLUMNS}
        )
        bike_totals = materialize(
            coarsened.groupBy(*_GROUP_KEYS, "bike_num").agg(*agg_exprs)
        )
        groups = bike_totals.groupBy(*_GROUP_KEYS).agg(
            count("*").alias("bikes"), *agg_exprs
        )
        is_k_anonymous = col("bikes") >= min_bikes
        groups_per_zoom.append(
            groups.filter(is_k_anonymous | (zoom == ZOOMS[-1])).withColumn(
                "z", when(is_k_anonymous, zoom)
            )
        )
        unassigned = bike_totals.join(
            groups.filter(is_k_anonymous), _GROUP_KEYS, "left_anti"
        )
    groups = reduce(DataFrame.unionByName, groups_per_zoom)
    return groups.withColumn("mean_distance_m", col("distance_m") / col("rides")).drop(
        "distance_m"
    )


class OpenTrips:
    """Published trip dataset, partitioned by week. Bike numbers, exact times and exact positions are never written to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = SnapshotTable(
            spark, path, f"{RELEASE_SCHEMA}, week string", "week"
        )

    def publish(self, groups: DataFrame) -> None:
        """Atomically overwrite the data and ride counts for each week in `groups`, leaving other weeks unchanged."""
        is_released = col("z").isNotNull()
        groups, metrics = materialize_with_metrics(
            groups.withColumn("week", col("week_start").cast("string")),
            unsafe=count_if(is_released & (col("bikes") < MIN_BIKES)),
        )
        if metrics["unsafe"]:
            raise UnsafeReleaseError(
                f"{metrics['unsafe']} groups describe fewer than {MIN_BIKES} bikes"
            )
        agg_exprs = [
            F.sum(when(condition, col("rides")).otherwise(0))
            for condition in (is_released, ~is_released)
        ]
        weekly_totals = groups.groupBy("week").agg(*agg_exprs).collect()
        counts = {
            week: {"released": released, "withheld": withheld}
            for week, released, withheld in weekly_totals
        }
        replaced_dirs = self._table.folders(counts)
        self._table.commit(
            self._table.stage(groups.filter(is_released).hint("rebalance", "week")),
            replaced_dirs,
            counts,
        )

    def read(self) -> DataFrame:
        return self._table.read().drop("week")

    def ride_counts(self) -> dict[str, dict[str, int]]:
        """Return the `released` and `withheld` ride counts, keyed by the date of each week's Monday."""
        return self._table.marks()
