"""Learn street names from reported positions to impute missing addresses."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, lit, timestamp_micros

from spokeflow.functions.geo import has_fix, tile_xy, parent_tile_index
from spokeflow.functions.text import extract_street_name
from spokeflow.functions.times import epoch_micros
from spokeflow.operators.ranking import last_row_per_group, top_n_per_group
from spokeflow.sources.workspace import broadcast_if_small, text_row_weight

# Zoom levels for street lookup, from finest (a city block) to coarsest (the whole world).
_ZOOMS = (18, 17, 16, 15, 13, 10, 0)
_PARENT_TILE_COLUMNS = ["zoom", "outer_x", "outer_y"]


def _with_tile(reports: DataFrame) -> DataFrame:
    return reports.filter(has_fix("coord_x", "coord_y")).select(
        "*", *tile_xy("coord_x", "coord_y", _ZOOMS[0])
    )


def _label_streets(reports: DataFrame) -> DataFrame:
    """Return the tile and `actual` street of each report with a GPS fix, deduplicated."""
    return (
        _with_tile(reports)
        .select("report_id", "x", "y", extract_street_name("address").alias("actual"))
        .distinct()
    )


def _with_parent_tiles(tiles: DataFrame) -> DataFrame:
    zoom_delta = _ZOOMS[0] - col("zoom")
    exploded = tiles.withColumn("zoom", explode(lit(list(_ZOOMS))))
    return exploded.withColumns(
        {
            "outer_x": parent_tile_index("x", zoom_delta),
            "outer_y": parent_tile_index("y", zoom_delta),
        }
    )


@dataclass(frozen=True)
class StreetModel:
    """Predicts the most frequent street in the smallest enclosing tile that has training data."""

    commonest: DataFrame

    @classmethod
    def fit(cls, reports: DataFrame) -> StreetModel:
        counts = (
            _label_streets(reports)
            .filter("actual IS NOT NULL")
            .groupBy("x", "y", "actual")
            .count()
        )
        votes = (
            _with_parent_tiles(counts)
            .groupBy(*_PARENT_TILE_COLUMNS, "actual")
            .agg(F.sum("count").alias("votes"))
        )
        top_streets = top_n_per_group(
            votes, _PARENT_TILE_COLUMNS, [desc("votes"), "actual"], 1, "place"
        )
        return cls(
            top_streets.select(*_PARENT_TILE_COLUMNS, col("actual").alias("predicted"))
        )

    def predict(self, reports: DataFrame) -> DataFrame:
        """Return the `actual` street, if any, and the `predicted` street for each report with a GPS fix."""
        matches = _with_parent_tiles(
            _with_tile(reports).select("x", "y").distinct()
        ).join(self.commonest, _PARENT_TILE_COLUMNS)
        finest_matches = last_row_per_group(
            matches, ["x", "y"], ["zoom"], ["predicted"]
        )
        lookup = broadcast_if_small(finest_matches, weight=text_row_weight("predicted"))
        return _label_streets(reports).join(lookup, ["x", "y"], "left").drop("x", "y")


def predict_streets(reports: DataFrame, first_day: date) -> DataFrame:
    """Train on reports received before `first_day` and predict streets for those received from that day on."""
    is_train = col("received_ts") < timestamp_micros(lit(epoch_micros(first_day)))
    return StreetModel.fit(reports.filter(is_train)).predict(reports.filter(~is_train))
