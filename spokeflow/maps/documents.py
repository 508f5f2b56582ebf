"""Transformations of indexed documents shared by the map queries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from spokeflow.functions.geo import has_fix
from spokeflow.telemetry.decode import with_parsed_times
from spokeflow.telemetry.reshape import as_records


def with_position(documents: DataFrame) -> DataFrame:
    """Add `lat` and `lon` columns from the `location` geo point."""
    return documents.select("*", "location.*")


def filter_valid_positions(documents: DataFrame) -> DataFrame:
    """Add `lat` and `lon` columns and keep only documents with a valid GPS fix."""
    return with_position(documents).filter(has_fix("lon", "lat"))


def filter_valid_timestamps(documents: DataFrame) -> DataFrame:
    """Parse the position and update timestamps and keep documents where both are valid. The indexer checks neither."""
    parsed = with_parsed_times(documents)
    return as_records(
        parsed.filter(col("position_time").isNotNull() & col("update_time").isNotNull())
    )
