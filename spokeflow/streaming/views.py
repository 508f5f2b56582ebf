"""Push newly indexed documents to open map views using a stream-stream join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from spokeflow.functions.columns import floor_div
from spokeflow.functions.times import MINUTE
from spokeflow.operators.spatial import (
    box_extent,
    in_box,
    is_valid_box,
    with_box_cells,
    with_point_cell,
)
from spokeflow.sources.sinks import Sink
from spokeflow.streaming.runner import Route, Run, start_routes

VIEW_UPDATE_SCHEMA = "request_id bigint, document_id bigint, ingest_ts timestamp, bike_num string, lat double, lon double"

# Grid cell sizes in degrees. Each view uses the finest grid in which it spans at most four cells per axis.
_CELL_SIZES = (1 / 128, 1 / 16, 1 / 2, 4.0, 90.0)


def start_view_update_job(
    requests: DataFrame,
    documents: DataFrame,
    sink: Sink,
    run_config: Run,
    open_minutes: int = 10,
    num_salts: int = 4,
) -> StreamingQuery:
    """Emit each document for every view that is open at ingest time and whose bounding box contains it.

    Either stream may run ahead: state is only evicted once both watermarks have advanced.
    """
    delay = run_config.watermark_delay()
    candidates = join_view_candidates(
        requests.withWatermark("request_ts", delay),
        documents.withWatermark("ingest_ts", delay),
        open_minutes,
        num_salts,
    )
    matches = candidates.filter(in_box()).select(
        "request_id", "document_id", "ingest_ts", "bike_num", "lat", "lon"
    )
    return start_routes("view updates", matches, [Route("pushed", sink)], run_config)


def join_view_candidates(
    requests: DataFrame, documents: DataFrame, open_minutes: int, num_salts: int
) -> DataFrame:
    """Join each document to the open views that overlap its grid cell, at a resolution suited to the view's size.

    A street-level view therefore joins only nearby documents. To limit skew from busy locations, documents
    are also salted across `num_salts` join keys, and each view is replicated to all of them.
    """
    slot_width = open_minutes * MINUTE
    cell_size = col("cell_size")
    request_slot = floor_div(unix_micros("request_ts"), slot_width)
    eligible_sizes = [
        when(box_extent() <= 4 * degrees, degrees) for degrees in _CELL_SIZES
    ]
    views = requests.filter(is_valid_box()).select(
        "request_id", "request_ts", "west", "south", "east", "north"
    )
    views = (
        with_box_cells(
            views.withColumn(
                "cell_size", coalesce(*eligible_sizes, lit(_CELL_SIZES[-1]))
            ),
            cell_size,
        )
        .withColumn("slot", explode(array(request_slot, request_slot + 1)))
        .withColumn("salt", explode(sequence(lit(0), lit(num_salts - 1))))
        .alias("view")
    )
    points = documents.select(
        "document_id", "ingest_ts", "bike_num", "location.*"
    ).dropna(subset=["lat", "lon"])
    points = (
        with_point_cell(
            points.withColumn("cell_size", explode(lit(list(_CELL_SIZES)))), cell_size
        )
        .withColumn("slot", floor_div(unix_micros("ingest_ts"), slot_width))
        .withColumn("salt", pmod(F.hash("document_id"), lit(num_salts)))
        .alias("point")
    )
    join_keys = ("slot", "cell_size", "cell_x", "cell_y", "salt")
    is_open = expr(
        f"ingest_ts >= request_ts AND ingest_ts < request_ts + INTERVAL {open_minutes} MINUTES"
    )
    return points.join(
        views,
        [*(col(f"view.{key}") == col(f"point.{key}") for key in join_keys), is_open],
    )
