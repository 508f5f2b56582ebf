"""Current bike positions and the live map aggregates derived from them.

Each bike's latest position is held in Spark's keyed state. A newer report emits a position change with the old
position in `before` (null for a new bike) and the new one in `after`. All outputs are updated incrementally: the
positions table upserts `after`, and aggregates subtract `before` and add `after`. A batch never reads other bikes' data.

There is no watermark, so late reports are never dropped and state never expires.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    spark_partition_id,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from spokeflow import schemas
from spokeflow.functions.geo import has_fix
from spokeflow.functions.times import ntz_to_micros
from spokeflow.maps.live import LiveLayer, LiveTotals, LiveZones, open_live_table
from spokeflow.operators.combining import deduplicate_within_batches
from spokeflow.operators.ranking import last_row_per_group
from spokeflow.operators.workers import register_pickle_by_value
from spokeflow.sources.sinks import Sink
from spokeflow.sources.snapshots import KeyedTable
from spokeflow.sources.topics import Topic
from spokeflow.streaming.keyed import Fold, FoldResult, fold_by_key
from spokeflow.streaming.runner import Route, Run, start_routes
from spokeflow.streaming.upserts import (
    ARRIVAL_ORDER,
    DOCUMENT_POSITION_SCHEMA,
    decode_keyed_documents,
)
from spokeflow.telemetry.decode import (
    is_accepted,
    decode_typed_reports,
    reject_where,
    rejected,
)
from spokeflow.telemetry.reshape import as_records

register_pickle_by_value(__name__)

CURRENT_POSITION_SCHEMA = f"{schemas.TYPED_RECORD_SCHEMA}, origin string, msg_partition int, msg_offset bigint"

POSITION_CHANGE_SCHEMA = f"bike_num string, before struct<{CURRENT_POSITION_SCHEMA}>, after struct<{CURRENT_POSITION_SCHEMA}>"

_STATE_KEYS = ("bike_num", "lane")

# A rejected message may not be valid UTF-8, so it passes through Python as bytes.
_MESSAGE_TYPE = f"struct<{schemas.QUARANTINED_MESSAGE_SCHEMA}>"
_BINARY_MESSAGE_TYPE = _MESSAGE_TYPE.replace(" string", " binary")


class PositionOwnershipError(RuntimeError):
    """Raised when the positions table is out of sync with a job's checkpointed state."""


class _LatestPositionFold(Fold):
    def __init__(self, schema: str):
        self.state_schema = schema
        self.output_schema = f"before struct<{schema}>, after struct<{schema}>, message {_BINARY_MESSAGE_TYPE}"

    def advance(self, state: dict | None, rows: Iterable[dict]) -> FoldResult:
        latest, output_rows = state, []
        for row in rows:
            if row["message"]:
                output_rows.append({"message": row["message"]})
            elif latest is None or _recency_key(row) > _recency_key(latest):
                latest = row
        if latest is not state:
            output_rows.append({"before": state, "after": latest})
        return latest, output_rows


def _recency_key(position: dict) -> tuple:
    timestamps = position["date_position"], position["last_update"]
    return (
        *timestamps,
        position.get("origin") == "archive",
        position["msg_partition"],
        position["msg_offset"],
    )


def compute_position_changes(
    decoded_df: DataFrame, schema: str, initial_positions: DataFrame | None = None
) -> DataFrame:
    """Emit at most one position change per bike per batch of decoded messages, starting from `initial_positions`.

    `schema` defines the position columns. Each task first deduplicates to its latest report per bike, so a
    high-volume tracker does not skew one state partition. Rejected messages pass through with their columns and
    no position change, keyed by input partition (`lane`), so that the stream is decoded only once.
    """
    message = struct(*schemas.column_names(schemas.QUARANTINED_MESSAGE_SCHEMA)).cast(
        _BINARY_MESSAGE_TYPE
    )
    input_df = decoded_df.select(
        *[
            when(is_accepted(), col(name)).alias(name)
            for name in schemas.column_names(schema)
        ],
        when(rejected(), message).alias("message"),
        when(rejected(), spark_partition_id()).alias("lane"),
        *[
            when(rejected(), col(name)).alias(f"rejected_{name}")
            for name in ARRIVAL_ORDER
        ],
    )
    reject_key_cols = [f"rejected_{name}" for name in ARRIVAL_ORDER]
    deduped_df = deduplicate_within_batches(
        input_df,
        ["bike_num", *reject_key_cols],
        ["date_position", "last_update", *ARRIVAL_ORDER],
    ).drop(*reject_key_cols)
    initial_state = (
        None
        if initial_positions is None
        else initial_positions.withColumn("lane", lit(None).cast("int"))
    )
    changes_df = fold_by_key(
        deduped_df, _STATE_KEYS, _LatestPositionFold(schema), initial_state
    )
    changes_df = changes_df.withColumn("message", col("message").cast(_MESSAGE_TYPE))
    return changes_df.select("bike_num", "before", "after", "message.*")


def _get_latest_per_bike(rows: DataFrame, schema: str, *tie_breaks: str) -> DataFrame:
    value_cols = [name for name in schemas.column_names(schema) if name != "bike_num"]
    return last_row_per_group(
        rows,
        ["bike_num"],
        ["date_position", "last_update", *tie_breaks, *ARRIVAL_ORDER],
        value_cols,
    )


def _select_new_positions(moves: DataFrame) -> DataFrame:
    return moves.select("after.*")


def open_current_positions(spark: SparkSession, path: str) -> KeyedTable:
    """Open the table of each bike's latest typed record. On timestamp ties, the archive takes precedence over the stream."""

    def merge(rows: DataFrame) -> DataFrame:
        flagged_df = rows.withColumn("archived", col("origin") == "archive")
        return _get_latest_per_bike(flagged_df, CURRENT_POSITION_SCHEMA, "archived")

    return open_live_table(spark, path, CURRENT_POSITION_SCHEMA, merge)


def seed_positions_from_archive(positions: KeyedTable, reports: DataFrame) -> None:
    """Seed the positions table from the report archive before a job's first start. The load is idempotent."""
    source_cols = {
        "origin": lit("archive"),
        "msg_partition": lit(0),
        "msg_offset": col("report_id"),
    }
    staged = positions.stage(
        reports.filter("bike_num IS NOT NULL").withColumns(source_cols)
    )
    positions.commit(staged, marks={"archive": staged, "kept_by": None})


def start_position_job(
    raw: Topic,
    positions: KeyedTable,
    quarantine: Sink,
    run: Run,
    layer: LiveLayer | None = None,
    zones: LiveZones | None = None,
    moves: Sink | None = None,
    clock_slack: int | None = None,
) -> StreamingQuery:
    """Update `positions` from the raw topic, and keep the map's `layer` and `zones` in sync with it.

    `moves` receives the position changes, in `POSITION_CHANGE_SCHEMA`. The first start initializes the state from the
    stored positions. If another writer modifies them afterwards, the job refuses to resume and needs a new checkpoint.

    A single report dated a year ahead would block its bike's updates for a year. If `clock_slack` (the allowed clock
    skew, in microseconds) is set, reports dated more than that after arrival are quarantined, as are those without a GPS fix.
    """
    initial_positions = _claim_ownership(positions, run)
    has_change = col("after").isNotNull()
    routes = [Route("rejected", quarantine, rejected())]
    aggregate_tables: list[LiveTotals] = [table for table in (layer, zones) if table]
    for table in aggregate_tables:
        table.catch_up(positions)
        routes.append(Route(None, table, has_change))
    if moves:
        routes.append(Route(None, moves, has_change))
    # Write positions last: a retried first batch initializes from them and would not re-emit changes already applied.
    routes.append(Route("moved", positions, has_change, _select_new_positions))
    reports = decode_typed_reports(run.follow(raw))
    if clock_slack is not None:
        is_future_dated = (
            ntz_to_micros("position_time") > unix_micros("msg_ts") + clock_slack
        )
        reports = reject_where(
            reports, no_fix=~has_fix("coord_x", "coord_y"), dated_ahead=is_future_dated
        )
    records = as_records(reports).withColumn("origin", lit("stream"))
    return start_routes(
        "positions",
        compute_position_changes(records, CURRENT_POSITION_SCHEMA, initial_positions),
        routes,
        run,
        keyed_state=True,
    )


def _claim_ownership(positions: KeyedTable, run: Run) -> DataFrame | None:
    """On first start, claim the positions table and return any rows as initial state. On resume, verify ownership."""
    if not run.has_begun(positions.spark):
        positions.commit(marks={"kept_by": run.checkpoint})
        return positions.read() if positions.folders() else None
    if positions.mark("kept_by") != run.checkpoint:
        raise PositionOwnershipError(
            f"the positions were changed without {run.checkpoint}; start with a new checkpoint"
        )
    return None


def open_document_positions(spark: SparkSession, path: str) -> KeyedTable:
    """Open the table of each bike's latest stage document, a sink for `start_document_position_job`."""
    return open_live_table(
        spark,
        path,
        DOCUMENT_POSITION_SCHEMA,
        partial(_get_latest_per_bike, schema=DOCUMENT_POSITION_SCHEMA),
    )


def start_document_position_job(stage: Topic, sink: Sink, run: Run) -> StreamingQuery:
    """Consume the stage topic and emit a bike's position whenever a newer one arrives."""
    located_df = (
        decode_keyed_documents(run.follow(stage))
        .filter(is_accepted())
        .dropna(subset=["lat", "lon"])
    )
    routes = [Route("emitted", sink, shape=_select_new_positions)]
    return start_routes(
        "latest positions",
        compute_position_changes(located_df, DOCUMENT_POSITION_SCHEMA),
        routes,
        run,
        keyed_state=True,
    )
