"""Command-line interface: one subcommand per job, plus `query` to run reports on a data directory.

Each subcommand is a function whose parameters become its options. Parameters without a default are required.
A topic is either `kafka://BROKERS/NAME` or a directory.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from typing import Literal, get_args, get_origin, get_type_hints

from pyspark.sql import SparkSession
from pyspark.sql.functions import struct, to_json

from spokeflow import schemas
from spokeflow.fleet.open_data import OpenTrips, build_trip_groups
from spokeflow.functions.times import SECOND
from spokeflow.indices import maintenance
from spokeflow.indices.backfill import backfill as backfill_indices
from spokeflow.indices.backfill import open_daily_quarantine
from spokeflow.indices.daily import INDEX_PREFIX, open_direct_index, open_index
from spokeflow.indices.dock_history import DockHistory
from spokeflow.indices.history import History, union_deliveries
from spokeflow.indices.reconcile import compare_days, repair_days
from spokeflow.maps.live import LiveLayer, LiveZones
from spokeflow.plans.catalogue import discover_queries
from spokeflow.session import build_session
from spokeflow.sources.sinks import BatchLog, ConnectorSink, Sink
from spokeflow.sources.topics import Topic, open_topic
from spokeflow.streaming import ingest, upserts
from spokeflow.streaming import positions as current
from spokeflow.streaming.dedup import start_dedup_job
from spokeflow.streaming.dumps import DumpLoader
from spokeflow.streaming.followers import (
    GeofenceEvents,
    LowBatteryAlerts,
    RideDetection,
)
from spokeflow.streaming.runner import Run, await_jobs
from spokeflow.streaming.silence import SilentBikeAlerts
from spokeflow.streaming.windows import ActiveBikes, TileWindows
from spokeflow.telemetry import audits
from spokeflow.telemetry.decode import is_accepted, decode_typed_reports
from spokeflow.telemetry.denylist import DENYLISTED_KEYS
from spokeflow.telemetry.reshape import to_archived_reports

COMMANDS: dict[str, Callable] = {}

_STREAMING_JOBS = {
    "tile-windows": TileWindows,
    "active-bikes": ActiveBikes,
    "rides": RideDetection,
    "low-battery": LowBatteryAlerts,
    "silence": SilentBikeAlerts,
}

_LIVE_TABLES = {
    "positions": current.open_current_positions,
    "layer": lambda spark, path: LiveLayer(spark, path).table,
    "zone-counts": lambda spark, path: LiveZones(spark, path).table,
    "latest-positions": current.open_document_positions,
}


def command(function: Callable) -> Callable:
    """Register a function as the subcommand of the same name."""
    COMMANDS[function.__name__.replace("_", "-")] = function
    return function


def _quarantine_sink(
    spark: SparkSession, path: str | None, strict: bool = False
) -> Sink:
    if strict == bool(path):
        raise SystemExit("give either --quarantine or --strict")
    return ingest.FailFastSink() if strict else ingest.open_quarantine(spark, path)


def _index_sink(
    open_table: Callable,
    spark: SparkSession,
    index: str,
    connector: str | None,
    options: dict,
) -> Sink:
    """Return the index sink. With a connector, `index` is the target resource, e.g. `{index_name}` for a search engine."""
    return (
        ConnectorSink(connector, {"path": index} | options)
        if connector
        else open_table(spark, index)
    )


@command
def stage(
    spark: SparkSession,
    run: Run,
    source: Topic,
    destination: Topic,
    quarantine: str | None = None,
    strict: bool = False,
    audit: str | None = None,
) -> None:
    """Publish raw reports as geo documents. With --strict, an invalid message fails the job."""
    audit_table = (
        BatchLog(spark, audit, audits.DELIVERY_COUNTS_SCHEMA) if audit else None
    )
    await_jobs(
        ingest.start_stage_job(
            source,
            destination,
            _quarantine_sink(spark, quarantine, strict),
            run,
            audit_table,
        )
    )


@command
def records(
    spark: SparkSession,
    run: Run,
    source: Topic,
    destination: Topic,
    quarantine: str | None = None,
    strict: bool = False,
) -> None:
    """Publish raw reports as typed records, keyed by bike."""
    await_jobs(
        ingest.start_record_job(
            source, destination, _quarantine_sink(spark, quarantine, strict), run
        )
    )


@command
def fan_out(
    spark: SparkSession,
    run: Run,
    source: Topic,
    stage: Topic,
    records: Topic,
    quarantine: str,
) -> None:
    """Publish both geo documents and typed records from a single read of the raw topic."""
    await_jobs(
        ingest.start_fanout_job(
            source, stage, records, _quarantine_sink(spark, quarantine), run
        )
    )


@command
def strip_keys(
    spark: SparkSession,
    run: Run,
    source: Topic,
    destination: Topic,
    quarantine: str,
    key: list | None = None,
) -> None:
    """Republish JSON messages without the given keys. Defaults to the denylist of keys that no consumer needs."""
    quarantine_sink = _quarantine_sink(spark, quarantine)
    await_jobs(
        ingest.start_denylist_job(
            source, destination, quarantine_sink, run, key or DENYLISTED_KEYS
        )
    )


@command
def archive(
    spark: SparkSession, run: Run, source: Topic, table: str, quarantine: str
) -> None:
    """Append raw reports to the archive table used for fleet analytics."""
    archive_table = ingest.open_archive(spark, table)
    await_jobs(
        ingest.start_archive_job(
            source, archive_table, _quarantine_sink(spark, quarantine), run
        )
    )


@command
def indexer(
    spark: SparkSession,
    run: Run,
    source: Topic,
    index: str,
    quarantine: str,
    prefix: str = INDEX_PREFIX,
    connector: str | None = None,
    connector_option: dict | None = None,
) -> None:
    """Append stage documents to the daily index for their ingest date, in a directory or through a connector."""
    sink = _index_sink(open_index, spark, index, connector, connector_option)
    await_jobs(
        ingest.start_indexer(
            source, sink, _quarantine_sink(spark, quarantine), run, prefix
        )
    )


@command
def direct_index(
    spark: SparkSession,
    run: Run,
    source: Topic,
    index: str,
    quarantine: str,
    run_date: date | None = None,
    prefix: str = INDEX_PREFIX,
    connector: str | None = None,
    connector_option: dict | None = None,
) -> None:
    """Write typed records to a single index named after --run-date (default: today)."""
    sink = _index_sink(open_direct_index, spark, index, connector, connector_option)
    quarantine_sink = _quarantine_sink(spark, quarantine)
    await_jobs(
        ingest.start_direct_index_job(
            source, sink, quarantine_sink, run, run_date or date.today(), prefix
        )
    )


@command
def deliver(
    spark: SparkSession,
    run: Run,
    source: Topic,
    stage: Topic,
    index: str,
    quarantine: str,
    hop: Literal["stage", "index", "both"] = "both",
    prefix: str = INDEX_PREFIX,
) -> None:
    """Run the full ingest pipeline (raw topic to stage topic to daily indices), or one step of it."""
    steps = ("stage", "index") if hop == "both" else (hop,)
    ingest.run_ingest_stages(
        source,
        stage,
        open_index(spark, index),
        _quarantine_sink(spark, quarantine),
        run,
        steps,
        prefix,
    )


@command
def live_map(
    spark: SparkSession,
    run: Run,
    source: Topic,
    positions: str,
    quarantine: str,
    layer: str | None = None,
    zones: str | None = None,
    zone_counts: str | None = None,
    moves: str | None = None,
    seed_archive: str | None = None,
    clock_slack_seconds: int | None = None,
) -> None:
    """Maintain each bike's current position from the raw topic, and optionally map tiles, zone counts and a change log."""
    if bool(zones) != bool(zone_counts):
        raise SystemExit("--zones and --zone-counts go together")
    table = current.open_current_positions(spark, positions)
    if seed_archive and not run.has_begun(spark):
        current.seed_positions_from_archive(
            table,
            spark.read.schema(schemas.ARCHIVED_REPORT_SCHEMA).parquet(seed_archive),
        )
    live_layer = LiveLayer(spark, layer) if layer else None
    live_zones = (
        LiveZones(
            spark,
            zone_counts,
            spark.read.schema(schemas.MAP_ZONE_SCHEMA).parquet(zones),
        )
        if zones
        else None
    )
    change_log = (
        BatchLog(spark, moves, current.POSITION_CHANGE_SCHEMA) if moves else None
    )
    max_clock_skew = (
        None if clock_slack_seconds is None else clock_slack_seconds * SECOND
    )
    await_jobs(
        current.start_position_job(
            source,
            table,
            _quarantine_sink(spark, quarantine),
            run,
            live_layer,
            live_zones,
            change_log,
            max_clock_skew,
        )
    )


@command
def live_view(
    spark: SparkSession,
    layer: str,
    west: float,
    south: float,
    east: float,
    north: float,
    zoom: int,
) -> None:
    """Print the occupied tiles in a viewport of the live map as JSON Lines."""
    tiles = LiveLayer(spark, layer).in_view(west, south, east, north, zoom)
    for (line,) in tiles.select(to_json(struct("*"))).toLocalIterator():
        print(line)


@command
def latest_positions(
    spark: SparkSession, run: Run, source: Topic, positions: str
) -> None:
    """Maintain each bike's current position from the stage topic."""
    await_jobs(
        current.start_document_position_job(
            source, current.open_document_positions(spark, positions), run
        )
    )


@command
def compact_live(
    spark: SparkSession,
    table: str,
    holds: Literal["positions", "layer", "zone-counts", "latest-positions"],
) -> None:
    """Compact the large directories of a `live-map` or `latest-positions` table while its job keeps running."""
    _LIVE_TABLES[holds](spark, table).compact()


@command
def report_indexer(
    spark: SparkSession,
    run: Run,
    source: Topic,
    index: str,
    quarantine: str,
    prefix: str = INDEX_PREFIX,
) -> None:
    """Upsert stage documents into the index, so that a resent report replaces the stored one."""
    table = upserts.open_report_index(spark, index)
    await_jobs(
        upserts.start_report_indexer(
            source, table, _quarantine_sink(spark, quarantine), run, prefix
        )
    )


@command
def dedup(
    spark: SparkSession, run: Run, source: Topic, table: str, quarantine: str
) -> None:
    """Deduplicate raw reports and append them to a table."""
    sink = BatchLog(spark, table, schemas.TYPED_RECORD_SCHEMA)
    await_jobs(start_dedup_job(source, sink, _quarantine_sink(spark, quarantine), run))


@command
def redrive(
    spark: SparkSession, run: Run, quarantine: str, table: str, still_rejected: str
) -> None:
    """Retry each quarantined raw message once with lenient parsing, and archive the valid ones."""
    source = ingest.open_quarantine(spark, quarantine)
    archive_table = ingest.open_archive(spark, table)
    await_jobs(
        ingest.start_redrive_job(
            source, archive_table, _quarantine_sink(spark, still_rejected), run
        )
    )


@command
def load_dump(
    spark: SparkSession, run: Run, dump: str, table: str, bad_lines: str
) -> None:
    """Load daily directories of text files containing one raw report per line."""
    await_jobs(DumpLoader(spark, table, bad_lines).start(dump, run))


@command
def watch(
    spark: SparkSession,
    run: Run,
    source: Topic,
    output: str,
    job: Literal[
        "tile-windows", "active-bikes", "rides", "low-battery", "silence", "geofence"
    ],
    zones: str | None = None,
) -> None:
    """Compute windowed counts, rides or alerts from the raw topic stream. The geofence job requires --zones."""
    if job != "geofence":
        streaming_job = _STREAMING_JOBS[job](spark, output, run)
    elif zones:
        streaming_job = GeofenceEvents(
            spark,
            output,
            run,
            spark.read.schema(schemas.MAP_ZONE_SCHEMA).parquet(zones),
        )
    else:
        raise SystemExit("the geofence needs --zones")
    await_jobs(
        streaming_job.start(
            to_archived_reports(
                decode_typed_reports(run.follow(source)).filter(is_accepted())
            )
        )
    )


@command
def backfill(
    spark: SparkSession,
    source: Topic,
    index: str,
    quarantine: str,
    prefix: str = INDEX_PREFIX,
    first_day: date | None = None,
    last_day: date | None = None,
) -> None:
    """Rebuild the daily indices for every day in the raw topic, or for a date range."""
    quarantine_table = open_daily_quarantine(spark, quarantine)
    daily_summary = backfill_indices(
        source, open_index(spark, index), quarantine_table, prefix, first_day, last_day
    )
    daily_summary.orderBy("index_name").show(1000, truncate=False)


@command
def reconcile(
    spark: SparkSession,
    source: Topic,
    index: str,
    repair: bool = False,
    quarantine: str | None = None,
    drop_surplus: bool = False,
    prefix: str = INDEX_PREFIX,
    first_day: date | None = None,
    last_day: date | None = None,
) -> None:
    """Show how each daily index differs from the raw topic. With --repair, rebuild indices with missing documents."""
    if repair != bool(quarantine):
        raise SystemExit("--repair and --quarantine go together")
    table = open_index(spark, index)
    diffs = compare_days(source, table, prefix, first_day, last_day)
    if repair:
        diffs = repair_days(
            source,
            table,
            open_daily_quarantine(spark, quarantine),
            diffs,
            prefix,
            drop_surplus,
        )
    for diff in diffs:
        counts = (
            f"{diff.expected} expected, {diff.missing} missing, {diff.surplus} surplus"
        )
        print(f"{diff.index_name}: {counts}{', rebuilt' if diff.rebuilt else ''}")


@command
def consolidate(
    spark: SparkSession,
    reports: str,
    raw: Topic,
    stage: Topic,
    index: str,
    history: str,
) -> None:
    """Merge the archive, both topics and the daily indices into one deduplicated report history."""
    report_history = History(spark, history)
    archived = spark.read.schema(schemas.ARCHIVED_REPORT_SCHEMA).parquet(reports)
    archived = archived.select(*schemas.column_names(schemas.ARCHIVED_REPORT_SCHEMA))
    report_history.rebuild(
        union_deliveries(
            archived, raw.read(), stage.read(), open_index(spark, index).read()
        )
    )
    report_history.ledger().show()


@command
def compact(spark: SparkSession, index: str, name: list | None = None) -> None:
    """Compact and deduplicate the named daily indices (default: all)."""
    maintenance.compact(open_index(spark, index), name)


@command
def expire(spark: SparkSession, index: str, summary: str, keep: int = 7) -> None:
    """Replace all but the most recent daily indices with a per-bike summary."""
    maintenance.expire(
        open_index(spark, index), maintenance.open_bike_summary(spark, summary), keep
    )


@command
def unreferenced(spark: SparkSession, index: str) -> None:
    """List the index directories that are no longer referenced, for external storage cleanup."""
    print("\n".join(open_index(spark, index).unreferenced()))


@command
def reclaimable(spark: SparkSession, index: str, grace_seconds: int = 3600) -> None:
    """List the unreferenced directories that are past the grace period and safe to delete."""
    print(
        "\n".join(open_index(spark, index, grace_seconds=grace_seconds).reclaimable())
    )


@command
def refile(
    spark: SparkSession, index: str, target: str, prefix: str = INDEX_PREFIX
) -> None:
    """Copy the daily indices into new indices partitioned by position date."""
    target_index = maintenance.open_position_index(spark, target)
    maintenance.refile_by_position_day(
        open_index(spark, index).read(), target_index, prefix
    )


@command
def dock_history(spark: SparkSession, reports: str, history: str) -> None:
    """Merge archived reports into the docking history, one ingest date at a time."""
    DockHistory(spark, history).merge(
        spark.read.schema(schemas.ARCHIVED_REPORT_SCHEMA).parquet(reports)
    )


@command
def open_trips(spark: SparkSession, reports: str, release: str) -> None:
    """Publish the archive's rides as weekly open data, overwriting any earlier release of the same weeks."""
    dataset = OpenTrips(spark, release)
    dataset.publish(
        build_trip_groups(
            spark.read.schema(schemas.ARCHIVED_REPORT_SCHEMA).parquet(reports)
        )
    )
    for week, counts in sorted(dataset.ride_counts().items()):
        print(
            f"{week}: {counts['released']} rides released, {counts['withheld']} withheld"
        )


@command
def query(spark: SparkSession, name: str, data: str, output: str | None = None) -> None:
    """Run a named query on a data directory, and show the first rows or write the full result as Parquet."""
    registry = discover_queries()
    if name not in registry:
        raise SystemExit(f"no query is called {name}; the command `queries` lists them")
    result = registry[name](spark, data)
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=40)


@command
def queries() -> None:
    """List the named queries."""
    for name, function in discover_queries().items():
        print(f"{name}: {inspect.getdoc(function)}")


def _key_and_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, got {text}")
    return key, value


def _add_option(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter, kind
) -> None:
    types = {kind, *get_args(kind)}
    required = parameter.default is inspect.Parameter.empty
    kwargs: dict = {"required": True} if required else {"default": parameter.default}
    if get_origin(kind) is Literal:
        kwargs["choices"] = get_args(kind)
    elif bool in types:
        kwargs["action"] = "store_true"
    elif dict in types:
        kwargs |= {"action": "append", "type": _key_and_value, "metavar": "KEY=VALUE"}
    elif list in types:
        kwargs["action"] = "append"
    elif date in types:
        kwargs["type"] = date.fromisoformat
    elif int in types or float in types:
        kwargs["type"] = int if int in types else float
    parser.add_argument("--" + parameter.name.replace("_", "-"), **kwargs)


def _add_run_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--checkpoint", required=True, help="where the job saves its position"
    )
    parser.add_argument(
        "--interval", default="1 second", help="the time between micro-batches"
    )
    parser.add_argument("--once", action="store_true", help="catch up and stop")
    parser.add_argument(
        "--from-latest", action="store_true", help="skip the backlog at the first start"
    )
    parser.add_argument("--state-partitions", type=int, help="fixed at the first start")
    parser.add_argument(
        "--disorder-seconds",
        type=int,
        default=Run.disorder_seconds,
        help="how far out of arrival order a job with a watermark may get its input",
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="spokeflow", description="Jobs and reports for a bike fleet's positions."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for name, function in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        type_hints = get_type_hints(function)
        for parameter in inspect.signature(function).parameters.values():
            if type_hints[parameter.name] is Run:
                _add_run_options(subparser)
            elif type_hints[parameter.name] is not SparkSession:
                _add_option(subparser, parameter, type_hints[parameter.name])
        if Topic in type_hints.values():
            subparser.add_argument(
                "--topic-option",
                action="append",
                type=_key_and_value,
                metavar="KEY=VALUE",
                help="for Spark's source, such as maxOffsetsPerTrigger or kafka.security.protocol",
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line and call the selected subcommand with its options as arguments."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("spokeflow").setLevel(logging.INFO)
    function = COMMANDS[args.command]
    type_hints = {
        name: kind
        for name, kind in get_type_hints(function).items()
        if name != "return"
    }
    spark = build_session(f"spokeflow {args.command}") if type_hints else None

    def resolve_argument(name: str, kind):
        if kind is SparkSession:
            return spark
        if kind is Run:
            interval = None if args.once else args.interval
            return Run(
                args.checkpoint,
                interval,
                args.from_latest,
                args.state_partitions,
                args.disorder_seconds,
            )
        if kind == Topic:
            return open_topic(spark, getattr(args, name), dict(args.topic_option or ()))
        return (
            dict(getattr(args, name) or ())
            if dict in get_args(kind)
            else getattr(args, name)
        )

    function(
        **{name: resolve_argument(name, kind) for name, kind in type_hints.items()}
    )
