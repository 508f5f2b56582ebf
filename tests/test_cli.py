"""End-to-end CLI tests, from ingesting the raw topic to querying job output."""

from __future__ import annotations

import pytest

from spokeflow import cli
from spokeflow.fleet.open_data import OpenTrips
from spokeflow.indices.dock_history import DockHistory
from spokeflow.indices.history import History
from spokeflow.maps.live import LiveZones
from spokeflow.plans.catalogue import discover_queries
from spokeflow.sources.sinks import Batch
from spokeflow.sources.topics import FolderTopic
from spokeflow.streaming.keyed import read_checkpoint_states
from tests.builders import column, make_messages, make_payload


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Seed `@/raw` with one short ride and return a CLI runner that expands `@` to `tmp_path`."""
    arrival = make_payload(
        datePosition="2024-01-15T10:32:00", geometry={"coordinates": [-3.7038, 40.42]}
    )
    ride = [make_payload(), make_payload(), arrival]
    FolderTopic(spark, f"{tmp_path}/raw").write(
        make_messages(spark, [*ride, make_payload(porcBattery="7")]), Batch("feed", 0)
    )
    monkeypatch.setattr(cli, "build_session", lambda _: spark)
    return lambda line: cli.main(line.replace("@", str(tmp_path)).split())


def test_delivered_index_can_be_compacted_and_rolled_up_into_tiles(
    spark, run, tmp_path
):
    run(
        "deliver --source @/raw --stage @/s --index @/indexed_docs.parquet --quarantine @/bad --checkpoint @/c --once"
    )
    run("compact --index @/indexed_docs.parquet --name bike-data-2024.01.15")
    run(
        "archive --source @/raw --table @/archive --quarantine @/bad --checkpoint @/d --once"
    )
    run(
        "consolidate --reports @/archive --raw @/raw --stage @/s --index @/indexed_docs.parquet --history @/all"
    )
    assert column(History(spark, f"{tmp_path}/all").read(), "deliveries") == [4, 7]
    run("query --name tile_rollup --data @ --output @/tiles")
    assert column(
        spark.read.parquet(f"{tmp_path}/tiles").filter("z = 0"), "reports"
    ) == [2]


def test_rides_can_be_derived_from_archived_reports(spark, run, tmp_path):
    run(
        "archive --source @/raw --table @/bike_reports.parquet --quarantine @/bad --checkpoint @/c --once"
    )
    run("query --name bike_rides --data @ --output @/rides")
    run(
        "redrive --quarantine @/bad --table @/recovered --still-rejected @/worse --checkpoint @/d --once"
    )
    assert column(spark.read.parquet(f"{tmp_path}/rides"), "points") == [2]
    assert column(spark.read.parquet(f"{tmp_path}/recovered"), "battery") == [7]


def test_reconcile_reports_missing_day_and_rebuilds_only_with_repair_flag(run, capsys):
    for options in ("", "--repair --quarantine @/bad", ""):
        run(f"reconcile --source @/raw --index @/index {options}")
    assert capsys.readouterr().out.splitlines() == [
        "bike-data-2024.01.15: 3 expected, 3 missing, 0 surplus",
        "bike-data-2024.01.15: 3 expected, 3 missing, 0 surplus, rebuilt",
        "bike-data-2024.01.15: 3 expected, 0 missing, 0 surplus",
    ]


def test_direct_index_forwards_connector_options(spark, run, tmp_path):
    run(
        "direct-index --source @/raw --index @/out --connector csv --connector-option sep=; --run-date 2024-05-06"
        " --quarantine @/bad --checkpoint @/c --once --topic-option maxFilesPerTrigger=1"
    )
    assert (
        column(spark.read.csv(f"{tmp_path}/out", sep=";"), "_c0")
        == ["bike-data-2024.05.06"] * 3
    )


def test_watch_consumes_raw_topic_and_checkpoints_state(spark, run, tmp_path):
    run(
        "watch --job active-bikes --source @/raw --output @/out --checkpoint @/c --once --state-partitions 2"
    )
    assert spark.read.format("statestore").load(f"{tmp_path}/c").count() == 4
    run(
        "watch --job silence --source @/raw --output @/alerts --checkpoint @/d --once --state-partitions 2"
    )
    assert read_checkpoint_states(spark, f"{tmp_path}/d").count() == 1


def test_live_map_is_seeded_once_and_supports_compaction(
    spark, run, tmp_path, awkward_dir
):
    for _ in range(2):
        run(
            f"live-map --source @/raw --positions @/now --seed-archive {awkward_dir}/bike_reports.parquet"
            f" --zones {awkward_dir}/map_zones.parquet --zone-counts @/zones --moves @/moves"
            " --quarantine @/bad --checkpoint @/c --once --state-partitions 2"
        )
    counts = column(LiveZones(spark, f"{tmp_path}/zones").read(), "bikes")
    run("compact-live --table @/zones --holds zone-counts")
    assert column(LiveZones(spark, f"{tmp_path}/zones").read(), "bikes") == counts != []
    assert column(spark.read.parquet(f"{tmp_path}/moves"), "bike_num") == ["000042"]


@pytest.mark.parametrize(
    ("line", "output", "rows"),
    [
        ("stage --destination @/stage --audit @/out --quarantine @/bad", "out", 1),
        ("records --destination @/out --quarantine @/bad", "out", 3),
        ("fan-out --stage @/stage --records @/out --quarantine @/bad", "out", 3),
        ("dedup --table @/out --quarantine @/bad --disorder-seconds 5", "out", 2),
        ("live-map --positions @/now --layer @/out --quarantine @/bad", "out/data", 21),
        ("strip-keys --destination @/out --key Address --quarantine @/bad", "out", 4),
    ],
)
def test_raw_topic_commands_write_expected_row_counts(
    spark, run, tmp_path, line, output, rows
):
    run(f"{line} --source @/raw --checkpoint @/c --once")
    assert spark.read.parquet(f"{tmp_path}/{output}").count() == rows


def test_stage_topic_commands_write_expected_row_counts(spark, run, tmp_path):
    run(
        "stage --source @/raw --destination @/stage --quarantine @/bad --checkpoint @/c --once"
    )
    for i, (line, expected_count) in enumerate(
        [
            ("indexer --quarantine @/bad --index", 3),
            ("report-indexer --quarantine @/bad --index", 2),
            ("latest-positions --positions", 1),
        ]
    ):
        run(f"{line} @/out{i} --source @/stage --checkpoint @/c{i} --once")
        assert spark.read.parquet(f"{tmp_path}/out{i}/data").count() == expected_count


def test_batch_commands(spark, run, tmp_path, capsys):
    run(
        "backfill --source @/raw --index @/index --quarantine @/bad --first-day 2024-01-15"
    )
    run("refile --index @/index --target @/refiled")
    run("expire --index @/index --summary @/summary --keep 0")
    capsys.readouterr()
    run("unreferenced --index @/index")
    assert capsys.readouterr().out.strip().endswith("index_name=bike-data-2024.01.15")
    run("reclaimable --index @/index")
    assert not capsys.readouterr().out.strip()
    assert spark.read.parquet(f"{tmp_path}/refiled/data").count() == 3
    assert column(spark.read.parquet(f"{tmp_path}/summary/data"), "documents") == [3]
    run(
        "archive --source @/raw --table @/archive --quarantine @/rejects --checkpoint @/c --once"
    )
    run("dock-history --reports @/archive --history @/history")
    assert column(DockHistory(spark, f"{tmp_path}/history").read(), "reports") == [2]
    run("open-trips --reports @/archive --release @/release")
    assert OpenTrips(spark, f"{tmp_path}/release").read().count() == 0


def test_stage_requires_quarantine_or_strict_flag(run):
    with pytest.raises(SystemExit, match="--quarantine or --strict"):
        run("stage --source @/raw --destination @/stage --checkpoint @/c")


def test_queries_command_lists_all_queries_with_descriptions(capsys):
    cli.main(["queries"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.partition(":")[0] for line in lines] == list(discover_queries())
    assert all(line.endswith(".") for line in lines)
