"""Tests for snapshot tables and for maintenance jobs under failures and reruns."""

from __future__ import annotations

import os
from datetime import date, datetime
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sha1

from spokeflow.indices import maintenance
from spokeflow.indices.backfill import backfill, open_daily_quarantine
from spokeflow.indices.daily import import_documents, open_index
from spokeflow.indices.dock_history import DockHistory
from spokeflow.plans import storage_sql
from spokeflow.sources import workspace
from spokeflow.sources.replay import replay
from spokeflow.sources.files import StoragePath
from spokeflow.sources.sinks import Batch
from spokeflow.sources.snapshots import (
    ConcurrentModificationError,
    KeyedTable,
    SnapshotTable,
)
from spokeflow.sources.tables import read_table
from spokeflow.sources.topics import FolderTopic
from spokeflow.sources.workspace import broadcast_if_small, get_shared_dir
from tests.builders import (
    column,
    make_messages,
    make_payload,
    records,
    make_report,
    table,
)
from tests.comparison import assert_matches_sql

SCHEMA = "part string, n bigint"


@pytest.fixture
def index(spark, awkward_dir, tmp_path):
    index_table = open_index(spark, f"{tmp_path}/index", grace_seconds=0)
    import_documents(index_table, read_table(spark, awkward_dir, "indexed_docs"))
    return index_table


def fail(*_, **__):
    raise OSError("lost the cluster")


def test_staged_rows_are_invisible_and_concurrent_appends_survive_rewrite(
    spark, tmp_path
):
    rewriter, appender = (
        SnapshotTable(spark, str(tmp_path), SCHEMA, "part") for _ in range(2)
    )
    appender.append(spark.createDataFrame([("a", 1), ("b", 2)], SCHEMA))
    old_folders = rewriter.folders(["a"])
    staged_folders = rewriter.stage(spark.createDataFrame([("a", 10)], SCHEMA))
    appender.append(spark.createDataFrame([("a", 3)], SCHEMA))
    pre_commit_df = appender.read()
    rewriter.commit(staged_folders, old_folders)
    assert (column(pre_commit_df, "n"), column(appender.read(), "n")) == (
        [1, 2, 3],
        [2, 3, 10],
    )
    with pytest.raises(ConcurrentModificationError):
        appender.commit(remove=old_folders)


def test_table_instance_deletes_only_folders_it_wrote(spark, tmp_path):
    first_writer, second_writer = (
        SnapshotTable(spark, str(tmp_path), SCHEMA, grace_seconds=0) for _ in range(2)
    )
    first_writer.append(spark.createDataFrame([("a", 1)], SCHEMA))
    (first_writer_folder,) = first_writer.folders()
    for n in (2, 3):
        second_writer.replace(
            spark.createDataFrame([("a", n)], SCHEMA), Batch("job", n)
        )
    assert column(second_writer.read(), "n") == [3]
    assert second_writer.unreferenced() == [f"{tmp_path}/data/{first_writer_folder}"]


def test_new_instance_finds_reclaimable_folders_only_after_grace_period(
    spark, tmp_path
):
    writer, rewriter = (SnapshotTable(spark, str(tmp_path), SCHEMA) for _ in range(2))
    df = spark.createDataFrame([("a", 1)], SCHEMA)
    writer.append(df)
    (superseded_folder,) = writer.folders()
    StoragePath(spark, f"{tmp_path}/data/{superseded_folder}").set_modified(0)
    rewriter.replace(df, Batch("job", 0))
    (staged_folder,) = writer.stage(df)
    assert SnapshotTable(spark, str(tmp_path), SCHEMA).reclaimable() == []
    reclaimable_paths = SnapshotTable(
        spark, str(tmp_path), SCHEMA, grace_seconds=0
    ).reclaimable()
    assert reclaimable_paths == sorted(
        f"{tmp_path}/data/{folder}" for folder in (superseded_folder, staged_folder)
    )


def test_small_batches_are_compacted_in_tiers(spark, tmp_path):
    snapshot_table = SnapshotTable(
        spark, str(tmp_path), SCHEMA, "part", grace_seconds=0
    )
    snapshot_table.fan_in = 2
    snapshot_table.append(spark.createDataFrame([("a", -1)], SCHEMA))
    for batch_num in range(5):
        snapshot_table.write(
            spark.createDataFrame([("a", batch_num)], SCHEMA), Batch("job", batch_num)
        )
    assert column(snapshot_table.read(), "n") == list(range(-1, 5))
    assert sorted(folder.partition("-")[0] for folder in snapshot_table.folders()) == [
        "load=bulk",
        "load=tier0",
        "load=tier2",
    ]
    assert snapshot_table.unreferenced() == []


def test_compaction_on_write_respects_tier_limit(spark, tmp_path):
    snapshot_table = SnapshotTable(
        spark, str(tmp_path), SCHEMA, "part", grace_seconds=0, tiers=1
    )
    snapshot_table.fan_in = 2
    for batch_num in range(4):
        snapshot_table.write(
            spark.createDataFrame([("a", batch_num)], SCHEMA), Batch("job", batch_num)
        )
    assert column(snapshot_table.read(), "n") == list(range(4))
    assert [folder.partition("-")[0] for folder in snapshot_table.folders()] == [
        "load=tier1",
        "load=tier1",
    ]


def test_keyed_table_merges_rows_and_skips_replayed_batches(spark, tmp_path):
    def sum_by_key(df):
        return df.groupBy("part").agg(F.sum("n").alias("n"))

    keyed_table = KeyedTable(spark, str(tmp_path), SCHEMA, sum_by_key, "part")
    for batch_num in (0, 1, 1, 2, 3, 4):
        keyed_table.write(
            spark.createDataFrame([("a", 1), ("a", 10)], SCHEMA),
            Batch("job", batch_num),
        )
    assert records(keyed_table.read()) == [dict(part="a", n=55)]
    assert column(keyed_table.scan(keyed_table.folders()), "n") == [11, 44]


def test_write_never_rewrites_large_folders_and_compaction_skips_small_ones(
    spark, tmp_path
):
    keyed_table = KeyedTable(
        spark, str(tmp_path), SCHEMA, lambda df: df.distinct(), combined_bytes=10_000
    )
    large_df = spark.range(5000).select(
        sha1(col("id").cast("string")).alias("part"), col("id").alias("n")
    )
    for batch_num in range(2):
        keyed_table.write(large_df, Batch("job", batch_num))
    large_folders = keyed_table.folders()
    for batch_num in range(2, 7):
        keyed_table.write(large_df.filter("n < 3"), Batch("job", batch_num))
    assert (
        keyed_table.folders()[:2] == large_folders
        and len(small_folders := keyed_table.folders()[2:]) == 2
    )
    keyed_table.compact()
    assert (
        keyed_table.folders()[:-1] == small_folders
        and keyed_table.read().count() == 5000
    )


def test_compaction_skips_concurrently_modified_partition(index, monkeypatch):
    active_partition = index.partitions()[-1]
    original_stage = index.stage
    count_before = index.read([active_partition]).count()

    def stage_with_concurrent_rewrite(df):
        index.commit(
            original_stage(index.read([active_partition])),
            index.folders([active_partition]),
        )
        return original_stage(df)

    monkeypatch.setattr(index, "stage", stage_with_concurrent_rewrite)
    index.grace_seconds = 3600
    maintenance.compact(index)
    assert index.read([active_partition]).count() == count_before
    assert sum(column(index.read(), "copies")) == 1500 > index.read().count()


def test_compaction_is_validated_and_idempotent(index, awkward_dir, monkeypatch):
    original_stage = index.stage
    with monkeypatch.context() as patch:
        patch.setattr(
            index,
            "stage",
            lambda df: original_stage(
                df.filter("document_id != 0 AND document_id < 700")
            ),
        )
        with pytest.raises(maintenance.RewriteMismatchError):
            maintenance.compact(index)
    assert index.read().count() == 1500
    for _ in range(2):
        maintenance.compact(index)
        compacted_df = index.read().select(
            "document_id",
            "index_name",
            "ingest_ts",
            "bike_num",
            "date_position",
            "copies",
        )
        assert_matches_sql(
            compacted_df, storage_sql.DISTINCT_DOCUMENTS_SQL, awkward_dir
        )
    assert len(index.read().inputFiles()) == len(index.partitions())


def test_expiry_does_not_double_count_after_failed_commit(
    spark, index, awkward_dir, tmp_path, monkeypatch
):
    summary_table = maintenance.open_bike_summary(spark, f"{tmp_path}/summary")
    original_partitions = index.partitions()
    for failing_table in (summary_table, index):
        with monkeypatch.context() as patch:
            patch.setattr(failing_table, "commit", fail)
            with pytest.raises(OSError, match="lost the cluster"):
                maintenance.expire(index, summary_table)
        assert index.partitions() == original_partitions
    for _ in range(2):
        maintenance.expire(index, summary_table)
        assert_matches_sql(
            maintenance.read_bike_summary(summary_table),
            storage_sql.EXPIRED_SUMMARY_SQL,
            awkward_dir,
        )
    assert index.partitions() == original_partitions[-7:]
    assert index.read().count() + sum(column(summary_table.read(), "documents")) == 1500
    assert index.unreferenced() == []


def test_reindexing_by_position_day_is_idempotent(spark, index, tmp_path):
    position_index = maintenance.open_position_index(spark, f"{tmp_path}/refiled")
    for _ in range(2):
        maintenance.refile_by_position_day(index.read(), position_index)
    assert column(position_index.read(), "document_id") == column(
        index.read(), "document_id"
    )
    assert {"bike-data-undated", "bike-data-1969.12.31"} <= set(
        position_index.partitions()
    )


def test_backfill_overwrites_only_affected_partitions(spark, index, tmp_path):
    raw_topic = FolderTopic(spark, f"{tmp_path}/raw")
    quarantine = open_daily_quarantine(spark, f"{tmp_path}/rejects")
    raw_topic.write(
        make_messages(
            spark, [make_payload(), make_payload()], 0, datetime(2024, 2, 18)
        ),
        Batch("feed", 0),
    )
    raw_topic.write(
        make_messages(spark, ["oops"], 2, datetime(2024, 2, 19, 23, 59)),
        Batch("feed", 1),
    )
    affected_partitions = ["bike-data-2024.02.18", "bike-data-2024.02.19"]
    other_partitions = [
        name for name in index.partitions() if name not in affected_partitions
    ]
    other_folders = index.folders(other_partitions)
    for _ in range(2):
        daily_stats = records(
            backfill(raw_topic, index, quarantine).orderBy("index_name")
        )
        assert [
            (day["documents"], day["rejected"], day["battery_sum"])
            for day in daily_stats
        ] == [(2, 0, 174), (0, 1, 0)]
    assert (
        index.read(affected_partitions).count(),
        index.folders(other_partitions),
    ) == (2, other_folders)


def test_backfill_date_range_ends_at_midnight_utc(spark, tmp_path):
    raw_topic = FolderTopic(spark, f"{tmp_path}/raw")
    quarantine = open_daily_quarantine(spark, f"{tmp_path}/rejects")
    timestamps = [
        datetime(2024, 2, day, *time_of_day)
        for day in (17, 18, 19)
        for time_of_day in ((), (23, 59, 59, 999_999))
    ]
    for batch_num, timestamp in enumerate(timestamps):
        raw_topic.write(
            make_messages(spark, [make_payload()], batch_num, timestamp),
            Batch("feed", batch_num),
        )
    index = open_index(spark, f"{tmp_path}/index")
    day = date(2024, 2, 18)
    assert column(
        backfill(raw_topic, index, quarantine, first_day=day, last_day=day), "documents"
    ) == [2]
    assert index.partitions() == ["bike-data-2024.02.18"]


def test_backfill_reads_topic_once_without_caching_and_recovers_from_failure(
    spark, tmp_path, monkeypatch
):
    index = open_index(spark, f"{tmp_path}/index")
    quarantine = open_daily_quarantine(spark, f"{tmp_path}/rejects")
    messages_df = make_messages(spark, [make_payload(), "oops", make_payload()])
    rows_read = spark.sparkContext.accumulator(0)
    instrumented_df = messages_df.mapInArrow(
        lambda batches: (rows_read.add(len(batch)) or batch for batch in batches),
        messages_df.schema,
    )
    raw_topic = SimpleNamespace(read=lambda: instrumented_df)
    for method in ("persist", "cache", "checkpoint"):
        monkeypatch.setattr(type(messages_df), method, fail)
    with monkeypatch.context() as patch:
        patch.setattr(index, "commit", fail)
        with pytest.raises(OSError, match="lost the cluster"):
            backfill(raw_topic, index, quarantine)
    assert rows_read.value == 3 and index.read().isEmpty()
    assert [
        (day.documents, day.rejected)
        for day in backfill(raw_topic, index, quarantine).collect()
    ] == [(2, 1)]
    assert rows_read.value == 6
    assert quarantine.read().select("msg_value", "reject_reason").collect() == [
        ("oops", "malformed_json")
    ]


def test_late_reports_split_and_merge_dock_history_intervals(spark, tmp_path):
    history = DockHistory(spark, str(tmp_path))
    seconds_per_day = 86_400

    def merge_reports(*reports: dict) -> list[tuple]:
        history.merge(table(spark, "bike_reports", list(reports)))
        return [
            (interval["bike_in_station"], interval["reports"])
            for interval in records(history.read().orderBy("valid_from"))
        ]

    initial_reports = [
        make_report(day, day * seconds_per_day, bike_in_station=1) for day in (0, 1, 3)
    ]
    assert (
        merge_reports(*initial_reports) == merge_reports(*initial_reports) == [(1, 3)]
    )
    assert merge_reports(
        make_report(4, 2 * seconds_per_day, delay=2 * seconds_per_day)
    ) == [(1, 2), (0, 1), (1, 1)]
    assert merge_reports(
        make_report(
            5, 2 * seconds_per_day, delay=3 * seconds_per_day, bike_in_station=1
        )
    ) == [(1, 4)]


def test_replay_emits_batches_in_order(spark, tmp_path):
    batches = []
    stream_df = replay(
        spark.range(1000).select((999 - col("id")).alias("n")),
        ["n"],
        f"{tmp_path}/files",
        min_batches=4,
    )
    writer = stream_df.writeStream.foreachBatch(
        lambda batch_df, _: batches.append(column(batch_df, "n"))
    )
    writer.trigger(availableNow=True).option(
        "checkpointLocation", f"{tmp_path}/checkpoint"
    ).start().awaitTermination()
    assert len(batches) == 4
    assert [n for batch in batches for n in batch] == list(range(1000))


def test_intermediate_results_use_shared_dir_and_are_broadcast_only_if_small(
    spark, monkeypatch
):
    def has_broadcast_hint(row_limit: int) -> bool:
        monkeypatch.setattr(workspace, "BROADCAST_ROW_LIMIT", row_limit)
        lookup_df = broadcast_if_small(spark.range(100))
        return "broadcast" in lookup_df._jdf.queryExecution().analyzed().toString()

    assert has_broadcast_hint(100) and not has_broadcast_hint(99)
    assert get_shared_dir(spark) == spark.conf.get("spark.checkpoint.dir")
    assert os.listdir(get_shared_dir(spark))
