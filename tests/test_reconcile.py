"""Test reconciliation and repair of daily indices against the raw topic."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from spokeflow.indices import maintenance
from spokeflow.indices.backfill import backfill, open_daily_quarantine
from spokeflow.indices.daily import open_index
from spokeflow.indices.reconcile import compare_days, repair_days
from spokeflow.plans.trial import Trial
from spokeflow.streaming.ingest import run_ingest_stages
from tests.builders import make_payload
from tests.feeds import FeedHarness

# Day of February -> (battery levels of reports in the raw topic, battery levels of reports in the index).
RECONCILE_CASES_BY_DAY = {
    1: ([1, 1, 2], [2, 1, 1]),
    2: ([1, 1, 2], [1, 2]),
    3: ([1, 2], [1, 3]),
    4: ([1], [1, 1]),
    5: ([1], []),
    6: ([], [1]),
}


@pytest.fixture
def damaged(spark):
    """A raw topic, daily indices backfilled from a different topic, and their quarantine table."""
    source_feed = FeedHarness(spark)
    indexed_feed = FeedHarness(spark)
    for day, case in RECONCILE_CASES_BY_DAY.items():
        for feed, battery_levels in zip((source_feed, indexed_feed), case):
            feed.send(
                "oops",
                *(make_payload(porcBattery=level) for level in battery_levels),
                at=datetime(2024, 2, day, 23, 59),
            )
    index = open_index(spark, source_feed.path("index"))
    quarantine = open_daily_quarantine(spark, source_feed.path("rejects"))
    backfill(indexed_feed.raw, index, quarantine)
    return source_feed.raw, index, quarantine


def test_repair_restores_missing_records_and_skips_days_with_surplus(damaged):
    raw, index, quarantine = damaged
    comparisons = compare_days(raw, index)
    assert [(day.expected, day.stored) for day in comparisons] == [
        tuple(map(len, case)) for case in RECONCILE_CASES_BY_DAY.values()
    ]
    assert [(day.missing, day.surplus) for day in comparisons] == [
        (0, 0),
        (1, 0),
        (1, 1),
        (0, 1),
        (1, 0),
        (0, 1),
    ]
    skipped_indices = [f"bike-data-2024.02.0{day}" for day in (1, 3, 4, 6)]
    folders_before = index.folders(skipped_indices)
    assert [
        day.index_name
        for day in repair_days(raw, index, quarantine, comparisons)
        if not day.rebuilt
    ] == skipped_indices
    assert index.folders(skipped_indices) == folders_before
    assert [day.missing for day in compare_days(raw, index)] == [0, 0, 1, 0, 0, 0]


def test_drop_surplus_respects_date_range_and_never_drops_entire_day(damaged):
    raw, index, quarantine = damaged
    repaired = repair_days(
        raw,
        index,
        quarantine,
        compare_days(raw, index, first_day=date(2024, 2, 4)),
        drop_surplus=True,
    )
    assert [day.rebuilt for day in repaired] == [True, True, False]
    assert [day.surplus for day in compare_days(raw, index)] == [0, 0, 1, 0, 0, 1]


def test_two_stage_ingest_output_reconciles_after_compaction(spark, awkward_dir):
    harness = Trial(spark, awkward_dir, "test")
    raw = harness.source("raw_messages")
    index = open_index(spark, harness.path("index"))
    run_ingest_stages(
        raw, harness.topic("stage"), index, harness.quarantine, harness.run
    )
    maintenance.compact(index)
    comparisons = compare_days(raw, index)
    assert comparisons and not any(day.missing or day.surplus for day in comparisons)
    assert index.read().count() < sum(day.stored for day in comparisons)
