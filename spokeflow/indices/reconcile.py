"""Reconcile the daily indices with the raw topic and rebuild only the days with missing documents.

Each side of a day is aggregated to a count and a checksum. Both are order-independent sums, so matching days cost
one scan of each side and shuffle only these aggregates. Mismatched days are then compared document by document.

Documents are compared by a 64-bit content hash, and a compacted document is weighted by its `copies`. Neither
compaction nor ids assigned by another store can therefore cause a mismatch.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, xxhash64

from spokeflow.functions.times import utc_day
from spokeflow.indices.backfill import filter_by_arrival_date, replace_days
from spokeflow.indices.daily import INDEX_PREFIX, index_documents, index_name
from spokeflow.sources.snapshots import SnapshotTable
from spokeflow.sources.topics import Topic
from spokeflow.telemetry.decode import is_accepted, decode_reports
from spokeflow.telemetry.reshape import DOCUMENT_COLUMNS, to_documents

DAY_RECONCILIATION_SCHEMA = "index_name string, expected bigint, stored bigint, missing bigint, surplus bigint, rebuilt boolean"


class DayReconciliation(NamedTuple):
    """Document counts for one day: expected from the topic, stored in the index, and present on only one side."""

    index_name: str
    expected: int
    stored: int
    missing: int
    surplus: int
    rebuilt: bool = False


def compare_days(
    raw_topic: Topic,
    index: SnapshotTable,
    prefix: str = INDEX_PREFIX,
    first_day: date | None = None,
    last_day: date | None = None,
) -> list[DayReconciliation]:
    """Return a reconciliation for each day with documents on either side, sorted by index name.

    A document whose content differs counts as both missing and surplus. An index whose name is not a date is
    included only when no date range is given.
    """
    messages = filter_by_arrival_date(raw_topic.read(), first_day, last_day)
    index_names = [
        name
        for name in index.partitions()
        if _is_between(_parse_index_date(name, prefix), first_day, last_day)
    ]
    count_diff = col("expected") - col("stored")
    checksum = F.sum(
        (col("content").cast("decimal(19, 0)") * count_diff).cast("decimal(38, 0)")
    )
    combined_df = _union_expected_and_stored(messages, index.read(index_names), prefix)
    totals = (
        combined_df.groupBy("index_name")
        .agg(F.sum("expected"), F.sum("stored"), checksum)
        .collect()
    )

    results, mismatched = {}, []
    for name, expected, stored, checksum_diff in totals:
        if expected == stored and not checksum_diff:
            results[name] = DayReconciliation(name, expected, stored, 0, 0)
        elif not (expected and stored):
            results[name] = DayReconciliation(name, expected, stored, expected, stored)
        else:
            mismatched.append(name)
    if mismatched:
        combined_df = _union_expected_and_stored(
            _filter_by_indices(messages, mismatched, prefix),
            index.read(mismatched),
            prefix,
        )
        count_aggs = [F.sum(column).alias(column) for column in ("expected", "stored")]
        unmatched_aggs = [
            F.sum(greatest(diff, lit(0))) for diff in (count_diff, -count_diff)
        ]
        daily_df = (
            combined_df.groupBy("index_name", "content")
            .agg(*count_aggs)
            .groupBy("index_name")
            .agg(*count_aggs, *unmatched_aggs)
        )
        results |= {
            row.index_name: DayReconciliation(*row) for row in daily_df.collect()
        }
    return sorted(results.values())


def repair_days(
    raw_topic: Topic,
    index: SnapshotTable,
    quarantine: SnapshotTable,
    reconciliations: list[DayReconciliation],
    prefix: str = INDEX_PREFIX,
    drop_surplus: bool = False,
) -> list[DayReconciliation]:
    """Rebuild the days in `reconciliations` that have missing documents in one pass, and mark them as `rebuilt`.

    The topic may have lost documents that an index still holds, so a day with a surplus is skipped unless
    `drop_surplus` is set. A day with no documents in the topic is always skipped. As with a backfill, exclude any
    day that an indexer is still writing.
    """

    def needs_rebuilding(day: DayReconciliation) -> bool:
        return bool(day.expected and (drop_surplus if day.surplus else day.missing))

    indices_to_rebuild = {
        day.index_name for day in reconciliations if needs_rebuilding(day)
    }
    if indices_to_rebuild:
        replace_days(
            _filter_by_indices(raw_topic.read(), indices_to_rebuild, prefix),
            index,
            quarantine,
            prefix,
        )
    return [
        day._replace(rebuilt=day.index_name in indices_to_rebuild)
        for day in reconciliations
    ]


def _union_expected_and_stored(
    messages: DataFrame, stored_df: DataFrame, prefix: str
) -> DataFrame:
    """Return each document's `index_name` and `content` hash, with its `expected` or `stored` count."""
    expected_df = index_documents(
        to_documents(decode_reports(messages).filter(is_accepted())), prefix
    )
    content_hash = xxhash64(*DOCUMENT_COLUMNS)
    zero = lit(0)
    combined_df = expected_df.select("index_name", content_hash, "copies", zero)
    combined_df = combined_df.union(
        stored_df.select("index_name", content_hash, zero, "copies")
    )
    return combined_df.toDF("index_name", "content", "expected", "stored")


def _filter_by_indices(
    messages: DataFrame, index_names: Collection[str], prefix: str
) -> DataFrame:
    days = [_parse_index_date(name, prefix) for name in index_names]
    return filter_by_arrival_date(messages, min(days), max(days)).filter(
        index_name(utc_day("msg_ts"), prefix).isin(*index_names)
    )


def _parse_index_date(name: str, prefix: str) -> date | None:
    try:
        return datetime.strptime(name.removeprefix(prefix), "%Y.%m.%d").date()
    except ValueError:
        return None


def _is_between(
    day: date | None, first_day: date | None, last_day: date | None
) -> bool:
    if day is None:
        return first_day is None and last_day is None
    return (first_day or date.min) <= day <= (last_day or date.max)
