"""A typed, deduplicated history of fleet reports, merged from every source that retains them.

A *delivery* is one row or message from one source. Deliveries with the same bike and position time form one report.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    max_by,
    struct,
    to_json,
    when,
)

from spokeflow.sources.sinks import create_local_df
from spokeflow.sources.snapshots import SnapshotTable
from spokeflow.telemetry.decode import (
    is_accepted,
    validate_times,
    decode_documents,
    decode_typed_reports,
    reject_where,
    rejected,
)
from spokeflow.telemetry.reshape import as_records

# Listed from highest to lowest precedence, which breaks ties between deliveries with the same update time.
SOURCES = ("archive", "raw", "stage", "index")

_VALUE_COLUMNS = (
    "source",
    "last_update",
    "bike_in_station",
    "battery",
    "lon",
    "lat",
    "address",
)
_STORED_REPORT_SCHEMA = (
    "bike_num string, date_position timestamp_ntz, source string, last_update timestamp_ntz, bike_in_station int, "
    "battery int, lon double, lat double, address string, first_received timestamp, doubled bigint, "
    + ", ".join(f"from_{source} bigint" for source in SOURCES)
)
REJECTED_DELIVERY_SCHEMA = (
    "source string, msg_partition int, delivery_id bigint, received timestamp, reject_reason string, payload string, "
    "doubled bigint"
)
LOAD_AUDIT_SCHEMA = "source string, read bigint, doubled bigint, quarantined bigint, superseded bigint, stored bigint"


def union_deliveries(
    archive: DataFrame, raw: DataFrame, stage: DataFrame, index: DataFrame
) -> DataFrame:
    """Union all sources into a common schema, with `reject_reason` set on invalid deliveries.

    Exact duplicates in the archive collapse into one delivery, with the extra copies counted in `doubled`.
    """
    no_bike = col("bike_num").isNull()
    reject_reason = when(no_bike, "bike_num").alias("reject_reason")
    deduplicated_archive = archive.groupBy(*archive.columns).agg(
        (count("*") - 1).alias("doubled")
    )
    position_cols = [
        col("coord_x").alias("lon"),
        col("coord_y").alias("lat"),
        "bike_in_station",
    ]
    message_cols = [
        col("msg_offset").alias("delivery_id"),
        col("msg_ts").alias("received"),
        "msg_partition",
    ]
    source_dfs = [
        _to_delivery_schema(
            deduplicated_archive.select("*", reject_reason),
            to_json(struct(*archive.columns)),
            col("report_id").alias("delivery_id"),
            col("received_ts").alias("received"),
            "doubled",
            *position_cols,
        ),
        _to_delivery_schema(
            as_records(decode_typed_reports(raw)),
            col("msg_value"),
            *message_cols,
            *position_cols,
        ),
        _to_delivery_schema(
            as_records(
                validate_times(reject_where(decode_documents(stage), bikeNum=no_bike))
            ),
            col("msg_value"),
            *message_cols,
            "location.*",
        ),
        _to_delivery_schema(
            as_records(
                validate_times(
                    index.select(
                        "*", reject_reason, struct(*index.columns).alias("stored")
                    )
                )
            ),
            to_json("stored"),
            col("document_id").alias("delivery_id"),
            col("ingest_ts").alias("received"),
            "location.*",
        ),
    ]
    ranked_dfs = [
        df.withColumns({"source": lit(source), "precedence": lit(-rank)})
        for rank, (source, df) in enumerate(zip(SOURCES, source_dfs))
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), ranked_dfs
    ).fillna({"doubled": 0})


def _to_delivery_schema(
    df: DataFrame, payload: Column, *source_cols: Column | str
) -> DataFrame:
    common_cols = [
        "bike_num",
        "date_position",
        "last_update",
        "battery",
        "address",
        "reject_reason",
    ]
    return df.select(
        *common_cols, when(rejected(), payload).alias("payload"), *source_cols
    )


class History:
    """Deduplicated reports, plus a quarantine table for deliveries with no bike number or an invalid timestamp."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.reports = SnapshotTable(spark, f"{path}/reports", _STORED_REPORT_SCHEMA)
        self.quarantine = SnapshotTable(
            spark, f"{path}/quarantine", REJECTED_DELIVERY_SCHEMA
        )

    def rebuild(self, deliveries: DataFrame) -> None:
        """Overwrite the history from the output of `union_deliveries`. Reruns are idempotent.

        Each source is read once. In a single aggregation, each rejected delivery forms its own group and the
        rest are partially aggregated before the shuffle. The load audit is committed atomically with the reports.
        """
        reject_key = struct(
            "source",
            "msg_partition",
            "delivery_id",
            "received",
            "reject_reason",
            "payload",
            "doubled",
        )
        report_keys = [
            when(is_accepted(), col(name)).alias(name)
            for name in ("date_position", "bike_num")
        ]
        sort_key = struct("last_update", "precedence", "msg_partition", "delivery_id")
        merged = deliveries.groupBy(
            *report_keys, when(rejected(), reject_key).alias("unusable")
        ).agg(
            max_by(struct(*_VALUE_COLUMNS), sort_key).alias("winner"),
            F.min("received").alias("first_received"),
            F.sum("doubled").alias("doubled"),
            *[
                count_if(col("source") == source).alias(f"from_{source}")
                for source in SOURCES
            ],
        )
        report_folders, reject_folders = self.reports.stage_apart(
            merged.select("*", "winner.*"), "unusable", self.quarantine
        )
        load_audit = _build_load_audit(
            self.reports.scan(report_folders), self.quarantine.scan(reject_folders)
        )
        self.quarantine.commit(reject_folders, self.quarantine.folders())
        self.reports.commit(
            report_folders, self.reports.folders(), {"ledger": load_audit}
        )

    def read(self) -> DataFrame:
        """Return each report with its top-ranked delivery's values, its delivery count and its first arrival time."""
        delivery_count = sum(col(f"from_{source}") for source in SOURCES)
        return self.reports.read().select(
            "bike_num",
            "date_position",
            *_VALUE_COLUMNS,
            delivery_count.alias("deliveries"),
            "first_received",
        )

    def ledger(self) -> DataFrame:
        """Return the load audit: row counts by outcome for each non-empty source. `read` is the sum of the others."""
        return create_local_df(
            self.spark, self.reports.mark("ledger") or [], LOAD_AUDIT_SCHEMA
        ).filter("read > 0")


def _build_load_audit(reports: DataFrame, rejects: DataFrame) -> list[tuple]:
    report_totals = (
        reports.agg(
            F.sum("doubled").alias("doubled"),
            *[F.sum(f"from_{source}").alias(f"from_{source}") for source in SOURCES],
            *[count_if(col("source") == source).alias(source) for source in SOURCES],
        )
        .fillna(0)
        .first()
    )
    rejects_by_source = rejects.groupBy("source").agg(count("*"), F.sum("doubled"))
    reject_counts = {source: counts for source, *counts in rejects_by_source.collect()}
    audit_rows = []
    for source in SOURCES:
        quarantined, duplicates = reject_counts.get(source, (0, 0))
        duplicates += report_totals["doubled"] if source == "archive" else 0
        accepted = report_totals[f"from_{source}"]
        stored = report_totals[source]
        audit_rows.append(
            (
                source,
                duplicates + quarantined + accepted,
                duplicates,
                quarantined,
                accepted - stored,
                stored,
            )
        )
    return audit_rows
