"""Load raw message dumps from text files into a typed table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    right,
    substring_index,
    trim,
)
from pyspark.sql.streaming import StreamingQuery

from spokeflow import schemas
from spokeflow.sources.sinks import BatchLog
from spokeflow.sources.topics import file_stream_options
from spokeflow.streaming.ingest import start_with_quarantine
from spokeflow.streaming.runner import Route, Run
from spokeflow.telemetry.decode import is_accepted, decode_typed_reports
from spokeflow.telemetry.reshape import as_records

DUMP_RECORD_SCHEMA = f"{schemas.TYPED_RECORD_SCHEMA}, dump_day date"
BAD_LINE_SCHEMA = (
    "file_name string, msg_value string, reject_reason string, dump_day date"
)


class DumpLoader:
    """Loads text files with one raw report per line from directories whose names end in `yyyy-MM-dd`.

    Lines are read as text because the JSON reader would explode a line containing an array into multiple rows.
    """

    def __init__(self, spark: SparkSession, records_path: str, bad_lines_path: str):
        self.spark = spark
        self.records = BatchLog(
            spark, records_path, DUMP_RECORD_SCHEMA, partition="dump_day"
        )
        self.bad_lines = BatchLog(
            spark, bad_lines_path, BAD_LINE_SCHEMA, partition="dump_day"
        )

    def start(self, dump_path: str, run_config: Run) -> StreamingQuery:
        """Load all files not yet recorded in the checkpoint, regardless of their age."""
        options = file_stream_options(
            self.spark, {"maxFileAge": "36500d", "lineSep": "\n"}
        )
        raw_df = self.spark.readStream.options(**options).text(dump_path)
        lines = raw_df.select(
            col("value").alias("msg_value"),
            col("_metadata.file_path").alias("file_name"),
        )
        reports = decode_typed_reports(lines.filter(trim("msg_value") != ""))
        routes = [Route("loaded", self.records, is_accepted(), as_records)]
        reports_with_day = reports.withColumn(
            "dump_day", _parse_folder_date("file_name")
        )
        return start_with_quarantine(
            "dump", reports_with_day, self.bad_lines, routes, run_config
        )

    def summary(self) -> DataFrame:
        """Return the loaded, rejected and distinct bike counts and the latest update time for each dump day."""
        loaded_df = self.records.read().select("dump_day", "bike_num", "last_update")
        lines = loaded_df.unionByName(
            self.bad_lines.read().select("dump_day"), allowMissingColumns=True
        )
        return lines.groupBy("dump_day").agg(
            count("bike_num").alias("loaded"),
            count_if(col("bike_num").isNull()).alias("rejected"),
            count_distinct("bike_num").alias("bikes"),
            F.max("last_update").alias("newest_update"),
        )


def _parse_folder_date(path_col: str) -> Column:
    folder = substring_index(substring_index(path_col, "/", -2), "/", 1)
    return right(folder, lit(len("yyyy-MM-dd"))).try_cast("date")
