"""Access to the metadata log in which Spark's file sink records committed files.

If a directory has this log, both batch and streaming readers use it instead of listing the directory, and the
files of each entry become visible atomically. Spark handles log compaction and deletes the compacted entries.
"""

from __future__ import annotations

import threading
from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from spokeflow.sources.files import StoragePath

_SINKS_PACKAGE = "org.apache.spark.sql.execution.streaming.sinks"
_VERSION = 1

# Writers in different processes rely on rename failing if the target exists. Local file systems lack this guarantee.
_APPEND_LOCK = threading.Lock()


class CommitLog:
    """The commit log of `folder`. Unlike a file sink's single-writer log, it supports appends from multiple jobs.

    A new log is initialized with the files already in the directory. If `retention_seconds` is set, older files
    expire from the log but are not deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: StoragePath,
        retention_seconds: int | None = None,
    ):
        jvm = spark._jvm
        optional_long = jvm.java.util.OptionalLong
        retention = (
            optional_long.empty()
            if retention_seconds is None
            else optional_long.of(1000 * retention_seconds)
        )
        self._log = getattr(jvm, f"{_SINKS_PACKAGE}.FileStreamSinkLog")(
            _VERSION,
            spark._jsparkSession,
            (folder / "_spark_metadata").path,
            jvm.scala.jdk.javaapi.OptionConverters.toScala(retention),
        )
        self._gateway = spark.sparkContext._gateway
        self._line = getattr(jvm, f"{_SINKS_PACKAGE}.SinkFileStatus")
        with _APPEND_LOCK:
            if self._next_number() == 0:
                self._try_adding(0, folder.files())

    def append(self, files: Sequence[StoragePath]) -> None:
        with _APPEND_LOCK:
            while not self._try_adding(self._next_number(), files):
                pass

    def _next_number(self) -> int:
        latest_batch_id = self._log.getLatestBatchId()
        return latest_batch_id.get() + 1 if latest_batch_id.isDefined() else 0

    def _try_adding(self, batch_id: int, files: Sequence[StoragePath]) -> bool:
        """Try to commit `files` under `batch_id`. Return False if another writer has already used that ID."""
        statuses = self._gateway.new_array(self._line, len(files))
        for index, file in enumerate(files):
            statuses[index] = self._line.apply(file.status())
        try:
            return self._log.add(batch_id, statuses)
        except (Py4JJavaError, PySparkException) as exc:
            if "FileAlreadyExistsException" not in str(exc):
                raise
            return False
