"""Parquet tables with snapshot isolation, so data can be replaced while it is being read.

Data directories are immutable. A small manifest lists the live ones, and each change becomes
visible atomically when the next manifest is published.
"""

from __future__ import annotations

import json
import time
import uuid
from collections import Counter, deque
from collections.abc import Callable, Iterable
from contextlib import suppress
from itertools import count, islice
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.types import StructType

from spokeflow.sources.files import StoragePath
from spokeflow.sources.sinks import Batch, as_schema, create_empty_df

_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_MAX_COMMIT_ATTEMPTS = 5
_RETAINED_MANIFESTS = 16


class ConcurrentModificationError(RuntimeError):
    """Raised when a commit conflicts with another job's changes to the table."""


class SnapshotTable:
    """A manifest-based table, optionally partitioned by one non-null string column.

    As a streaming sink, it uses tiered compaction: every `fan_in` batches of a partition become one directory,
    every `fan_in` of those become one, and so on. A day of one-second batches ends up as a few dozen directories.
    `tiers` limits the number of compaction levels, leaving larger rewrites that would stall a batch
    to a maintenance job. Directories larger than `combined_bytes` are also excluded from compaction.

    Directories that this instance wrote and later superseded are deleted after `grace_seconds`, which gives
    active readers time to finish. Files from other runs are never deleted. The manifest records when
    those were superseded, so that any later run can determine which are `reclaimable`.
    """

    fan_in = 16

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        partition: str | None = None,
        grace_seconds: float = 3600,
        tiers: int | None = None,
        combined_bytes: int | None = None,
    ):
        self.spark = spark
        self.schema = as_schema(schema)
        self.partition = partition
        self.grace_seconds = grace_seconds
        self.tiers = tiers
        self.combined_bytes = combined_bytes
        root = StoragePath(spark, path)
        self._data = root / "data"
        self._manifests = root / "manifests"
        self._own_folders: set[str] = set()
        self._own_manifests: deque[StoragePath] = deque()
        self._superseded: deque[tuple[float, str]] = deque()
        self._too_large: set[str] = set()
        self._newest: tuple[str, dict] = "", {}

    def exists(self) -> bool:
        return bool(self._manifests.names())

    def partitions(self) -> list[str]:
        return sorted({self.partition_of(folder) for folder in self.folders()})

    def folders(self, partitions: Iterable[str] | None = None) -> list[str]:
        """Return the live data directories, optionally filtered to the given partitions."""
        live_folders = self._manifest()["folders"]
        if partitions is None:
            return list(live_folders)
        selected_partitions = set(partitions)
        return [
            folder
            for folder in live_folders
            if self.partition_of(folder) in selected_partitions
        ]

    @staticmethod
    def partition_of(folder: str) -> str:
        value = folder.partition("/")[2].partition("=")[2]
        return "" if value == _HIVE_DEFAULT_PARTITION else unquote(value)

    def mark(self, key: str):
        """Return the commit metadata value stored under `key`, or None."""
        return self.marks().get(key)

    def marks(self) -> dict:
        return dict(self._manifest()["marks"])

    def holds(self, batch_id: Batch) -> bool:
        return self.marks().get(batch_id.writer, -1) >= batch_id.number

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        return self.scan(self.folders(partitions))

    def scan(self, folders: list[str]) -> DataFrame:
        """Read the given data directories, whether committed or only staged."""
        if not folders:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self._data.path)
        df = reader.parquet(*[f"{self._data.path}/{folder}" for folder in folders])
        if self.partition:
            df = df.withColumn(self.partition, coalesce(self.partition, lit("")))
        return df.select(*self.schema.names)

    def stage(self, df: DataFrame, label: str = "bulk") -> list[str]:
        """Write `df` without making it visible to readers, and return the staged directories for `commit`."""
        load_dir = f"load={label}-{uuid.uuid4().hex}"
        df.select(*self.schema.names).write.parquet(
            (self._data / load_dir).path, partitionBy=self.partition
        )
        return self._staged(load_dir)

    def stage_apart(
        self, df: DataFrame, side_output_col: str, other: SnapshotTable
    ) -> tuple[list[str], list[str]]:
        """Stage `df` into two tables in one pass, routing rows with a non-null `side_output_col` struct to `other`.

        Only the side output is written a second time, since the other table may be on a different file system.
        """
        load_dir = f"load=bulk-{uuid.uuid4().hex}"
        partition_cols = [self.partition] if self.partition else []
        staging_dir = self._data / f"_{load_dir}"
        combined_df = df.select(*self.schema.names, side_output_col)
        side = when(col(side_output_col).isNull(), "own").otherwise("other")
        combined_df.withColumn("side", side).write.parquet(
            staging_dir.path, partitionBy=["side", *partition_cols]
        )
        main_folders, other_folders = [], []
        if (folder := staging_dir / "side=own").exists():
            folder.move_to(self._data / load_dir)
            main_folders = self._staged(load_dir)
        if (folder := staging_dir / "side=other").exists():
            side_output_df = self.spark.read.schema(combined_df.schema).parquet(
                folder.path
            )
            other_folders = other.stage(
                side_output_df.select(f"{side_output_col}.*", *partition_cols)
            )
        staging_dir.delete()
        return main_folders, other_folders

    def _staged(self, load_dir: str) -> list[str]:
        folders = (
            [f"{load_dir}/{name}" for name in (self._data / load_dir).names()]
            if self.partition
            else [load_dir]
        )
        self._own_folders.update(folders)
        return folders

    def commit(
        self,
        add: Iterable[str] = (),
        remove: Iterable[str] = (),
        marks: dict | None = None,
    ) -> None:
        """Atomically add and remove data directories, preserving concurrent appends by other jobs."""
        add, remove = list(add), set(remove)
        for _ in range(_MAX_COMMIT_ATTEMPTS):
            current = self._manifest()
            if not remove <= set(current["folders"]):
                raise ConcurrentModificationError(
                    f"{self._data.path}: folders to replace are no longer live"
                )
            now = time.time()
            tombstones = current.get("retired", {}) | dict.fromkeys(remove, now)
            manifest = {
                "version": current["version"] + 1,
                "folders": [
                    folder for folder in current["folders"] if folder not in remove
                ]
                + add,
                "marks": current["marks"] | (marks or {}),
                "retired": {
                    folder: ts
                    for folder, ts in tombstones.items()
                    if now - ts < self.grace_seconds
                },
            }
            manifest_path = self._manifests / f"{manifest['version']:012d}.json"
            with suppress(FileExistsError):
                manifest_path.publish_text(json.dumps(manifest))
                self._tidy_up(manifest_path, remove)
                return
        raise ConcurrentModificationError(
            f"{self._data.path}: other jobs keep committing first"
        )

    def append(self, df: DataFrame) -> None:
        self.commit(self.stage(df))

    def write(self, df: DataFrame, batch_id: Batch, marks: dict | None = None) -> None:
        """Append a micro-batch unless it has already been committed."""
        if not self.holds(batch_id):
            self.commit(
                self.stage(df, "tier0"),
                marks={batch_id.writer: batch_id.number} | (marks or {}),
            )
        # Compaction is unnecessary if a maintenance job has concurrently replaced the small directories.
        with suppress(ConcurrentModificationError):
            self._combine_small_folders()

    def replace(
        self, df: DataFrame, batch_id: Batch, marks: dict | None = None
    ) -> None:
        """Overwrite the table with `df` unless this micro-batch has already been committed."""
        if not self.holds(batch_id):
            old_folders = self.folders()
            self.commit(
                self.stage(df),
                old_folders,
                marks={batch_id.writer: batch_id.number} | (marks or {}),
            )

    def unreferenced(self) -> list[str]:
        """Return paths that are not live: superseded, orphaned by a failed run, or currently being staged."""
        folders = self._data.names()
        if self.partition:
            folders = [
                f"{load_dir}/{name}"
                for load_dir in folders
                for name in (self._data / load_dir).names()
            ]
        return [
            f"{self._data.path}/{folder}"
            for folder in sorted({*folders} - {*self.folders()})
        ]

    def reclaimable(self) -> list[str]:
        """Return `unreferenced` paths that are safe to delete: neither live nor modified within the grace period."""
        cutoff = time.time() - self.grace_seconds
        candidates = self.unreferenced()
        manifest = self._manifest()
        in_use = [
            *manifest["folders"],
            *(
                folder
                for folder, ts in manifest.get("retired", {}).items()
                if ts > cutoff
            ),
        ]
        unused_paths = sorted(
            {*candidates} - {f"{self._data.path}/{folder}" for folder in in_use}
        )
        return [
            path
            for path in unused_paths
            if StoragePath(self.spark, path).modified() <= 1000 * cutoff
        ]

    def _manifest(self) -> dict:
        names = self._manifests.names()
        if not names:
            return {"version": 0, "folders": [], "marks": {}}
        if self._newest[0] != names[-1]:
            self._newest = names[-1], json.loads(
                (self._manifests / names[-1]).read_text()
            )
        return self._newest[1]

    def _combine_small_folders(self) -> None:
        for tier in islice(count(), self.tiers):
            candidates = [
                folder
                for folder in self.folders()
                if folder.startswith(f"load=tier{tier}-")
            ]
            candidates = (
                list(filter(self._is_combinable, candidates))
                if len(candidates) >= self.fan_in
                else []
            )
            folder_counts = Counter(map(self.partition_of, candidates))
            to_compact = [
                folder
                for folder in candidates
                if folder_counts[self.partition_of(folder)] >= self.fan_in
            ]
            if not to_compact:
                return
            self.commit(
                self.stage(self.scan(to_compact), f"tier{tier + 1}"), to_compact
            )

    def _is_combinable(self, folder: str) -> bool:
        if self.combined_bytes is not None and folder not in self._too_large:
            if (self._data / folder).size() > self.combined_bytes:
                self._too_large.add(folder)
        return folder.startswith("load=tier") and folder not in self._too_large

    def _tidy_up(self, manifest_path: StoragePath, removed: set[str]) -> None:
        self._own_manifests.append(manifest_path)
        if len(self._own_manifests) > _RETAINED_MANIFESTS:
            self._own_manifests.popleft().delete()
        now = time.monotonic()
        self._superseded.extend((now, folder) for folder in removed & self._own_folders)
        self._own_folders -= removed
        while self._superseded and now - self._superseded[0][0] >= self.grace_seconds:
            (self._data / self._superseded.popleft()[1]).delete()


class KeyedTable(SnapshotTable):
    """A merge-on-read table with one row per key, in which an upsert costs no more than an append.

    `merge` reduces rows to one per key and must be associative and commutative. It is applied
    on write, during compaction, and again on read.
    """

    fan_in = 4

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        merge: Callable[[DataFrame], DataFrame],
        partition: str | None = None,
        grace_seconds: float = 3600,
        combined_bytes: int | None = None,
    ):
        super().__init__(
            spark, path, schema, partition, grace_seconds, combined_bytes=combined_bytes
        )
        self.merge = merge

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        folders = self.folders(partitions)
        already_merged = len(set(map(self.partition_of, folders))) == len(folders)
        return self.scan(folders) if already_merged else self.merge(self.scan(folders))

    def stage(self, df: DataFrame, label: str = "bulk") -> list[str]:
        return super().stage(self.merge(df), label)

    def compact(self) -> None:
        """Compact the directories excluded from micro-batch compaction. Safe to run alongside the writer job."""
        large_folders = [
            folder for folder in self.folders() if not self._is_combinable(folder)
        ]
        if len(large_folders) > 1:
            self.commit(self.stage(self.scan(large_folders)), large_folders)
