"""File operations on any Hadoop-compatible file system that Spark is configured for."""

from __future__ import annotations

import copy
import uuid

from pyspark.sql import SparkSession


class StoragePath:
    """A file or directory path. Like streaming checkpoints, publishing relies on atomic renames."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._to_path(self.path)
        self._fs = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def __truediv__(self, name: str) -> StoragePath:
        return self._on_same_file_system(f"{self.path}/{name}")

    def _on_same_file_system(self, path: str) -> StoragePath:
        other = copy.copy(self)
        other.path, other._path = path, self._to_path(path)
        return other

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def status(self):
        """Return the Hadoop `FileStatus` of this path."""
        return self._fs.getFileStatus(self._path)

    def is_file(self) -> bool:
        return self.exists() and self.status().isFile()

    def size(self) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def create(self) -> None:
        self._fs.mkdirs(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names of a directory, excluding those that Spark treats as hidden."""
        entries = self._fs.listStatus(self._path) if self.exists() else []
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def files(self) -> list[StoragePath]:
        """List all non-hidden files recursively."""
        entries = [self / name for name in self.names()]
        return [
            file
            for entry in entries
            for file in ([entry] if entry.status().isFile() else entry.files())
        ]

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Create this file atomically, so that readers never see a partial write."""
        parent = self.path.rpartition("/")[0]
        temp_file = self._on_same_file_system(f"{parent}/_draft-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self)

    def move_to(self, target: StoragePath) -> None:
        """Rename this path to `target`, failing if the target already exists."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def modified(self) -> int:
        """Return the modification time in milliseconds since the epoch."""
        return self.status().getModificationTime()

    def set_modified(self, millis: int) -> None:
        self._fs.setTimes(self._path, millis, -1)
        if self.modified() != millis:
            raise OSError(
                f"the file system of {self.path} does not keep modification times"
            )

    def delete(self) -> None:
        """Delete this path recursively. Only use it on paths that the caller wrote during the current run."""
        self._fs.delete(self._path, True)
