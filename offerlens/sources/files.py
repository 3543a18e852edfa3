"""Small-file operations used by commits, on any file system that Spark can write to."""

from __future__ import annotations

import threading
import time
from collections.abc import Collection
from datetime import timedelta
from uuid import uuid4

from pyspark.sql import SparkSession

# Rename overwrites an existing file on a local file system, so serialize it within the process.
_PUBLISH_LOCK = threading.Lock()


class HadoopFileSystem:
    """Wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def qualified(self, path: str) -> str:
        """Return ``path`` as an absolute path with its scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._system.exists(self._path(path))

    def make_folder(self, path: str) -> None:
        """Create a directory and its parents if they do not exist."""
        self._system.mkdirs(self._path(path))

    def names(self, directory: str) -> list[str]:
        """Return a directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        statuses = self._system.listStatus(self._path(directory))
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        return sorted(path.getName() for path in paths)

    def size(self, path: str) -> int:
        """Return the total size in bytes of all files under ``path``."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def age(self, path: str) -> timedelta:
        """Return the time since a file or directory was last modified."""
        mtime_ms = self._system.getFileStatus(self._path(path)).getModificationTime()
        return timedelta(seconds=time.time() - mtime_ms / 1000)

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def rename(self, source: str, target: str) -> bool:
        """Rename ``source`` to ``target`` without overwriting; return whether it succeeded."""
        with _PUBLISH_LOCK:
            if self.exists(target):
                return False
            return self._system.rename(self._path(source), self._path(target))

    def publish_text(self, path: str, text: str) -> bool:
        """Atomically create a text file at ``path``; return False if it already exists."""
        temp_path = f"{path}.{uuid4().hex}.draft"
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return self.rename(temp_path, path)


class ManagedFolder:
    """A directory with a unique random name. All deletions go through this handle."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str = "") -> None:
        self._spark = spark
        self.path = f"{parent}/{prefix}{uuid4().hex}"

    def remove(self, keep: Collection[str] = ()) -> int:
        """Delete the directory, or only its entries not in ``keep``; return the bytes freed."""
        fs = HadoopFileSystem(self._spark, self.path)
        if self.path in keep or not fs.exists(self.path):
            return 0
        entries = (
            [f"{self.path}/{name}" for name in fs.names(self.path)] if keep else []
        )
        to_delete = [entry for entry in entries if entry not in keep]
        bytes_freed = 0
        for path in [self.path] if to_delete == entries else to_delete:
            bytes_freed += fs.size(path)
            fs._system.delete(fs._path(path), True)
        return bytes_freed
