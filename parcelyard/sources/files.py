"""File utilities that work on any file system Spark can read."""

from __future__ import annotations

import json
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder identified by a path or URI and accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._as_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._folder = self._as_path(self.path)
        self._files = self._folder.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the folder's fully qualified URI, with special characters escaped."""
        return (
            self._files.makeQualified(self._folder)
            .toUri()
            .toASCIIString()
            .replace(":///", ":/", 1)
        )

    def size(self) -> int:
        """Return the total size in bytes of all files at or below the path."""
        return self._files.getContentSummary(self._folder).getLength()

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def last_file(self, pattern: str, within: str) -> str | None:
        """Find the last file by name under `within`, globbing at each level. Stops at the first branch with a match."""
        for status in reversed(self._matches(f"{within}/{pattern}")):
            name = f"{within}/{status.getPath().getName()}"
            if found := self.last_file(pattern, name) if status.isDirectory() else name:
                return found
        return None

    def read_json(self, name: str) -> Any:
        """Read and parse a small JSON file."""
        stream = self._files.open(self._child(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, name: str, content: Any) -> None:
        """Atomically create a small JSON file. An existing file is never overwritten."""
        temp_path = self._child(f"draft-{uuid4().hex}")
        target_path = self._child(name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(bytearray(json.dumps(content).encode()))
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.path}/{name} was written by another run")

    def create_temporary(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted on application exit, and return its path."""
        name = f"{prefix}-{uuid4().hex}"
        self._files.mkdirs(self._child(name))
        self._files.deleteOnExit(self._child(name))
        return f"{self.path}/{name}"

    def _child(self, name: str):
        return self._as_path(f"{self.path}/{name}")

    def _matches(self, pattern: str):
        return self._files.globStatus(self._child(pattern)) or []
