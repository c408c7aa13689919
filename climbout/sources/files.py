"""File operations that Spark does not expose, for any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop file system. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = str(root).rstrip("/")
        self._system = self._at(".").getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, for readers that do not know Spark's default file system."""
        return (
            self._system.makeQualified(self._at("."))
            .toUri()
            .toASCIIString()
            .rstrip("/")
        )

    def path(self, name: str) -> str:
        return f"{self._root}/{name}"

    def exists(self, name: str) -> bool:
        return self._system.exists(self._at(name))

    def children(self, name: str) -> list[str]:
        """Return the sorted, non-hidden names in a subdirectory, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        names = (
            status.getPath().getName()
            for status in self._system.listStatus(self._at(name))
        )
        return sorted(child for child in names if not child.startswith(("_", ".")))

    def all_files(self) -> list[tuple[str, bool]]:
        """List files recursively as ``(full_path, is_hidden)``. Files in hidden subdirectories count as hidden."""
        root = self._system.makeQualified(self._at(".")).toUri().getPath()
        statuses = self._system.listFiles(self._at("."), True)
        paths = []
        while statuses.hasNext():
            paths.append(statuses.next().getPath().toUri().getPath())
        return [
            (path, "/_" in path[len(root) :] or "/." in path[len(root) :])
            for path in paths
        ]

    def move(self, source: str, target: str) -> None:
        """Move ``source`` to ``target`` with a single rename, failing if ``target`` exists."""
        self._system.mkdirs(self._at(target).getParent())
        if not self.exists(target) and self._system.rename(
            self._at(source), self._at(target)
        ):
            return
        error_type = FileExistsError if self.exists(target) else OSError
        raise error_type(f"cannot move {self.path(source)} to {self.path(target)}")

    def read_json(self, name: str) -> Any:
        stream = self._system.open(self._at(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, name: str, content: Any) -> None:
        """Create a small JSON file atomically by writing a temporary file and renaming it."""
        temp_path = f"_drafts/{uuid.uuid4().hex}.json"
        stream = self._system.create(self._at(temp_path), False)
        try:
            stream.write(json.dumps(content, indent=1).encode())
        finally:
            stream.close()
        self.move(temp_path, name)

    def _at(self, name: str) -> Any:
        return self._hadoop_path(self.path(name))
