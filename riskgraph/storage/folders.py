"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on the cluster's shared storage."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._resolve().getFileSystem(spark._jsc.hadoopConfiguration())

    def _resolve(self, *parts: str):
        return self._hadoop_path("/".join((self.path, *parts)))

    def qualified_path(self) -> str:
        """Return the fully qualified path, including the scheme that non-Spark readers need."""
        return self._fs.makeQualified(self._resolve()).toString()

    def is_file(self, name: str) -> bool:
        return self._fs.isFile(self._resolve(name))

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._resolve(name))

    def total_bytes(self, name: str) -> int:
        return self._fs.getContentSummary(self._resolve(name)).getLength()

    def rename(self, src: str, dst: str) -> None:
        self._fs.mkdirs(self._resolve(dst).getParent())
        if not self._fs.rename(self._resolve(src), self._resolve(dst)):
            raise OSError(f"Could not rename {src} to {dst} in {self.path}")

    def find(self, pattern: str) -> list[list[str]]:
        """Return the relative paths matching a glob, each as a list of path components."""
        depth = pattern.count("/") + 1
        statuses = self._fs.globStatus(self._resolve(pattern)) or []
        return sorted(
            status.getPath().toString().split("/")[-depth:] for status in statuses
        )

    def read_json(self, name: str):
        stream = self._fs.open(self._resolve(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def publish_json(self, name: str, content: object) -> None:
        """Write a small JSON file atomically by renaming a temporary file."""
        temp_name = f"{name}.{uuid.uuid4().hex}"
        stream = self._fs.create(self._resolve(temp_name), False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        self.rename(temp_name, name)


class TemporaryFolder(Folder):
    """A new, uniquely named directory, deleted by `remove()` or on application exit."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/riskgraph-scratch-{uuid.uuid4().hex}")
        self._fs.mkdirs(self._resolve())
        self._fs.deleteOnExit(self._resolve())

    def remove(self) -> None:
        self._fs.cancelDeleteOnExit(self._resolve())
        self._fs.delete(self._resolve(), True)
