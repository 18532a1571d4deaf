"""Hadoop file system helpers for listings and small metadata files. No row data is handled here."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession


def to_sql_path_literal(path: str) -> str:
    """Quote a path as a SQL string literal for a LOCATION clause."""
    return "'" + path.replace("\\", "\\\\").replace("'", "\\'") + "'"


class HadoopFolder:
    """A directory on a Hadoop file system. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        self._hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        root = self._hadoop_path(str(path))
        self._fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self.path: str = self._fs.makeQualified(root).toString()

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def _at(self, name: str) -> Any:
        return self._hadoop_path(self / name)

    def exists(self, name: str) -> bool:
        """Return whether a file or directory exists."""
        return self._fs.exists(self._at(name))

    def make(self, name: str) -> None:
        """Create a directory and its parents if they do not exist."""
        self._fs.mkdirs(self._at(name))

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        depth = pattern.count("/") + 1
        statuses = self._fs.globStatus(self._at(pattern)) or []
        return sorted(
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        )

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory, failing if the target already exists."""
        destination = self._at(target)
        if self._fs.exists(destination):
            raise FileExistsError(self / target)
        self._fs.mkdirs(destination.getParent())
        if not self._fs.rename(self._at(source), destination):
            raise OSError(f"cannot move {self / source} to {self / target}")

    def read_note(self, name: str) -> dict:
        """Read a small JSON metadata file."""
        stream = self._fs.open(self._at(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_note(self, name: str, metadata: dict) -> None:
        """Atomically create a small JSON metadata file by writing a temp file and renaming it."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._fs.create(self._at(temp_name), False)
        try:
            stream.write(json.dumps(metadata).encode())
        finally:
            stream.close()
        self.move(temp_name, name)

    @contextmanager
    def workbench(self) -> Iterator[str]:
        """Yield a new hidden staging subdirectory, and delete it and its contents on exit."""
        name = f"_workbench-{uuid.uuid4().hex}"
        self.make(name)
        try:
            yield name
        finally:
            self.discard(name)

    def discard(self, name: str) -> None:
        """Recursively delete a subdirectory. Use only on those the caller created in this run."""
        self._fs.delete(self._at(name), True)
