"""File utilities for any file system supported by the cluster's Hadoop configuration."""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A directory that stores small JSON records. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._to_path(path)
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    @property
    def uri(self) -> str:
        """The fully qualified URI, which stays valid across working directories and applications."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def partitions(self) -> list[str]:
        """List the URIs of the `<column>=<value>` partition subdirectories."""
        return [
            status.getPath().toString()
            for status in self._files.globStatus(self._to_path(self._path, "*=*")) or []
        ]

    def move_to(self, path: str) -> None:
        """Move this directory to `path`, which must not already exist."""
        destination = self._to_path(path)
        self._files.mkdirs(destination.getParent())
        if self._files.exists(destination) or not self._files.rename(
            self._path, destination
        ):
            raise FileExistsError(path)

    def stamp(self) -> str:
        """Return a fingerprint made of the URI, modification time and total size."""
        mtime = self._files.getFileStatus(self._path).getModificationTime()
        return f"{self.uri} {mtime} {self._files.getContentSummary(self._path).getLength()}"

    def last_name(self) -> str | None:
        """Return the last record name in sort order, or None if there are no records."""
        statuses = self._files.globStatus(self._to_path(self._path, "*.json"))
        return (
            statuses[-1].getPath().getName().removesuffix(".json") if statuses else None
        )

    def read(self, name: str) -> Any | None:
        """Return the named record, or None if it does not exist."""
        path = self._to_path(self._path, f"{name}.json")
        if not self._files.exists(path):
            return None
        stream = self._files.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create(self, name: str, record: Any) -> None:
        """Create a record atomically by writing a temporary file and renaming it."""
        temp_path = self._to_path(self._path, f"{name}.{uuid.uuid4().hex}.draft")
        final_path = self._to_path(self._path, f"{name}.json")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(json.dumps(record, indent=1).encode())
        finally:
            stream.close()
        if self._files.exists(final_path) or not self._files.rename(
            temp_path, final_path
        ):
            raise FileExistsError(final_path.toString())


class NewFolder(Folder):
    """A randomly named directory created under `parent`. Deletion is restricted to these directories."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/scratch-{uuid.uuid4().hex}")
        self._files.mkdirs(self._path)

    def remove(self, name: str) -> None:
        """Recursively delete the named file or subdirectory."""
        self._files.delete(self._to_path(self._path, name), True)

    def discard(self) -> None:
        self._files.delete(self._path, True)


class TemporaryFolder(NewFolder):
    """A new directory that is deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, parent)
        self._files.deleteOnExit(self._path)
