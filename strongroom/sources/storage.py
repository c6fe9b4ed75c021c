"""Directory listings and small metadata files on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape Hadoop glob metacharacters in a path."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Folder:
    """A directory on HDFS, in an object store or on a local disk. Names and glob patterns are relative to it."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        path = self._path(str(location))
        self._fs = path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.location: str = self._fs.makeQualified(path).toString().rstrip("/")

    def resolve(self, name: str) -> str:
        """Return the fully qualified path of ``name``. A path that already has a URI scheme is returned unchanged."""
        return name if re.match(r"[\w+.-]+:/", name) else f"{self.location}/{name}"

    def relative(self, path: str) -> str:
        """Return ``path`` relative to this directory. The inverse of :meth:`resolve`."""
        return path.removeprefix(f"{self.location}/")

    def has(self, name: str) -> bool:
        """Return whether a file or directory with this name exists."""
        return self._fs.exists(self._path(self.resolve(name)))

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        return [entry.getPath().getName() for entry in self._glob(pattern)]

    def stamps(self, pattern: str) -> dict[str, str]:
        """Map each matching name to a fingerprint (size and modification time) for change detection."""
        entries = self._glob(pattern)
        return {
            entry.getPath().getName(): f"{entry.getLen()}@{entry.getModificationTime()}"
            for entry in entries
        }

    def last_name(self, pattern: str) -> str | None:
        """Return the last matching name in sort order, if any, without fetching the other names."""
        entries = self._glob(pattern)
        return entries[-1].getPath().getName() if entries else None

    def read_json(self, name: str) -> Any:
        """Read and parse a small JSON file."""
        stream = self._fs.open(self._path(self.resolve(name)))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def create_json(self, name: str, content: Any) -> None:
        """Atomically create a small JSON file. An existing file is never overwritten."""
        path = self.resolve(name)
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.draft")
        final_path = self._path(path)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(json.dumps(content, indent=1).encode())
        finally:
            stream.close()
        if self._fs.exists(final_path) or not self._fs.rename(temp_path, final_path):
            raise FileExistsError(f"{path} was created by another writer")

    @contextmanager
    def temporary(self) -> Iterator[Folder]:
        """Create a temporary subdirectory and delete it recursively on exit."""
        temp_dir = Folder(self.spark, self.resolve(uuid.uuid4().hex))
        self._fs.mkdirs(self._path(temp_dir.location))
        try:
            yield temp_dir
        finally:
            if not self._fs.delete(self._path(temp_dir.location), True):
                raise OSError(f"{temp_dir.location} could not be removed")

    def _glob(self, pattern: str):
        return (
            self._fs.globStatus(self._path(f"{escape_glob(self.location)}/{pattern}"))
            or []
        )
