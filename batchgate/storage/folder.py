"""File operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

from __future__ import annotations

import re
from collections.abc import Iterator
from uuid import uuid4

from py4j.java_gateway import JavaClass
from pyspark.sql import SparkSession


class Folder:
    """A path on HDFS, an object store or the local disk."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._handle = self._hadoop("Path")(self.path)
        self._files = self._handle.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._handle)

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    def children(self, changed_since: float = 0) -> list[Folder]:
        """List direct children, optionally only those modified since a Unix time in seconds."""
        statuses = self._files.listStatus(self._handle) if self.exists() else []
        recent = (
            status
            for status in statuses
            if status.getModificationTime() >= 1000 * changed_since
        )
        return [self / status.getPath().getName() for status in recent]

    def walk(
        self, parent_parts: tuple[str, ...] = ()
    ) -> Iterator[tuple[tuple[str, ...], int, int]]:
        """Recursively yield each file's relative path parts, size in bytes and mtime in epoch ms."""
        for status in self._files.listStatus(self._handle):
            parts = (*parent_parts, status.getPath().getName())
            if status.isDirectory():
                yield from (self / parts[-1]).walk(parts)
            else:
                yield parts, status.getLen(), status.getModificationTime()

    def count_files(self) -> int:
        return self._files.getContentSummary(self._handle).getFileCount()

    def count_matches(self, pattern: str) -> int:
        """Count the paths under this folder that match a glob pattern."""
        escaped_path = re.sub(r"[][{}*?\\]", r"\\\g<0>", self.path)
        return len(
            self._files.globStatus(self._hadoop("Path")(f"{escaped_path}/{pattern}"))
            or ()
        )

    def copy_to(self, target: Folder) -> None:
        copy = self._hadoop("FileUtil").copy
        copy(
            self._files,
            self._handle,
            target._files,
            target._handle,
            False,
            self._files.getConf(),
        )

    def qualified(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._handle).toString()

    def create(self) -> None:
        self._files.mkdirs(self._handle)

    def touch(self) -> None:
        """Create or overwrite an empty file, which updates its mtime even on object stores."""
        self._files.create(self._handle, True).close()

    def changed_at(self) -> int | None:
        """Return the modification time in epoch ms, or None if the path does not exist."""
        return (
            self._files.getFileStatus(self._handle).getModificationTime()
            if self.exists()
            else None
        )

    def new_child(self, prefix: str) -> OwnedFolder:
        """Create a uniquely named subfolder."""
        child = self.new_path(prefix)
        child.create()
        return child

    def new_path(self, prefix: str) -> OwnedFolder:
        """Return a unique child path without creating it."""
        return OwnedFolder(self.spark, f"{self.qualified()}/{prefix}-{uuid4().hex}")

    def write_note(self, name: str, text: str = "") -> None:
        self.write_file(name, text.encode())

    def write_file(self, name: str, content: bytes) -> None:
        """Write a small file atomically by renaming a temporary file."""
        temp_path = self._handle.suffix(f"/.{name}.draft")
        stream = self._files.create(temp_path)
        try:
            stream.write(content)
        finally:
            stream.close()
        if not self._files.rename(temp_path, self._handle.suffix(f"/{name}")):
            raise OSError(f"Could not write {self.path}/{name}")

    def read_note(self, name: str) -> str:
        stream = self._files.open(self._handle.suffix(f"/{name}"))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def _hadoop(self, name: str) -> JavaClass:
        return getattr(self.spark._jvm, f"org.apache.hadoop.fs.{name}")


class OwnedFolder(Folder):
    """A path created by this run. A run may delete only the paths that it owns."""

    def remove(self) -> None:
        self._files.delete(self._handle, True)

    def remove_at_exit(self) -> None:
        self._files.deleteOnExit(self._handle)
