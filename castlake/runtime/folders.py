"""Directory access through the Hadoop FileSystem API: HDFS, object stores or local disk."""

from __future__ import annotations

import os
import uuid
from functools import cached_property

from pyspark.sql import SparkSession


class Folder:
    """A handle to a directory that may not exist yet. Used to read only small metadata files."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    @property
    def uri(self) -> str:
        """The fully qualified URI, for readers that treat an unqualified path as local."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    def child(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def new_child(self, prefix: str) -> OwnedFolder:
        """Return a uniquely named subdirectory."""
        return OwnedFolder(self, prefix)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory doesn't exist."""
        if not self._file_system.exists(self._hadoop_path):
            return []
        entries = self._file_system.listStatus(self._hadoop_path)
        return sorted(entry.getPath().getName() for entry in entries)

    def last_name(self, pattern: str) -> str | None:
        """Return the last glob match in sort order, without fetching every name from the JVM."""
        sorted_matches = self._file_system.globStatus(self.child(pattern)._hadoop_path)
        return sorted_matches[-1].getPath().getName() if sorted_matches else None

    def read_text(self, name: str) -> str:
        stream = self._file_system.open(self.child(name)._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_file(self, name: str, content: bytes) -> None:
        """Create a file atomically. Fails if the file already exists.

        If two writers race on HDFS or local disk, exactly one succeeds. On an object store
        without atomic rename, both may succeed.
        """
        temp_file = self.new_child(".draft")
        target = self.child(name)._hadoop_path
        fs = self._file_system
        source = temp_file._hadoop_path
        stream = fs.create(source, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        try:
            if fs.getUri().getScheme() == "file":
                # Use a hard link because a local rename would overwrite an existing target.
                os.link(
                    *(fs.makeQualified(p).toUri().getPath() for p in (source, target))
                )
            elif fs.exists(target) or not fs.rename(source, target):
                raise FileExistsError(f"{self.path}/{name} was written by another job")
        finally:
            temp_file.remove()

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())


class OwnedFolder(Folder):
    """A randomly named directory owned by this run. Only owned directories can be deleted."""

    def __init__(self, parent: Folder, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        super().__init__(parent.spark, f"{parent.path}/{self.name}")

    def remove(self) -> None:
        self._file_system.delete(self._hadoop_path, True)

    def remove_at_exit(self) -> None:
        """Create the directory and register it for deletion when the application exits."""
        self._file_system.mkdirs(self._hadoop_path)
        self._file_system.deleteOnExit(self._hadoop_path)
