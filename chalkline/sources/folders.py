"""Directory listing and small text file I/O on any Hadoop file system configured for Spark."""

from __future__ import annotations

from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A directory on HDFS, an object store or the local disk. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm = spark._jvm
        self._hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._hadoop_path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme."""
        return self._fs.makeQualified(self._path).toUri().toString()

    def full_path(self) -> str:
        """Return the fully qualified path without percent-encoding, as Spark expects it."""
        return self._fs.makeQualified(self._path).toString()

    def names(self) -> list[str]:
        """List file and subdirectory names in sorted order, without recursing."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._path)
        )

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._hadoop_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def leave_note(self, name: str, text: str) -> None:
        """Write an informational text file if it does not already exist."""
        if not self._fs.exists(file_path := self._hadoop_path(self._path, name)):
            self._create(file_path, text)

    def remove(self) -> None:
        """Delete recursively. Only use on a randomly named directory that the caller created."""
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)

    def publish_text(self, name: str, text: str) -> None:
        """Create a file atomically, raising ``FileExistsError`` if an existing one is detected."""
        temp_path = self._hadoop_path(self._path, f"_draft-{uuid4().hex}")
        target_path = self._hadoop_path(self._path, name)
        self._create(temp_path, text)
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(target_path.toString())

    def _create(self, path: JavaObject, text: str) -> None:
        stream = self._fs.create(path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()


class ScratchFolder(Folder):
    """A randomly named temporary directory under ``parent``.

    It is deleted when the application exits, unless removed earlier.
    """

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self.path = f"{parent}/step-{uuid4().hex}"
        super().__init__(spark, self.path)
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)
