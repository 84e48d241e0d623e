"""Small-file I/O on any Hadoop file system available to the session."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import closing
from functools import cached_property
from uuid import uuid4

from pyspark.sql import SparkSession


class SharedPath:
    """A path on HDFS, an object store or a mounted disk, accessed with Spark's credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._text = str(path).rstrip("/")

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self._spark, f"{self._text}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, using the default file system if there is no scheme."""
        return self._filesystem.makeQualified(self._path).toUri().toASCIIString()

    def qualified(self) -> str:
        """Return ``uri`` without percent-encoding, as Spark's catalog expects for a location."""
        return self._filesystem.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._filesystem.exists(self._path)

    def names_descending(self, pattern: str) -> Iterator[str]:
        """Lazily yield the names in this folder that match a glob pattern, in descending order."""
        matches = self._filesystem.globStatus((self / pattern)._path) or []
        for index in reversed(range(len(matches))):
            yield matches[index].getPath().getName()

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._filesystem.getContentSummary(self._path).getLength()

    def modified_millis(self) -> int:
        return self._filesystem.getFileStatus(self._path).getModificationTime()

    def read_bytes(self) -> bytes:
        with closing(self._filesystem.open(self._path)) as stream:
            return bytes(stream.readAllBytes())

    def create(self, content: bytes) -> None:
        """Create a file atomically by writing to a temporary path and renaming it."""
        temp_path = SharedPath(self._spark, f"{self._text}.{uuid4().hex}.draft")
        with closing(self._filesystem.create(temp_path._path, False)) as stream:
            stream.write(content)
        temp_path.rename(self)

    def rename(self, target: SharedPath) -> None:
        """Rename this file or folder to ``target``, which must not already exist."""
        if target.exists() or not self._filesystem.rename(self._path, target._path):
            raise FileExistsError(f"Cannot rename {self} to {target}")

    def make_folder(self) -> None:
        self._filesystem.mkdirs(self._path)

    @cached_property
    def _path(self):
        return getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(self._text)

    @cached_property
    def _filesystem(self):
        return self._path.getFileSystem(self._spark._jsc.hadoopConfiguration())


class ScratchFolder(SharedPath):
    """A unique temporary folder under ``parent``, deleted on JVM exit unless removed earlier.

    This is the only kind of path that the library ever deletes.
    """

    def __init__(self, parent: SharedPath, label: str):
        super().__init__(parent._spark, f"{parent}/{label}-{uuid4().hex}")
        self.make_folder()
        self._filesystem.deleteOnExit(self._path)

    def remove(self) -> None:
        self._filesystem.delete(self._path, True)
        self._filesystem.cancelDeleteOnExit(self._path)
