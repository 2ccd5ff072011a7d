"""File utilities for any file system that Spark supports."""

import re
import uuid
from urllib.parse import unquote

from pyspark.sql import SparkSession


def path_of(uri: str) -> str:
    """Convert a file URI reported by Spark to a decoded path."""
    return unquote(uri).replace(":///", ":/", 1)


def literally(path: str) -> str:
    """Escape glob characters so that Spark readers treat the path as a literal."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Location:
    """A file or folder, accessed through the Hadoop FileSystem for its URI scheme."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_folder(self) -> bool:
        return self.exists() and self._fs.getFileStatus(self._path).isDirectory()

    def contains(self, other: "Location") -> bool:
        """Return whether ``other`` is this location or one of its descendants."""
        return f"{other.uri}/".startswith(f"{self.uri.rstrip('/')}/")

    def names(self) -> list[str]:
        """Return the folder's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def size(self) -> int:
        """Return the size in bytes, computed recursively for a folder."""
        return self._fs.getContentSummary(self._path).getLength()

    def modified_at(self) -> int:
        return self._fs.getFileStatus(self._path).getModificationTime()

    def touch(self) -> None:
        """Create an empty file and any missing parent folders."""
        self._fs.create(self._path, True).close()

    def write(self, content: bytes) -> None:
        """Create a small file from in-memory bytes."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()


class ManagedFolder(Location):
    """A folder created by this application and therefore safe for it to delete."""

    def remove(self) -> None:
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)


class TemporaryFolder(ManagedFolder):
    """A new, uniquely named folder under ``parent``, deleted by ``remove()`` or on application exit."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent}/fieldops-{uuid.uuid4().hex}"
        super().__init__(spark, self.path)
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)
