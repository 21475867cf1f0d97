"""Path utilities backed by the Hadoop FileSystem API."""

from __future__ import annotations

import re
import uuid
from functools import cached_property

from pyspark.sql import SparkSession


def safe_name(text: str) -> str:
    """Escape ``text`` for use as a file name. Distinct inputs never collide."""
    return re.sub(r"[^A-Za-z0-9-]", lambda match: f"_{ord(match[0]):x}_", text)


class StoragePath:
    """A local, HDFS or object-store path, with file system operations that Spark's readers lack."""

    def __init__(self, spark: SparkSession, location: object):
        self.spark = spark
        self._location = str(location).rstrip("/")

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self.spark, f"{self._location}/{name}")

    @property
    def name(self) -> str:
        return self._location.rpartition("/")[2]

    @property
    def parent(self) -> StoragePath:
        return StoragePath(self.spark, self._location.rpartition("/")[0])

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._file_system.getContentSummary(self._path).getLength()

    def glob(self, pattern: str, skip: int = 0) -> list[StoragePath]:
        """Return the subpaths matching ``pattern``, sorted by name, omitting the first ``skip`` matches."""
        matches = self._matches(pattern)
        return [
            StoragePath(self.spark, matches[i].getPath().toString())
            for i in range(skip, len(matches))
        ]

    def count(self, pattern: str) -> int:
        """Count the subpaths matching ``pattern``."""
        return len(self._matches(pattern))

    def contains(self, other: StoragePath) -> bool:
        """Return whether ``other`` is this path or one of its descendants."""
        return f"{other._qualified()}/".startswith(f"{self._qualified()}/")

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._path)

    def move_to(self, target: StoragePath) -> None:
        """Rename this file or folder to ``target``, which must not exist."""
        self._file_system.mkdirs(target._path.getParent())
        if not self._file_system.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    def touch(self) -> None:
        """Create an empty file, failing if it already exists."""
        self._file_system.create(self._path, False).close()

    def _matches(self, pattern: str):
        return self._file_system.globStatus((self / pattern)._path) or []

    def _qualified(self) -> str:
        return self._file_system.makeQualified(self._path).toString()

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self._location)

    @cached_property
    def _file_system(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())


class TemporaryFolder(StoragePath):
    """A temporary folder created under ``parent``. This is the only path type that supports deletion.

    It is deleted on application exit unless removed earlier.
    """

    def __init__(self, parent: StoragePath):
        super().__init__(parent.spark, parent / f"kiosque-scratch-{uuid.uuid4().hex}")
        self.make_folder()
        self._file_system.deleteOnExit(self._path)

    def remove(self) -> None:
        self._file_system.delete(self._path, True)
        self._file_system.cancelDeleteOnExit(self._path)
