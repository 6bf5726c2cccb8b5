"""File operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass
from functools import cache

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters, because Spark's readers treat every path as a glob pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


@cache
def _get_hadoop_path_class(jvm):
    return getattr(jvm, "org.apache.hadoop.fs.Path")


@dataclass(frozen=True)
class Location:
    """A file or folder on local disk, HDFS or an object store."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def parent(self) -> Location:
        return Location(self.spark, self.path.rstrip("/").rpartition("/")[0])

    def qualified(self) -> Location:
        """Return the fully qualified location. A catalog would resolve a relative path against its own directory."""
        return Location(
            self.spark,
            self._file_system().makeQualified(self._hadoop_path(self.path)).toString(),
        )

    def glob(self, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern, relative to this folder."""
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in self._matches(pattern)
        )

    def contains(self, pattern: str) -> bool:
        return len(self._matches(pattern)) > 0

    def exists(self) -> bool:
        return self._file_system().exists(self._hadoop_path(self.path))

    def read_text(self) -> str:
        stream = self._file_system().open(self._hadoop_path(self.path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create a small text file by writing to a temporary path and renaming it."""
        file_system = self._file_system()
        target_path = self._hadoop_path(self.path)
        temp_path = target_path.suffix(".pending")
        stream = file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not file_system.rename(temp_path, target_path):
            raise OSError(f"could not create {self.path}")

    def _matches(self, pattern: str):
        return (
            self._file_system().globStatus(
                self._hadoop_path(f"{escape_glob(self.path)}/{pattern}")
            )
            or []
        )

    def _hadoop_path(self, path: str):
        return _get_hadoop_path_class(self.spark._jvm)(path)

    def _file_system(self):
        return self._hadoop_path(self.path).getFileSystem(
            self.spark._jsc.hadoopConfiguration()
        )


class TemporaryFolder:
    """A new, uniquely named folder that is deleted by :meth:`remove` or when the application exits.

    This is the only place where the library deletes anything.
    """

    def __init__(self, parent: Location, label: str):
        self._file_system = parent._file_system()
        self._path = self._file_system.makeQualified(
            parent._hadoop_path(f"{parent.path}/{label}-{uuid.uuid4().hex}")
        )
        self.location = Location(parent.spark, self._path.toString())
        self._file_system.mkdirs(self._path)
        self._file_system.deleteOnExit(self._path)

    def remove(self) -> None:
        self._file_system.cancelDeleteOnExit(self._path)
        self._file_system.delete(self._path, True)
