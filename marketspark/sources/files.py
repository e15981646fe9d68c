"""File operations on any file system that Spark can read: local, HDFS or object store."""

import re
from typing import NamedTuple

from pyspark.sql import SparkSession

# Maximum number of concurrent file system calls in bulk operations.
FILE_THREADS = 16


class FileInfo(NamedTuple):
    path: str
    size: int
    modified: int


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class HadoopFileSystem:
    """Wrapper for the Hadoop file system at ``location``, using the session's credentials."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._spark = spark

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def names_in(self, folder: str) -> list[str]:
        """Return the sorted names directly in a folder, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        entries = self._system.listStatus(self._path(folder))
        return sorted(entry.getPath().getName() for entry in entries)

    def matching(self, pattern: str) -> list[FileInfo]:
        """Return the files that match a glob pattern, sorted by path. Folders are excluded."""
        return sorted(
            FileInfo(
                entry.getPath().toString(), entry.getLen(), entry.getModificationTime()
            )
            for entry in self._system.globStatus(self._path(pattern)) or []
            if entry.isFile()
        )

    def count(self, pattern: str) -> int:
        return len(self._system.globStatus(self._path(pattern)) or [])

    def absolute(self, path: str) -> str:
        return self._system.makeQualified(self._path(path)).toString()

    def depth(self, path: str) -> int:
        """Return the number of path components from the root, resolving relative paths first."""
        return self._system.makeQualified(self._path(path)).depth()

    def mounted_at(self, path: str) -> str | None:
        """Return the local file system path, or None if it is only accessible through Hadoop."""
        uri = self._system.makeQualified(self._path(path)).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def touch(self, path: str) -> None:
        self._system.createNewFile(self._path(path))

    def remove(self, folder: str) -> None:
        self._system.delete(self._path(folder), True)

    def remove_on_exit(self, folder: str) -> None:
        self._system.deleteOnExit(self._path(folder))

    def copy(self, source: str, target: str) -> None:
        """Copy a file to a new path, which may be on another file system."""
        copy_args = (
            self._system,
            self._path(source),
            HadoopFileSystem(self._spark, target)._system,
        )
        copy = self._spark._jvm.org.apache.hadoop.fs.FileUtil.copy
        copy(*copy_args, self._path(target), False, False, self._system.getConf())

    def move(self, source: str, target: str) -> None:
        """Move a file to a new path. An existing file is never overwritten."""
        destination = self._path(target)
        self._system.mkdirs(destination.getParent())
        if self.exists(target) or not self._system.rename(
            self._path(source), destination
        ):
            raise OSError(f"could not move {source} to {target}")
