"""File listings and marker files via the Hadoop FileSystem API, which PySpark does not expose.

This is the only module that calls into the JVM directly.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from contextlib import closing

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Folder:
    """A folder on a local, HDFS or object-store file system. It may not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._new_path = _java_class(spark, "org.apache.hadoop.fs.Path")
        hadoop_path = self._new_path(path)
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(hadoop_path)

    def exists(self) -> bool:
        """Return whether a file or folder exists at the path."""
        return self._fs.exists(self._path)

    def entries(self) -> list[str]:
        """Return the sorted names of direct children, or an empty list if the folder is missing."""
        if not self.exists():
            return []
        file_util = _java_class(self._spark, "org.apache.hadoop.fs.FileUtil")
        paths = _as_strings(
            self._spark, file_util.stat2Paths(self._fs.listStatus(self._path))
        )
        return sorted(path.rpartition("/")[2] for path in paths)

    def uri(self) -> str:
        """Return the fully qualified, percent-encoded URI."""
        return self._path.toUri().toASCIIString()

    def create(self) -> None:
        """Create the folder if it does not exist."""
        self._fs.mkdirs(self._path)

    def move(self, name: str, target: Folder) -> None:
        """Move an entry into ``target``. The destination path must not already exist."""
        source = self._new_path(self._path, name)
        if not self._fs.rename(source, self._new_path(target._path, name)):
            raise OSError(f"could not move {source.toString()} to {target.uri()}")

    def create_marker(self, name: str) -> None:
        """Create an empty marker file in the folder. The file must not already exist."""
        self._fs.create(self._new_path(self._path, name), False).close()

    def create_file(self, name: str, content: bytes) -> str:
        """Write a small file to the folder and return its URI. The file must not already exist."""
        path = self._new_path(self._path, name)
        with closing(self._fs.create(path, False)) as stream:
            stream.write(content)
        return path.toUri().toString()

    def create_temporary(self) -> Callable[[], None]:
        """Create the folder and mark it for deletion on exit. It must not already exist.

        Returns:
            A cleanup callback that deletes the folder immediately.
        """
        if self.exists():
            raise FileExistsError(self._path.toString())
        self.create()
        self._fs.deleteOnExit(self._path)

        def cleanup() -> None:
            self._fs.delete(self._path, True)
            self._fs.cancelDeleteOnExit(self._path)

        return cleanup


def _java_class(spark: SparkSession, name: str) -> JavaClass:
    return getattr(spark._jvm, name)


def _as_strings(spark: SparkSession, java_array: JavaObject) -> list[str]:
    """Fetch a Java array as strings in one call, delimited by NUL, which paths cannot contain."""
    joined = (
        _java_class(spark, "scala.Predef").genericWrapArray(java_array).mkString("\0")
    )
    return joined.split("\0") if joined else []
