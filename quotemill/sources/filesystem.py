"""Filesystem operations that Spark's readers and writers do not provide.

They use the session's Hadoop configuration, so they work on any filesystem Spark can read.
"""

from __future__ import annotations

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match the glob ``pattern``."""
    filesystem, path = _get_filesystem_and_path(spark, pattern)
    return [status.getPath().toString() for status in filesystem.globStatus(path) or ()]


def create_directory(spark: SparkSession, location: str) -> None:
    """Create a directory at ``location``, including any missing parents."""
    filesystem, path = _get_filesystem_and_path(spark, location)
    filesystem.mkdirs(path)


def create_empty_file(spark: SparkSession, location: str) -> None:
    """Create an empty file at ``location`` unless the path already exists."""
    filesystem, path = _get_filesystem_and_path(spark, location)
    filesystem.createNewFile(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Add the scheme and host to ``location`` so it resolves identically in every session."""
    filesystem, path = _get_filesystem_and_path(spark, location)
    return filesystem.makeQualified(path).toString()


def get_qualified_uri(spark: SparkSession, location: str) -> str:
    """Return ``location`` as a fully qualified URI for non-Spark readers."""
    filesystem, path = _get_filesystem_and_path(spark, location)
    return filesystem.makeQualified(path).toUri().toASCIIString()


class TemporaryDirectory:
    """A temporary directory created under ``parent`` and deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self.location = f"{parent.rstrip('/')}/quotemill-{uuid.uuid4().hex}"
        self._filesystem, self._path = _get_filesystem_and_path(spark, self.location)
        if self._filesystem.exists(self._path) or not self._filesystem.mkdirs(
            self._path
        ):
            raise OSError(f"cannot make a new folder at {self.location}")
        self._filesystem.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the directory immediately, leaving its parent and siblings intact."""
        self._filesystem.delete(self._path, True)
        self._filesystem.cancelDeleteOnExit(self._path)


def _get_filesystem_and_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
