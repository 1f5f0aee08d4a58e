"""File and directory helpers for any Hadoop-compatible file system."""

import uuid
from copy import copy
from typing import Self

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, uri: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(uri)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_uri(spark: SparkSession, uri: str) -> str:
    """Return the fully qualified form of `uri`, including the file system scheme."""
    fs, path = _get_fs_and_path(spark, uri)
    return fs.makeQualified(path).toString()


def exists(spark: SparkSession, uri: str) -> bool:
    """Return True if a file or directory exists at `uri`."""
    fs, path = _get_fs_and_path(spark, uri)
    return fs.exists(path)


def is_file(spark: SparkSession, uri: str) -> bool:
    """Return True if `uri` points to a regular file."""
    fs, path = _get_fs_and_path(spark, uri)
    return fs.isFile(path)


def make_folder(spark: SparkSession, uri: str) -> None:
    """Create the directory and its parents if they do not exist."""
    fs, path = _get_fs_and_path(spark, uri)
    fs.mkdirs(path)


def glob_sizes(spark: SparkSession, pattern: str) -> dict[str, int]:
    """Map each path matching a glob pattern to its size in bytes."""
    fs, path = _get_fs_and_path(spark, pattern)
    return {
        status.getPath().toString(): status.getLen()
        for status in fs.globStatus(path) or ()
    }


def glob_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted basenames of the paths matching a glob pattern."""
    return sorted(path.rpartition("/")[2] for path in glob_sizes(spark, pattern))


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. Raise FileExistsError if the target already exists."""
    fs, path = _get_fs_and_path(spark, target)
    if fs.exists(path):
        raise FileExistsError(f"{target} was written by another job")
    fs.mkdirs(path.getParent())
    if not fs.rename(_get_fs_and_path(spark, source)[1], path):
        raise OSError(f"could not rename {source} to {target}")


class ManagedFolder:
    """A uniquely named directory owned by this run. The library deletes no other directories.

    When used as a context manager, it is deleted on exit unless it has been published.
    """

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self._spark = spark
        self._published = False
        self.uri = f"{parent}/{prefix}-{uuid.uuid4().hex}"

    def publish_as(self, target: str) -> None:
        """Rename the directory so that all of its files appear at `target` atomically."""
        move(self._spark, self.uri, target)
        self.uri, self._published = target, True

    def move_out(self, subdir: str, target: str) -> Self:
        """Publish a subdirectory as `target` and return it, still owned by this run."""
        if not subdir.startswith(f"{self.uri}/"):
            raise ValueError(f"{subdir} doesn't lie in {self.uri}")
        moved = copy(self)
        moved.uri = subdir
        moved.publish_as(target)
        return moved

    def rename_child(self, name: str, new_name: str) -> None:
        """Rename a child file or directory if it exists."""
        if exists(self._spark, f"{self.uri}/{name}"):
            move(self._spark, f"{self.uri}/{name}", f"{self.uri}/{new_name}")

    def remove(self) -> None:
        """Delete the directory recursively."""
        fs, path = _get_fs_and_path(self._spark, self.uri)
        fs.delete(path, True)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *error) -> None:
        if not self._published:
            self.remove()
