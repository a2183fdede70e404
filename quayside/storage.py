"""Hadoop FileSystem helpers for file operations that the DataFrame API does not provide."""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


def join_path(folder: str, *parts: str) -> str:
    """Join ``folder`` and ``parts`` into a single path."""
    return "/".join([str(folder).rstrip("/"), *parts])


def _locate(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(location))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including the scheme, as it appears in Spark's file listings."""
    fs, path = _locate(spark, location)
    return fs.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at ``location``."""
    fs, path = _locate(spark, location)
    return fs.exists(path)


def is_folder(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` is a folder."""
    fs, path = _locate(spark, location)
    return fs.isDirectory(path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching a glob pattern, sorted by name."""
    fs, path = _locate(spark, pattern)
    return sorted(status.getPath().toString() for status in fs.globStatus(path) or ())


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches a glob pattern."""
    fs, path = _locate(spark, pattern)
    return bool(fs.globStatus(path))


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. ``target`` must not already exist."""
    fs, target_path = _locate(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(_locate(spark, source)[1], target_path):
        raise OSError(f"could not move {source} to {target}")


def write_json(spark: SparkSession, location: str, content: dict[str, Any]) -> None:
    """Atomically create a small JSON file by writing to a temporary path and renaming it."""
    temp_location = f"{location}.{uuid.uuid4().hex}"
    fs, path = _locate(spark, temp_location)
    stream = fs.create(path, False)
    try:
        stream.write(json.dumps(content, sort_keys=True).encode())
    finally:
        stream.close()
    move(spark, temp_location, location)


def read_json(spark: SparkSession, location: str) -> dict[str, Any] | None:
    """Read a small JSON file, or return None if it does not exist."""
    fs, path = _locate(spark, location)
    if not fs.exists(path):
        return None
    stream = fs.open(path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


class TemporaryFolder:
    """A new, uniquely named folder that is deleted on application exit unless ``keep`` is called.

    These are the only folders the library ever deletes.
    """

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.location = join_path(parent, f"{prefix}-{uuid.uuid4().hex}")
        self._system, self._path = _locate(spark, self.location)
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)

    def keep(self) -> None:
        """Prevent the folder from being deleted on application exit."""
        self._system.cancelDeleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the folder immediately."""
        self._system.delete(self._path, True)
        self._system.cancelDeleteOnExit(self._path)
