"""File system operations that Spark's readers and writers don't provide."""

from __future__ import annotations

import re
from uuid import uuid4

from pyspark.sql import SparkSession


def _get_file_system(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path so that all tasks resolve it to the same location."""
    file_system, hadoop_path = _get_file_system(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def find_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted glob matches under a folder, on any file system Spark can read."""
    escaped_folder = re.sub(r"([\\*?\[\]{}])", r"\\\1", folder)
    file_system, glob_path = _get_file_system(spark, f"{escaped_folder}/{pattern}")
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(glob_path) or ()
    )


def folder_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    file_system, path = _get_file_system(spark, folder)
    return file_system.getContentSummary(path).getLength()


def path_basename(path: str) -> str:
    """Return the last component of a path, ignoring trailing slashes."""
    return path.rstrip("/").rsplit("/", 1)[-1]


class FolderManager:
    """Allocates unique folder paths and deletes only the folders it allocated.

    This is the only place where the library deletes files.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._paths: dict[str, str] = {}

    def __contains__(self, name: str) -> bool:
        return name in self._paths

    def new(self, parent: str) -> str:
        """Allocate and return a randomly named path under ``parent``."""
        name = uuid4().hex
        self._paths[name] = f"{parent}/{name}"
        return self._paths[name]

    def remove(self, name: str) -> bool:
        """Delete the named folder and return True, or return False if it is not managed here."""
        if name not in self._paths:
            return False
        file_system, path = _get_file_system(self._spark, self._paths.pop(name))
        file_system.delete(path, True)
        return True

    def remove_all(self) -> None:
        """Delete every folder allocated by this manager."""
        for name in list(self._paths):
            self.remove(name)
