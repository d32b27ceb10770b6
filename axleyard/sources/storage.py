"""List and open landing files directly through Arrow file systems.

Spark's file sources skip files that are empty or start with ``_`` or ``.``, and reject files over
2 GB. Arrow has neither limitation, and supports local storage, HDFS and common object stores.
"""

import json
import os
import re
import sys
from collections.abc import Iterator, Mapping
from urllib.parse import quote

from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LISTING_SCHEMA = (
    "dataset string, file_name string, micros bigint, file_bytes bigint, path string"
)


def locate(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path to an Arrow file system and the path within it."""
    if not re.match(r"\w+:/", path) or path.startswith("file:"):
        return fs.LocalFileSystem(), os.path.abspath(re.sub("^file:(//)?", "", path))
    return fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), safe=":/@"))


def require_folder(path: str) -> str:
    """Return the path, or raise ``FileNotFoundError`` if it isn't a folder."""
    filesystem, fs_path = locate(path)
    if filesystem.get_file_info(fs_path).type != fs.FileType.Directory:
        raise FileNotFoundError(f"{path} is not a folder")
    return path


def list_files(folders: Mapping[str, str]) -> list[tuple]:
    """Return a ``LISTING_SCHEMA`` row for each file directly in each existing dataset folder."""
    rows = []
    for dataset, folder in folders.items():
        filesystem, fs_path = locate(folder)
        for file in filesystem.get_file_info(
            fs.FileSelector(fs_path, allow_not_found=True)
        ):
            if file.is_file:
                path = f"{folder.rstrip('/')}/{file.base_name}"
                rows.append(
                    (dataset, file.base_name, file.mtime_ns // 1000, file.size, path)
                )
    return sorted(rows)


class _ArrivalReader(DataSourceStreamReader):
    """Uses full file listings as offsets, so files are detected regardless of modification time."""

    def __init__(self, folders: Mapping[str, str]) -> None:
        self._folders = folders

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        return {"files": list_files(self._folders)}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        seen_files = set(map(tuple, start.get("files", ())))
        return [
            InputPartition(
                [row for row in map(tuple, end["files"]) if row not in seen_files]
            )
        ]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        return iter(partition.value)


class FileArrivalSource(DataSource):
    """Streaming source of new and modified files.

    The ``folders`` option is a JSON object that maps dataset names to the folders to monitor.
    """

    @classmethod
    def name(cls) -> str:
        return "axleyard_arrivals"

    def schema(self) -> str:
        return LISTING_SCHEMA

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return _ArrivalReader(json.loads(self.options["folders"]))
