"""Read and write many small gzip files on the executors, one named file per row.

Spark's text sink can't set file names and has a fixed overhead per file, and its text source lists
every file on the driver. Arrow's filesystem API avoids these limitations.
"""

import gzip
import sys
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from uuid import uuid4

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from axleyard.sources.storage import locate

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BYTES_PER_BATCH = 8 << 20


def write_gzip_files(files: DataFrame) -> None:
    """Write each row's ``text`` to a gzip file at its ``path``.

    Each file is written to a temporary path and renamed once complete, so retries are idempotent.
    """

    def write_partition(rows: Iterable[Row]) -> None:
        @cache
        def ensure_folder(folder: str) -> tuple:
            fs, fs_path = locate(folder)
            fs.create_dir(fs_path)
            return fs, fs_path

        for path, content in rows:
            folder, file_name = path.rsplit("/", 1)
            fs, fs_path = ensure_folder(folder)
            temp_path = f"{fs_path}/.{uuid4().hex}.tmp"
            with fs.open_output_stream(temp_path, compression=None) as file:
                file.write(gzip.compress(content, compresslevel=6, mtime=0))
            fs.move(temp_path, f"{fs_path}/{file_name}")

    files.selectExpr("path", "binary(text)").foreachPartition(write_partition)


def _with_content(
    files: DataFrame, ddl: str, convert: Callable[[bytes], object]
) -> DataFrame:
    (output_field,) = StructType.fromDDL(ddl)
    name = output_field.name
    data_type = to_arrow_type(output_field.dataType)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cached_locate = cache(locate)

        def read_file(path: str) -> bytes:
            folder, file_name = path.rsplit("/", 1)
            fs, fs_path = cached_locate(folder)
            with fs.open_input_stream(
                f"{fs_path}/{file_name}", compression=None
            ) as file:
                return gzip.decompress(file.read())

        for batch in batches:
            values, size_bytes = [], 0
            for files_read, path in enumerate(
                batch.column("path").to_pylist(), start=1
            ):
                content = read_file(path)
                values.append(convert(content))
                size_bytes += len(content)
                if size_bytes >= _BYTES_PER_BATCH or files_read == len(batch):
                    chunk = batch.slice(files_read - len(values), len(values))
                    yield chunk.append_column(name, pa.array(values, data_type))
                    values, size_bytes = [], 0

    return files.mapInArrow(read_partition, StructType([*files.schema, output_field]))


def with_text(files: DataFrame) -> DataFrame:
    """Add the ``text`` of the file at each row's ``path``. Fails on missing or corrupt files."""
    contents = _with_content(files, "text binary", bytes)
    return contents.withColumn("text", F.col("text").cast("string"))


def with_line_count(files: DataFrame) -> DataFrame:
    """Like ``with_text``, but add only ``lines``, the number of newline-terminated lines."""
    return _with_content(files, "lines bigint", lambda content: content.count(b"\n"))
