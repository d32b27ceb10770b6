"""Zip archive extraction on executors, the only step for which Spark has no built-in function."""

import hashlib
import io
import sys
import zipfile
from collections.abc import Callable, Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from axleyard.sources.storage import locate

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_BYTES = 1 << 20
# Delimits the elements of a block. This control character never appears raw in valid JSON.
SEPARATOR = "\x1e"
_WHITESPACE = b" \t\n\r"
_BYTES_PER_BATCH = 8 << 20
_ROWS_PER_BATCH = 2_000
# An archive's raw bytes or its file path.
ArchiveSource = bytes | str | None


def _read_archive(
    source: ArchiveSource, read_rows: Callable[[zipfile.ZipFile], Iterator[dict]]
) -> Iterator[dict]:
    """Yield rows from ``read_rows`` until it finishes or fails, then a final ``status`` row."""
    if source is None:
        yield {"status": "missing"}
        return
    filesystem, path = locate(source) if isinstance(source, str) else (None, None)
    try:
        with (
            filesystem.open_input_file(path) if filesystem else pa.BufferReader(source)
        ) as file:
            # Fetch small files in one request. Buffering is also needed for empty archives, where
            # zipfile seeks before the start of the file, which Arrow rejects.
            is_small = file.size() <= BLOCK_BYTES
            yield from read_rows(
                zipfile.ZipFile(io.BytesIO(file.read()) if is_small else file)
            )
    except MemoryError:
        raise
    except FileNotFoundError:
        yield {"status": "missing"}
    except Exception:
        # Each codec has its own exception types, and a corrupt header can trigger any of them.
        yield {"status": "damaged"}
    else:
        yield {"status": "ok"}


def _find_top_level_commas(text: bytes) -> np.ndarray:
    """Return the byte offsets of commas outside strings, arrays and objects."""
    codes = np.frombuffer(text.replace(b"\\\\", b"__").replace(b'\\"', b"__"), np.uint8)
    unquoted = ~np.logical_xor.accumulate(codes == ord('"'))
    is_opening = unquoted & ((codes == ord("[")) | (codes == ord("{")))
    is_closing = unquoted & ((codes == ord("]")) | (codes == ord("}")))
    depth = np.cumsum(
        is_opening.view(np.int8) - is_closing.view(np.int8), dtype=np.int32
    )
    return np.flatnonzero(unquoted & (codes == ord(",")) & (depth == 0))


def _block(text: bytes, commas: np.ndarray) -> bytes | None:
    if SEPARATOR.encode() in text:
        return None
    codes = np.frombuffer(text, np.uint8).copy()
    codes[commas] = ord(SEPARATOR)
    return codes.tobytes().strip(_WHITESPACE)


def split_array_into_blocks(
    stream: BinaryIO, block_bytes: int
) -> Iterator[tuple[int, bytes | None]]:
    """Split a JSON array into blocks of delimited elements, each with its first element's index.

    Elements are not parsed. The input is a valid array if and only if no block is None, every
    element is a single JSON value and, when there are multiple blocks, none is empty.
    """
    buffer = b""
    while not buffer and (chunk := stream.read(block_bytes)):
        buffer = chunk.lstrip(_WHITESPACE)
    if not buffer.startswith(b"["):
        yield 0, None
        return
    first_element, buffer = 0, buffer[1:]
    while chunk:
        if 2 * len(buffer) >= block_bytes and len(
            commas := _find_top_level_commas(buffer)
        ):
            yield first_element, _block(buffer[: commas[-1]], commas[:-1])
            first_element = first_element + len(commas)
            buffer = buffer[commas[-1] + 1 :]
        chunk = stream.read(max(block_bytes, len(buffer)))
        buffer += chunk
    rest, bracket, trailing = buffer.rpartition(b"]")
    is_closed = bracket and not trailing.strip(_WHITESPACE)
    yield first_element, (
        _block(rest, _find_top_level_commas(rest)) if is_closed else None
    )


def member_digests(source: ArchiveSource) -> Iterator[dict]:
    """Return the archive's ``status`` row and, if it is intact, each member's size and SHA-256."""

    def hash_members(archive: zipfile.ZipFile) -> Iterator[dict]:
        for member_no, member in enumerate(archive.infolist()):
            with archive.open(member) as stream:
                yield {
                    "member_no": member_no,
                    "member_name": member.orig_filename,
                    "size_bytes": member.file_size,
                    "sha256": hashlib.file_digest(stream, "sha256").hexdigest(),
                }

    *members, status_row = _read_archive(source, hash_members)
    return iter(
        [status_row, *members] if status_row["status"] == "ok" else [status_row]
    )


def member_blocks(source: ArchiveSource, block_bytes: int) -> Iterator[dict]:
    """Yield one row per block of each member, then a ``status`` row if reading the archive fails.

    Each member is decompressed only once, so corruption may be detected after blocks are yielded.
    """

    def read_blocks(archive: zipfile.ZipFile) -> Iterator[dict]:
        for member_no, member in enumerate(archive.infolist()):
            with archive.open(member) as stream:
                for first_element, block in split_array_into_blocks(
                    stream, block_bytes
                ):
                    yield {
                        "member_no": member_no,
                        "member_name": member.orig_filename,
                        "first_element": first_element,
                        "block": block,
                    }
                # Read to EOF so the checksum is verified even if the member is not a JSON array.
                while stream.read(BLOCK_BYTES):
                    continue

    return (
        row for row in _read_archive(source, read_blocks) if row.get("status") != "ok"
    )


def expand_archives(
    archives: DataFrame,
    read_rows: Callable[[ArchiveSource], Iterator[dict]],
    row_ddl: str,
) -> DataFrame:
    """Expand each archive into the rows from ``read_rows``, keeping its identifying columns."""
    source_column = "path" if "path" in archives.columns else "content"
    metadata_schema = archives.drop(source_column, "file_bytes").schema
    row_schema = StructType.fromDDL(row_ddl)
    arrow_row_schema = to_arrow_schema(row_schema)

    def build_batch(
        batch: pa.RecordBatch, input_indices: list[int], rows: list[dict]
    ) -> pa.RecordBatch:
        columns = batch.select(metadata_schema.names).take(input_indices).columns
        columns += pa.RecordBatch.from_pylist(rows, arrow_row_schema).columns
        return pa.RecordBatch.from_arrays(
            columns, metadata_schema.names + row_schema.names
        )

    def expand_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            input_indices, rows, buffered_bytes = [], [], 0
            for input_index, content in enumerate(batch.column(source_column)):
                for row in read_rows(content.as_py()):
                    input_indices.append(input_index)
                    rows.append(row)
                    buffered_bytes += len(row.get("block") or b"")
                    if (
                        len(rows) >= _ROWS_PER_BATCH
                        or buffered_bytes >= _BYTES_PER_BATCH
                    ):
                        yield build_batch(batch, input_indices, rows)
                        input_indices, rows, buffered_bytes = [], [], 0
            if rows:
                yield build_batch(batch, input_indices, rows)

    return archives.mapInArrow(
        expand_partition, StructType(metadata_schema.fields + row_schema.fields)
    )
