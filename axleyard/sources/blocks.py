"""Vectorized parsing of blocks of JSON elements.

A *simple* element is a non-empty object with ASCII keys, no nested values and no escape sequences.
Its keys and values appear verbatim in its text, so a fast path can extract them with array
operations. All other elements, and each block's first simple one, go to the full parser.
"""

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from axleyard.sources.unzip import BLOCK_BYTES, SEPARATOR

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_WHITESPACE_PATTERN = r"[ \t\n\r]*"
_VALUE_PATTERN = (
    r'"[^"\\\x00-\x1f]*"|-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?|true|false|null'
)
_ENTRY_PATTERN = rf'{_WHITESPACE_PATTERN}"[ !#-\[\]-~]*"{_WHITESPACE_PATTERN}:{_WHITESPACE_PATTERN}(?:{_VALUE_PATTERN}){_WHITESPACE_PATTERN}'
_SIMPLE_OBJECT_PATTERN = rf"\A\{{{_ENTRY_PATTERN}(?:,{_ENTRY_PATTERN})*\}}\z"
_RECORD_SCHEMA = "record struct<names: array<string>, values: array<string>>"


def _rebatch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about ``BLOCK_BYTES`` to bound memory usage."""
    for batch in batches:
        start = size = 0
        for end, length in enumerate(
            pc.binary_length(batch["block"]).to_pylist(), start=1
        ):
            size += length or 0
            if size >= BLOCK_BYTES or end == len(batch):
                yield batch[start:end]
                start, size = end, 0


def _try_decode_utf8(block: bytes | None) -> str | None:
    try:
        return block.decode() if block else None
    except UnicodeDecodeError:
        return None


def _split_blocks(
    blocks: pa.Array,
) -> tuple[pa.ListArray, pa.Array, np.ndarray, np.ndarray]:
    """Return each block's elements, and each element's text, block index and fast-path flag."""
    block_texts = pa.array(map(_try_decode_utf8, blocks.to_pylist()), pa.string())
    elements = pc.split_pattern(block_texts, SEPARATOR)
    texts = pc.ascii_trim(elements.flatten(), " \t\n\r")
    block_idx = pc.list_parent_indices(elements).to_numpy()
    is_fast_path = pc.match_substring_regex(texts, _SIMPLE_OBJECT_PATTERN).to_numpy(
        zero_copy_only=False
    )
    is_fast_path = is_fast_path & (pc.binary_length(texts).to_numpy() <= BLOCK_BYTES)
    simple_idx = np.flatnonzero(is_fast_path)
    is_fast_path[simple_idx[np.diff(block_idx[simple_idx], prepend=-1) > 0]] = False
    return elements, texts, block_idx, is_fast_path


def _decode(texts: pa.Array) -> pa.StructArray:
    """Decode one or more simple elements, matching the output of ``records.decode_record``."""
    joined = pc.binary_join(pa.ListArray.from_arrays([0, len(texts)], texts), "")[0]
    chars = np.frombuffer(joined.as_buffer(), np.uint8)
    is_quote = chars == ord('"')
    outside_quotes = ~np.logical_xor.accumulate(is_quote)
    is_end = outside_quotes & (
        (chars == ord(":")) | (chars == ord(",")) | (chars == ord("}"))
    )
    in_token = ~(
        is_quote | is_end | outside_quotes & ((chars <= ord(" ")) | (chars == ord("{")))
    )
    ends = np.flatnonzero(is_end)
    offsets = np.insert(np.cumsum(in_token, dtype=np.int32)[ends], 0, 0)
    tokens = pa.StringArray.from_buffers(
        len(ends), *map(pa.py_buffer, (offsets, chars[in_token]))
    )
    is_quoted = np.logical_or.reduceat(is_quote, np.insert(ends[:-1], 0, 0))
    is_null = pc.equal(tokens, "null").to_numpy(zero_copy_only=False) & ~is_quoted

    # Tokens alternate between keys and values. A record stores its entries in reverse order.
    bounds = np.insert(np.flatnonzero(chars[ends[1::2]] == ord("}")) + 1, 0, 0)
    key_idx = 2 * (
        np.repeat(bounds[:-1] + bounds[1:] - 1, np.diff(bounds)) - np.arange(bounds[-1])
    )
    names = pc.ascii_upper(tokens.take(key_idx))
    values = tokens.take(pa.array(key_idx + 1, mask=is_null[key_idx + 1]))
    field_arrays = [
        pa.ListArray.from_arrays(bounds, array) for array in (names, values)
    ]
    return pa.StructArray.from_arrays(field_arrays, ["names", "values"])


def extract_simple_elements(
    blocks: DataFrame, passthrough_cols: Sequence[str], as_text: bool
) -> DataFrame:
    """Return the fast-path elements, with ``element_no`` and ``record`` or ``record_text``."""
    added_schema = StructType.fromDDL(
        f"element_no bigint, {'record_text string' if as_text else _RECORD_SCHEMA}"
    )
    schema = StructType(
        blocks.select(*passthrough_cols).schema.fields + added_schema.fields
    )

    def extract_elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch(batches):
            elements, texts, block_idx, is_fast_path = _split_blocks(batch["block"])
            if is_fast_path.any():
                texts = texts.filter(is_fast_path)
                block_idx = block_idx[is_fast_path]
                positions = (
                    np.flatnonzero(is_fast_path)
                    - elements.offsets.to_numpy()[block_idx]
                )
                element_no = pc.add(
                    batch["first_element"].take(block_idx), pa.array(positions)
                )
                columns = batch.select(list(passthrough_cols)).take(block_idx).columns
                columns += [element_no, texts if as_text else _decode(texts)]
                yield pa.RecordBatch.from_arrays(columns, schema.names)

    return blocks.mapInArrow(extract_elements, schema)


def with_unparsed_texts(blocks: DataFrame) -> DataFrame:
    """Replace ``block`` with its trimmed element ``texts``, using null for fast-path elements.

    ``texts`` itself is null if the block is null or isn't valid UTF-8.
    """
    added_schema = StructType.fromDDL("texts array<string>")

    def extract_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch(batches):
            elements, texts, _, is_fast_path = _split_blocks(batch["block"])
            is_empty = pc.equal(pc.binary_length(batch["block"]), 0).fill_null(False)
            is_unreadable = pc.and_not(elements.is_null(), is_empty)
            unparsed = pc.if_else(is_fast_path, pa.scalar(None, pa.string()), texts)
            text_lists = pa.ListArray.from_arrays(
                elements.offsets, unparsed, mask=is_unreadable
            )
            yield batch.drop_columns("block").append_column("texts", text_lists)

    return blocks.mapInArrow(
        extract_texts,
        StructType(blocks.drop("block").schema.fields + added_schema.fields),
    )
