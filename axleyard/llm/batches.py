"""Apply NumPy functions to a column in small slices to bound worker memory usage."""

import unicodedata
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from axleyard.llm.tables import null_to_empty

TARGET_SLICE_SIZE = 1 << 19
HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert contiguous segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def lists_to_matrix(lists: pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert Arrow lists to a matrix with one row per list."""
    return pc.list_flatten(lists).to_numpy().reshape(-1, width)


def iter_slices(values: pa.Array, max_rows: int) -> Iterator[pa.Array]:
    """Yield slices of strings or lists of about ``TARGET_SLICE_SIZE`` bytes or elements.

    A value larger than the target gets its own slice.
    """
    is_list = pa.types.is_list(values.type) or pa.types.is_large_list(values.type)
    offsets = lengths_to_offsets(
        (pc.list_value_length if is_list else pc.binary_length)(values).to_numpy()
    )
    start = 0
    while start < len(values):
        rows_within_target = (
            np.searchsorted(offsets, offsets[start] + TARGET_SLICE_SIZE, "right")
            - 1
            - start
        )
        num_rows = max(1, min(rows_within_target, max_rows))
        yield values.slice(start, num_rows)
        start += num_rows


def map_slices(
    func: Callable[[pa.Array], pa.Array],
    values: Column,
    return_type: str,
    max_rows: int = 4096,
) -> Column:
    """Apply a function to slices of a string or array column, which must not contain nulls."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, iter_slices(batch, max_rows))
            # Workers are reused across tasks, and Arrow would otherwise retain its peak allocation.
            pa.default_memory_pool().release_unused()

    return F.arrow_udf(apply, return_type)(values)


def map_texts(
    func: Callable[[pa.Array], pa.Array],
    text: Column | str,
    return_type: str,
    max_rows: int = 4096,
) -> Column:
    """Like ``map_slices``, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return map_slices(
        func, null_to_empty(F.make_valid_utf8(text)), return_type, max_rows
    )


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Mix 64-bit values so that any subset of their bits can be used as a shorter hash."""
    hashes = (hashes ^ (hashes >> 31)) * np.uint64(HASH_MULTIPLIER)
    return hashes ^ (hashes >> 29)


def _normalize_word_char(character: str) -> int:
    return (
        ord(character.lower()[0]) if unicodedata.category(character)[0] in "LMN" else 0
    )


class WordBatch(NamedTuple):
    """Words from a batch of texts. Text ``i`` spans ``offsets[i]:offsets[i + 1]``."""

    hashes: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray


class CodePointBatch:
    """A batch of texts as a flat array of code points, with a newline after each text."""

    def __init__(self, texts: pa.Array) -> None:
        joined = "\n".join([*texts.to_pylist(), ""])
        self.codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32).astype(
            np.intp
        )
        self.lengths = pc.utf8_length(texts).to_numpy().astype(np.intp) + 1
        self._alphabet = np.flatnonzero(np.bincount(self.codes))

    def mapped(self, func: Callable[[str], int], dtype: type) -> np.ndarray:
        """Map ``func`` over all characters, calling it once per distinct character."""
        lookup_table = np.zeros(self._alphabet[-1] + 1, dtype)
        lookup_table[self._alphabet] = [func(chr(code)) for code in self._alphabet]
        return lookup_table.take(self.codes)

    def row_starts(self, width: int) -> np.ndarray:
        """Return each character's row offset in a flattened matrix of shape (texts, ``width``)."""
        return np.repeat(np.arange(len(self.lengths)) * width, self.lengths)

    def words(self) -> WordBatch:
        """Tokenize into lower-cased runs of letters, marks and digits, with polynomial hashes."""
        normalized = self.mapped(_normalize_word_char, np.uint64)
        boundaries = np.flatnonzero(np.diff(normalized != 0, prepend=False))
        starts, ends = boundaries[::2], boundaries[1::2]
        powers = np.cumprod(np.full(len(normalized), HASH_MULTIPLIER, np.uint64))
        # Make hashes position-independent: multiply by the complementary power and by the modular
        # inverse of the highest power.
        inverse_powers = powers[len(powers) - 1 - starts] * np.uint64(
            pow(int(powers[-1]), -1, 1 << 64)
        )
        hashes = mix_hashes(
            np.add.reduceat(normalized * powers, starts) * inverse_powers
        )
        return WordBatch(
            hashes,
            ends - starts,
            np.searchsorted(starts, lengths_to_offsets(self.lengths)),
        )
