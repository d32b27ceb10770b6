"""Byte-level BPE using a SentencePiece model built directly from a rank file.

Each byte maps to one Unicode letter, each token becomes a piece made of those letters, and a
piece's score is its negative rank. SentencePiece merges the highest-scoring pair first and breaks
ties by taking the leftmost, which matches byte-level BPE.

The installed ``regex`` package decides what is a letter or digit. A tokenizer built on an older
Unicode version splits differently around the characters that were assigned since.
"""

import base64
import codecs
import struct
from array import array
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from axleyard.llm.batches import (
    map_slices,
    map_texts,
    lengths_to_offsets,
    to_list_array,
)

# Pre-tokenization pattern used by the byte-level vocabularies of about 50,000 tokens.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# U+0100 to U+01FF are all letters, so SentencePiece treats none of them as special.
_BYTE_TO_CHAR = "".join(map(chr, range(0x100, 0x200)))
_CHAR_TO_BYTE = {ord(char): byte for byte, char in enumerate(_BYTE_TO_CHAR)}
_PRE_TOKEN_CACHE_SIZE = 400_000
_MAX_CACHED_PRE_TOKEN_LENGTH = 64


def _bytes_to_piece(token: bytes) -> str:
    return codecs.charmap_decode(token, "strict", _BYTE_TO_CHAR)[0]


def _encode_varint(number: int) -> bytes:
    high_bits, low_bits = divmod(number, 128)
    return (
        bytes([low_bits | 128]) + _encode_varint(high_bits)
        if high_bits
        else bytes([low_bits])
    )


def _encode_protobuf_field(field_number: int, value: bytes | float | int) -> bytes:
    """Encode one field in the Protocol Buffers wire format."""
    if isinstance(value, bytes):
        return (
            _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value
        )
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3) + _encode_varint(value)


def _serialise_model_proto(ranks: Mapping[bytes, int]) -> bytes:
    """Serialise a ``ModelProto`` whose piece ids are the ranks.

    Field numbers and enum values follow sentencepiece_model.proto.
    """
    piece_field = 1
    score_field = 2
    type_field = 3
    unknown_type = 2
    pieces = [
        _encode_protobuf_field(piece_field, _bytes_to_piece(token).encode())
        + _encode_protobuf_field(score_field, -float(ranks[token]))
        for token in sorted(ranks, key=ranks.get)
    ]
    pieces.append(
        _encode_protobuf_field(piece_field, b"<unk>")
        + _encode_protobuf_field(type_field, unknown_type)
    )
    model_type_field = 3
    bpe_type = 2
    unk_id_field = 40
    trainer_spec = _encode_protobuf_field(
        model_type_field, bpe_type
    ) + _encode_protobuf_field(unk_id_field, len(ranks))
    name_field, whitespace_fields = 1, (3, 4, 5)
    normaliser_spec = _encode_protobuf_field(name_field, b"identity") + b"".join(
        _encode_protobuf_field(field, 0) for field in whitespace_fields
    )
    sections = [
        *(_encode_protobuf_field(1, piece) for piece in pieces),
        _encode_protobuf_field(2, trainer_spec),
        _encode_protobuf_field(3, normaliser_spec),
    ]
    return b"".join(sections)


@dataclass(frozen=True)
class Tokenizer:
    """A serialised SentencePiece model and its pre-tokenization pattern."""

    model: bytes
    pattern: str = SPLIT_PATTERN

    @classmethod
    def from_ranks(
        cls, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> "Tokenizer":
        """Build a tokenizer from contiguous, zero-based ranks that cover all 256 single bytes."""
        if sorted(ranks.values()) != list(range(len(ranks))):
            raise ValueError("ranks must run from 0 without gaps or ties")
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("every single byte must be a token")
        if regex.compile(pattern).groups:
            raise ValueError("the pattern must have no capturing group")
        return cls(_serialise_model_proto(ranks), pattern)

    @classmethod
    def from_rank_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> "Tokenizer":
        """Load a file with one base64 token and rank per line. Only the driver reads the file."""
        lines = map(bytes.split, Path(path).read_bytes().strip().splitlines())
        return cls.from_ranks(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )


class _CachingEncoder(dict):
    """Per-task text encoder that caches the packed token ids of pre-tokens."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        self._processor = None

    def __missing__(self, pre_token: str) -> bytes:
        piece = _bytes_to_piece(pre_token.encode())
        # A pre-token in the vocabulary encodes as a single token, even if no merges produce it.
        piece_id = self._processor.piece_to_id(piece)
        ids = (
            self._processor.encode(piece)
            if piece_id == self._processor.unk_id()
            else [piece_id]
        )
        packed = array("i", ids).tobytes()
        if len(self) >= _PRE_TOKEN_CACHE_SIZE:
            self.clear()
        if len(pre_token) <= _MAX_CACHED_PRE_TOKEN_LENGTH:
            self[pre_token] = packed
        return packed

    def __call__(self, texts: pa.Array) -> pa.Array:
        if self._processor is None:
            self._processor = SentencePieceProcessor(model_proto=self._tokenizer.model)
        pre_tokenize = partial(
            regex.compile(self._tokenizer.pattern).findall, concurrent=False
        )
        packed = [
            b"".join(map(self.__getitem__, pre_tokenize(text)))
            for text in texts.to_pylist()
        ]
        ids = np.frombuffer(b"".join(packed), np.int32)
        return to_list_array(
            ids, lengths_to_offsets([len(row) // ids.itemsize for row in packed])
        )


def _build_decoder(tokenizer: Tokenizer) -> Callable[[pa.Array], pa.Array]:
    """Return a function that decodes lists of ids to bytes using a precomputed lookup table."""
    processor = SentencePieceProcessor(model_proto=tokenizer.model)
    pieces = processor.id_to_piece(list(range(processor.unk_id())))
    tokens = pa.array(
        [piece.translate(_CHAR_TO_BYTE).encode("latin-1") for piece in pieces]
    )

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        token_bytes = tokens.take(pa.array(ids, mask=(ids < 0) | (ids >= len(tokens))))
        return pc.binary_join(
            to_list_array(
                token_bytes, lengths_to_offsets(id_lists.value_lengths().to_numpy())
            ),
            b"",
        )

    return decode_batch


def encode(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Tokenize the full ``text`` into a ``token_ids`` column, without special tokens.

    A null or empty text has no ids. Rows are encoded independently, so duplicates are preserved and
    empty input gives empty output. Other columns are kept; an existing ``token_ids`` is replaced.
    """
    return docs.withColumn(
        "token_ids", map_texts(_CachingEncoder(tokenizer), "text", "array<int>")
    )


def decode(encoded: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column, replacing any existing one.

    A null list decodes to empty bytes. A list with a null or out-of-vocabulary id decodes to null.
    """
    ids = F.coalesce("token_ids", F.array().cast("array<int>"))
    return encoded.withColumn(
        "decoded", map_slices(_build_decoder(tokenizer), ids, "binary")
    )


def round_trip(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Encode and decode in a single UDF, using one Python worker per task instead of two."""
    encoder = _CachingEncoder(tokenizer)
    decoder = _build_decoder(tokenizer)
    output_columns = ["token_ids", "decoded"]

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = encoder(texts)
        return pa.StructArray.from_arrays([ids, decoder(ids)], output_columns)

    result = map_texts(
        encode_and_decode, "text", "struct<token_ids: array<int>, decoded: binary>"
    )
    return docs.withColumns({name: result[name] for name in output_columns})
