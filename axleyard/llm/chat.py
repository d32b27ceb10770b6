r"""Format chat turns as training text, assembled column-wise in a single buffer.

Each turn is rendered as ``### role: text</turn>`` plus a newline. Control strings in roles and
texts are backslash-escaped, so content cannot terminate its turn or impersonate another role.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from axleyard.llm.batches import (
    TARGET_SLICE_SIZE,
    concat_ranges,
    lengths_to_offsets,
    to_list_array,
)
from axleyard.llm.expressions import bind
from axleyard.llm.tables import null_to_empty

TURN_START, ROLE_END, TURN_END = "### ", ": ", "</turn>\n"
# Applied in this order, so every resulting backslash starts an escape. Unescape in reverse order.
TEXT_ESCAPES = {"\\": r"\b", "###": r"\h", "</turn>": r"\e"}
ROLE_ESCAPES = {**TEXT_ESCAPES, ":": r"\c"}
TURNS_PER_PART = 4096

_MARKUP_BYTES = len(TURN_START + ROLE_END + TURN_END)
_FORMATTED_SCHEMA = (
    "struct<text: string, loss_spans: array<struct<start: int, end: int>>>"
)


def _escape(texts: pa.Array, escapes: dict[str, str]) -> pa.Array:
    for control, escape in escapes.items():
        texts = pc.replace_substring(texts, control, escape)
    return texts


def _unescape(text: Column) -> Column:
    for control, escape in reversed(ROLE_ESCAPES.items()):
        text = F.replace(text, F.lit(escape), F.lit(control))
    return text


def _scatter_segments(
    segments: pa.Array, starts: np.ndarray, target: np.ndarray
) -> None:
    """Copy each string to its start offset in ``target``, in chunks to keep index arrays small."""
    _, offsets_buffer, data = segments.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(segments) + 1, 4 * segments.offset
    ).astype(int)
    for chunk_start in range(offsets[0], offsets[-1], TARGET_SLICE_SIZE):
        chunk_offsets = offsets.clip(chunk_start, chunk_start + TARGET_SLICE_SIZE)
        indices = concat_ranges(
            starts + chunk_offsets[:-1] - offsets[:-1], np.diff(chunk_offsets)
        )
        target[indices] = np.frombuffer(data, np.uint8, len(indices), chunk_start)


def _format_batch(conversations: pa.Array, loss_roles: Sequence[str]) -> pa.Array:
    """Convert turn lists to texts and loss spans. Each turn has five segments, one per column."""
    turns = conversations.flatten()
    roles, texts = (
        pc.struct_field(turns, name).cast(pa.string()) for name in ("role", "text")
    )
    columns = [
        pa.repeat(TURN_START, len(turns)),
        _escape(roles, ROLE_ESCAPES),
        pa.repeat(ROLE_END, len(turns)),
        _escape(texts, TEXT_ESCAPES),
        pa.repeat(TURN_END, len(turns)),
    ]
    lengths = np.column_stack(
        [pc.binary_length(column).to_numpy() for column in columns]
    )
    offsets = lengths_to_offsets(lengths.ravel())
    starts = offsets[:-1].reshape(lengths.shape)
    buffer = pa.allocate_buffer(offsets[-1])
    for column, column_starts in zip(columns, starts.T):
        _scatter_segments(column, column_starts, np.frombuffer(buffer, np.uint8))

    turn_offsets = lengths_to_offsets(conversations.value_lengths().to_numpy())
    text_offsets = offsets[turn_offsets * len(columns)]
    offsets_buffer = pa.array(text_offsets, pa.int32()).buffers()[1]
    formatted = pa.StringArray.from_buffers(len(conversations), offsets_buffer, buffer)

    is_loss_turn = np.asarray(pc.is_in(roles, pa.array(loss_roles, pa.string())))
    conversation_starts = np.repeat(text_offsets[:-1], np.diff(turn_offsets))
    span_bounds = (starts[:, -2:] - conversation_starts[:, None])[is_loss_turn].astype(
        np.int32
    )
    spans = pa.StructArray.from_arrays(list(span_bounds.T), ["start", "end"])
    loss_spans = to_list_array(spans, lengths_to_offsets(is_loss_turn)[turn_offsets])
    return pa.StructArray.from_arrays([formatted, loss_spans], ["text", "loss_spans"])


def format_conversations(
    turns: DataFrame,
    loss_roles: Sequence[str] = ("assistant",),
    part_turns: int = TURNS_PER_PART,
    part_bytes: int = 4 << 20,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` as conversations.

    Returns ``conv_id``, ``part``, ``text`` and ``loss_spans``: the half-open byte ranges of the
    texts from ``loss_roles``. A conversation is one row unless its turn numbers reach
    ``part_turns`` or its size reaches ``part_bytes``. It is then split at turn boundaries into
    parts that separate tasks can format. Concatenating them in ``part`` order gives the full text.

    A null role or text is treated as empty, and rows with a null ``conv_id`` form one conversation.
    A null ``turn`` sorts first, ties are broken by role and text, and duplicate rows are kept as
    repeated turns. Other columns are ignored, and empty input gives empty output.
    """
    normalised = turns.select(
        "conv_id",
        F.expr(f"greatest(turn, 0) DIV {part_turns:d}").alias("block"),
        "turn",
        *(
            null_to_empty(F.make_valid_utf8(name)).alias(name)
            for name in ("role", "text")
        ),
    )
    turn_bytes = F.octet_length("role") + F.octet_length("text") + _MARKUP_BYTES
    turn_window = Window.partitionBy("conv_id", "block").orderBy("turn", "role", "text")
    byte_offset = (
        F.sum(turn_bytes).over(turn_window.rowsBetween(Window.unboundedPreceding, 0))
        - turn_bytes
    )
    pieces = normalised.withColumn("piece", F.floor(byte_offset / part_bytes))
    parts = pieces.groupBy("conv_id", "block", "piece").agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns")
    )

    def format_parts(conversations: pa.Array) -> pa.Array:
        return _format_batch(conversations, loss_roles)

    formatted = F.arrow_udf(format_parts, _FORMATTED_SCHEMA)("turns")
    return parts.select(
        "conv_id",
        F.struct("block", "piece").alias("part"),
        *(formatted[name].alias(name) for name in ("text", "loss_spans")),
    )


def parse_turns(formatted: Column | str) -> Column:
    """Parse a formatted conversation into the original ``role`` and ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        escaped = F.split(F.substr(turn, F.lit(len(TURN_START) + 1)), ROLE_END, 2)
        unescaped = F.transform(escaped, _unescape)
        return bind(
            unescaped,
            lambda pair: F.struct(pair[0].alias("role"), pair[1].alias("text")),
        )

    return F.transform(F.array_remove(F.split(formatted, TURN_END), ""), parse_turn)


def extract_loss_span_texts(
    formatted: Column | str, loss_spans: Column | str
) -> Column:
    """Return the unescaped text of each loss span."""

    def extract_span(data: Column, span: Column) -> Column:
        return _unescape(
            F.substr(data, span.start + 1, span.end - span.start).cast("string")
        )

    return bind(
        F.encode(formatted, "UTF-8"),
        lambda data: F.transform(loss_spans, lambda span: extract_span(data, span)),
    )
