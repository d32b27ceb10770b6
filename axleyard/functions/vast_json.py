"""Strict JSON parsing fallback for the rare inputs that exceed the limits of Spark's parser.

Spark rejects strings of 20 million characters, keys of 50,000, numbers of 1,000 and a nesting
depth of 1,000. This parser has no limits and returns the same results, but runs as a Python UDF.
"""

import json
import re
import sys
from collections.abc import Callable

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TOKEN = re.compile(
    r"""[ \t\n\r]*+(?:
        (?P<string>"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+")
      | (?P<plain>-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?|true|false|null)
      | (?P<other>.))""",
    re.VERBOSE | re.DOTALL,
)
_CLOSING_BRACKETS = {"{": "}", "[": "]"}


def may_exceed_parser_limits(text: Column) -> Column:
    """Cheap prefilter that matches every input over a parser limit, but not typical records."""
    long_number = r"(?<!\d)\d{330}"
    many_brackets = r"\A(?:[^\[{]*+[\[{]){990}+"
    size = F.octet_length(text)
    return (size > 990) & (
        (size > 49_000) | text.rlike(long_number) | text.rlike(many_brackets)
    )


def _normalize_escapes(json_string: str) -> str:
    """Rewrite a JSON string's escape sequences to match Spark's output."""

    def escape(match: re.Match) -> str:
        code_units = match[1] or match[0].encode("utf-16-be", "surrogatepass").hex(
            " ", 2
        )
        return "".join(f"\\u{unit.upper()}" for unit in code_units.split())

    segments = json.dumps(json.loads(json_string), ensure_ascii=False).split("\\\\")
    escape_pattern = r"\\u(....)|[\ud800-\udfff\U00010000-\U0010ffff]"
    return "\\\\".join(re.sub(escape_pattern, escape, segment) for segment in segments)


def _split_top_level(text: str) -> list[str] | None:
    """Return a JSON value's top-level keys and values as compact JSON, or None if malformed."""
    bracket_stack = []
    parts = []
    expected = "value"
    can_close = False
    for match in _TOKEN.finditer(text.rstrip(" \t\n\r")):
        token_type = match.lastgroup
        token = match[match.lastgroup]
        depth = len(bracket_stack)
        starts_part = expected == "value" or expected == "key"
        if can_close and bracket_stack and token == bracket_stack[-1]:
            bracket_stack.pop()
            depth = depth - 1
            starts_part = False
            expected = ","
        elif expected == "value" and token in _CLOSING_BRACKETS:
            bracket_stack.append(_CLOSING_BRACKETS[token])
            expected = "key" if token == "{" else "value"
            can_close = True
        elif expected == "value" and token_type != "other":
            expected, can_close = ",", True
        elif expected == "key" and token_type == "string":
            expected, can_close = ":", False
        elif bracket_stack and token == expected:
            expected = "key" if (token, bracket_stack[-1]) == (",", "}") else "value"
            can_close = False
        else:
            return None
        if depth == 1 and starts_part:
            parts.append([])
        if depth > 1 or depth == 1 and token not in (",", ":"):
            parts[-1].append(
                _normalize_escapes(token) if token_type == "string" else token
            )
    return None if bracket_stack or expected != "," else list(map("".join, parts))


def _as_text(part: str) -> str | None:
    if part.startswith('"'):
        return json.loads(part).encode(errors="replace").decode()
    return None if part == "null" else part


def _parse_entries(text: str) -> list[tuple[str, str | None]] | None:
    parts = _split_top_level(text) if text.lstrip().startswith("{") else None
    return parts and list(zip(map(_as_text, parts[::2]), map(_as_text, parts[1::2])))


def _elements(text: str) -> list[str] | None:
    return _split_top_level(text) if text.lstrip().startswith("[") else None


def _apply_null_safe_udf(
    decode: Callable[[str], object], text: Column, return_type: pa.DataType
) -> Column:
    def decode_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [None if value is None else decode(value) for value in texts.to_pylist()],
            return_type,
        )

    return F.arrow_udf(decode_batch, from_arrow_type(return_type))(
        F.make_valid_utf8(text)
    )


def is_valid_json(text: Column) -> Column:
    """Check whether the text is exactly one JSON value. Null input returns null."""
    return _apply_null_safe_udf(
        lambda value: _split_top_level(value) is not None, text, pa.bool_()
    )


def entries(text: Column) -> Column:
    """Parse a JSON object into a map, matching ``strict_json.parse_json_entries``."""
    return _apply_null_safe_udf(_parse_entries, text, pa.map_(pa.string(), pa.string()))


def elements(text: Column) -> Column:
    """Parse a JSON array into its elements, matching ``strict_json.with_array_elements``."""
    return _apply_null_safe_udf(_elements, text, pa.list_(pa.string()))
