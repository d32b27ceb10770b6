"""Strict (RFC 8259) JSON parsing of string columns with Spark's built-in functions.

This module works around three ``from_json`` behaviours that would corrupt a load:

* It ignores trailing text after the first value. The input is therefore placed between two
  sentinels and accepted only if the parser finds exactly one value between them.
* It converts floats to doubles, which turns 12345678.25 into 1.234567825E7.
* It unquotes strings in arrays, so ``"12"`` and ``12`` are indistinguishable.

These floats and strings, and ``-0``, are wrapped in sentinels for parsing and unwrapped afterwards.
Inputs that exceed the parser's limits fall back to ``vast_json``.
"""

from __future__ import annotations

from secrets import token_hex

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from axleyard.functions import vast_json
from axleyard.functions.evaluation import let, with_computed_column

_WHITESPACE = " \t\n\r"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
# A JSON value that starts with any other character is a number.
_JSON_TYPE_BY_FIRST_CHAR = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}

# Randomly generated per process and never persisted, so it can't collide with input data.
_SENTINEL = f"m{token_hex(10)}"
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
_FLOAT_PREFILTER = r"[:,\[]\s*+(?:-0|-?\d++[.eE])"
# Each pattern skips whole tokens from the end of its last match, so it never starts in a string.
_NEXT_FLOAT = rf'\G((?:[^"\d-]++|{_STRING}|(?!-0)-?\d++(?![.eE]))*+)({_NUMBER})'
_NEXT_STRING_IN_ARRAY = (
    rf'\G((?:[^"]++|{_STRING}\s*+:\s*+(?:{_STRING})?+)*+)({_STRING})'
)
# Fast path: an object without nested values is far cheaper to match with a regex than to parse.
_OPTIONAL_WHITESPACE = r"[ \t\n\r]*+"
_UNESCAPED = r'[^"\\\x00-\x1f]*+'
_VALID_STRING = rf'"{_UNESCAPED}(?:\\(?:["\\/bfnrt]|u[0-9a-fA-F]{{4}}){_UNESCAPED})*+"'
_FLAT_ENTRY = rf"{_VALID_STRING}{_OPTIONAL_WHITESPACE}:{_OPTIONAL_WHITESPACE}(?>{_VALID_STRING}|{_NUMBER}|null|true|false){_OPTIONAL_WHITESPACE}"
_FLAT_OBJECT = rf"\A{_OPTIONAL_WHITESPACE}\{{{_OPTIONAL_WHITESPACE}{_FLAT_ENTRY}(?:,{_OPTIONAL_WHITESPACE}{_FLAT_ENTRY})*+\}}{_OPTIONAL_WHITESPACE}\z"


def _wrap_floats(text: Column) -> Column:
    return F.regexp_replace(text, _NEXT_FLOAT, f'$1["{_SENTINEL}$2{_SENTINEL}"]')


def _wrap_strings_in_arrays(text: Column) -> Column:
    return F.regexp_replace(
        text, _NEXT_STRING_IN_ARRAY, f'$1["{_SENTINEL}",$2,"{_SENTINEL}"]'
    )


def _unwrap_values(text: Column) -> Column:
    unwrapped = F.regexp_replace(
        text, rf'\["{_SENTINEL}(?:",)?|(?:,")?{_SENTINEL}"\]', ""
    )
    return F.when(text.contains(_SENTINEL), unwrapped).otherwise(text)


def _parse_strict(text: Column, data_type: str) -> Column:
    """Parse the text as ``data_type``, or return null unless it is exactly one such value."""
    envelope = F.concat(
        F.lit(f'{{"parts":{{"{_SENTINEL}":'), text, F.lit(f',"{_SENTINEL}":null}}}}')
    )
    parsed = F.from_json(
        envelope,
        f"parts map<string, {data_type}>, corrupt string",
        _STRICT_JSON_OPTIONS,
    )

    def extract_if_valid(result: Column) -> Column:
        is_single_value = F.map_keys(result["parts"]) == F.lit([_SENTINEL, _SENTINEL])
        return F.when(
            result["corrupt"].isNull() & is_single_value,
            F.map_values(result["parts"])[0],
        )

    return let(parsed, extract_if_valid)


def _null_unless_oversized(text: Column) -> Column:
    return F.when(vast_json.may_exceed_parser_limits(text), text)


def is_json_object_native(text: Column) -> Column:
    """Like ``is_json_object`` without the UDF fallback, so oversized objects may be rejected."""
    is_flat = F.coalesce(text.rlike(_FLAT_OBJECT), F.lit(False))
    return is_flat | _parse_strict(text, "struct<unused: string>").isNotNull()


def is_json_object(text: Column) -> Column:
    """Check whether the text is a JSON object. Cheaper than decoding it, and never null."""
    is_oversized_object = vast_json.entries(_null_unless_oversized(text)).isNotNull()
    return is_json_object_native(text) | is_oversized_object


def get_element_type(element: Column) -> Column:
    """Return the type of a trimmed, valid JSON value.

    The result is 'object', 'array', 'string', 'number', 'boolean' or 'null'.
    """
    type_map = F.create_map(
        *(F.lit(item) for pair in _JSON_TYPE_BY_FIRST_CHAR.items() for item in pair)
    )
    return F.coalesce(type_map[F.substring(element, 1, 1)], F.lit("number"))


def trim_json_whitespace(text: Column) -> Column:
    """Trim the leading and trailing whitespace that JSON allows around a value."""
    return F.btrim(text, F.lit(_WHITESPACE))


def get_json_type(text: Column) -> Column:
    """Like ``get_element_type``, plus 'missing' if null or blank and 'malformed' if invalid."""
    trimmed = trim_json_whitespace(text)
    is_valid = (trimmed == "null") | _parse_strict(text, "string").isNotNull()
    return (
        F.when(text.isNull() | (trimmed == ""), "missing")
        .when(
            is_valid | vast_json.is_valid_json(_null_unless_oversized(text)),
            get_element_type(trimmed),
        )
        .otherwise("malformed")
    )


def parse_json_entries(text: Column) -> Column:
    """Parse a JSON object into a map of strings. Return null for any other input.

    Duplicate keys are kept in document order. Strings are decoded and JSON null becomes SQL null.
    Other values become compact JSON, with numbers preserved exactly as written.
    """
    map_type = "map<string, string>"
    wrapped = _parse_strict(_wrap_floats(text), map_type)
    unwrapped = F.transform_values(wrapped, lambda _key, value: _unwrap_values(value))
    parsed = F.when(text.rlike(_FLOAT_PREFILTER), unwrapped).otherwise(
        _parse_strict(text, map_type)
    )
    return F.coalesce(parsed, vast_json.entries(_null_unless_oversized(text)))


def with_array_elements(df: DataFrame, name: str, text: Column) -> DataFrame:
    """Add a column of a JSON array's elements, each as JSON text, or null if not an array."""
    wrapped_strings = _wrap_strings_in_arrays(text)
    wrapped = F.when(
        text.rlike(_FLOAT_PREFILTER), _wrap_floats(wrapped_strings)
    ).otherwise(wrapped_strings)
    parsed = _parse_strict(wrapped, "array<string>")
    elements = F.transform(
        parsed, lambda element: F.coalesce(_unwrap_values(element), F.lit("null"))
    )
    starts_with_bracket = text.rlike(r"\A\s*+\[")
    fallback_text = F.when(
        F.col(name).isNull() & starts_with_bracket, _null_unless_oversized(text)
    )
    parsed_df = with_computed_column(df, name, F.when(starts_with_bracket, elements))
    return with_computed_column(
        parsed_df, name, F.coalesce(name, vast_json.elements(fallback_text))
    )
