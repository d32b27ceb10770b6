"""The JSON functions match the standard library's decoder on valid and malformed input."""

import io
import json
import random

import pytest
from pyspark.sql import functions as F

from axleyard.functions import vast_json
from axleyard.functions.records import (
    extract_column_names,
    decode_objects,
    extract_record_columns,
)
from axleyard.functions.strict_json import (
    is_json_object,
    parse_json_entries,
    get_json_type,
    with_array_elements,
)
from axleyard.sources.blocks import extract_simple_elements, with_unparsed_texts
from axleyard.sources.unzip import SEPARATOR, split_array_into_blocks

JSON_TYPE_NAMES = {
    tuple: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    type(None): "null",
}
# Synthetic test data, including deliberately malformed JSON.
JSON_EDGE_CASES = [
    *[
        None,
        "",
        " \t\r\n",
        " ",
        "null",
        " null ",
        "nul",
        "true",
        "5",
        "1.50",
        '""',
        "{}",
        "[]",
    ],
    *[
        '{"a":1} x',
        '{"a":1}]',
        '{"a":1}}',
        '{"a":1},',
        '{"a":1}{"a":2}',
        '{"a":1},"b":2',
        "1 2",
    ],
    *[
        '{"a":1}}} ',
        '{"a":1},"":{"a":2}',
        '{"a":1}},"parts":{"":{"b":2}',
        "[1]]",
        "[1],[2]",
    ],
    *[
        "{'a':1}",
        "{a:1}",
        '{"a":1,}',
        "[1,]",
        "[,1]",
        '{"a":[1,,2],"b":1}',
        '{"a":{"b":},"c":1}',
    ],
    *[
        '{"a":NaN}',
        '{"a":-Infinity}',
        '{"a":01}',
        '{"a":1.}',
        '{"a":.5}',
        '{"a":+1}',
        "{1.5:2}",
    ],
    *[
        '{"a":1.5.3}',
        '{"a":01.5}',
        '{"a":"\\x","b":1}',
        '{"a":"line\nbreak"}',
        '﻿{"a":1}',
    ],
    *[
        '{"a":1/*note*/}',
        '"{\\"a\\":1}"',
        '[{"a":1},"{\\"a\\":1}","12",12,"true",null,"null",""]',
    ],
    *[
        '{"a":1,"A":2,"a":3}',
        '{"":0,"corrupt":1,"parts":2,"unused":[3]}',
        '["a":"b"]',
        '{"a"}',
    ],
    '{"big":12345678901234567890123,"long":0.12345678901234567890,"e":1e3,"f":12345678.25}',
    '{ "n" : { "p" : [ 1.50, "x" , -2E-7 ] } , "s" : " 1.50 \\"2.5\\" \\\\" , "t" : 2.50 }',
    *[
        '{"a":-0,"b":[-0,-0.0,-1]}',
        '{"a":-01}',
        "[-0]",
        '{"a":"x[\\"axleyard-verbatim y","b":0.5}',
    ],
    '[{"\\u00e9\\/":["🚗\\u001f\\\\u001f\\n\\u007f\\u2028"]}]',
]


class RawJsonNumber(str):
    """The original text of a JSON number literal."""


def refuse(constant):
    raise ValueError(constant)


def decode(text):
    return json.loads(
        text,
        object_pairs_hook=tuple,
        parse_int=RawJsonNumber,
        parse_float=RawJsonNumber,
        parse_constant=refuse,
    )


def expected_kind(text):
    if text is None or not text.strip(" \t\r\n"):
        return "missing"
    try:
        return JSON_TYPE_NAMES.get(type(decode(text)), "number")
    except ValueError:
        return "malformed"


def random_json(rng, depth=0):
    space = rng.choice(["", "", " ", "\n\t"])
    type_selector = rng.random() + depth * 0.3
    if type_selector < 0.5:
        keys = rng.choices(
            ['"a"', '"A"', '"b\\u00e9"', '"1.5"', '""'], k=rng.randrange(4)
        )
        pairs = [f"{key}{space}:{space}{random_json(rng, depth + 1)}" for key in keys]
        return "{" + f",{space}".join(pairs) + "}"
    if type_selector < 0.9:
        items = [random_json(rng, depth + 1) for _ in range(rng.randrange(4))]
        return f"[{space}" + f"{space},".join(items) + "]"
    strings = ['""', '"é, ]"', '"\\\\"', '"\\":"', '"{\\"a\\":1.0}"', '"3e4"']
    return rng.choice([*strings, "0", "-12", "2.50", "1E+9", "true", "false", "null"])


def damaged(rng, text):
    position = rng.randrange(len(text) + 1)
    return (
        text[:position]
        + rng.choice(["", *'"\\,:[]{}.e-0 '])
        + text[position + rng.randrange(2) :]
    )


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(7)
    valid_texts = [random_json(rng) for _ in range(1500)]
    return [
        *JSON_EDGE_CASES,
        *valid_texts,
        *(damaged(rng, text) for text in valid_texts * 4),
    ]


@pytest.fixture(scope="module")
def results(spark, texts):
    text = F.col("text")
    texts_df = spark.createDataFrame([(item,) for item in texts], "text string")
    return (
        with_array_elements(texts_df, "elements", text)
        .select(
            text,
            get_json_type(text).alias("kind"),
            is_json_object(text).alias("is_object"),
            F.map_entries(parse_json_entries(text)).alias("entries"),
            "elements",
            vast_json.is_valid_json(text).alias("vast_is_value"),
            F.map_entries(vast_json.entries(text)).alias("vast_entries"),
            vast_json.elements(text).alias("vast_elements"),
        )
        .collect()
    )


def test_json_types_match_stdlib(results):
    for row in results:
        assert row.kind == expected_kind(row.text), row.text
        assert row.is_object == (row.kind == "object"), row.text
        assert (row.entries is not None) == (row.kind == "object"), row.text
        assert (row.elements is not None) == (row.kind == "array"), row.text


def test_entries_preserve_order_duplicate_keys_and_number_literals(results):
    for row in (row for row in results if row.entries is not None):
        for (key, value), entry in zip(decode(row.text), row.entries, strict=True):
            is_verbatim = value is None or isinstance(value, str)
            assert entry.key == key, row.text
            assert (
                entry.value if is_verbatim else decode(entry.value)
            ) == value, row.text


def test_elements_preserve_values_and_types(results):
    for row in (row for row in results if row.elements is not None):
        actual = [decode(element) for element in row.elements]
        assert actual == decode(row.text), row.text
        assert list(map(type, actual)) == list(map(type, decode(row.text))), row.text


def test_large_json_decoder_matches_default_decoder(results):
    for row in results:
        assert bool(row.vast_is_value) == (
            row.kind not in ("missing", "malformed")
        ), row.text
        assert (row.vast_entries, row.vast_elements) == (
            row.entries,
            row.elements,
        ), row.text


@pytest.mark.parametrize("block_bytes", [1, 9, 1000])
def test_array_is_valid_iff_split_elements_are_valid(texts, block_bytes):
    for text in [
        *filter(None, texts),
        "",
        "[ ]",
        "[ ,]",
        "[1, ]",
        f"[1{SEPARATOR}2]",
        "[\f1]",
    ]:
        blocks = [
            block
            for _, block in split_array_into_blocks(
                io.BytesIO(text.encode()), block_bytes
            )
        ]
        elements = [
            element
            for block in blocks
            if block
            for element in block.decode().split(SEPARATOR)
        ]
        all_elements_valid = {"missing", "malformed"}.isdisjoint(
            map(expected_kind, elements)
        )
        is_valid = blocks == [b""] or all(blocks) and all_elements_valid
        assert is_valid == (expected_kind(text) == "array"), text
        assert not is_valid or list(map(decode, elements)) == decode(text), text


def test_long_texts_are_decoded_without_truncation(spark):
    value = 'a "quoted" 1.5 \\ ' * 200_000
    body = json.dumps([{"n": 0.5, "text": value}, *["x", 1] * 50_000])
    files_df = spark.createDataFrame([(body,)], "body string")
    elements_df = with_array_elements(files_df, "elements", F.col("body"))
    row = elements_df.select(
        F.size("elements"), parse_json_entries(F.col("elements")[0])
    ).first()
    assert tuple(row) == (100_001, {"n": "0.5", "text": value})


def test_keys_are_case_insensitive_and_duplicates_use_last_value(spark):
    texts = [
        '{"Id":1,"name":"a","ID":2,"extra":0}',
        '{"NAME":null}',
        '{"id":{"x": [1]}}',
        "[]",
    ]
    records_df = spark.createDataFrame(
        [(text,) for text in texts], "record_text string"
    )
    result_df = decode_objects(records_df).select(
        *extract_record_columns(["id", "Name"]),
        extract_column_names(F.col("record_text")),
    )
    assert list(map(tuple, result_df.collect())) == [
        ("2", "a", ["ID", "NAME", "EXTRA"]),
        (None, None, ["NAME"]),
        ('{"x":[1]}', None, ["ID"]),
    ]


def test_simple_elements_bypass_parser_and_match_its_output(spark, texts):
    # Synthetic test data with JSON punctuation and null-like values inside strings.
    simple_texts = [
        '{ "a b" : null ,"A B":"null","":"", "{:,}" : " é:,} 🚗", "n":-0.5E+3,"t":true}'
    ] * 3
    rng = random.Random(11)
    inputs = [
        *simple_texts,
        *(damaged(rng, simple_texts[0]) for _ in range(2_000)),
        *filter(None, texts),
    ]
    rows = [
        (n, SEPARATOR.join(inputs[n : n + 99]).encode())
        for n in range(0, len(inputs), 99)
    ]
    edge_cases = [(-1, None), (-2, b""), (-3, b'{"a":1}\x1e{"a":"\xff"}')]
    blocks_df = spark.createDataFrame(
        edge_cases + rows, "first_element bigint, block binary"
    ).coalesce(2)
    extracted = dict(extract_simple_elements(blocks_df, [], as_text=True).collect())
    unparsed_by_block = dict(with_unparsed_texts(blocks_df).collect())
    assert [unparsed_by_block.pop(offset) for offset, _ in edge_cases] == [
        None,
        [],
        None,
    ]
    assert (
        unparsed_by_block[0][:3] == [simple_texts[0], None, None]
        and len(extracted) > 500
    )
    unparsed = [
        text
        for offset in sorted(unparsed_by_block)
        for text in unparsed_by_block[offset]
    ]
    assert {n for n, text in enumerate(unparsed) if text is None} == extracted.keys()
    assert [extracted.get(n, t) for n, t in enumerate(unparsed)] == [
        t.strip(" \t\r\n") for t in inputs
    ]
    parsed_df = decode_objects(
        spark.createDataFrame(list(extracted.items()), ["n", "record_text"])
    )
    records_df = extract_simple_elements(blocks_df, [], as_text=False)
    assert dict(records_df.collect()) == dict(parsed_df.select("n", "record").collect())
