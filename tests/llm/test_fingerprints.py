"""Sketch decoding must recover the exact symmetric difference of two versions' paragraphs."""

import pytest
from pyspark.sql import functions as F

from axleyard.llm import fingerprints
from axleyard.llm.queries import version_likeness
from axleyard.scaling.sizing import metadata_frame
from tests.helpers import assert_same_rows, get_physical_plan
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_DOCS,
    prose,
    sha256,
    add_conflicting_columns,
)

DOC_VERSIONS_SCHEMA = "doc_id bigint, text string, edited_text string, next_text string"


def get_unique_paragraphs(text):
    return {line.strip(" \t\r") for line in (text or "").split("\n")} - {""}


def likeness(left, right):
    union = get_unique_paragraphs(left) | get_unique_paragraphs(right)
    return (
        len(get_unique_paragraphs(left) & get_unique_paragraphs(right)) / len(union)
        if union
        else 1.0
    )


def test_sketch_comparison_recovers_changed_paragraphs_and_widens_only_when_needed(
    spark,
):
    lines = [f"paragraph {n}" for n in range(3000)]
    changes = [(0, 0), (1, 0), (0, 1), (3, 4), (20, 20), (700, 900), (1000, 0)]
    rows = [(lines[:1000], lines[removed : 1000 + added]) for removed, added in changes]
    versions_df = metadata_frame(spark, rows, "old array<string>, new array<string>")

    def diff_digests(left, right):
        return F.sort_array(
            F.transform(F.array_except(left, right), fingerprints.paragraph_digest)
        )

    old, new = (
        fingerprints.sketch_text(F.array_join(name, "\n")) for name in ("old", "new")
    )
    columns = (
        fingerprints.compare_sketches(old, new),
        diff_digests("old", "new"),
        diff_digests("new", "old"),
    )
    results = versions_df.select(*columns).collect()
    for (removed, added), (comparison, *digests) in zip(changes, results):
        assert [comparison.removed, comparison.added] == digests
        assert comparison.likeness == pytest.approx((1000 - removed) / (1000 + added))
    widths = [comparison.width for comparison, *_ in results]
    assert (
        widths[:3] == [fingerprints.BASE_WIDTH] * 3
        and widths[2] < widths[4] < widths[5]
    )


def test_jaccard_similarity_handles_edge_cases(spark):
    texts = [text for _, text in EDGE_CASE_DOCS] + ["a\r\n\n b\na", "b\na"]
    rows = [(n, text, text, texts[n - 1]) for n, text in enumerate(texts)]
    rows += [
        (None, prose(n, 10 * n), prose(n, 7 * n), LONG_TEXT[: 50 * n])
        for n in range(40)
    ] * 2
    versions_df = add_conflicting_columns(
        metadata_frame(spark, rows, DOC_VERSIONS_SCHEMA), "own next n_chars"
    )
    expected = [
        (
            n,
            len(text or ""),
            sha256(edited or ""),
            likeness(text, edited),
            likeness(text, next_text),
        )
        for n, text, edited, next_text in rows
    ]
    actual = version_likeness(versions_df).collect()
    assert_same_rows([row[:3] + row[5:] for row in actual], expected)
    for row in actual:
        assert (row.fingerprint == row.edited_fingerprint) == (row.near_edited == 1)


def test_empty_input_returns_no_rows_and_plan_has_no_python_udf_or_shuffle(
    spark, tmp_path
):
    result_df = version_likeness(
        spark.read.schema(DOC_VERSIONS_SCHEMA).parquet(str(tmp_path))
    )
    assert result_df.collect() == []
    assert not any(
        node in get_physical_plan(result_df) for node in ("Python", "Arrow", "Exchange")
    )
