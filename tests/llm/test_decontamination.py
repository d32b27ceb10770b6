"""Test that winnowing finds the same matches as a brute-force comparison of all windows."""

import random
import re

import duckdb
import pytest

from axleyard.llm.decontamination import drop_contaminated, find_contamination
from axleyard.llm.decontamination_sql import CONTAMINATION_REPORT_SQL
from axleyard.llm.queries import contamination_report
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_DOCS,
    documents,
    prose,
    table,
    add_conflicting_columns,
)


def tokenize(text):
    lowered = (text or "").encode().lower().decode()
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered))


def brute_force_contamination(docs, items, window_size):
    item_ids_by_window = {}
    for item_id, words in ((item_id, tokenize(text)) for item_id, text in items):
        for start in range(max(1, len(words) - window_size + 1) if words else 0):
            item_ids_by_window.setdefault(
                words[start : start + window_size], set()
            ).add(item_id)
    for doc_id, words in ((doc_id, tokenize(text)) for doc_id, text in set(docs)):
        matched_positions, matched_item_ids = set(), set()
        for length in set(map(len, item_ids_by_window)):
            for start in range(len(words) - length + 1):
                if item_ids := item_ids_by_window.get(words[start : start + length]):
                    matched_positions.update(range(start, start + length))
                    matched_item_ids |= item_ids
        yield doc_id, len(words), len(matched_positions), sorted(
            matched_positions
        ), sorted(matched_item_ids - {None})


def assert_matches_brute_force(spark, docs, items, window_size=10, ngram_size=5):
    conflicting_columns = "words start document window fingerprint row"
    corpus_df = documents(spark, docs, conflicting_columns)
    benchmark_df = add_conflicting_columns(
        table(spark, "benchmark", items), conflicting_columns
    )
    report_df = find_contamination(corpus_df, benchmark_df, window_size, ngram_size)
    actual = [
        (
            r.doc_id,
            r.n_words,
            r.n_hit,
            [n for s in r.hit_spans for n in range(*s)],
            r.item_ids,
        )
        for r in report_df.collect()
    ]
    assert_same_rows(actual, brute_force_contamination(docs, items, window_size))
    return drop_contaminated(corpus_df, report_df)


def test_sample_report_matches_reference_sql(spark, sample):
    with duckdb.connect() as conn:
        for table_name in ("documents", "benchmark"):
            conn.execute(
                f"CREATE VIEW {table_name} AS FROM '{sample}/{table_name}.parquet'"
            )
        expected = conn.execute(CONTAMINATION_REPORT_SQL).fetchall()
    assert any(row[-1] for row in expected)
    assert_same_rows(contamination_report(spark, sample), expected)


@pytest.mark.parametrize("window, gram, shortest", [(10, 5, 10), (7, 3, 2)])
def test_small_vocabulary_with_hash_ties_matches_brute_force(
    spark, as_if_large, window, gram, shortest
):
    rng = random.Random(window)

    def generate_text(length):
        return " ".join(rng.choices("aaabbc", k=length))

    docs = [(n, generate_text(n % 60)) for n in range(240)] + [(999, "a " * 50)]
    items = [(n, generate_text(shortest + n)) for n in range(25)] + [
        (99, "A, " * window)
    ]
    assert_matches_brute_force(spark, docs, items, window, gram)


def test_decontamination_handles_edge_cases(spark):
    passage = prose("passage", 10)
    items = [(1, None), (2, "?!"), (3, LONG_TEXT[-200:]), (None, prose("no id"))]
    items += [(4, "école İ ß 東京 🚗"), (10, passage), (9, passage), (9, passage)]
    docs = [*EDGE_CASE_DOCS, (1, passage.upper()), (2, passage.split(None, 1)[1])]
    decontaminated_df = assert_matches_brute_force(spark, docs, items)
    expected_docs = [
        row for row in docs if row[0] not in (1, 9004) and row[1] != prose("no id")
    ]
    assert_same_rows(
        decontaminated_df.select("doc_id", "text", "row"),
        [(*row, "extra") for row in expected_docs],
    )


def test_empty_tables(spark, empty_corpus):
    assert contamination_report(spark, empty_corpus).collect() == []
    assert_matches_brute_force(spark, [(1, prose(1))], [])
