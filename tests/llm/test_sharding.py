"""Shards must be balanced and complete regardless of document sizes and duplicates."""

import zlib
from collections import defaultdict

from axleyard.llm.queries import shard_assignments
from axleyard.llm.sharding import (
    assign_shards,
    plan_shards,
    with_key_and_size,
    write_shards,
)
from tests.helpers import assert_same_rows, read_rows
from tests.llm.corpus import EDGE_CASE_DOCS, documents, prose


def get_shard_sizes(rows):
    """Return each shard's size in bytes, asserting that its slots are contiguous from 0."""
    rows_by_shard = defaultdict(list)
    for row in rows:
        rows_by_shard[row.shard].append(row)
    for shard_rows in rows_by_shard.values():
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
    return {
        shard: sum(row["size"] for row in shard_rows)
        for shard, shard_rows in rows_by_shard.items()
    }


def test_sample_shards_are_balanced_and_duplicates_are_colocated(spark, sample):
    rows = shard_assignments(spark, sample).collect()
    texts = {
        doc["doc_id"]: doc["text"].encode() for doc in read_rows(sample, "documents")
    }
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes")
        for doc_id, text in texts.items()
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    sizes = get_shard_sizes(rows)
    assert sorted(sizes) == list(range(8)) and max(sizes.values()) < 1.1 * min(
        sizes.values()
    )
    assert len({(texts[row.doc_id], row.shard) for row in rows}) == len(
        set(texts.values())
    )


def test_skewed_key_is_split_consistently_regardless_of_partitioning(spark):
    docs_df = documents(spark, [(n, prose(n if n % 3 else 0, 8)) for n in range(9000)])
    keyed_df = with_key_and_size(docs_df)
    results = [
        assign_shards(df, plan_shards(df, 5)).collect()
        for df in (keyed_df, keyed_df.repartition(7))
    ]
    sizes = get_shard_sizes(results[0])
    assert len(sizes) == 5 and max(sizes.values()) < 1.04 * min(sizes.values())
    assert_same_rows(*results)


def test_writes_all_edge_case_rows_with_more_shards_than_rows(spark, tmp_path):
    docs_df = documents(spark, EDGE_CASE_DOCS, "key size row range")
    write_shards(docs_df, f"{tmp_path}/shards", 20)
    written_df = spark.read.parquet(f"{tmp_path}/shards")
    assert_same_rows(written_df.select(docs_df.columns), docs_df)
    assert set(get_shard_sizes(with_key_and_size(written_df).collect())) <= set(
        range(20)
    )


def test_empty_input_returns_no_rows(spark, empty_corpus):
    assert shard_assignments(spark, empty_corpus).collect() == []
