"""SimHash grouping with buckets and bit slices must match brute-force pairwise comparison."""

import random
import re

import numpy as np
import pytest
import xxhash

from axleyard.llm.bit_slices import find_pairs_within_radius
from axleyard.llm.queries import near_duplicate_components
from axleyard.llm.simhash import (
    drop_near_duplicates,
    group_fingerprints,
    near_duplicates,
)
from axleyard.scaling.sizing import metadata_frame
from tests.helpers import assert_same_rows, read_rows, settings
from tests.llm.corpus import EDGE_CASE_DOCS, documents, prose


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = (
        [words[n : n + 3] for n in range(max(1, len(words) - 2))] if words else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles], "u8"
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def pairwise_hamming_distances(fingerprints):
    fingerprints = np.array(fingerprints, np.uint64)
    return np.bitwise_count(fingerprints[:, None] ^ fingerprints)


def find_connected_components(fingerprints, radius):
    adjacency = pairwise_hamming_distances(fingerprints) <= radius
    labels = np.arange(len(fingerprints))
    while (
        (new_labels := np.where(adjacency, labels, len(fingerprints)).min(axis=1))
        != labels
    ).any():
        labels = new_labels
    return labels


def generate_similar_fingerprints(count, bits, seed):
    """Generate fingerprints by flipping up to four of the given bits in an earlier fingerprint."""
    rng = random.Random(seed)
    fingerprints = [rng.getrandbits(64)]
    while len(fingerprints) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(bits, rng.randint(0, 4)))
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    return fingerprints


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7])
def test_bit_slices_find_pairs_within_radius_per_bucket(radius):
    fingerprints = generate_similar_fingerprints(3000, range(64), radius)
    bucket_sizes = [1, 2, 61, 64, 130, 1, 2741]
    bucket_ends = np.repeat(np.cumsum(bucket_sizes), bucket_sizes)
    actual = np.hstack(
        list(
            find_pairs_within_radius(
                np.array(fingerprints, np.uint64), bucket_ends, radius
            )
        )
    )
    expected = np.triu(
        (pairwise_hamming_distances(fingerprints) <= radius)
        & (bucket_ends[:, None] == bucket_ends),
        1,
    )
    assert sorted(actual.T.tolist()) == np.argwhere(expected).tolist()


def test_sample_components_match_brute_force(spark, sample):
    docs = sorted(read_rows(sample, "documents"), key=lambda doc: doc["doc_id"])
    fingerprints = [reference_simhash(doc["text"]) for doc in docs]
    expected = [
        (doc["doc_id"], f"{fingerprint:016x}", docs[root_index]["doc_id"])
        for doc, fingerprint, root_index in zip(
            docs, fingerprints, find_connected_components(fingerprints, 2)
        )
    ]
    assert_same_rows(near_duplicate_components(spark, sample), expected)


def test_splitting_oversized_buckets_preserves_components(spark, as_if_large):
    fingerprints = (
        generate_similar_fingerprints(500, range(64), 0)
        + generate_similar_fingerprints(200, range(54, 64), 1)
        + [7] * 300
    )
    signed_fingerprints = np.array(fingerprints, np.uint64).astype(np.int64).tolist()
    fingerprints_df = metadata_frame(
        spark, enumerate(signed_fingerprints), "n int, fingerprint bigint"
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        groups = [
            row.component
            for row in sorted(group_fingerprints(fingerprints_df, 2, 100).collect())
        ]
    assert [groups.index(group) for group in groups] == find_connected_components(
        fingerprints, 2
    ).tolist()


def test_deduplication_handles_edge_cases(spark):
    duplicates = [
        (5, prose(5)),
        (3, prose(5).upper()),
        (None, prose(5)),
        (4, "Two words"),
    ]
    docs_df = documents(
        spark, EDGE_CASE_DOCS + duplicates, "fingerprint component document row leader"
    )
    component_ids = {9002: 9001, 9003: 9001}
    expected = [
        (
            doc_id,
            reference_simhash(text),
            3 if text == prose(5) else component_ids.get(doc_id, doc_id),
        )
        for doc_id, text in EDGE_CASE_DOCS + duplicates
    ]
    actual = near_duplicates(docs_df).collect()
    assert_same_rows(
        [(r.doc_id, r.fingerprint % 2**64, r.component_id) for r in actual], expected
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id"),
        zip([3, 4, 9001, 9004, 9005, 9006, None, None]),
    )


def test_empty_input_returns_no_rows(spark, empty_corpus):
    assert near_duplicate_components(spark, empty_corpus).collect() == []
