"""Near-duplicate detection by SimHash (Charikar, 2002), with bit-sliced comparison.

Two fingerprints within Hamming distance r match on at least one of any r + 1 disjoint sets of bits.
Distinct fingerprints are therefore bucketed by each such set and compared within buckets. Oversized
buckets are split the same way on their remaining bits, which preserves every matching pair.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from axleyard.llm.batches import map_slices
from axleyard.llm.bit_slices import find_component_roots
from axleyard.llm.expressions import long_array_literal
from axleyard.llm.tables import document_key, null_to_empty
from axleyard.scaling.graphs import connected_components
from axleyard.scaling.joins import lookup_join, union_all
from axleyard.scaling.ordering import first_per_key
from axleyard.scaling.scratch import ScratchSpace, materialize
from axleyard.scaling.sizing import metadata_frame, spread

SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15
# A bucket holds the fingerprints that have the same bits under a mask.
_BUCKET_KEY = ["mask", "bits"]


def _simhash(text: bytes, shingle_words: int) -> int:
    # bytes.lower() and bytes.split() only recognise ASCII letters and ASCII whitespace.
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while digests := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        num_shingles += len(bits)
    return int.from_bytes(np.packbits(2 * bit_counts > num_shingles), signed=True)


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a 64-bit SimHash: the bits set in over half of the word shingles' XXH64 hashes.

    ASCII letters are lowercased and words are split on ASCII whitespace. Text with fewer than
    ``shingle_words`` words forms one shingle. Null text or text with no words has fingerprint 0.
    """

    def hash_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text, shingle_words) for text in texts.to_pylist()], pa.int64()
        )

    return map_slices(hash_texts, null_to_empty(text).cast("binary"), "bigint")


def _refine_mask(mask: int, radius: int) -> list[int]:
    """Extend ``mask`` with each of ``radius + 1`` disjoint sets of unset bits, as signed longs."""
    unset_bits = [
        bit for bit in (*(1 << n for n in range(63)), -1 << 63) if not mask & bit
    ]
    return [
        mask | sum(unset_bits[offset :: radius + 1]) for offset in range(radius + 1)
    ]


def _explode_to_buckets(members: DataFrame, masks: Column) -> DataFrame:
    """Explode each fingerprint into one row per mask in the ``masks`` array."""
    exploded = members.select(F.explode(masks).alias("mask"), "fingerprint")
    return exploded.selectExpr("mask", "mask & fingerprint AS bits", "fingerprint")


def _split_buckets(members: DataFrame, masks: list[int], radius: int) -> DataFrame:
    refinements = [(mask, _refine_mask(mask, radius)) for mask in masks]
    mask_lookup = metadata_frame(
        members.sparkSession, refinements, "mask bigint, finer array<bigint>"
    )
    return _explode_to_buckets(
        lookup_join(members, mask_lookup, ["mask"]), F.col("finer")
    )


def _build_buckets(
    fingerprints: DataFrame, radius: int, bucket_size: int, scratch: ScratchSpace
) -> DataFrame:
    """Build size-limited buckets so that any two distinct fingerprints within ``radius`` share one."""
    # A bucket above this size has an unmasked bit for each refined mask, so splitting terminates.
    max_size = max(bucket_size, 1 << radius)
    members = _explode_to_buckets(
        fingerprints, long_array_literal(_refine_mask(0, radius))
    )
    final_buckets = []
    while True:
        sizes = members.groupBy(*_BUCKET_KEY).count()
        oversized_keys = scratch.store(
            sizes.where(F.col("count") > max_size).drop("count")
        )
        masks = [row.mask for row in oversized_keys.select("mask").distinct().collect()]
        if not masks:
            return union_all([*final_buckets, members])
        final_buckets.append(
            lookup_join(members, oversized_keys, _BUCKET_KEY, "left_anti")
        )
        oversized_buckets = scratch.store(
            lookup_join(members, oversized_keys, _BUCKET_KEY, "left_semi")
        )
        members = _split_buckets(oversized_buckets, masks, radius)


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch sorted (mask, bits, fingerprint) rows so that no bucket spans two batches."""
    pending = np.empty((0, 3), np.int64)
    for batch in batches:
        rows = np.vstack([pending, np.column_stack(batch.columns)])
        in_last_bucket = (rows[:, :2] == rows[-1, :2]).all(axis=1)
        yield rows[~in_last_bucket]
        pending = rows[in_last_bucket]
    yield pending


def _link_within_buckets(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Emit an edge between each fingerprint and its component root in the bucket, not all pairs."""
    for rows in filter(len, _rebatch_by_bucket(batches)):
        bucket_ends = np.append(
            np.flatnonzero((rows[1:, :2] != rows[:-1, :2]).any(axis=1)) + 1, len(rows)
        )
        fingerprints = rows[:, 2]
        row_bucket_ends = np.repeat(bucket_ends, np.diff(bucket_ends, prepend=0))
        roots = fingerprints[
            find_component_roots(
                fingerprints.astype(np.uint64), row_bucket_ends, radius
            )
        ]
        is_non_root = roots != fingerprints
        yield pa.record_batch({"a": roots[is_non_root], "b": fingerprints[is_non_root]})


def group_fingerprints(
    fingerprints: DataFrame, radius: int = 2, bucket_size: int = 4096
) -> DataFrame:
    """Add ``component``, the representative of each ``fingerprint``'s connected component.

    Fingerprints are linked if their Hamming distance is at most ``radius``. ``bucket_size`` only
    affects how the work is distributed.
    """
    if not 0 <= radius < 16:
        raise ValueError("the radius must be from 0 to 15")
    with ScratchSpace(fingerprints.sparkSession) as scratch:
        fingerprints = scratch.store(fingerprints)
        distinct = scratch.store(fingerprints.select("fingerprint").distinct())
        buckets = _build_buckets(distinct, radius, bucket_size, scratch).select(
            *_BUCKET_KEY, "fingerprint"
        )
        sorted_buckets = buckets.repartition(*_BUCKET_KEY).sortWithinPartitions(
            *buckets.columns
        )
        edges = sorted_buckets.mapInArrow(
            partial(_link_within_buckets, radius=radius), "a bigint, b bigint"
        )
        components = connected_components(edges, scratch).selectExpr(
            "node AS fingerprint", "leader"
        )
        packed = fingerprints.select("fingerprint", F.struct("*").alias("row"))
        row = F.col("row").withField("component", F.coalesce("leader", "fingerprint"))
        with_component = lookup_join(
            packed, components, ["fingerprint"], "left"
        ).select(row.alias("row"))
        return materialize(with_component.select("row.*"), "components")


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id``, the minimum id in the component.

    Texts with no words all have fingerprint 0 and count as duplicates of each other. Every row is
    returned, including duplicate rows. Rows with a null id are matched as usual, and
    ``component_id`` is null only if every id in the component is null. Other columns are ignored,
    and empty input gives empty output.
    """
    texts = spread(docs.select("doc_id", "text"))
    fingerprints = texts.select(
        "doc_id", simhash("text", shingle_words).alias("fingerprint")
    )
    grouped = group_fingerprints(fingerprints, radius)
    component_ids = grouped.groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    return lookup_join(grouped, component_ids, ["component"]).drop("component")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Keep exactly one row, with all its columns, per component found by ``near_duplicates``.

    The row with the minimum ``doc_id`` is kept, with nulls ordered last.
    """
    texts = spread(docs.select("doc_id", "text"))
    key = document_key().alias("document")
    fingerprints = texts.select(
        key, simhash("text", shingle_words).alias("fingerprint")
    )
    sort_order = [F.asc_nulls_last("document.doc_id"), "document.text_hash"]
    representatives = first_per_key(
        group_fingerprints(fingerprints, radius), ["component"], sort_order
    )
    packed = docs.select(key, F.struct("*").alias("row"))
    tiebreaker = F.to_json(F.col("row").dropFields("text"))
    deduplicated = first_per_key(packed, ["document"], [tiebreaker])
    # An inner join reuses the window's partitioning; a semi join would be pushed below the window.
    return deduplicated.join(representatives.select("document"), "document").select(
        "row.*"
    )
