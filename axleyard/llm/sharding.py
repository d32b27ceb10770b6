"""Size-balanced sharding by range partitioning on sampled boundaries (splitters).

Keys are sampled in proportion to record size, and the sample's quantiles split the key space into
many small ranges. The ranges are then measured exactly, and oversized ones are resampled and split
again. A shard consists of consecutive ranges, so no task has to hold or sort a whole shard.
"""

from dataclasses import dataclass
from itertools import count

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from axleyard.llm.batches import lengths_to_offsets
from axleyard.llm.expressions import long_array_literal, find_range_index
from axleyard.llm.sampling import deterministic_uniform
from axleyard.llm.tables import null_to_empty
from axleyard.scaling.scratch import ScratchSpace
from axleyard.scaling.sizing import shuffle_partitions

_RANGES_PER_SHARD = 256
_RANGES_PER_PARTITION = 4
_SAMPLES_PER_RANGE = 16
# A range is oversized if it exceeds this multiple of its target size.
_OVERSIZED_RANGE_FACTOR = 2
# Keys that differ only in this many low bits form a group.
_MEMBER_BITS = 24


def with_key_and_size(docs: DataFrame) -> DataFrame:
    """Add or replace ``key`` and ``size`` (the text's UTF-8 bytes plus one for a separator).

    The key sorts documents pseudo-randomly while keeping identical texts adjacent as a group. Null
    text is treated as an empty string.
    """
    group_bits = F.shiftleft(F.xxhash64(null_to_empty("text")), _MEMBER_BITS)
    member_bits = F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - _MEMBER_BITS)
    size = F.octet_length(null_to_empty("text")).cast("long") + 1
    return docs.withColumns({"key": group_bits.bitwiseOR(member_bits), "size": size})


@dataclass(frozen=True)
class ShardPlan:
    """Range boundaries, with each range's shard and its first slot in that shard."""

    splitters: np.ndarray
    shards: np.ndarray
    first_slots: np.ndarray


def _compute_range_stats(
    records: DataFrame, splitters: np.ndarray
) -> dict[str, np.ndarray]:
    """Return ``rows``, ``bytes``, ``lowest`` and ``highest`` key per non-empty range, in order."""
    stats = records.groupBy(
        find_range_index(F.col("key"), splitters).alias("range")
    ).agg(
        F.count("*").alias("rows"),
        F.sum("size").alias("bytes"),
        F.min("key").alias("lowest"),
        F.max("key").alias("highest"),
    )
    table = stats.toArrow().sort_by("range")
    return {name: table[name].to_numpy() for name in table.column_names}


def _sample_range_boundaries(
    records: DataFrame, target_bytes: float, seed: int
) -> np.ndarray:
    """Sample keys about ``target_bytes`` apart, weighting each by at least ``bytes_per_sample``."""
    bytes_per_sample = target_bytes / _SAMPLES_PER_RANGE
    key_sizes = records.groupBy("key").agg(F.sum("size").alias("size"))
    sampled_keys = key_sizes.where(
        deterministic_uniform("key", F.lit(seed)) * bytes_per_sample < F.col("size")
    )
    sample = sampled_keys.toArrow().sort_by("key")
    quantiles = (
        np.cumsum(np.maximum(sample["size"].to_numpy(), bytes_per_sample))
        // target_bytes
    )
    return sample["key"].to_numpy()[np.diff(quantiles, prepend=0) > 0]


def _assign_ranges_to_shards(
    ranges: dict[str, np.ndarray], num_shards: int, group_tolerance: float
) -> ShardPlan:
    """End each shard at the range boundary nearest its target, penalising any that split a group."""
    byte_offsets = lengths_to_offsets(ranges["bytes"])
    row_offsets = lengths_to_offsets(ranges["rows"])
    positions = byte_offsets * (num_shards / byte_offsets[-1])
    splits_group = (
        ranges["highest"][:-1] >> _MEMBER_BITS == ranges["lowest"][1:] >> _MEMBER_BITS
    )
    # Shards can't be balanced more finely than the largest range, so add its size to the tolerance.
    tolerance = group_tolerance + np.diff(positions).max()
    penalty = tolerance * np.concatenate([[False], splits_group, [False]])
    shard_starts = [0]
    for shard in range(1, num_shards):
        low, high = np.searchsorted(positions, [shard - 1, shard + 1])
        candidates = np.arange(
            max(shard_starts[-1], low - 1), min(high + 1, len(positions))
        )
        shard_starts.append(
            candidates[
                np.argmin(np.abs(positions[candidates] - shard) + penalty[candidates])
            ]
        )
    range_to_shard = (
        np.searchsorted(shard_starts, np.arange(len(ranges["rows"])), "right") - 1
    )
    first_slots = row_offsets[:-1] - row_offsets[shard_starts][range_to_shard]
    return ShardPlan(ranges["lowest"][1:], range_to_shard, first_slots)


def plan_shards(
    records: DataFrame, num_shards: int, group_tolerance: float = 0.01
) -> ShardPlan:
    """Plan shards for records with a 64-bit ``key`` and a positive ``size``, both non-null.

    A group of identical texts stays in one shard if that moves the shard boundary by at most
    ``group_tolerance`` (a fraction of a shard) plus one range. Records with the same key, such as
    duplicate rows, always stay together.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    spark = records.sparkSession
    num_ranges = max(
        num_shards * _RANGES_PER_SHARD,
        shuffle_partitions(spark) * _RANGES_PER_PARTITION,
    )
    with ScratchSpace(spark) as scratch:
        records = scratch.store(records.select("key", "size"))
        splitters = np.array([], np.int64)
        for seed in count():
            ranges = _compute_range_stats(records, splitters)
            target_bytes = ranges["bytes"].sum() / num_ranges
            is_splittable = ranges["lowest"] < ranges["highest"]
            is_oversized = is_splittable & (
                ranges["bytes"] > _OVERSIZED_RANGE_FACTOR * target_bytes
            )
            if not is_oversized.any():
                break
            splitters = ranges["lowest"][1:]
            records_to_split = records.where(
                long_array_literal(is_oversized)[
                    find_range_index(F.col("key"), splitters)
                ]
                == 1
            )
            # Splitting off each oversized range's highest key guarantees progress for any sample.
            new_splitters = _sample_range_boundaries(
                records_to_split, target_bytes, seed
            )
            splitters = np.unique(
                np.concatenate(
                    [splitters, new_splitters, ranges["highest"][is_oversized]]
                )
            )
    if not len(ranges["rows"]):
        return ShardPlan(splitters, np.zeros(1, int), np.zeros(1, int))
    return _assign_ranges_to_shards(ranges, num_shards, group_tolerance)


def assign_shards(records: DataFrame, plan: ShardPlan) -> DataFrame:
    """Add or replace ``shard`` and ``slot``, a contiguous zero-based index within each shard.

    ``records`` must be the records used to build ``plan`` and must have a ``doc_id``. Every row gets
    its own slot, including duplicates and null ids. Other columns are preserved, and empty input
    gives empty output.
    """
    # ``shard`` holds the range index until the last step.
    with_range = records.withColumn(
        "shard", find_range_index(F.col("key"), plan.splitters)
    )
    row_number = F.row_number().over(
        Window.partitionBy("shard").orderBy("key", "doc_id", "size")
    )
    with_slot = with_range.withColumn(
        "slot", long_array_literal(plan.first_slots)[F.col("shard")] + row_number - 1
    )
    return with_slot.withColumn(
        "shard", long_array_literal(plan.shards)[F.col("shard")].cast("int")
    )


def write_shards(docs: DataFrame, folder: str, num_shards: int) -> None:
    """Write documents and their ``slot`` to a new folder as Parquet, partitioned by ``shard``."""
    records = with_key_and_size(
        docs.select("doc_id", "text", F.struct("*").alias("row"))
    )
    packed = records.drop("text")
    assigned = assign_shards(packed, plan_shards(packed, num_shards))
    row = (
        F.col("row").withField("shard", F.col("shard")).withField("slot", F.col("slot"))
    )
    # Range partitioning gives each task contiguous slots, so it writes few files.
    partitioned = (
        assigned.repartitionByRange("shard", "slot")
        .select(row.alias("row"))
        .select("row.*")
    )
    partitioned.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(folder)
