"""DataFrame size estimates for choosing join strategies and parallelism."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Spark doesn't split files below this size, regardless of the processing cost per row.
MIN_FILE_SPLIT_BYTES = 4 << 20
MIN_TASK_BYTES = 64 << 10
# Estimates reflect compressed file sizes. Above this size, also count rows before broadcasting.
UNCOUNTED_BYTES = 1 << 20
MAX_BROADCAST_ROWS = 2_000_000
HASH_JOIN_BYTES_PER_PARTITION = 1 << 20


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate: file sizes for scans, an overestimate after joins."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _broadcast_threshold(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the rows are within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    return estimated_bytes(df) <= _broadcast_threshold(df.sparkSession)


def can_broadcast_keys(keys_df: DataFrame) -> bool:
    """Check whether broadcasting is enabled and the row count allows it. Assumes narrow keys."""
    return _broadcast_threshold(keys_df.sparkSession) > 0 and has_few_rows(keys_df)


def has_few_rows(df: DataFrame) -> bool:
    """Check whether a DataFrame that passes ``fits_broadcast`` on disk is also small in memory."""
    return estimated_bytes(df) <= UNCOUNTED_BYTES or df.count() <= MAX_BROADCAST_ROWS


def metadata_frame(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a local relation with known size statistics from a short list, such as table names."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    return spark._jsparkSession.sessionState().conf().numShufflePartitions()


def hint_hash_join_if_small(lookup: DataFrame) -> DataFrame:
    """Hint a shuffle hash join on a lookup of distinct keys, to avoid sorting the larger side.

    The hash table can't spill to disk, so the hint is only added when each partition is small.
    """
    max_bytes = HASH_JOIN_BYTES_PER_PARTITION * shuffle_partitions(lookup.sparkSession)
    use_hash_join = not fits_broadcast(lookup) and estimated_bytes(lookup) <= max_bytes
    return lookup.hint("shuffle_hash") if use_hash_join else lookup


def task_count(df: DataFrame) -> int:
    """Return a size-based task count for expensive work, capped at the shuffle partition count."""
    tasks_by_size = estimated_bytes(df) // MIN_TASK_BYTES
    return max(1, min(tasks_by_size, shuffle_partitions(df.sparkSession)))


def spread(df: DataFrame, threshold_bytes: int | None = None) -> DataFrame:
    """Repartition a small scan before expensive per-row work; return a large one unchanged.

    By default, a scan is small if Spark would give it fewer splits than there are cores.
    """
    if df.isStreaming:
        return df
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimated_bytes(df)
    num_tasks = min(num_cores, size_bytes // MIN_TASK_BYTES)
    is_small = size_bytes < (threshold_bytes or num_cores * MIN_FILE_SPLIT_BYTES)
    return df.repartition(num_tasks) if is_small and num_tasks > 1 else df
