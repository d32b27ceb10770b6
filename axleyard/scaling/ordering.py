"""Skew-resistant window operations that avoid sending all rows of a hot key to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from axleyard.scaling.scratch import ScratchSpace


def first_per_key(
    df: DataFrame, keys: Sequence[Column | str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key; Spark applies the limit per partition before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).where("_place = 1").drop("_place")


def _prefix_sum(amount: Column | str, keys: Sequence[str], order_by: str) -> Column:
    window = (
        Window.partitionBy(*keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum(amount).over(window), F.lit(0))


def with_prefix_sum(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    amount: Column,
    block_bits: int = 16,
) -> DataFrame:
    """Add ``total_before``, the exclusive prefix sum of ``amount`` per key in position order.

    ``position_col`` must hold integers that are unique within each key. Sums are computed within
    blocks of ``2 ** block_bits`` positions, then offset by the totals of the preceding blocks.
    """
    block_key = [*keys, "_block"]
    blocks_df = df.withColumn("_block", F.shiftright(position_col, block_bits))
    totals = blocks_df.groupBy(*block_key).agg(F.sum(amount).alias("_total"))
    offsets = totals.select(
        *block_key, _prefix_sum("_total", keys, "_block").alias("_offset")
    )
    total = F.col("_offset") + _prefix_sum(amount, block_key, position_col)
    joined = blocks_df.join(offsets, block_key)
    return joined.withColumn("total_before", total).drop("_block", "_offset")


def with_previous_row(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], scratch: ScratchSpace
) -> DataFrame:
    """Add ``previous``, a struct of the key's preceding row, or null for its first row.

    ``keys`` must not be null. Rows are range-partitioned and materialized to keep the partition
    boundaries stable. A key's first row in each range uses its last row from the previous range.
    """
    ranged = df.repartitionByRange(*keys, *order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    ranged = scratch.store(ranged)
    range_key = [*keys, "_range"]
    row_struct = F.struct(
        *order_by, *(col for col in df.columns if col not in (*keys, *order_by))
    )
    last_rows = ranged.groupBy(*range_key).agg(F.max(row_struct).alias("_last"))
    lag_across_ranges = F.lag("_last").over(Window.partitionBy(*keys).orderBy("_range"))
    boundary_rows = last_rows.select(*range_key, lag_across_ranges.alias("_carried"))
    lag_within_range = F.lag(row_struct).over(
        Window.partitionBy(*range_key).orderBy(*order_by)
    )
    return ranged.join(boundary_rows, range_key).select(
        *df.columns, F.coalesce(lag_within_range, "_carried").alias("previous")
    )
