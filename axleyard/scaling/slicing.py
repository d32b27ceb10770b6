"""Partitioning for multi-way joins in which a key is skewed on several sides.

Salting handles skew on one side of a join. With skew on several, the key's output is their
Cartesian product. Each side is therefore split into parts, and every combination of one part per
side forms a *slice* that one task can join (the Shares scheme of Afrati and Ullman, 2010).
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from axleyard.scaling.sizing import metadata_frame


def compute_split_factors(row_counts: Sequence[int], num_slices: int) -> list[int]:
    """Return each side's split factor for about ``num_slices`` slices, splitting largest first."""
    factors = [1] * len(row_counts)
    for side in sorted(
        range(len(row_counts)), key=row_counts.__getitem__, reverse=True
    ):
        factors[side] = max(1, min(row_counts[side], num_slices))
        num_slices = math.ceil(num_slices / factors[side])
    return factors


def with_slices(
    df: DataFrame, key: str, factors_by_key: Mapping[str, Sequence[int]], side: int
) -> DataFrame:
    """Assign each row to a part of its side and replicate it to every ``slice`` using that part.

    Slices are numbered in mixed radix, so each combination of rows is joined in exactly one slice.
    Unlisted keys use only slice 0. Rows are assigned round-robin, which also distributes exact
    duplicates, and are sorted first so the assignment is deterministic across task retries.
    """
    layouts = [
        (
            value,
            factors[side],
            math.prod(factors[:side]),
            math.prod(factors) // factors[side],
        )
        for value, factors in factors_by_key.items()
    ]
    schema = f"{key} string, parts int, stride int, copies int"
    layout_df = metadata_frame(df.sparkSession, layouts, schema)
    joined = df.join(F.broadcast(layout_df), key, "left").fillna(
        1, ["parts", "stride", "copies"]
    )
    if any(factors[side] > 1 for factors in factors_by_key.values()):
        joined = joined.sortWithinPartitions(*df.columns)
    part = F.pmod(
        F.monotonically_increasing_id() + F.hash(F.spark_partition_id()), F.col("parts")
    )
    replicas = joined.withColumn("part", part).selectExpr(
        "*", "explode(sequence(0, copies - 1)) n"
    )
    return replicas.selectExpr(
        *df.columns, "((n DIV stride) * parts + part) * stride + n % stride AS slice"
    )
