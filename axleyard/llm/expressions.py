"""Column expression helpers shared by several operators."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def long_array_literal(values: Sequence[int]) -> Column:
    """Build a constant ``array<bigint>`` from a single literal, regardless of its length."""
    return F.from_json(
        F.lit(json.dumps([int(value) for value in values])), "array<bigint>"
    )


def find_range_index(key: Column, split_points: Sequence[int]) -> Column:
    """Count the ascending split points ``<= key`` by binary search; return 0 for a null key."""
    bounds = long_array_literal(split_points)
    strides = long_array_literal(
        [1 << bit for bit in reversed(range(len(split_points).bit_length()))]
    )
    return F.aggregate(
        strides.cast("array<int>"),
        F.lit(0),
        lambda index, stride: index
        + F.when(F.get(bounds, index + stride - 1) <= key, stride).otherwise(0),
    )
