"""Keeping the optimizer from computing a costly expression more than once per row."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def with_computed_column(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Like ``withColumn``, but later filters and lambdas read the result instead of inlining it.

    Filters on the other columns still reach the scan.
    """
    return rows.withColumn(name, F.explode(F.array(value)))
