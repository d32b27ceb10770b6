"""Rows packed into arrays of cells, so tables with different schemas can share a DataFrame."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from axleyard.functions.text import quoted


def find_column_indices(
    target_names: Column | str, column_names: Column | str
) -> Column:
    """Return the zero-based index of each target name in ``column_names``, or -1 if absent."""
    return F.transform(
        target_names, lambda name: F.array_position(column_names, name).cast("int") - 1
    )


def get_cells_at(cells: Column | str, indices: Column | str) -> Column:
    """Return the cells at the given indices, with null for an out-of-range index."""
    return F.transform(indices, lambda index: F.get(cells, index))


def unpack_cells(df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Unpack the ``cells`` array into one string column per name."""
    cells = F.col("cells")
    return df.select(
        [F.get(cells, index).alias(name) for index, name in enumerate(column_names)]
    )


def pack_cells(df: DataFrame) -> DataFrame:
    """Cast all columns to string and pack them into a single ``cells`` array."""
    if any(data_type != "string" for _, data_type in df.dtypes):
        df = df.select([F.col(quoted(name)).cast("string") for name in df.columns])
    return df.selectExpr("array(*) AS cells")


def text_bytes(cells: Column | str) -> Column:
    """Return the total size of a row's non-null cells in UTF-8 bytes."""
    return F.octet_length(F.concat_ws("", cells)).cast("bigint")


def select_by_name(df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Select columns by case-insensitive name, filling missing columns with null strings."""
    columns_by_upper_name = {name.upper(): name for name in df.columns}

    def resolve_column(name: str) -> Column:
        source_name = columns_by_upper_name.get(name.upper())
        return (
            F.lit(None).cast("string")
            if source_name is None
            else F.col(quoted(source_name))
        )

    return df.select(*map(resolve_column, column_names)).toDF(*column_names)
