"""Profile all-string tables together in one job: sizes, column statistics and inferred types."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from axleyard.datasets import LIVE
from axleyard.functions.cells import text_bytes
from axleyard.functions.text import fully_matches, parse_as
from axleyard.sources.stacked import COLUMN_KEY, TABLE_KEY, StackedTables

# Maximum number of digits guaranteed to fit in a bigint and a decimal, respectively.
_MAX_INTEGER_DIGITS = 18
_MAX_DECIMAL_PRECISION = 38
_INTEGER_PATTERN = f"-?(?:0|[1-9][0-9]{{0,{_MAX_INTEGER_DIGITS - 1}}})"
_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def build_table_inventory(stack: StackedTables) -> DataFrame:
    """List the tables in every layer with their size and whether a matching live table exists."""
    sizes = (
        stack.rows.groupBy("table_id", "cells")
        .count()
        .groupBy("table_id")
        .agg(
            F.sum("count").alias("row_count"),
            F.count("*").alias("distinct_rows"),
            F.sum(F.col("count") * text_bytes("cells")).alias("text_bytes"),
        )
    )
    metrics = ["row_count", "distinct_rows", "text_bytes"]
    is_live = F.some(F.col("layer") == LIVE).over(Window.partitionBy(*TABLE_KEY))
    tables = stack.tables().withColumn("is_live", is_live)
    return (
        tables.join(sizes, "table_id", "left")
        .fillna(0, metrics)
        .select(
            "table_id",
            "dataset",
            "layer",
            "snapshot_date",
            "table_name",
            F.size("column_names").alias("column_count"),
            *metrics,
            "is_live",
        )
    )


def profile_columns(stack: StackedTables) -> DataFrame:
    """Compute null, blank and distinct counts, length range and mode for each live column."""
    value, count = F.col("value"), F.col("count")
    frequencies = stack.cells(LIVE).groupBy(*COLUMN_KEY, "value").count()
    most_frequent = F.min(
        F.when(value.isNotNull(), F.struct((-count).alias("rank"), value))
    )
    counts = {
        "row_count": F.sum(count),
        "null_count": F.sum(F.when(value.isNull(), count)),
        "blank_count": F.sum(F.when(F.trim(value) == "", count)),
        "distinct_count": F.count(value),
    }
    metrics = {
        **counts,
        "min_length": F.min(F.length(value)),
        "max_length": F.max(F.length(value)),
        "top_value": most_frequent["value"],
        "top_count": -most_frequent["rank"],
    }
    profiles = frequencies.groupBy(*COLUMN_KEY).agg(
        *(expr.alias(name) for name, expr in metrics.items())
    )
    columns = stack.columns(LIVE).join(profiles, list(COLUMN_KEY), "left")
    return columns.fillna(0, [*counts, "top_count"]).select(
        *TABLE_KEY, "column_name", *metrics
    )


def _infer_value_type(value: Column) -> Column:
    return (
        F.when(fully_matches(value, _INTEGER_PATTERN), "bigint")
        .when(fully_matches(value, rf"{_INTEGER_PATTERN}\.[0-9]+"), "decimal")
        .when(fully_matches(value, "(?i:true|false)"), "boolean")
        .when(parse_as(value, _DATE_PATTERN, "date").isNotNull(), "date")
        .otherwise("string")
    )


def infer_types(stack: StackedTables) -> DataFrame:
    """Infer the narrowest type that fits all non-blank values in each live column.

    ``data_type`` is the Spark type that holds those values without loss of precision.
    """
    values = stack.cells(LIVE).withColumn("value", F.trim("value")).where("value != ''")
    value_type = F.col("own_type")
    is_number = value_type.isin("bigint", "decimal")
    inferred_type = (
        F.when(F.every(value_type == "boolean"), "boolean")
        .when(F.every(value_type == "bigint"), "bigint")
        .when(F.every(is_number), "decimal")
        .when(F.every(value_type == "date"), "date")
        .otherwise("string")
    )
    scale = F.max(
        F.when(value_type == "decimal", F.length(F.substring_index("value", ".", -1)))
    )
    integer_digits = F.max(F.length(F.regexp_extract("value", "^-?0?([0-9]*)", 1)))
    # Leave headroom for larger values in later releases, up to the maximum precision.
    padded_precision = F.least(
        scale + _MAX_INTEGER_DIGITS, F.lit(_MAX_DECIMAL_PRECISION)
    )
    precision = F.greatest(scale + integer_digits, padded_precision)
    data_type = (
        F.when(inferred_type != "decimal", inferred_type)
        .when(
            precision <= _MAX_DECIMAL_PRECISION,
            F.format_string("decimal(%d,%d)", precision, scale),
        )
        .otherwise("string")
    )
    aggregations = {
        "inferred_type": inferred_type,
        "value_count": F.count("*"),
        "number_count": F.count_if(is_number),
        "data_type": data_type,
    }
    column_types = (
        values.withColumn("own_type", _infer_value_type(F.col("value")))
        .groupBy(*COLUMN_KEY)
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
    )
    columns = stack.columns(LIVE).join(column_types, list(COLUMN_KEY), "left").fillna(0)
    columns = columns.fillna({"inferred_type": "empty", "data_type": "string"})
    return columns.select(*TABLE_KEY, "column_name", *aggregations)


def estimate_cardinalities(stack: StackedTables, lg_sketch_size: int = 14) -> DataFrame:
    """Compute non-null and approximate distinct counts for every column in every layer.

    Only one HyperLogLog sketch per column and task is shuffled. The standard error is about
    ``1.04 / sqrt(2 ** lg_sketch_size)``.
    """
    # Hash the values first, because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("value"), lg_sketch_size)
    estimates = (
        stack.cells()
        .where(F.col("value").isNotNull())
        .groupBy(*COLUMN_KEY)
        .agg(
            F.count("*").alias("filled_cells"),
            F.least(F.hll_sketch_estimate(sketch), F.count("*")).alias(
                "distinct_estimate"
            ),
        )
    )
    metrics = ["filled_cells", "distinct_estimate"]
    columns = stack.columns().join(estimates, list(COLUMN_KEY), "left")
    return columns.fillna(0, metrics).select("table_id", "column_name", *metrics)
