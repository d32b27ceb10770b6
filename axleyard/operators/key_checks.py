"""Check key conflicts and infer foreign keys. Tables declare no key, so the first column is used."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from axleyard.datasets import LIVE
from axleyard.scaling.joins import lookup_join
from axleyard.scaling.scratch import with_accurate_size_stats
from axleyard.sources.stacked import COLUMN_KEY, TABLE_KEY, StackedTables


def find_key_conflicts(stack: StackedTables) -> DataFrame:
    """Return keys with conflicting rows in live tables, along with the columns that differ."""
    key_columns = ["table_id", "key_value"]
    tables = stack.tables(LIVE)
    rows = stack.rows_of(tables.select("table_id")).withColumn(
        "key_value", F.get("cells", 0)
    )
    rows = rows.where(F.col("key_value").isNotNull())
    duplicate_keys = (
        rows.groupBy(*key_columns).count().where("count > 1").select(*key_columns)
    )
    candidates = lookup_join(
        rows,
        with_accurate_size_stats(duplicate_keys, "repeated-keys"),
        key_columns,
        "left_semi",
    )
    distinct_rows = candidates.groupBy(*key_columns, "cells").count()
    cells = distinct_rows.select(
        *key_columns, "count", F.posexplode("cells").alias("position", "value")
    )
    # Wrap values in a struct so min and max don't ignore nulls.
    differs = F.min(F.struct("value")) != F.max(F.struct("value"))
    column_stats = cells.groupBy(*key_columns, "position").agg(
        F.sum("count").alias("row_count"),
        F.count("*").alias("distinct_rows"),
        differs.alias("differs"),
    )
    conflicts = (
        column_stats.where("differs")
        .groupBy(*key_columns, "row_count", "distinct_rows")
        .agg(F.sort_array(F.collect_list("position")).alias("positions"))
    )
    differing_columns = F.transform(
        "positions", lambda position: F.get("column_names", position)
    )
    return stack.annotate(conflicts, tables).select(
        *TABLE_KEY,
        "key_value",
        "row_count",
        "distinct_rows",
        differing_columns.alias("differing_columns"),
    )


def _count_shared_values(stack: StackedTables) -> DataFrame:
    """Count each id column's distinct values, both in total and shared with each key column.

    Values are pre-aggregated by the set of columns that contain them, which is bounded by the
    catalog size. Columns are then paired once per set rather than once per value.
    """
    is_key = F.col("position") == 0
    columns = stack.columns(LIVE).where(is_key | F.col("column_name").endswith("ID"))
    cells = stack.rows_of(columns).withColumn("value", F.get("cells", "position"))
    column_set = F.sort_array(F.collect_set(F.struct(*COLUMN_KEY))).alias("holders")
    columns_by_value = (
        cells.where(F.col("value").isNotNull()).groupBy("value").agg(column_set)
    )
    child_columns = (
        columns_by_value.groupBy("holders")
        .count()
        .select("*", F.inline("holders"))
        .where(~is_key)
    )
    parent_ids = F.filter("holders", lambda column: column["position"] == 0)["table_id"]
    # Also count every value under a null parent to get the child column's total.
    parent_id = F.explode(F.array_append(parent_ids, F.lit(None).cast("bigint")))
    match_counts = (
        child_columns.withColumn("parent_table_id", parent_id)
        .groupBy(*COLUMN_KEY, "parent_table_id")
        .agg(F.sum("count").alias("matched_values"))
    )
    child_total = F.max("matched_values").over(Window.partitionBy(*COLUMN_KEY))
    return match_counts.withColumn("child_values", child_total).where(
        "parent_table_id != table_id"
    )


def suggest_foreign_keys(stack: StackedTables, min_percent: int = 90) -> DataFrame:
    """Return live id columns with at least ``min_percent`` containment in another live table's key."""
    candidates = _count_shared_values(stack).where(
        F.col("matched_values") * 100 >= F.col("child_values") * min_percent
    )
    tables = stack.tables(LIVE)
    parents = tables.selectExpr(
        "table_id AS parent_table_id", "get(column_names, 0) parent_column"
    )
    annotated = stack.annotate(
        stack.annotate(candidates, tables), parents, "parent_table_id"
    )
    return annotated.selectExpr(
        "table_id AS child_table_id",
        "column_names[position] AS child_column",
        "parent_table_id",
        "parent_column",
        "child_values",
        "matched_values",
        "matched_values / child_values AS containment",
        "column_names[position] = parent_column AS same_name",
    )
