"""Plans for profiling the stored tables: sizes, values, types and keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from axleyard.datasets import LIVE, TYPED
from axleyard.operators import key_checks, profiling
from axleyard.operators.typed_tables import build_typed_tables
from axleyard.plans.workspace import import_warehouse
from axleyard.sources.stacked import COLUMN_KEY, TABLE_KEY, StackedTables


def table_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """List the tables of every namespace with their sizes."""
    return profiling.build_table_inventory(StackedTables.read(spark, folder))


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the null, blank and distinct counts and the mode of every live column."""
    return profiling.profile_columns(StackedTables.read(spark, folder))


def column_type_inference(spark: SparkSession, folder: str) -> DataFrame:
    """Infer the narrowest type that fits all values of each live column."""
    return profiling.infer_types(StackedTables.read(spark, folder)).drop("data_type")


def typed_live_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Write a typed copy of every live table, and count the non-null values in each column."""
    warehouse = import_warehouse(spark, folder, F.col("layer") == LIVE)
    column_types = build_typed_tables(warehouse)
    typed_tables = StackedTables.from_warehouse(warehouse, warehouse.namespaces(TYPED))
    non_null_counts = (
        typed_tables.cells()
        .groupBy(*COLUMN_KEY)
        .agg(F.count("value").alias("filled_cells"))
    )
    join_keys = [*TABLE_KEY, "column_name"]
    column_stats = (
        typed_tables.columns()
        .join(non_null_counts, list(COLUMN_KEY), "left")
        .join(column_types, join_keys)
    )
    return column_stats.select(*join_keys, "data_type", "filled_cells").fillna(0)


def approx_column_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the cardinality of every column in every stored version."""
    return profiling.estimate_cardinalities(StackedTables.read(spark, folder))


def key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find the ids that have conflicting rows in a live table."""
    return key_checks.find_key_conflicts(StackedTables.read(spark, folder))


def foreign_key_discovery(spark: SparkSession, folder: str) -> DataFrame:
    """Find candidate foreign keys: id columns whose values are keys of another table."""
    return key_checks.suggest_foreign_keys(StackedTables.read(spark, folder))
