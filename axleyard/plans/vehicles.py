"""Plans to build the flat, nested and incrementally updated wide vehicle tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from axleyard.datasets import VEHICLE_DATASET, Namespace
from axleyard.operators import fanout, wide_table
from axleyard.operators.archive_load import load_archives
from axleyard.operators.link_changes import IncrementalWideTable
from axleyard.operators.typed_tables import ENGINE_CONVERSIONS, write_typed_table
from axleyard.operators.vehicle_views import VIEWS, rebuild_views
from axleyard.scaling.scratch import new_scratch_folder
from axleyard.sinks.table_jobs import raise_on_failure
from axleyard.sinks.warehouse import Warehouse
from axleyard.sources.stacked import StackedTables
from axleyard.sources.tables import (
    read_all_landing_files,
    read_table,
    read_vehicle_tables,
)
from axleyard.sources.vehicles import store_views
from axleyard.vehicle_model import BRANCH_BY_NAME

# Engine columns shown in catalog listings.
LISTED_ENGINE_COLUMNS = (
    "engine_liter engine_cylinders fuel_type aspiration horse_power engine_mfr".split()
)


def full_vehicle(spark: SparkSession, folder: str) -> DataFrame:
    """Write the denormalised 97-column table of every vehicle's configuration combinations."""
    warehouse = Warehouse.scratch(spark)
    wide_df = wide_table.denormalise(read_vehicle_tables(spark, folder))
    warehouse.replace(wide_table.WIDE_HISTORY, wide_df)
    return wide_table.group_by_branch(warehouse.read(wide_table.WIDE_HISTORY))


def full_vehicle_nested(spark: SparkSession, folder: str) -> DataFrame:
    """Write one row per vehicle, with an array of configurations for each branch."""
    warehouse = Warehouse.scratch(spark)
    nested_df = wide_table.nest(read_vehicle_tables(spark, folder))
    warehouse.replace(wide_table.NESTED_HISTORY, nested_df)
    return wide_table.nested_as_lists(warehouse.read(wide_table.NESTED_HISTORY))


def full_vehicle_incremental(
    spark: SparkSession, folder: str, second_batch_start: date = date(2026, 7, 16)
) -> DataFrame:
    """Write the wide table, then apply link changes in two batches split by arrival time."""
    table = IncrementalWideTable(
        read_vehicle_tables(spark, folder), new_scratch_folder(spark, "wide")
    )
    changes_df = read_table(spark, folder, "link_changes")
    is_first_batch = F.col("received_at") < second_batch_start
    table.apply(1, changes_df.where(is_first_batch))
    table.apply(2, changes_df.where(~is_first_batch))
    return wide_table.group_by_branch(table.read())


def build_vehicle_views(spark: SparkSession, folder: str) -> DataFrame:
    """Load the vehicle archives, rebuild the eleven live views and return their stored rows."""
    warehouse = Warehouse.scratch(spark)
    store_views(warehouse, read_vehicle_tables(spark, folder))
    landing_df = read_all_landing_files(spark, folder)
    raise_on_failure(load_archives(warehouse, landing_df, [VEHICLE_DATASET]))
    raise_on_failure(rebuild_views(warehouse))
    views = StackedTables.from_tables(
        warehouse, map(Namespace.live(VEHICLE_DATASET).table, VIEWS)
    )
    return views.rows_of(views.catalog).selectExpr(
        "table_name view_name", "column_names", "cells"
    )


def vehicle_engines(spark: SparkSession, folder: str) -> DataFrame:
    """Join vehicles to engines, keeping vehicles without a link and links without an engine."""
    tables = read_vehicle_tables(spark, folder)
    engine_branch = BRANCH_BY_NAME["engine"]
    return wide_table.join_branch(
        tables, engine_branch, ["make", "model", "year"], LISTED_ENGINE_COLUMNS
    )


def full_vehicle_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """Report each vehicle's join fan-out in the wide table and its largest contributing branch."""
    return fanout.fanout_report(read_vehicle_tables(spark, folder))


def approx_fanout_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and upper quantiles of per-vehicle fan-out for each make."""
    return fanout.fanout_quantiles(read_vehicle_tables(spark, folder))


def approx_hot_configs(spark: SparkSession, folder: str) -> DataFrame:
    """Find the hot configuration IDs in each bridge table that would cause join skew."""
    return fanout.find_hot_configs(read_vehicle_tables(spark, folder).links)


def typed_engine_table(spark: SparkSession, folder: str) -> DataFrame:
    """Cast and write the engine view's numeric columns, listing the failed casts for each row."""
    warehouse = Warehouse.scratch(spark)
    table = Namespace.typed(VEHICLE_DATASET).table("ENGINES")
    engines_df = read_table(spark, folder, "engine_configs")
    write_typed_table(warehouse, table, engines_df, ENGINE_CONVERSIONS, keep=["id"])
    return warehouse.read(table)
