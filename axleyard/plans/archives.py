"""Plans for selecting, validating and loading the zip archives in the landing folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from axleyard.datasets import HISTORY, VEHICLE_DATASET
from axleyard.operators import archive_load
from axleyard.operators.release_impact import compare_with_live
from axleyard.plans.workspace import read_stored_rows
from axleyard.sinks.table_jobs import raise_on_failure
from axleyard.sinks.warehouse import Warehouse
from axleyard.sources.landing import route_files
from axleyard.sources.stacked import StackedTables
from axleyard.sources.tables import read_table, read_vehicle_tables


def _read_landing_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "landing_files")


def landing_file_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each landing file is a current archive and, if not, why it is skipped."""
    return route_files(_read_landing_files(spark, folder))


def archive_members(spark: SparkSession, folder: str) -> DataFrame:
    """List every member of the valid current archives with its size, digest and table."""
    return archive_load.list_members(
        Warehouse.scratch(spark), _read_landing_files(spark, folder)
    )


def archive_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Validate every current archive and quarantine those that are missing or corrupt."""
    return archive_load.check_archives(
        Warehouse.scratch(spark), _read_landing_files(spark, folder)
    )


def load_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Load all current archives into history tables, and return the rows of those tables."""
    warehouse = Warehouse.scratch(spark)
    raise_on_failure(
        archive_load.load_archives(warehouse, _read_landing_files(spark, folder))
    )
    stored_rows = read_stored_rows(warehouse, warehouse.namespaces(HISTORY))
    return stored_rows.select("dataset", "table_name", "column_names", "cells")


def stale_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Find the live and history tables that are no longer in the current archives."""
    stacked_tables = StackedTables.read(spark, folder)
    return archive_load.find_undelivered_tables(
        stacked_tables, _read_landing_files(spark, folder)
    )


def delivery_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Load the vehicle release without publishing, and list additions and removals per vehicle."""
    warehouse = Warehouse.scratch(spark)
    landing_files = _read_landing_files(spark, folder)
    raise_on_failure(
        archive_load.load_archives(warehouse, landing_files, [VEHICLE_DATASET])
    )
    return compare_with_live(warehouse, read_vehicle_tables(spark, folder))
