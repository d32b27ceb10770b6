"""Helpers to import a warehouse export into a writable scratch warehouse and read it back."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession

from axleyard.datasets import Namespace
from axleyard.sinks.warehouse import Warehouse
from axleyard.sources.stacked import StackedTables

RUN_DATE = date(2026, 7, 31)


def import_warehouse(
    spark: SparkSession, folder: str, catalog_filter: Column
) -> Warehouse:
    """Create a scratch warehouse from the exported tables and views matching ``catalog_filter``."""
    return (
        StackedTables.read(spark, folder)
        .where(catalog_filter)
        .into(Warehouse.scratch(spark))
    )


def read_stored_rows(
    warehouse: Warehouse, namespaces: Iterable[Namespace]
) -> DataFrame:
    """Read all table rows in the given namespaces as ``cells``, with their catalog metadata."""
    stacked_tables = StackedTables.from_warehouse(warehouse, namespaces)
    return stacked_tables.rows_of(stacked_tables.tables())
