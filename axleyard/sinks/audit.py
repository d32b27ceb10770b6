"""Report and quarantine tables in the warehouse's audit namespaces."""

from __future__ import annotations

from pyspark.sql import DataFrame

from axleyard.datasets import Namespace
from axleyard.sinks.warehouse import Warehouse

SHARED = Namespace.audit()


def save_report(
    warehouse: Warehouse, name: str, df: DataFrame, namespace: Namespace = SHARED
) -> DataFrame:
    """Overwrite a report table and return its stored contents."""
    warehouse.replace(namespace.table(name), df)
    return warehouse.read(namespace.table(name))


def append_report(
    warehouse: Warehouse, name: str, df: DataFrame, namespace: Namespace
) -> None:
    """Append rows to a report table, creating it if it doesn't exist."""
    table = namespace.table(name)
    write = warehouse.append if warehouse.exists(table) else warehouse.create
    write(table, df)


def quarantine(
    warehouse: Warehouse, name: str, df: DataFrame, namespace: Namespace = SHARED
) -> DataFrame:
    """Append the distinct rows that are not yet quarantined and return the full table."""
    table = namespace.table(name)
    new_rows = df.distinct()
    if warehouse.exists(table):
        new_rows = new_rows.exceptAll(warehouse.read(table))
    append_report(warehouse, name, new_rows, namespace)
    return warehouse.read(table)
