"""Represent a warehouse as two DataFrames so that one Spark job can process all of its tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from axleyard.datasets import HISTORY, LIVE, SNAPSHOT, Namespace, Table
from axleyard.functions.cells import (
    get_cells_at,
    pack_cells,
    find_column_indices,
    unpack_cells,
)
from axleyard.functions.paths import format_date_stamp
from axleyard.scaling.joins import lookup_join, union_all
from axleyard.scaling.scratch import ScratchSpace
from axleyard.scaling.sizing import MAX_BROADCAST_ROWS, fits_broadcast, metadata_frame
from axleyard.sinks.table_jobs import (
    collect_table_list,
    for_each_table,
    raise_on_failure,
)
from axleyard.sinks.warehouse import Warehouse
from axleyard.sources.tables import SCHEMAS, read_table

TABLE_KEY = ("dataset", "table_name")
COLUMN_KEY = ("table_id", "position")


def _has_namespace() -> Column:
    """Return whether an entry has a namespace. Undated snapshots have none and can't be ordered."""
    return F.col("layer").isin(LIVE, HISTORY) | (
        (F.col("layer") == SNAPSHOT) & F.col("snapshot_date").isNotNull()
    )


@dataclass(frozen=True)
class StackedTables:
    """A ``catalog`` with one entry per table or view, and ``rows`` with ``table_id`` and ``cells``.

    ``small_catalog`` is true if the catalog is within the broadcast threshold. Metadata derived
    from it is then counted and, if small enough, broadcast to avoid shuffling the rows by table.
    """

    catalog: DataFrame
    rows: DataFrame
    small_catalog: bool

    @classmethod
    def of(cls, catalog: DataFrame, rows: DataFrame) -> StackedTables:
        """Create an instance, coalescing a small catalog to one partition to avoid shuffles."""
        is_small = fits_broadcast(catalog)
        return cls(catalog.coalesce(1) if is_small else catalog, rows, is_small)

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> StackedTables:
        """Read an export consisting of the ``warehouse_tables`` and ``warehouse_rows`` tables."""
        catalog = read_table(spark, folder, "warehouse_tables")
        return cls.of(catalog, read_table(spark, folder, "warehouse_rows"))

    @classmethod
    def from_warehouse(
        cls, warehouse: Warehouse, namespaces: Iterable[Namespace]
    ) -> StackedTables:
        """Read all tables in the given namespaces, excluding views."""
        tables = [
            table for namespace in namespaces for table in warehouse.tables(namespace)
        ]
        return cls.from_tables(warehouse, tables)

    @classmethod
    def from_tables(
        cls, warehouse: Warehouse, tables: Iterable[Table]
    ) -> StackedTables:
        """Read the given tables from a warehouse."""
        entries, row_dfs = [], []
        for table_id, table in enumerate(tables):
            df = warehouse.read(table)
            layer = table.namespace.layer
            date = table.namespace.snapshot_date
            columns = df.columns
            entries.append(
                (table_id, table.dataset, layer, date, table.name, "TABLE", columns)
            )
            row_dfs.append(
                pack_cells(df).selectExpr(f"{table_id}L AS table_id", "cells")
            )
        spark = warehouse.spark
        return cls.of(
            metadata_frame(spark, entries, SCHEMAS["warehouse_tables"]),
            (
                union_all(row_dfs)
                if row_dfs
                else metadata_frame(spark, [], SCHEMAS["warehouse_rows"])
            ),
        )

    def into(self, warehouse: Warehouse) -> Warehouse:
        """Write each entry to the warehouse as a table or view, and return the warehouse.

        The rows are scanned once and partitioned by table, regardless of the number of tables.
        """
        valid_entries = self.catalog.where(_has_namespace())
        entries = {}
        for entry in sorted(
            collect_table_list(valid_entries), key=lambda entry: entry.table_id
        ):
            date = entry.snapshot_date if entry.layer == SNAPSHOT else None
            entries[
                Namespace(entry.dataset, entry.layer, date).table(entry.table_name)
            ] = entry
        for namespace in {table.namespace for table in entries}:
            warehouse.ensure(namespace)
        with ScratchSpace(warehouse.spark) as scratch:
            table_ids = [entry.table_id for entry in entries.values()]
            rows = self.rows.where(F.col("table_id").isin(table_ids))
            if len(entries) > 1:
                rows = scratch.store(rows, "table_id")

            def import_table(table):
                entry = entries[table]
                write = (
                    warehouse.replace
                    if entry.kind == "TABLE"
                    else warehouse.replace_view
                )
                table_rows = rows.where(f"table_id = {entry.table_id}")
                write(table, unpack_cells(table_rows, entry.column_names))

            raise_on_failure(for_each_table(warehouse, "import", entries, import_table))
        return warehouse

    def where(self, condition: Column) -> StackedTables:
        """Return a copy with the catalog filtered by ``condition``."""
        return replace(self, catalog=self.catalog.where(condition))

    def tables(self, *layers: str) -> DataFrame:
        """Return the catalog entries in the given layers (all by default), excluding views."""
        tables = self.catalog.where(F.col("kind") == "TABLE")
        return tables.where(F.col("layer").isin(*layers)) if layers else tables

    def columns(self, *layers: str) -> DataFrame:
        """Explode ``tables`` to one row per column, adding ``position`` and ``column_name``."""
        exploded_names = F.posexplode("column_names").alias("position", "column_name")
        return self.tables(*layers).select("*", exploded_names)

    def cells(self, *layers: str) -> DataFrame:
        """Return ``table_id``, ``position`` and ``value`` for each cell in the layers' tables."""
        rows = self.rows_of(self.tables(*layers).select("table_id"))
        return rows.select("table_id", F.posexplode("cells").alias("position", "value"))

    def annotate(
        self, df: DataFrame, metadata: DataFrame, join_key: str = "table_id"
    ) -> DataFrame:
        """Inner-join ``df`` to metadata derived only from the catalog."""
        if self.small_catalog and metadata.count() <= MAX_BROADCAST_ROWS:
            return df.join(F.broadcast(metadata), join_key)
        return lookup_join(df, metadata, [join_key])

    def rows_of(self, entries: DataFrame) -> DataFrame:
        """Join the given catalog entries to their rows.

        For a small catalog, a ``table_id`` filter is pushed down so the scan skips other tables.
        """
        if not self.small_catalog:
            return lookup_join(self.rows, entries, ["table_id"])
        counts = dict(collect_table_list(entries.groupBy("table_id").count().dropna()))
        rows = self.rows.where(
            f"table_id IN ({', '.join(f'{id_}L' for id_ in counts) or 'NULL'})"
        )
        is_small = sum(counts.values()) <= MAX_BROADCAST_ROWS
        return rows.join(
            F.broadcast(entries) if is_small else entries.hint("merge"), "table_id"
        )

    def select(self, table: Table, column_names: Sequence[str]) -> DataFrame:
        """Select columns from one table. Missing columns are null; a missing table has no rows."""
        entry = self.tables(table.namespace.layer).where(
            (F.col("dataset") == table.dataset)
            & (F.col("table_name") == table.name)
            & F.col("snapshot_date").eqNullSafe(table.namespace.snapshot_date)
        )
        positions = find_column_indices(
            F.lit([name.upper() for name in column_names]), "column_names"
        )
        rows = self.rows_of(entry.withColumn("positions", positions))
        return unpack_cells(
            rows.withColumn("cells", get_cells_at("cells", "positions")), column_names
        )

    def with_row_counts(self, entries: DataFrame) -> DataFrame:
        """Add ``row_count`` to catalog entries."""
        counts = self.rows.groupBy("table_id").agg(F.count("*").alias("row_count"))
        return entries.join(counts, "table_id", "left").fillna(0, ["row_count"])

    def versions(self, *layers: str) -> DataFrame:
        """Number each table's versions in the given layers: snapshots by date, live, then history.

        Adds a zero-based ``version_no``, a ``version`` label and ``previous``, a struct of the
        previous version's ``table_id``, ``version`` and ``column_names``.
        """
        is_snapshot = F.col("layer") == SNAPSHOT
        label = F.when(is_snapshot, format_date_stamp("snapshot_date")).otherwise(
            F.col("layer")
        )
        layer_order = (
            F.when(is_snapshot, 0).when(F.col("layer") == LIVE, 1).otherwise(2)
        )
        window = Window.partitionBy(*TABLE_KEY).orderBy(
            layer_order, "version", "table_id"
        )
        entries = (
            self.tables(*layers).where(_has_namespace()).withColumn("version", label)
        )
        return entries.withColumns(
            {
                "version_no": F.row_number().over(window) - 1,
                "previous": F.lag(F.struct("table_id", "version", "column_names")).over(
                    window
                ),
            }
        )

    def twins(self, entries: DataFrame | None = None) -> DataFrame:
        """Return a row per table with its ``live`` and ``history`` entries; either may be null."""
        entries = self.tables(LIVE, HISTORY) if entries is None else entries
        return entries.groupBy(*TABLE_KEY).agg(
            *(
                F.max(
                    F.when(F.col("layer") == layer, F.struct(*entries.columns))
                ).alias(layer)
                for layer in (LIVE, HISTORY)
            )
        )


def with_common_columns(entries: DataFrame, order_col: str) -> DataFrame:
    """Add the ``common_columns`` shared by all entries of a table, and their ``positions`` in each.

    Column order follows the last entry by ``order_col``, whose id becomes ``lineage_id``. Tables
    with no common columns are filtered out.
    """
    window = Window.partitionBy(*TABLE_KEY).orderBy(order_col)
    window = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    with_schemas = entries.withColumns(
        {
            "lineage_id": F.last("table_id").over(window),
            "layouts": F.collect_list("column_names").over(window),
        }
    )
    common_cols = F.aggregate("layouts", F.element_at("layouts", -1), F.array_intersect)
    return (
        with_schemas.withColumn("common_columns", common_cols)
        .where(F.size("common_columns") > 0)
        .withColumn("positions", find_column_indices("common_columns", "column_names"))
        .drop("layouts")
    )
