"""Plans to snapshot, publish, restore and compare table versions."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from axleyard.datasets import HISTORY, LIVE, SNAPSHOT
from axleyard.functions.paths import format_date_stamp
from axleyard.operators import snapshots, version_diffs
from axleyard.operators.publishing import publish_history, publish_if_valid
from axleyard.operators.refresh import get_completed_steps
from axleyard.plans.workspace import RUN_DATE, import_warehouse, read_stored_rows
from axleyard.scaling.joins import lookup_join
from axleyard.sinks.audit import save_report
from axleyard.sinks.table_jobs import Outcome, raise_on_failure
from axleyard.sinks.warehouse import Warehouse
from axleyard.sources.stacked import TABLE_KEY, StackedTables


def _read_live_rows_with_origin(
    warehouse: Warehouse, outcomes: Sequence[Outcome], source_layer: str
) -> DataFrame:
    """Read all live rows, setting ``origin`` to ``source_layer`` if replaced, else 'live'."""
    raise_on_failure(outcomes)
    live_df = read_stored_rows(warehouse, warehouse.namespaces(LIVE))
    replaced_df = get_completed_steps(warehouse, outcomes).select(
        *TABLE_KEY, F.lit(source_layer).alias("origin")
    )
    return lookup_join(live_df, replaced_df, TABLE_KEY, "left").select(
        *TABLE_KEY,
        F.coalesce("origin", F.lit(LIVE)).alias("origin"),
        "column_names",
        "cells",
    )


def snapshot_live_tables(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Copy every live table into its dataset's dated snapshot and return the snapshot rows."""
    warehouse = import_warehouse(spark, folder, F.col("layer") == LIVE)
    datasets = [namespace.dataset for namespace in warehouse.namespaces(LIVE)]
    raise_on_failure(snapshots.take_snapshots(warehouse, datasets, run_date))
    snapshot_name = F.concat_ws(
        "_", "dataset", format_date_stamp("snapshot_date")
    ).alias("snapshot_name")
    snapshot_df = read_stored_rows(warehouse, warehouse.namespaces(SNAPSHOT))
    return snapshot_df.select(snapshot_name, "table_name", "column_names", "cells")


def publish_history_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Publish every history table and return the live rows with their origin."""
    warehouse = import_warehouse(spark, folder, F.col("layer").isin(LIVE, HISTORY))
    datasets = [namespace.dataset for namespace in warehouse.namespaces(HISTORY)]
    return _read_live_rows_with_origin(
        warehouse, publish_history(warehouse, datasets), HISTORY
    )


def publish_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Publish only the datasets that pass validation and return the result for each table."""
    return publish_if_valid(
        import_warehouse(spark, folder, F.col("layer").isin(LIVE, HISTORY))
    )


def rollback_to_snapshot(
    spark: SparkSession,
    folder: str,
    dataset: str = "PCDB",
    day: date = date(2026, 3, 31),
) -> DataFrame:
    """Restore a dataset from a snapshot and return its live rows with their origin."""
    is_live_or_target_snapshot = (F.col("layer") == LIVE) | (
        F.col("snapshot_date") == day
    )
    warehouse = import_warehouse(
        spark, folder, (F.col("dataset") == dataset) & is_live_or_target_snapshot
    )
    outcomes = snapshots.restore_snapshot(warehouse, dataset, day)
    return _read_live_rows_with_origin(warehouse, outcomes, SNAPSHOT).drop("dataset")


def expire_snapshots(spark: SparkSession, folder: str, keep: int = 2) -> DataFrame:
    """Drop all but the latest ``keep`` snapshots per dataset and report each snapshot's size."""
    warehouse = import_warehouse(spark, folder, F.col("layer") == SNAPSHOT)
    return snapshots.expire_snapshots(warehouse, keep)


def tables_as_of(
    spark: SparkSession,
    folder: str,
    days: Sequence[date] = (date(2026, 4, 30), date(2026, 6, 20)),
) -> DataFrame:
    """Read the published state of every dataset as of the end of each given day."""
    return snapshots.read_as_of(StackedTables.read(spark, folder), days)


def snapshot_row_diff(spark: SparkSession, folder: str) -> DataFrame:
    """List the rows that each release added to or removed from every table."""
    return version_diffs.diff_rows(StackedTables.read(spark, folder))


def snapshot_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """List the columns that were added, dropped or moved between versions of every table."""
    return version_diffs.detect_schema_drift(StackedTables.read(spark, folder))


def release_changed_cells(spark: SparkSession, folder: str) -> DataFrame:
    """List the field-level changes that the next publish would make to existing rows."""
    return version_diffs.diff_pending_cells(StackedTables.read(spark, folder))


def reconcile_history_live(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each live table with its history table and count the mismatched rows."""
    return version_diffs.reconcile_live_with_history(StackedTables.read(spark, folder))


def row_lifetimes(spark: SparkSession, folder: str) -> DataFrame:
    """Collapse the snapshots into a table with one record per distinct row and validity range."""
    validity_ranges_df = version_diffs.compute_row_validity_ranges(
        StackedTables.read(spark, folder)
    )
    return save_report(Warehouse.scratch(spark), "ROW_LIFETIMES", validity_ranges_df)


def approx_release_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the pairwise similarity between the stored versions of each table."""
    return version_diffs.estimate_version_similarity(StackedTables.read(spark, folder))
