"""Create, read, restore and expire dated snapshots of the live tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from axleyard.datasets import LIVE, SNAPSHOT, Namespace, Table
from axleyard.functions.cells import text_bytes
from axleyard.scaling.folders import folder_bytes
from axleyard.scaling.sizing import metadata_frame
from axleyard.sinks.audit import quarantine, save_report
from axleyard.sinks.table_jobs import (
    Outcome,
    Progress,
    collect_table_list,
    for_each_table,
)
from axleyard.sinks.warehouse import Warehouse
from axleyard.sources.stacked import StackedTables

_COPYING = "copying"
_COMPLETE = "complete"


def take_snapshots(
    warehouse: Warehouse,
    datasets: Sequence[str],
    snapshot_date: date,
    resume: bool = False,
    progress: Progress | None = None,
) -> list[Outcome]:
    """Copy each dataset's live tables, excluding views, into a snapshot for the given date.

    Snapshot tables are deep copies and are never overwritten: if any already exist, the job
    raises ``FileExistsError`` before writing, unless ``resume`` is set. Resuming copies the tables
    missing from an interrupted snapshot. It skips complete snapshots, which must not pick up
    tables that went live later.
    """
    snapshots = [Namespace.snapshot(dataset, snapshot_date) for dataset in datasets]
    existing_tables = {
        table for snapshot in snapshots for table in warehouse.tables(snapshot)
    }
    if existing_tables and not resume:
        names = ", ".join(sorted(map(warehouse.sql_name, existing_tables)))
        raise FileExistsError(f"snapshot tables already exist: {names}")
    pending_snapshots = [
        snapshot
        for snapshot in snapshots
        if not resume or warehouse.state(snapshot) != _COMPLETE
    ]
    target_tables = []
    for snapshot in pending_snapshots:
        warehouse.ensure(snapshot)
        warehouse.set_state(snapshot, _COPYING)
        live_tables = warehouse.tables(Namespace.live(snapshot.dataset))
        target_tables += [snapshot.table(table.name) for table in live_tables]

    def copy_table(table: Table) -> None:
        warehouse.create(table, warehouse.read(table.live_twin()))

    missing_tables = [table for table in target_tables if table not in existing_tables]
    outcomes = for_each_table(
        warehouse, "snapshot", missing_tables, copy_table, progress
    )
    failed_datasets = {outcome.dataset for outcome in outcomes if outcome.error}
    for snapshot in pending_snapshots:
        if snapshot.dataset not in failed_datasets:
            warehouse.set_state(snapshot, _COMPLETE)
    return outcomes


def restore_snapshot(
    warehouse: Warehouse, dataset: str, snapshot_date: date
) -> list[Outcome]:
    """Overwrite live tables from a snapshot, leaving tables that are not in it unchanged.

    The data is copied rather than referenced, so the snapshot can still be expired.
    """
    snapshot = Namespace.snapshot(dataset, snapshot_date)
    if warehouse.state(snapshot) == _COPYING:
        raise ValueError(
            f"{warehouse.database(snapshot)} was interrupted and is incomplete"
        )

    def restore_table(table: Table) -> None:
        warehouse.replace(table.live_twin(), warehouse.read(table))

    return for_each_table(
        warehouse, "restore", warehouse.tables(snapshot), restore_table
    )


def read_as_of(stack: StackedTables, as_of_dates: Sequence[date]) -> DataFrame:
    """Return each dataset's rows as consumers saw them at the end of each given date.

    A snapshot captures the live state before that day's publish, so each date resolves to the
    dataset's first snapshot after it, falling back to the live tables if there is none.
    """
    as_of = F.explode(F.array(*map(F.lit, as_of_dates)).cast("array<date>"))
    candidates = stack.tables(LIVE, SNAPSHOT).withColumn("as_of", as_of)
    is_live = F.col("layer") == LIVE
    eligible = candidates.where(is_live | (F.col("snapshot_date") > F.col("as_of")))
    dated = eligible.withColumn(
        "snapshot_date", F.when(~is_live, F.col("snapshot_date"))
    )
    window = Window.partitionBy("as_of", "dataset").orderBy(
        F.asc_nulls_last("snapshot_date")
    )
    selected_tables = dated.withColumn("choice", F.rank().over(window)).where(
        "choice = 1"
    )
    return stack.rows_of(selected_tables).select(
        "as_of", "dataset", "table_name", "snapshot_date", "column_names", "cells"
    )


def plan_snapshot_expiry(stack: StackedTables, keep: int) -> DataFrame:
    """Return each snapshot's size and retention action, keeping the latest ``keep`` per dataset."""
    table_sizes = stack.rows.groupBy("table_id").agg(
        F.count("*").alias("row_count"), F.sum(text_bytes("cells")).alias("text_bytes")
    )
    tables = stack.tables(SNAPSHOT).where(F.col("snapshot_date").isNotNull())
    stats = tables.join(table_sizes, "table_id", "left").fillna(
        0, ["row_count", "text_bytes"]
    )
    snapshots = stats.groupBy("dataset", "snapshot_date").agg(
        F.count("*").alias("table_count"),
        F.sum("row_count").alias("row_count"),
        F.sum("text_bytes").alias("text_bytes"),
    )
    age_rank = F.row_number().over(
        Window.partitionBy("dataset").orderBy(F.desc("snapshot_date"))
    )
    return snapshots.select(
        "dataset",
        "snapshot_date",
        age_rank.alias("age_rank"),
        F.when(age_rank <= keep, "kept").otherwise("dropped").alias("action"),
        "table_count",
        "row_count",
        "text_bytes",
    )


def _record_pending_purge(warehouse: Warehouse, snapshots: Sequence[Namespace]) -> None:
    spark = warehouse.spark
    rows = [
        (
            snapshot.dataset,
            snapshot.snapshot_date,
            table.name,
            folder,
            folder_bytes(spark, folder),
        )
        for snapshot in snapshots
        for table in warehouse.tables(snapshot)
        if (folder := warehouse.folder_left_behind(table))
    ]
    schema = "dataset string, snapshot_date date, table_name string, folder string, bytes bigint"
    quarantine(warehouse, "PENDING_PURGE", metadata_frame(spark, rows, schema))


def expire_snapshots(warehouse: Warehouse, keep: int) -> DataFrame:
    """Drop all but the latest ``keep`` snapshots per dataset and return the saved expiry plan.

    Interrupted snapshots are not valid backups, so they are neither counted nor dropped. Empty
    snapshots, such as those from a first run, don't count towards ``keep`` but do expire. Files
    from earlier runs are never deleted, so their storage is not reclaimed yet; the PENDING_PURGE
    audit table lists their folders and sizes in bytes.
    """
    if keep < 0:
        raise ValueError("keep must not be negative")
    completed = [
        snapshot
        for snapshot in warehouse.namespaces(SNAPSHOT)
        if warehouse.state(snapshot) != _COPYING
    ]
    stack = StackedTables.from_warehouse(warehouse, completed)
    plan = save_report(warehouse, "SNAPSHOT_EXPIRY", plan_snapshot_expiry(stack, keep))
    retained = collect_table_list(plan.where(F.col("action") == "kept"))

    def count_newer_retained(snapshot: Namespace) -> int:
        retained_dates = [
            row.snapshot_date for row in retained if row.dataset == snapshot.dataset
        ]
        return sum(
            retained_date > snapshot.snapshot_date for retained_date in retained_dates
        )

    expired = [
        snapshot for snapshot in completed if count_newer_retained(snapshot) >= keep
    ]
    _record_pending_purge(warehouse, expired)
    for snapshot in expired:
        warehouse.drop_snapshot(snapshot)
    return plan
