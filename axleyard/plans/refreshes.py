"""Plans for end-to-end refreshes: load the current archives, snapshot the live tables, publish."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from axleyard.datasets import (
    HISTORY,
    LIVE,
    VEHICLE_DATASET,
    Namespace,
    validate_dataset,
)
from axleyard.operators.refresh import refresh, refresh_datasets, summarise_run
from axleyard.operators.wide_table import WIDE_HISTORY, group_by_branch
from axleyard.plans.workspace import RUN_DATE, import_warehouse, read_stored_rows
from axleyard.sinks.table_jobs import JobPaused, pause_after, raise_on_failure
from axleyard.sinks.warehouse import Warehouse
from axleyard.sources.tables import read_table, read_vehicle_tables
from axleyard.sources.vehicles import store_vehicle_tables


def _import_datasets(
    spark: SparkSession, folder: str, datasets: Sequence[str]
) -> Warehouse:
    dataset_filter = F.col("dataset").isin(
        [validate_dataset(dataset) for dataset in datasets]
    )
    return import_warehouse(
        spark, folder, dataset_filter & F.col("layer").isin(LIVE, HISTORY)
    )


def _read_snapshot_and_live_rows(
    warehouse: Warehouse, dataset: str, run_date: date
) -> DataFrame:
    stored_rows = read_stored_rows(
        warehouse, [Namespace.snapshot(dataset, run_date), Namespace.live(dataset)]
    )
    return stored_rows.select("layer", "table_name", "column_names", "cells")


def refresh_dataset(
    spark: SparkSession, folder: str, dataset: str = "PCDB", run_date: date = RUN_DATE
) -> DataFrame:
    """Refresh one dataset, and return the rows of its new snapshot and its live tables."""
    warehouse = _import_datasets(spark, folder, [dataset])
    landing_files = read_table(spark, folder, "landing_files")
    raise_on_failure(refresh(warehouse, landing_files, dataset, run_date))
    return _read_snapshot_and_live_rows(warehouse, dataset, run_date)


def refresh_vehicle_dataset(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Refresh the vehicle dataset, and return the wide table built from its new bridge tables."""
    warehouse = Warehouse.scratch(spark)
    store_vehicle_tables(warehouse, read_vehicle_tables(spark, folder))
    landing_files = read_table(spark, folder, "landing_files")
    raise_on_failure(refresh(warehouse, landing_files, VEHICLE_DATASET, run_date))
    return group_by_branch(warehouse.read(WIDE_HISTORY.live_twin()))


def refresh_restart(
    spark: SparkSession, folder: str, dataset: str = "PADB", run_date: date = RUN_DATE
) -> DataFrame:
    """Refresh a dataset in three attempts, pausing during the snapshot and publish steps.

    Each attempt uses a separate ``Warehouse`` instance, so it resumes only from persisted state.
    The result matches that of ``refresh_dataset``.
    """
    warehouse = _import_datasets(spark, folder, [dataset])
    landing_files = read_table(spark, folder, "landing_files")
    for step in ("snapshot", "publish"):
        serial_warehouse = Warehouse(
            spark, warehouse.root, warehouse.prefix, parallel_tables=1
        )
        with suppress(JobPaused):
            refresh(
                serial_warehouse, landing_files, dataset, run_date, pause_after(step)
            )
    raise_on_failure(refresh(warehouse, landing_files, dataset, run_date))
    return _read_snapshot_and_live_rows(warehouse, dataset, run_date)


def refresh_several_datasets(
    spark: SparkSession,
    folder: str,
    datasets: Sequence[str] = ("EQUIPMENT", "QDB", "PCDB", "PADB"),
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Refresh several datasets, and report the outcome for each table that is live afterwards."""
    warehouse = _import_datasets(spark, folder, datasets)
    landing_files = read_table(spark, folder, "landing_files")
    outcomes = refresh_datasets(warehouse, landing_files, datasets, run_date)
    return summarise_run(warehouse, datasets, run_date, outcomes)
