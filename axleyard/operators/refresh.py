"""Refresh a dataset end to end: load, snapshot, publish and, for vehicles, build the wide table."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import astuple
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from axleyard.datasets import (
    LIVE,
    SNAPSHOT,
    VEHICLE_DATASET,
    Namespace,
    validate_dataset,
)
from axleyard.operators.archive_load import load_archives
from axleyard.operators.publishing import publish_history
from axleyard.operators.snapshots import take_snapshots
from axleyard.operators.vehicle_views import rebuild_views
from axleyard.operators.wide_table import rebuild_wide_table
from axleyard.scaling.jobs import run_concurrently
from axleyard.scaling.sizing import metadata_frame
from axleyard.sinks.audit import append_report
from axleyard.sinks.table_jobs import Outcome, Progress
from axleyard.sinks.warehouse import Warehouse
from axleyard.sources.stacked import TABLE_KEY, StackedTables
from axleyard.sources.vehicles import read_live_vehicle_tables

_OUTCOME_SCHEMA = "dataset string, step string, table_name string, error string"

_log = logging.getLogger(__name__)


def _has_failures(outcomes: Sequence[Outcome]) -> bool:
    return any(outcome.error for outcome in outcomes)


def refresh(
    warehouse: Warehouse,
    landing: DataFrame,
    dataset: str,
    run_date: date,
    progress: Progress | None = None,
    with_views: bool = False,
) -> list[Outcome]:
    """Load a dataset's current archives, snapshot its live tables, then publish its history.

    For the vehicle dataset, also rebuild and publish the wide table from the new live tables.
    If ``with_views`` is set, first rebuild its source views from the loaded tables.

    A failed table is reported without stopping the others. However, publishing requires a complete
    snapshot, and the wide table is never built from a mix of old and new views. Outcomes are
    returned and appended to the RUN_LOG audit table.

    An interrupted run can be resumed with the same arguments. A completed load is skipped, and the
    daily snapshot always reflects the live tables before that day's first publish.
    """
    history = Namespace.history(validate_dataset(dataset))
    audit = Namespace.audit(dataset)
    warehouse.ensure(history)
    load_marker = f"loaded for {run_date}"
    outcomes = []
    if warehouse.state(history) != load_marker:
        outcomes += load_archives(warehouse, landing, [dataset], progress, audit)
        warehouse.set_state(history, "" if _has_failures(outcomes) else load_marker)
    snapshot_outcomes = take_snapshots(
        warehouse, [dataset], run_date, resume=True, progress=progress
    )
    outcomes += snapshot_outcomes
    if not _has_failures(snapshot_outcomes):
        publish_outcomes = publish_history(warehouse, [dataset], progress)
        outcomes += publish_outcomes
        if dataset == VEHICLE_DATASET and not _has_failures(publish_outcomes):
            view_outcomes = rebuild_views(warehouse) if with_views else []
            outcomes += view_outcomes
            if not _has_failures(view_outcomes):
                outcomes += _refresh_wide_table(warehouse, progress)
    warehouse.set_state(history, "")
    _log_run(warehouse, dataset, run_date, outcomes)
    return outcomes


def _log_run(
    warehouse: Warehouse, dataset: str, run_date: date, outcomes: list[Outcome]
) -> None:
    log = metadata_frame(warehouse.spark, map(astuple, outcomes), _OUTCOME_SCHEMA)
    run_log = log.withColumns(
        {"run_date": F.lit(run_date), "logged_at": F.current_timestamp()}
    )
    append_report(warehouse, "RUN_LOG", run_log.coalesce(1), Namespace.audit(dataset))


def _refresh_wide_table(
    warehouse: Warehouse, progress: Progress | None
) -> list[Outcome]:
    try:
        tables = read_live_vehicle_tables(warehouse)
    except LookupError as error:
        _log.error("the wide table was not rebuilt: %s", error)
        return [Outcome(VEHICLE_DATASET, "denormalise", None, str(error))]
    return rebuild_wide_table(warehouse, tables, progress)


def refresh_datasets(
    warehouse: Warehouse,
    landing: DataFrame,
    datasets: Sequence[str],
    run_date: date,
    progress: Progress | None = None,
    with_views: bool = False,
) -> list[Outcome]:
    """Refresh datasets concurrently, logging any failure to RUN_LOG without stopping the rest."""

    def try_refresh(dataset: str) -> list[Outcome]:
        try:
            return refresh(warehouse, landing, dataset, run_date, progress, with_views)
        except Exception as error:
            _log.exception("refresh failed for %s", dataset)
            failure = [
                Outcome(dataset, "refresh", None, f"{type(error).__name__}: {error}")
            ]
        try:
            _log_run(warehouse, dataset, run_date, failure)
        except Exception:
            _log.exception(
                "the failure of %s could not be added to its RUN_LOG", dataset
            )
        return failure

    jobs = [
        partial(try_refresh, validate_dataset(dataset))
        for dataset in dict.fromkeys(datasets)
    ]
    return [
        outcome
        for outcomes in run_concurrently(warehouse.spark, jobs)
        for outcome in outcomes
    ]


def get_completed_steps(warehouse: Warehouse, outcomes: Sequence[Outcome]) -> DataFrame:
    """Return one row per table listing the ``steps`` that succeeded."""
    steps_by_table: dict[tuple[str, str | None], list[str]] = {}
    for outcome in outcomes:
        if not outcome.error:
            steps_by_table.setdefault((outcome.dataset, outcome.table_name), []).append(
                outcome.step
            )
    rows = [(*table_key, steps) for table_key, steps in steps_by_table.items()]
    schema = "dataset string, table_name string, steps array<string>"
    return metadata_frame(warehouse.spark, rows, schema)


def summarise_run(
    warehouse: Warehouse,
    datasets: Sequence[str],
    run_date: date,
    outcomes: Sequence[Outcome],
) -> DataFrame:
    """Report each live table's size and run outcome: 'loaded', 'republished' or 'kept'."""
    namespaces = [Namespace.live(dataset) for dataset in datasets]
    namespaces += [Namespace.snapshot(dataset, run_date) for dataset in datasets]
    stack = StackedTables.from_warehouse(warehouse, namespaces)
    is_live = F.col("layer") == LIVE
    is_snapshot = F.col("layer") == SNAPSHOT
    per_table = stack.with_row_counts(stack.tables()).groupBy(*TABLE_KEY)
    sizes = per_table.agg(
        F.max(F.when(is_live, F.size("column_names"))).alias("column_count"),
        F.max(F.when(is_live, F.col("row_count"))).alias("live_rows"),
        F.max(F.when(is_snapshot, F.col("row_count"))).alias("snapshot_rows"),
    ).where(F.col("live_rows").isNotNull())
    outcome = (
        F.when(~F.coalesce(F.array_contains("steps", "publish"), F.lit(False)), "kept")
        .when(F.array_contains("steps", "load"), "loaded")
        .otherwise("republished")
    )
    return sizes.join(
        get_completed_steps(warehouse, outcomes), list(TABLE_KEY), "left"
    ).select(
        *TABLE_KEY,
        outcome.alias("outcome"),
        "column_count",
        "live_rows",
        "snapshot_rows",
    )
