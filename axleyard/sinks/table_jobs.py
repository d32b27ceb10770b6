"""Run one Spark job per table concurrently and track each job's outcome."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Row

from axleyard.datasets import Table
from axleyard.scaling.jobs import run_concurrently
from axleyard.sinks.warehouse import Warehouse

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Outcome:
    """The result of a step for one table, or for the whole dataset if ``table_name`` is None."""

    dataset: str
    step: str
    table_name: str | None
    error: str | None = None


Progress = Callable[[Outcome], None]


class TablesFailed(RuntimeError):
    """Raised when some tables failed; the others were still processed."""


class JobPaused(Exception):
    """Raised when a job is paused between tables and can be resumed."""


def pause_after(step: str) -> Progress:
    """Return a progress callback that raises ``JobPaused`` once ``step`` has run for one table."""

    def on_progress(outcome: Outcome) -> None:
        if outcome.step == step:
            raise JobPaused(
                f"paused after the {step} of {outcome.dataset}.{outcome.table_name}"
            )

    return on_progress


def raise_on_failure(outcomes: Iterable[Outcome]) -> None:
    """Raise ``TablesFailed`` listing all failed outcomes, if there are any."""
    failed = [outcome for outcome in outcomes if outcome.error]
    if failed:
        raise TablesFailed("\n".join(map(str, failed)))


def collect_table_list(tables_df: DataFrame) -> list[Row]:
    """Collect one row per catalog table to the driver; the catalog size bounds the result."""
    return tables_df.collect()


def for_each_table(
    warehouse: Warehouse,
    step: str,
    tables: Iterable[Table],
    process_table: Callable[[Table], None],
    on_progress: Progress | None = None,
) -> list[Outcome]:
    """Run ``process_table`` on every table, recording failures without stopping the others.

    ``on_progress`` is called with each outcome. If it raises, no further tables start and the
    exception propagates, which lets a caller stop a job between tables.
    """

    def run_table_job(table: Table) -> Outcome:
        try:
            process_table(table)
            outcome = Outcome(table.dataset, step, table.name)
        except Exception as error:
            _log.exception("%s failed for %s.%s", step, table.dataset, table.name)
            outcome = Outcome(
                table.dataset, step, table.name, f"{type(error).__name__}: {error}"
            )
        if on_progress:
            on_progress(outcome)
        return outcome

    jobs = [partial(run_table_job, table) for table in tables]
    return run_concurrently(warehouse.spark, jobs, warehouse.parallel_tables)
