"""Publish loaded tables to the live layer, with optional validation."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from axleyard.datasets import HISTORY, LIVE, Namespace, Table
from axleyard.sinks.audit import save_report
from axleyard.sinks.table_jobs import (
    Outcome,
    Progress,
    collect_table_list,
    for_each_table,
    raise_on_failure,
)
from axleyard.sinks.warehouse import Warehouse
from axleyard.sources.stacked import TABLE_KEY, StackedTables


def publish_tables(
    warehouse: Warehouse, tables: Iterable[Table], progress: Progress | None = None
) -> list[Outcome]:
    """Create or replace each live table with the schema and data of its history table."""

    def publish(table: Table) -> None:
        warehouse.mirror(table, table.live_twin())

    return for_each_table(warehouse, "publish", tables, publish, progress)


def build_and_publish(
    warehouse: Warehouse,
    table: Table,
    build: Callable[[], DataFrame],
    progress: Progress | None = None,
) -> list[Outcome]:
    """Write a denormalised table to the history layer and publish it if the write succeeds."""
    outcomes = for_each_table(
        warehouse,
        "denormalise",
        [table],
        lambda _: warehouse.replace(table, build()),
        progress,
    )
    if not outcomes[0].error:
        outcomes += publish_tables(warehouse, [table], progress)
    return outcomes


def publish_history(
    warehouse: Warehouse, datasets: Sequence[str], progress: Progress | None = None
) -> list[Outcome]:
    """Publish the datasets' history tables, leaving history and other live tables unchanged."""
    tables = []
    for dataset in datasets:
        warehouse.ensure(Namespace.live(dataset))
        tables += warehouse.tables(Namespace.history(dataset))
    return publish_tables(warehouse, tables, progress)


def validate_load(stack: StackedTables, min_percent_of_live: int = 90) -> DataFrame:
    """Classify each history table as 'empty', 'lost_columns', 'shrunk' or 'ok'.

    ``dataset_published`` is true when all of the dataset's tables are 'ok'.
    """
    table_pairs = stack.twins(stack.with_row_counts(stack.tables(LIVE, HISTORY)))
    missing_columns = F.array_except("live.column_names", "history.column_names")
    comparison = table_pairs.where(F.col("history").isNotNull()).select(
        *TABLE_KEY,
        F.col("history.row_count").alias("history_rows"),
        F.col("live.row_count").alias("live_rows"),
        F.coalesce(missing_columns, F.array()).alias("lost_columns"),
    )
    status = (
        F.when(F.col("history_rows") == 0, "empty")
        .when(F.size("lost_columns") > 0, "lost_columns")
        .when(
            F.col("history_rows") * 100 < F.col("live_rows") * min_percent_of_live,
            "shrunk",
        )
        .otherwise("ok")
    )
    all_ok = F.every(F.col("verdict") == "ok").over(Window.partitionBy("dataset"))
    return comparison.withColumn("verdict", status).withColumn(
        "dataset_published", all_ok
    )


def publish_if_valid(warehouse: Warehouse, min_percent_of_live: int = 90) -> DataFrame:
    """Publish datasets that pass ``validate_load`` and return the saved PUBLISH_VERDICTS report."""
    stack = StackedTables.from_warehouse(warehouse, warehouse.namespaces(LIVE, HISTORY))
    report = save_report(
        warehouse, "PUBLISH_VERDICTS", validate_load(stack, min_percent_of_live)
    )
    valid_datasets = {
        row.dataset for row in collect_table_list(report.where("dataset_published"))
    }
    raise_on_failure(publish_history(warehouse, sorted(valid_datasets)))
    return report
