"""Command-line interface for running jobs from a scheduler with ``spark-submit``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence
from datetime import date
from importlib import import_module

from pyspark.sql import SparkSession

from axleyard import plans
from axleyard.datasets import DATASETS, Namespace
from axleyard.operators.archive_load import Route, load_folders
from axleyard.operators.refresh import refresh_datasets
from axleyard.operators.snapshots import expire_snapshots, restore_snapshot
from axleyard.session import build_session
from axleyard.sinks.table_jobs import Outcome
from axleyard.sinks.warehouse import Warehouse
from axleyard.sources.landing import scan_landing_folders
from axleyard.sources.storage import require_folder

QUERIES = {
    name: plan
    for module in (
        import_module(f"{plans.__name__}.{module_name}")
        for module_name in plans.__all__
    )
    for name, plan in inspect.getmembers(module, inspect.isfunction)
    if plan.__module__ == module.__name__ and not name.startswith("_")
}


def _create_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.prefix)


def _report_outcomes(outcomes: Sequence[Outcome]) -> int:
    for outcome in outcomes:
        print(
            outcome.dataset,
            outcome.step,
            outcome.table_name or "-",
            outcome.error or "ok",
        )
    return int(any(outcome.error for outcome in outcomes))


def _refresh(spark: SparkSession, args: argparse.Namespace) -> int:
    """Load the datasets' current archives, snapshot their live tables, then publish."""
    warehouse = _create_warehouse(spark, args)
    landing = scan_landing_folders(spark, args.landing)
    outcomes = refresh_datasets(
        warehouse, landing, args.datasets, args.run_date, with_views=args.with_views
    )
    return _report_outcomes(outcomes)


def _load(spark: SparkSession, args: argparse.Namespace) -> int:
    """Load one folder into the given history namespace and print file counts by status."""
    target = Namespace.history(args.into or args.dataset)
    route = Route(require_folder(args.folder), target)
    files_df = load_folders(_create_warehouse(spark, args), {args.dataset: route})
    statuses_df = files_df.select("file_name", "status").distinct()
    counts = dict(statuses_df.groupBy("status").count().collect())
    print(*(f"{count} {status}" for status, count in sorted(counts.items())), sep="\n")
    return int("damaged" in counts)


def _restore(spark: SparkSession, args: argparse.Namespace) -> int:
    """Restore a dataset's live tables from a dated snapshot."""
    outcomes = restore_snapshot(_create_warehouse(spark, args), args.dataset, args.day)
    return _report_outcomes(
        outcomes or [Outcome(args.dataset, "restore", None, "nothing to restore")]
    )


def _expire(spark: SparkSession, args: argparse.Namespace) -> int:
    """Drop old snapshots and print the folders no longer referenced by any table."""
    warehouse = _create_warehouse(spark, args)
    expire_snapshots(warehouse, args.keep)
    print(*warehouse.unused_folders(), sep="\n")
    return 0


def _query(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run a predefined query on a folder of exported tables."""
    result_df = QUERIES[args.name](spark, args.tables)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()
    return 0


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse CLI arguments. ``args.command(spark, args)`` runs the job and returns its exit code."""
    parser = argparse.ArgumentParser(prog="axleyard")
    subparsers = parser.add_subparsers(required=True)
    warehouse_parser = argparse.ArgumentParser(add_help=False)
    warehouse_parser.add_argument(
        "--warehouse", required=True, help="folder for the tables' files"
    )
    warehouse_parser.add_argument(
        "--prefix", default="axleyard", help="start of the databases' names"
    )

    refresh = subparsers.add_parser(
        "refresh", help=_refresh.__doc__, parents=[warehouse_parser]
    )
    refresh.add_argument("datasets", nargs="+", choices=DATASETS)
    refresh.add_argument(
        "--landing", required=True, help="folder with a subfolder per dataset"
    )
    refresh.add_argument("--run-date", type=date.fromisoformat, default=date.today())
    refresh.add_argument(
        "--with-views", action="store_true", help="rebuild the vehicle views too"
    )
    refresh.set_defaults(command=_refresh)

    load = subparsers.add_parser("load", help=_load.__doc__, parents=[warehouse_parser])
    load.add_argument("dataset", choices=DATASETS)
    load.add_argument("folder")
    load.add_argument("--into", help="name of the namespace; by default, the dataset's")
    load.set_defaults(command=_load)

    restore = subparsers.add_parser(
        "restore", help=_restore.__doc__, parents=[warehouse_parser]
    )
    restore.add_argument("dataset", choices=DATASETS)
    restore.add_argument("day", type=date.fromisoformat)
    restore.set_defaults(command=_restore)

    expire = subparsers.add_parser(
        "expire", help=_expire.__doc__, parents=[warehouse_parser]
    )
    expire.add_argument(
        "--keep", type=int, required=True, help="snapshots to keep per dataset"
    )
    expire.set_defaults(command=_expire)

    query = subparsers.add_parser("query", help=_query.__doc__)
    query.add_argument(
        "name", choices=sorted(QUERIES), metavar="name", help="one of %(choices)s"
    )
    query.add_argument("tables", help="folder with the input tables as <table>.parquet")
    query.add_argument(
        "--output", help="new folder for the result; without it, rows are shown"
    )
    query.set_defaults(command=_query)
    return parser.parse_args(argv)


def main() -> int:
    """Run one command. Commands that persist tables use the cluster's Hive metastore."""
    args = parse_arguments()
    settings = (
        {"spark.sql.catalogImplementation": "hive"} if "warehouse" in args else {}
    )
    return args.command(build_session(settings=settings), args)
