"""Validate current archives and load them into history tables with all-string schemas."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from axleyard.datasets import DATASETS, HISTORY, LIVE, Namespace, Table
from axleyard.functions.paths import base_name, extract_table_name
from axleyard.functions.records import extract_record_columns
from axleyard.scaling.jobs import run_concurrently
from axleyard.scaling.joins import flag_matches, lookup_join
from axleyard.scaling.scratch import ScratchSpace
from axleyard.scaling.sizing import metadata_frame
from axleyard.sinks.audit import SHARED, quarantine, save_report
from axleyard.sinks.table_jobs import (
    Outcome,
    Progress,
    collect_table_list,
    for_each_table,
    raise_on_failure,
)
from axleyard.sinks.warehouse import Warehouse
from axleyard.sources.archives import (
    MEMBER_KEY,
    UnpackedArchives,
    inspect_members,
    list_archives,
)
from axleyard.sources.landing import (
    select_current_archives,
    route_files,
    scan_landing_folders,
)
from axleyard.sources.stacked import TABLE_KEY, StackedTables

_ARCHIVE_KEY = ("file_id", "dataset", "file_name")


def _mark_superseded_members(members: DataFrame) -> DataFrame:
    """Mark a loadable member as 'superseded' if a later one has the same base name."""
    with_base_name = members.withColumn("base_name", base_name("member_name"))
    is_loadable = F.col("status") == "loadable"
    member_key = F.struct(*MEMBER_KEY)
    latest = (
        with_base_name.where(is_loadable)
        .groupBy("dataset", "base_name")
        .agg(F.max(member_key).alias("last"))
    )
    status = F.when(
        is_loadable & (member_key != F.col("last")), "superseded"
    ).otherwise(F.col("status"))
    joined = lookup_join(with_base_name, latest, ["dataset", "base_name"], "left")
    return joined.withColumn("status", status).drop("base_name", "last")


def _infer_table_schemas(
    members: DataFrame, targets: Mapping[str, Namespace]
) -> dict[Table, Row]:
    """Infer each table's ``column_names`` from the first record of its first chunk."""
    first_chunk_columns = F.min_by("column_names", F.struct(*MEMBER_KEY)).alias(
        "column_names"
    )
    by_table = members.where(F.col("status") == "loadable").groupBy(*TABLE_KEY)
    table_schemas = by_table.agg(first_chunk_columns)
    return {
        targets[table_schema.dataset].table(table_schema.table_name): table_schema
        for table_schema in sorted(collect_table_list(table_schemas))
    }


def _load_datasets(
    warehouse: Warehouse,
    landing: DataFrame,
    targets: Mapping[str, Namespace],
    progress: Progress | None,
    audit_namespace: Namespace,
    scratch: ScratchSpace,
) -> tuple[list[Outcome], DataFrame]:
    """Load each dataset into its namespace and return the outcomes and archive members."""
    unpacked = UnpackedArchives.stage(
        select_current_archives(landing, list(targets)), scratch
    )
    members = scratch.store(_mark_superseded_members(unpacked.members()))
    skipped = members.where(~F.col("status").isin("loadable", "folder"))
    loadable = unpacked.without(skipped, scratch)
    table_schemas = _infer_table_schemas(members, targets)

    def load_table(table: Table) -> None:
        table_schema = table_schemas[table]
        records = loadable.records_of(table_schema.dataset, table.name)
        warehouse.replace(
            table,
            records.select(
                *extract_record_columns(table_schema.column_names)
            ).distinct(),
        )

    skipped_files = skipped.select(*_ARCHIVE_KEY, "member_no", "member_name", "status")
    jobs = [
        lambda: quarantine(warehouse, "SKIPPED_FILES", skipped_files, audit_namespace),
        lambda: quarantine(
            warehouse, "SKIPPED_ELEMENTS", loadable.strays(), audit_namespace
        ),
        lambda: for_each_table(warehouse, "load", table_schemas, load_table, progress),
    ]
    return run_concurrently(warehouse.spark, jobs)[-1], members


def load_archives(
    warehouse: Warehouse,
    landing: DataFrame,
    datasets: Sequence[str] = DATASETS,
    progress: Progress | None = None,
    audit_namespace: Namespace = SHARED,
) -> list[Outcome]:
    """Create or replace one history table for each table in the datasets' current archives.

    Members that share a table name are chunks of one table, and a redelivered chunk replaces the
    earlier one. Keys match columns case-insensitively, and rows are deduplicated. Skipped archives
    and members are quarantined in the SKIPPED_FILES audit table, and non-object elements in
    SKIPPED_ELEMENTS.

    The archives are unpacked once. Each table's job then reads only its own records, in splits
    that are independent of archive size.
    """
    targets = {dataset: Namespace.history(dataset) for dataset in datasets}
    with ScratchSpace(warehouse.spark) as scratch:
        return _load_datasets(
            warehouse, landing, targets, progress, audit_namespace, scratch
        )[0]


@dataclass(frozen=True)
class Route:
    """A dataset's landing folder and target namespace."""

    folder: str
    namespace: Namespace


def load_folders(warehouse: Warehouse, routes: Mapping[str, Route]) -> DataFrame:
    """Load each dataset's folder like ``load_archives``, ordering archives by name.

    Returns the LANDED_FILES audit table, with one row per source file and target table.
    ``objects`` counts the objects that the file contributed, and ``table_rows`` is the table's
    final row count. Every other file has one row, whose ``status`` is 'ignored' (excluded by
    name), 'damaged' (corrupt or unreadable) or 'unused'.
    """
    targets = {dataset: route.namespace for dataset, route in routes.items()}
    if len(set(targets.values())) < len(targets):
        raise ValueError("every dataset needs a namespace of its own")
    spark = warehouse.spark
    folders = {dataset: route.folder for dataset, route in routes.items()}
    landing = scan_landing_folders(spark, folders, by_name=True)
    with ScratchSpace(spark) as scratch:
        outcomes, members = _load_datasets(
            warehouse, landing, targets, None, SHARED, scratch
        )
        raise_on_failure(outcomes)

        def count_rows(table: Table, table_schema: Row) -> tuple[str, str, int]:
            return table_schema.dataset, table.name, warehouse.read(table).count()

        count_jobs = [
            partial(count_rows, *item)
            for item in _infer_table_schemas(members, targets).items()
        ]
        schema = "dataset string, table_name string, table_rows bigint"
        row_counts = metadata_frame(spark, run_concurrently(spark, count_jobs), schema)
        by_file_and_table = members.where(F.col("status") == "loadable").groupBy(
            "file_id", *TABLE_KEY
        )
        load_stats = lookup_join(
            by_file_and_table.agg(F.sum("objects").alias("objects")),
            row_counts,
            TABLE_KEY,
        )
        bad_archives = members.where(F.col("member_no").isNull()).select("file_id")
        status = (
            F.when(F.col("decision") != "selected", "ignored")
            .when(F.col("is_bad"), "damaged")
            .when(F.col("table_name").isNull(), "unused")
            .otherwise("loaded")
        )
        files = flag_matches(route_files(landing), bad_archives, "is_bad")
        report = files.join(load_stats, ["file_id", "dataset"], "left").select(
            "dataset",
            "file_name",
            "table_name",
            status.alias("status"),
            "objects",
            "table_rows",
        )
        return save_report(warehouse, "LANDED_FILES", report)


def _quarantine_bad_archives(warehouse: Warehouse, statuses: DataFrame) -> None:
    bad_archives = statuses.where(F.col("status") != "ok").select(
        *_ARCHIVE_KEY, "status"
    )
    quarantine(warehouse, "BAD_ARCHIVES", bad_archives)


def list_members(warehouse: Warehouse, landing: DataFrame) -> DataFrame:
    """List the members of valid current archives; quarantine invalid archives in BAD_ARCHIVES."""
    listing = save_report(
        warehouse, "ARCHIVE_LISTING", list_archives(select_current_archives(landing))
    )
    _quarantine_bad_archives(warehouse, listing)
    is_folder = F.col("member_name").endswith("/")
    return listing.where(F.col("member_no").isNotNull()).select(
        *MEMBER_KEY,
        "dataset",
        "member_name",
        is_folder.alias("is_folder"),
        F.when(~is_folder, extract_table_name("member_name")).alias("table_name"),
        "size_bytes",
        "sha256",
    )


def check_archives(warehouse: Warehouse, landing: DataFrame) -> DataFrame:
    """Report each current archive's status and, if valid, size; invalid ones go to BAD_ARCHIVES."""
    status = F.max("status")
    size_metrics = {
        "members": F.count("member_no").cast("int"),
        "json_members": F.count_if(F.col("member_name").endswith(".json")).cast("int"),
        "unpacked_bytes": F.coalesce(F.sum("size_bytes"), F.lit(0)),
    }
    by_archive = list_archives(select_current_archives(landing)).groupBy(*_ARCHIVE_KEY)
    checks = by_archive.agg(
        status.alias("status"),
        *(
            F.when(status == "ok", metric).alias(name)
            for name, metric in size_metrics.items()
        ),
    )
    checks = save_report(warehouse, "ARCHIVE_CHECKS", checks)
    _quarantine_bad_archives(warehouse, checks)
    return checks


def find_undelivered_tables(stack: StackedTables, landing: DataFrame) -> DataFrame:
    """Return the live and history tables that have no loadable member in the current archives."""
    members = inspect_members(select_current_archives(landing))
    delivered = (
        members.where(F.col("status") == "loadable").select(*TABLE_KEY).distinct()
    )
    table_pairs = stack.twins(stack.with_row_counts(stack.tables(LIVE, HISTORY)))
    return table_pairs.join(delivered, list(TABLE_KEY), "left_anti").select(
        *TABLE_KEY,
        F.col("live.row_count").alias("live_rows"),
        F.col("history.row_count").alias("history_rows"),
        F.col("table_name").endswith("_TEMP").alias("is_staging_leftover"),
    )
