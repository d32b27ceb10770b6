"""Validate unpacked JSON files and load them per delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from axleyard.functions.paths import extract_table_name
from axleyard.functions.records import decode_objects, extract_record_cells
from axleyard.scaling.jobs import run_concurrently
from axleyard.scaling.joins import flag_matches
from axleyard.scaling.scratch import ScratchSpace
from axleyard.sinks.audit import quarantine, save_report
from axleyard.sinks.batches import KeyedTable
from axleyard.sinks.warehouse import Warehouse
from axleyard.sources.json_files import (
    UNREADABLE_STATUSES,
    explode_elements,
    inspect_files,
    is_object_element,
)

_DELIVERY_TABLE_KEY = ("delivery_id", "table_name")


def get_delivery_rows_table(warehouse: Warehouse) -> KeyedTable:
    """Return the table of loaded rows for all deliveries, with ``column_names`` and ``cells``."""
    return KeyedTable(warehouse.spark, warehouse.folder("deliveries"), ["delivery_id"])


def read_delivery(warehouse: Warehouse, delivery_id: int, table_name: str) -> DataFrame:
    """Read one table from a delivery. Rows are stored sorted, which enables data skipping."""
    delivery = get_delivery_rows_table(warehouse).read(
        key_filter=F.col("delivery_id") == delivery_id
    )
    return delivery.where(F.col("table_name") == table_name)


def load_deliveries(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Load each delivery, overwriting its previously loaded rows, and return all stored rows.

    Each loadable file is a full snapshot, so only the latest file per table is used. Columns are
    inferred from its first object, and its rows are deduplicated. Other files are quarantined in
    the UNUSED_JSON_FILES audit table, and non-object elements in SKIPPED_JSON_ELEMENTS.
    """
    target = get_delivery_rows_table(warehouse)
    with ScratchSpace(warehouse.spark) as scratch:
        inspected = scratch.store(inspect_files(files))
        is_loadable = F.col("status") == "loadable"
        latest_files = (
            inspected.where(is_loadable)
            .groupBy(*_DELIVERY_TABLE_KEY)
            .agg(F.max("file_id").alias("file_id"))
        )
        flagged = flag_matches(
            inspected, scratch.store(latest_files.select("file_id")), "is_used"
        )

        reason = (
            F.when(is_loadable, "replaced").otherwise(F.col("status")).alias("status")
        )
        unused_files = flagged.where("NOT is_used").select(
            "file_id", "delivery_id", "file_path", reason
        )
        metadata_columns = (*_DELIVERY_TABLE_KEY, "file_id", "column_names")
        elements = explode_elements(flagged.where("is_used"), *metadata_columns)
        skipped_elements = elements.where(
            ~is_object_element(F.col("record_text"))
        ).drop("column_names")
        rows = (
            decode_objects(elements)
            .select(*metadata_columns, extract_record_cells().alias("cells"))
            .distinct()
        )
        sorted_rows = rows.sortWithinPartitions(*_DELIVERY_TABLE_KEY)
        jobs = [
            lambda: quarantine(warehouse, "UNUSED_JSON_FILES", unused_files),
            lambda: quarantine(warehouse, "SKIPPED_JSON_ELEMENTS", skipped_elements),
            lambda: target.upsert(target.next_batch(), sorted_rows, cleared=inspected),
        ]
        run_concurrently(warehouse.spark, jobs)
    return target.read()


def check_files(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Report why each file would be loaded, skipped or rejected; rejects go to BAD_JSON_FILES."""
    column_count = F.nullif(F.array_size("column_names"), F.lit(0)).alias(
        "column_count"
    )
    checks = inspect_files(files).select(
        "file_id", "status", "elements", "objects", column_count
    )
    checks = save_report(warehouse, "JSON_FILE_CHECKS", checks)
    rejected = checks.where(F.col("status").isin(*UNREADABLE_STATUSES)).select(
        "file_id", "status"
    )
    quarantine(warehouse, "BAD_JSON_FILES", rejected)
    return checks


def find_table_name_collisions(files: DataFrame) -> DataFrame:
    """Return tables that several files in one delivery map to; only the latest would be loaded."""
    with_table_name = files.withColumn(
        "table_name", extract_table_name("file_path")
    ).where("table_name != ''")
    sorted_files = F.sort_array(F.collect_list(F.struct("file_id", "file_path")))
    groups = with_table_name.groupBy(*_DELIVERY_TABLE_KEY).agg(
        F.count("*").alias("files"),
        sorted_files["file_path"].alias("file_paths"),
        F.max("file_id").alias("last_file_id"),
    )
    distinct_paths = (
        F.size(F.array_distinct("file_paths")).cast("bigint").alias("distinct_paths")
    )
    return groups.where("files > 1").select(
        *_DELIVERY_TABLE_KEY, "files", distinct_paths, "file_paths", "last_file_id"
    )
