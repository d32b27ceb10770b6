"""Append or upsert staged records into an existing table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from axleyard.datasets import Namespace, Table
from axleyard.functions.records import (
    decode_objects,
    extract_record_columns,
    with_record,
)
from axleyard.functions.text import quoted
from axleyard.operators.staged_load import RECORD_KEY, records_of, reject_reason
from axleyard.scaling.joins import flag_matches, lookup_join
from axleyard.scaling.ordering import first_per_key
from axleyard.scaling.scratch import ScratchSpace
from axleyard.sinks.audit import quarantine, save_report
from axleyard.sinks.warehouse import Warehouse


def append_files(warehouse: Warehouse, table: Table, records: DataFrame) -> None:
    """Append the distinct rows from each of the table's staged files in a single write.

    Deduplication is per file, so a row that appears in several files is appended once for each.
    """
    row = F.struct(*extract_record_columns(warehouse.read(table).columns)).alias("row")
    new_rows = (
        decode_objects(records_of(records, table.name))
        .select("file_name", row)
        .distinct()
    )
    warehouse.append(table, new_rows.select("row.*"))


def _get_latest_per_key(records: DataFrame, columns: list[str], key: str) -> DataFrame:
    """Return the latest record per key as ``row``, plus distinct keyless records with a reason."""
    row = F.struct(*extract_record_columns(columns))
    keyed = with_record(records).withColumns(
        {"row": row, "_key": extract_record_columns([key])[0]}
    )
    reason = (
        F.when(F.col("record").isNull(), reject_reason())
        .otherwise("no_key")
        .alias("reason")
    )
    rejection = F.when(
        F.col("_key").isNull(), F.struct(*RECORD_KEY, reason, "record_text")
    )
    newest_first = [F.desc(name) for name in ("staged_at", *RECORD_KEY)]
    candidates = keyed.select(
        "_key", "row", rejection.alias("unusable"), "staged_at", *RECORD_KEY
    )
    latest = first_per_key(candidates, ["_key", "unusable"], newest_first)
    return latest.select("_key", "row", "unusable")


def upsert_records(
    warehouse: Warehouse, table: Table, records: DataFrame, key: str
) -> DataFrame:
    """Upsert the latest staged record per key, replacing all existing rows with that key.

    Returns the saved report of merged keys, with ``origin`` set to 'updated' or 'inserted'.
    Records that aren't JSON objects or have no key are quarantined in the dataset's
    UNMERGED_RECORDS audit table.
    """
    audit = Namespace.audit(table.dataset)
    target = warehouse.read(table)
    existing = target.select(
        F.col(quoted(key)).alias("_key"), F.struct("*").alias("row")
    )
    with ScratchSpace(warehouse.spark) as scratch:
        table_records = records_of(records, table.name)
        latest = scratch.store(_get_latest_per_key(table_records, target.columns, key))
        rejected = latest.where(F.col("_key").isNull()).select("unusable.*")
        quarantine(warehouse, "UNMERGED_RECORDS", rejected, audit)

        upserts = latest.where(F.col("_key").isNotNull()).drop("unusable")
        keys = flag_matches(
            upserts.select("_key"), existing.select("_key").distinct(), "was_stored"
        )
        origin = (
            F.when(F.col("was_stored"), "updated").otherwise("inserted").alias("origin")
        )
        merged_keys = keys.select(F.col("_key").alias(key), origin)
        merged_keys = save_report(
            warehouse, f"{table.name}_MERGED_KEYS", merged_keys, audit
        )

        unchanged = lookup_join(existing, upserts.select("_key"), ["_key"], "left_anti")
        warehouse.replace(table, unchanged.unionByName(upserts).select("row.*"))
    return merged_keys
