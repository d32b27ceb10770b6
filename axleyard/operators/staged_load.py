"""Load staged files from record-level rows keyed by ``file_name`` and ``record_no``.

Rows with the same key are duplicates. A file's records are never grouped into a single task, so
the load tolerates skew where one file holds most of the data.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from axleyard.functions.bitmaps import bit_mask, word_no
from axleyard.functions.evaluation import with_computed_column
from axleyard.functions.paths import extract_table_name
from axleyard.functions.records import (
    extract_column_names,
    decode_objects,
    extract_record_cells,
    extract_record_columns,
    with_record,
)
from axleyard.functions.strict_json import is_json_object, get_json_type
from axleyard.scaling.joins import lookup_join
from axleyard.scaling.scratch import ScratchSpace, store
from axleyard.scaling.sizing import spread
from axleyard.sinks.audit import save_report
from axleyard.sinks.warehouse import Warehouse

RECORD_KEY = ("file_name", "record_no")
# Schema inference scans record numbers below this first, and the rest only if it finds no object.
_SCHEMA_SAMPLE_RECORDS = 8


def records_of(records: DataFrame, table_name: str) -> DataFrame:
    """Return one table's staged records, distributed across partitions for decoding."""
    return spread(records.where(extract_table_name("file_name") == table_name))


def with_validity(records: DataFrame) -> DataFrame:
    """Add an ``is_object`` flag marking records that are JSON objects and can be loaded."""
    return with_computed_column(
        records, "is_object", is_json_object(F.col("record_text"))
    )


def reject_reason() -> Column:
    """Return the reason a record isn't a JSON object: 'missing', 'malformed' or 'not_object'."""
    kind = get_json_type(F.col("record_text"))
    return (
        F.when(kind.isin("missing", "malformed"), kind)
        .otherwise("not_object")
        .alias("reason")
    )


def get_rejected_records(records: DataFrame) -> DataFrame:
    """Return the distinct records that a load rejects, with their table name and reason."""
    return describe_rejects(with_validity(spread(records)).where("NOT is_object"))


def describe_rejects(rejected: DataFrame) -> DataFrame:
    """Build the ``get_rejected_records`` output for records already known not to be objects."""
    deduplicated = rejected.select(*RECORD_KEY, "record_text").distinct()
    table_name = extract_table_name("file_name").alias("table_name")
    return deduplicated.select(*RECORD_KEY, table_name, reject_reason(), "record_text")


def map_records_to_columns(
    records: DataFrame, table_name: str, columns: Sequence[str]
) -> DataFrame:
    """Map a table's staged JSON objects to the given columns by name, one row per record."""
    decoded = decode_objects(records_of(records, table_name))
    return decoded.select(*RECORD_KEY, *extract_record_columns(columns)).distinct()


def _get_first_object_columns(records: DataFrame) -> DataFrame:
    parsed = with_computed_column(
        records, "column_names", extract_column_names(F.col("record_text"))
    )
    objects = parsed.where(F.col("column_names").isNotNull())
    first_object_columns = F.min_by("column_names", "record_no").alias("column_names")
    return objects.groupBy("file_name").agg(first_object_columns)


def _infer_file_columns(records: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Infer ``column_names`` from each file's first JSON object without decoding whole files."""
    in_sample = F.col("record_no") < _SCHEMA_SAMPLE_RECORDS
    inferred = scratch.store(_get_first_object_columns(records.where(in_sample)))
    files = records.select("file_name").distinct()
    pending, pending_count = scratch.store_counting(
        files.join(inferred, "file_name", "left_anti")
    )
    if not pending_count:
        return inferred
    remaining_records = lookup_join(
        records.where(~in_sample), pending, ["file_name"], "left_semi"
    )
    return inferred.unionByName(
        scratch.store(_get_first_object_columns(remaining_records))
    )


def _classify_records(records: DataFrame, file_columns: DataFrame) -> DataFrame:
    """Add ``is_loaded``, keeping ``cells`` for loaded records and number and text for rejects."""
    decoded = with_record(
        lookup_join(spread(records), file_columns, ["file_name"], "left")
    )
    is_loaded = F.col("record").isNotNull()
    return decoded.where(~is_loaded | (F.array_size("column_names") > 0)).select(
        "file_name",
        is_loaded.alias("is_loaded"),
        "column_names",
        F.when(is_loaded, extract_record_cells()).alias("cells"),
        F.when(~is_loaded, F.col("record_no")).alias("record_no"),
        F.when(~is_loaded, F.col("record_text")).alias("record_text"),
    )


def _table_folder(table_name: Column) -> Column:
    """Build a path-safe, bounded-length partition value from a table name's prefix and MD5 hash."""
    prefix = F.regexp_extract(table_name, r"^\w{0,32}", 0)
    return F.concat_ws("-", F.lit("t"), prefix, F.md5(table_name))


@dataclass(frozen=True)
class StagedLoad:
    """The stored result of a load, partitioned by outcome and table."""

    stored: DataFrame

    @property
    def rows(self) -> DataFrame:
        """The loaded rows from all files."""
        loaded = self.stored.where("outcome = 'loaded'")
        return loaded.select("file_name", "table_name", "column_names", "cells")

    @property
    def skipped(self) -> DataFrame:
        """The rejected records, as returned by ``get_rejected_records``."""
        skipped = self.stored.where("outcome = 'skipped'")
        return skipped.select(*RECORD_KEY, "table_name", reject_reason(), "record_text")

    def table(self, name: str) -> DataFrame:
        """Return one table's loaded rows, using partition pruning to skip other tables' files."""
        return StagedLoad(
            self.stored.where(F.col("table") == _table_folder(F.lit(name)))
        ).rows


def load_staged_files(records: DataFrame, output_path: str) -> StagedLoad:
    """Load staged files by column name into ``output_path``, which must not exist yet.

    Each file's columns are inferred from its first JSON object, and rows are deduplicated per
    file. Records that aren't JSON objects are marked as skipped and stored in the same write.
    """
    with ScratchSpace(records.sparkSession) as scratch:
        classified = _classify_records(
            records, _infer_file_columns(records, scratch)
        ).distinct()
        outcome = F.when(F.col("is_loaded"), "loaded").otherwise("skipped")
        name = extract_table_name("file_name")
        derived_columns = {
            "table_name": name,
            "outcome": outcome,
            "table": _table_folder(name),
        }
        # Rebalance so that each task doesn't write a small file for every table.
        rebalanced = classified.withColumns(derived_columns).hint(
            "rebalance", "outcome", "table"
        )
        return StagedLoad(
            store(rebalanced.drop("is_loaded"), output_path, "outcome", "table")
        )


def audit_load(warehouse: Warehouse, records: DataFrame) -> DataFrame:
    """Write per-file counts of resent, rejected, discarded and loaded records to LOAD_AUDIT."""
    bucket_counts = records.groupBy("file_name", word_no("record_no")).agg(
        F.count("*").alias("received"),
        F.bit_count(F.bit_or(bit_mask("record_no"))).alias("records"),
    )
    received = bucket_counts.groupBy("file_name").agg(
        F.sum("received").alias("received"), F.sum("records").alias("records")
    )
    with ScratchSpace(warehouse.spark) as scratch:
        file_columns = _infer_file_columns(records, scratch)
        classified = (
            _classify_records(records, file_columns)
            .drop("column_names", "record_text")
            .distinct()
        )
        counts = classified.groupBy("file_name").agg(
            F.count_if(~F.col("is_loaded")).alias("rejected"),
            F.count_if("is_loaded").alias("loaded"),
        )
        column_counts = file_columns.select(
            "file_name", F.size("column_names").alias("column_count")
        )
        stats = received.join(counts, "file_name", "left").join(
            column_counts, "file_name", "left"
        )
        audit = stats.fillna(0).selectExpr(
            "file_name",
            "column_count",
            "received",
            "received - records AS resent",
            "rejected",
            "records - rejected - loaded AS discarded",
            "loaded",
        )
        return save_report(warehouse, "LOAD_AUDIT", audit)
