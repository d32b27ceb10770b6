"""Plans to load, merge, audit and chunk staged records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from axleyard.datasets import Namespace, Table
from axleyard.operators.chunking import load_through_chunks, write_chunks
from axleyard.operators.schemas import infer_union_schema
from axleyard.operators.staged_load import (
    audit_load,
    load_staged_files,
    map_records_to_columns,
    get_rejected_records,
)
from axleyard.operators.table_updates import append_files, upsert_records
from axleyard.scaling.joins import lookup_join
from axleyard.scaling.scratch import new_scratch_folder
from axleyard.sinks.audit import quarantine
from axleyard.sinks.warehouse import Warehouse
from axleyard.sources.stacked import StackedTables
from axleyard.sources.tables import read_table

# Columns of the product and product position tables.
PRODUCT_COLUMNS = (
    "productid productname categoryid description hazardous revdate barcode".split()
)
POSITION_COLUMNS = "productpositionid productid placement quantity revdate".split()

_PRODUCTS = Namespace.live("PCDB").table("PRODUCTS")
_POSITIONS = Namespace.live("PCDB").table("PRODUCTPOSITION")


def _read_staged_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "staged_records")


def _import_table(
    spark: SparkSession, folder: str, table: Table, columns: list[str]
) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    warehouse.create(table, StackedTables.read(spark, folder).select(table, columns))
    return warehouse


def load_staged_records(spark: SparkSession, folder: str) -> DataFrame:
    """Load each staged file by column name and return the stored rows, deduplicated per file."""
    return load_staged_files(
        _read_staged_records(spark, folder), new_scratch_folder(spark, "staged-load")
    ).rows


def load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the resent, rejected, discarded and loaded records in each file."""
    return audit_load(Warehouse.scratch(spark), _read_staged_records(spark, folder))


def rejected_records(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine invalid records with their rejection reasons."""
    rejected_df = get_rejected_records(_read_staged_records(spark, folder))
    return quarantine(Warehouse.scratch(spark), "REJECTED_RECORDS", rejected_df)


def match_by_column_name(spark: SparkSession, folder: str) -> DataFrame:
    """Map the staged product records onto the product table's columns, ignoring case."""
    return map_records_to_columns(
        _read_staged_records(spark, folder), _PRODUCTS.name, PRODUCT_COLUMNS
    )


def union_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Infer each table's union schema, with the frequency and case variants of each key."""
    return infer_union_schema(_read_staged_records(spark, folder))


def append_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Append each staged product position file and count the occurrences of each stored row."""
    warehouse = _import_table(spark, folder, _POSITIONS, POSITION_COLUMNS)
    append_files(warehouse, _POSITIONS, _read_staged_records(spark, folder))
    return (
        warehouse.read(_POSITIONS)
        .groupBy(POSITION_COLUMNS)
        .agg(F.count("*").alias("copies"))
    )


def upsert_staged_products(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert staged products into the live table by ID and return its rows with their origin."""
    warehouse = _import_table(spark, folder, _PRODUCTS, PRODUCT_COLUMNS)
    upserted_keys_df = upsert_records(
        warehouse, _PRODUCTS, _read_staged_records(spark, folder), "productid"
    )
    products_df = lookup_join(
        warehouse.read(_PRODUCTS), upserted_keys_df, ["productid"], "left"
    )
    return products_df.fillna("live", ["origin"])


def split_compress_records(
    spark: SparkSession, folder: str, records_per_chunk: int = 500
) -> DataFrame:
    """Split the staged files into gzip chunks, then read back and summarise each chunk."""
    chunks_df = write_chunks(
        Warehouse.scratch(spark), _read_staged_records(spark, folder), records_per_chunk
    )
    return chunks_df.select(
        "file_name", "chunk_no", "records", "first_record_no", "last_record_no"
    )


def load_gzip_chunks(
    spark: SparkSession, folder: str, records_per_chunk: int = 1_000
) -> DataFrame:
    """Load all staged files, splitting large files into gzip chunks first."""
    warehouse = Warehouse.scratch(spark)
    output_path = new_scratch_folder(spark, "chunk-load")
    return load_through_chunks(
        warehouse, _read_staged_records(spark, folder), output_path, records_per_chunk
    ).rows
