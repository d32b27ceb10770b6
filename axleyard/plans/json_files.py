"""Plans for validating and loading the JSON files extracted from past deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from axleyard.operators.file_load import (
    check_files,
    load_deliveries,
    find_table_name_collisions,
)
from axleyard.operators.schemas import infer_first_record_columns, find_dropped_keys
from axleyard.sinks.warehouse import Warehouse
from axleyard.sources.json_files import describe_elements
from axleyard.sources.tables import read_table


def _read_json_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "json_files")


def load_json_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load every delivery, overwriting each file's target table, and return the stored rows."""
    return load_deliveries(Warehouse.scratch(spark), _read_json_files(spark, folder))


def table_name_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Find the files within a delivery that would overwrite the same table."""
    return find_table_name_collisions(_read_json_files(spark, folder))


def json_file_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Report why each file would be loaded, skipped or rejected, and quarantine rejected files."""
    return check_files(Warehouse.scratch(spark), _read_json_files(spark, folder))


def json_array_elements(spark: SparkSession, folder: str) -> DataFrame:
    """Explode each file's top-level array into one indexed row per element."""
    return describe_elements(_read_json_files(spark, folder))


def first_record_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Infer each file's all-string schema from its first record."""
    return infer_first_record_columns(_read_json_files(spark, folder))


def dropped_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Report the values dropped on load because their key isn't in the file's first record."""
    return find_dropped_keys(_read_json_files(spark, folder))
