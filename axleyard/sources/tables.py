"""Readers for the input tables, each a ``<table>.parquet`` file or directory in one folder."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from axleyard.vehicle_model import (
    BRANCH_NAMES,
    BRANCHES,
    VEHICLE_COLUMNS,
    LINK_COLUMNS,
    VehicleTables,
)

# Branches with a dedicated configuration table; the rest share chassis_configs.
_CONFIG_TABLES = {"engine": "engine_configs", "transmission": "transmissions"}
_CHASSIS_BRANCHES = [branch for branch in BRANCHES if branch.name not in _CONFIG_TABLES]


def _build_string_schema(columns: Iterable[str]) -> str:
    return ", ".join(f"{column} string" for column in columns)


_LANDING_SCHEMA = "file_id bigint, dataset string, file_name string, modified_at timestamp_ntz, content binary"
SCHEMAS = {
    "landing_files": _LANDING_SCHEMA,
    "vehicle_base_files": _LANDING_SCHEMA,
    "json_files": (
        "file_id bigint, delivery_id bigint, dataset string, file_path string, "
        "received_at timestamp_ntz, body string"
    ),
    "staged_records": (
        "file_name string, record_no bigint, staged_at timestamp_ntz, record_text string"
    ),
    "warehouse_tables": (
        "table_id bigint, dataset string, layer string, snapshot_date date, table_name string, "
        "kind string, column_names array<string>"
    ),
    "warehouse_rows": "table_id bigint, cells array<string>",
    "link_changes": (
        "change_id bigint, changed_at timestamp_ntz, received_at timestamp_ntz, "
        f"change_type string, {_build_string_schema(LINK_COLUMNS)}"
    ),
    "product_supersessions": _build_string_schema(
        ["old_product_id", "new_product_id", "rev_date", "note"]
    ),
    "vehicles": _build_string_schema(["id", *VEHICLE_COLUMNS]),
    "vehicle_links": _build_string_schema(LINK_COLUMNS),
    "chassis_configs": _build_string_schema(
        [
            "id",
            "branch",
            *(column for branch in _CHASSIS_BRANCHES for column in branch.columns),
        ]
    ),
    **{
        _CONFIG_TABLES[branch.name]: _build_string_schema(["id", *branch.columns])
        for branch in BRANCHES
        if branch.name in _CONFIG_TABLES
    },
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def read_all_landing_files(spark: SparkSession, folder: str) -> DataFrame:
    """Union the landing files with the vehicle base files, which sort last by ``file_id``."""
    landing_files, vehicle_base_files = (
        read_table(spark, folder, name).withColumn(
            "file_id", F.struct(F.lit(index).alias("listing"), "file_id")
        )
        for index, name in enumerate(["landing_files", "vehicle_base_files"])
    )
    return landing_files.union(vehicle_base_files)


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Read one input table as a stream that also picks up part files added later."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The streaming file source accepts a single file only when its path is written as a glob.
    return reader.parquet(f"{folder}/{{{name}.parquet}}")


def read_vehicle_tables(spark: SparkSession, folder: str) -> VehicleTables:
    """Read the live hub, bridges and configuration views from their exported tables."""
    is_chassis = F.col("branch").isin([branch.name for branch in _CHASSIS_BRANCHES])
    configs = read_table(spark, folder, "chassis_configs").where(is_chassis)
    for branch, table in _CONFIG_TABLES.items():
        branch_configs = read_table(spark, folder, table).withColumn(
            "branch", F.lit(branch)
        )
        configs = configs.unionByName(branch_configs, allowMissingColumns=True)
    links = read_table(spark, folder, "vehicle_links").where(
        F.col("branch").isin(*BRANCH_NAMES)
    )
    return VehicleTables(read_table(spark, folder, "vehicles"), links, configs)
