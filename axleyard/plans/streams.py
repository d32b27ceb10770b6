"""Streaming plans that start from empty state and process all available input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from axleyard.scaling.scratch import new_scratch_folder
from axleyard.sources.tables import read_table, stream_table
from axleyard.streaming.archives import ArchiveIngestion
from axleyard.streaming.links import ChangesByMake, LinkState
from axleyard.streaming.schemas import SchemaChanges
from axleyard.streaming.staged import DistinctLoad, FileCompleteness, RejectRates

# Columns of the product attribute assignment table.
ASSIGNMENT_COLUMNS = "assignmentid productid attributeid required styleid".split()


def stream_archive_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Extract current archives as they arrive and return ingestion totals per table."""
    job = ArchiveIngestion(spark, new_scratch_folder(spark, "archive-intake"))
    return job.catch_up(stream_table(spark, folder, "landing_files"))


def stream_distinct_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the attribute assignments, deduplicating rows across deliveries."""
    output_path = new_scratch_folder(spark, "distinct-load")
    job = DistinctLoad(spark, output_path, "ATTRIBUTEASSIGNMENT", ASSIGNMENT_COLUMNS)
    return job.catch_up(stream_table(spark, folder, "staged_records"))


def stream_reject_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Track the daily record rejection rate per table."""
    job = RejectRates(spark, new_scratch_folder(spark, "reject-rates"))
    return job.catch_up(stream_table(spark, folder, "staged_records"))


def stream_file_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Track the completeness of each uploaded file and report gaps in its record numbers."""
    job = FileCompleteness(spark, new_scratch_folder(spark, "file-completeness"))
    return job.catch_up(stream_table(spark, folder, "staged_records"))


def stream_schema_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Detect schema changes between consecutive files for each table."""
    job = SchemaChanges(spark, new_scratch_folder(spark, "schema-changes"))
    return job.catch_up(stream_table(spark, folder, "json_files"))


def stream_link_state(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain the latest state of every changed link."""
    job = LinkState(spark, new_scratch_folder(spark, "link-state"))
    return job.catch_up(stream_table(spark, folder, "link_changes"))


def stream_changes_by_make(spark: SparkSession, folder: str) -> DataFrame:
    """Count link upserts per day, make and branch."""
    vehicles_df = read_table(spark, folder, "vehicles")
    job = ChangesByMake(
        spark, new_scratch_folder(spark, "changes-by-make"), vehicles_df
    )
    return job.catch_up(stream_table(spark, folder, "link_changes"))
