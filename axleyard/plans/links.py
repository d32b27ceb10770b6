"""Plans for validating and correcting the links between vehicles and their configurations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from axleyard.datasets import VEHICLE_DATASET, Namespace
from axleyard.operators import link_checks
from axleyard.operators.link_changes import merge_changes, read_merged_links
from axleyard.sinks.audit import save_report
from axleyard.sinks.table_jobs import raise_on_failure
from axleyard.sinks.warehouse import Warehouse
from axleyard.sources.tables import read_table, read_vehicle_tables
from axleyard.sources.vehicles import store_bridges
from axleyard.vehicle_model import BRANCH_NAMES


def orphan_links(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine the links whose vehicle or configuration doesn't exist."""
    orphans = link_checks.find_orphans(read_vehicle_tables(spark, folder))
    audit_namespace = Namespace.audit(VEHICLE_DATASET)
    return save_report(
        Warehouse.scratch(spark), "ORPHAN_LINKS", orphans, audit_namespace
    )


def near_miss_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find the link ids that fail to join only because of padding, and suggest matching ids."""
    return link_checks.find_padding_mismatches(read_vehicle_tables(spark, folder))


def repeated_view_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate ids in each view, which cause join fan-out in the wide table."""
    return link_checks.find_duplicate_ids(read_vehicle_tables(spark, folder))


def label_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find the make, model, trim, region and year codes that map to more than one label."""
    return link_checks.find_label_conflicts(read_table(spark, folder, "vehicles"))


def branch_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count the vehicles with links and with resolved links, per make and branch."""
    return link_checks.measure_coverage(read_vehicle_tables(spark, folder))


def config_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Count links, vehicles and makes per configuration, including unused configurations."""
    return link_checks.measure_config_usage(read_vehicle_tables(spark, folder))


def merge_link_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Apply upserts and deletes to the live bridge tables by key, and return all links."""
    warehouse = Warehouse.scratch(spark)
    links = read_table(spark, folder, "vehicle_links")
    store_bridges(warehouse, links)
    raise_on_failure(
        merge_changes(warehouse, read_table(spark, folder, "link_changes"))
    )
    unknown_branch_links = links.where(~links.branch.isin(*BRANCH_NAMES))
    return read_merged_links(warehouse).unionByName(
        unknown_branch_links, allowMissingColumns=True
    )
