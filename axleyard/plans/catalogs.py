"""Plans for the parts catalog: searches, facets, year ranges, groups and supersessions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from axleyard.datasets import LIVE
from axleyard.operators import catalog, products, relationships
from axleyard.operators.catalog import SearchCriterion, Facet
from axleyard.plans.workspace import import_warehouse
from axleyard.sinks.table_jobs import raise_on_failure
from axleyard.sources.tables import read_table, read_vehicle_tables

_DIESEL_AUTOMATIC_ALL_WHEEL = (
    SearchCriterion("engine", "fuel_type", ("diesel",)),
    SearchCriterion("transmission", "transmission_control_type", ("automatic",)),
    SearchCriterion("drive", "drive_type", ("4wd", "awd")),
)
_REGION_BODY_FUEL = (
    Facet("r", "region"),
    Facet("b", "body_type", branch="body"),
    Facet("f", "fuel_type", branch="engine"),
)


def vehicle_search(
    spark: SparkSession,
    folder: str,
    criteria: Sequence[SearchCriterion] = _DIESEL_AUTOMATIC_ALL_WHEEL,
) -> DataFrame:
    """Find the vehicles that match all criteria, such as fuel, transmission and drive type."""
    return catalog.search_vehicles(read_vehicle_tables(spark, folder), criteria)


def vehicle_facets(
    spark: SparkSession, folder: str, facets: Sequence[Facet] = _REGION_BODY_FUEL
) -> DataFrame:
    """Count distinct vehicles by region, body type and fuel type, with all subtotals."""
    return catalog.count_facets(read_vehicle_tables(spark, folder), facets)


def model_year_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Collapse the engine links into contiguous year ranges per model."""
    return catalog.compute_engine_year_ranges(read_vehicle_tables(spark, folder))


def identical_vehicles(spark: SparkSession, folder: str) -> DataFrame:
    """Group vehicles with identical configurations, so they can share one fitment."""
    return catalog.group_identical_vehicles(read_vehicle_tables(spark, folder))


def engine_sharing_families(spark: SparkSession, folder: str) -> DataFrame:
    """Find the connected components of models linked by shared engines."""
    return relationships.engine_families(read_vehicle_tables(spark, folder))


def resolve_supersessions(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each superseded product to its current replacement."""
    return relationships.current_products(
        read_table(spark, folder, "product_supersessions")
    )


def product_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Publish every product with its category, its attributes and their allowed values."""
    source_names = [f"{table.dataset}.{table.name}" for table in products.SOURCES]
    is_source = F.concat_ws(".", "dataset", "table_name").isin(source_names) & (
        F.col("kind") == "TABLE"
    )
    warehouse = import_warehouse(spark, folder, is_source & (F.col("layer") == LIVE))
    raise_on_failure(products.rebuild_product_attributes(warehouse))
    return warehouse.read(products.PRODUCT_ATTRIBUTES.live_twin())
