"""Denormalise the product and attribute datasets into one table that a catalog can query."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from axleyard.datasets import Namespace, Table
from axleyard.functions.cells import select_by_name
from axleyard.operators.publishing import build_and_publish
from axleyard.scaling.joins import skew_aware_left_join, lookup_join
from axleyard.scaling.scratch import ScratchSpace
from axleyard.sinks.table_jobs import Outcome
from axleyard.sinks.warehouse import Warehouse

_PCDB = Namespace.live("PCDB")
_PADB = Namespace.live("PADB")

PRODUCT_ATTRIBUTES = Namespace.history("PCDB").table("PRODUCT_ATTRIBUTES")
# Live source tables and the columns selected from each.
SOURCES = {
    _PCDB.table("PRODUCTS"): "productid productname categoryid",
    _PCDB.table("CATEGORY"): "categoryid categoryname",
    _PADB.table("ATTRIBUTEASSIGNMENT"): "productid assignmentid attributeid required",
    _PADB.table("ATTRIBUTE"): "attributeid attributename datatype unitcode",
    _PADB.table("VALIDVALUE"): "assignmentid validvalue",
}
_COLUMNS = (
    """productid productname categoryid categoryname assignmentid attributeid required
    attributename datatype unitcode""".split()
)


def _read(warehouse: Warehouse, table: Table) -> DataFrame:
    """Read a source table, treating missing columns as null and a missing table as empty."""
    df = warehouse.read(table) if warehouse.exists(table) else warehouse.spark.range(0)
    return select_by_name(df, SOURCES[table].split())


def _join_product_attributes(warehouse: Warehouse, scratch: ScratchSpace) -> DataFrame:
    products, categories, assignments, attributes, values = (
        _read(warehouse, table) for table in SOURCES
    )
    sorted_values = F.sort_array(F.collect_set("validvalue")).alias("valid_values")
    valid_values = values.dropna().groupBy("assignmentid").agg(sorted_values)
    assigned_attrs = skew_aware_left_join(assignments, attributes, ["attributeid"])
    # Materialize so the final join can size and sample this side without recomputing two joins.
    details = scratch.store(
        lookup_join(assigned_attrs, valid_values, ["assignmentid"], "left")
    )
    products_with_category = skew_aware_left_join(products, categories, ["categoryid"])
    return skew_aware_left_join(products_with_category, details, ["productid"]).select(
        *_COLUMNS, F.coalesce("valid_values", F.array()).alias("valid_values")
    )


def rebuild_product_attributes(warehouse: Warehouse) -> list[Outcome]:
    """Write and publish every product with its category, attributes and their valid values.

    Unmatched rows are kept, with nulls or an empty ``valid_values`` array. Join keys are compared
    as exact strings, null keys never match, and duplicate keys fan out.
    """
    with ScratchSpace(warehouse.spark) as scratch:
        return build_and_publish(
            warehouse,
            PRODUCT_ATTRIBUTES,
            lambda: _join_product_attributes(warehouse, scratch),
        )
