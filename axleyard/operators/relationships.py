"""Resolve transitive relationships: product supersession chains and models that share engines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from axleyard.scaling.graphs import connected_components, resolve_chains
from axleyard.scaling.joins import lookup_join
from axleyard.scaling.scratch import ScratchSpace, materialize
from axleyard.vehicle_model import VehicleTables


def current_products(supersessions: DataFrame) -> DataFrame:
    """Resolve superseded products to current ones, following the latest successor at each hop."""
    latest = F.max(F.struct("rev_date", "new_product_id"))["new_product_id"]
    edges = supersessions.dropna(subset=["old_product_id", "new_product_id"])
    successors = edges.groupBy(F.col("old_product_id").alias("node")).agg(
        latest.alias("target")
    )
    with ScratchSpace(supersessions.sparkSession) as scratch:
        resolved = resolve_chains(successors, scratch).selectExpr(
            "node AS product_id",
            "target AS successor_id",
            "end AS current_product_id",
            "int(hops) AS hops",
            "end IS NULL AS never_ends",
        )
        return materialize(resolved, "current-products")


def _get_model_engine_pairs(tables: VehicleTables) -> DataFrame:
    """Return the distinct (``model_id``, ``config_id``) pairs for known engines."""
    engines = tables.configs_of("engine").select("config_id").distinct()
    links = tables.links_of("engine").select("vehicle_id", "config_id").dropna()
    matched = lookup_join(links, engines, ["config_id"], "left_semi")
    models = tables.vehicles("model_id").dropna()
    return (
        lookup_join(matched, models, ["vehicle_id"])
        .select("model_id", "config_id")
        .distinct()
    )


def engine_families(tables: VehicleTables) -> DataFrame:
    """Group models into families: the connected components of the shared-engine graph.

    Each engine connects its models to the one with the lowest ID, so even a widely used engine
    adds only one edge per model.
    """
    with ScratchSpace(tables.hub.sparkSession) as scratch:
        pairs = scratch.store(_get_model_engine_pairs(tables))
        min_model_ids = pairs.groupBy("config_id").agg(
            F.min("model_id").alias("first_user")
        )
        pairs = lookup_join(pairs, min_model_ids, ["config_id"])
        edges = pairs.selectExpr("model_id AS a", "first_user AS b")
        components = connected_components(edges, scratch).withColumnRenamed(
            "node", "model_id"
        )
        engine_counts = pairs.groupBy("model_id").agg(
            F.count("*").alias("engines"),
            F.count_if(F.col("model_id") == F.col("first_user")).alias("first_used"),
        )
        models = scratch.store(
            tables.hub.select("model_id")
            .dropna()
            .distinct()
            .join(engine_counts, "model_id", "left")
            .join(components, "model_id", "left")
            .withColumn("leader", F.coalesce("leader", "model_id"))
            .fillna(0)
        )
        families = models.groupBy("leader").agg(
            F.min("model_id").alias("family_id"),
            F.count("*").alias("family_models"),
            F.sum("first_used").alias("family_engines"),
        )
        members = lookup_join(models, families, ["leader"]).drop("leader", "first_used")
        return materialize(members, "engine-families")
