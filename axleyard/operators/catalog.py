"""Catalog queries over the wide vehicle data that avoid the Cartesian product of its branches."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from axleyard.functions.text import parse_as, normalize_label
from axleyard.scaling.joins import lookup_join, union_all
from axleyard.scaling.scratch import materialize, with_accurate_size_stats
from axleyard.vehicle_model import VehicleTables

_CONFIG_KEY = ["branch", "config_id"]


@dataclass(frozen=True)
class SearchCriterion:
    """A filter on a branch's configurations: ``column`` must match one of ``labels``."""

    branch: str
    column: str
    labels: tuple[str, ...]

    def is_met(self) -> Column:
        """Return the predicate for matching configurations, ignoring case and surrounding spaces."""
        normalized_labels = [normalize_label(F.lit(label)) for label in self.labels]
        return normalize_label(self.column).isin(normalized_labels)


def search_vehicles(
    tables: VehicleTables, criteria: Sequence[SearchCriterion]
) -> DataFrame:
    """Return vehicles that meet all criteria, with the matching config ids as ``<branch>_ids``.

    Criteria on the same branch must all be met by a single configuration.
    """
    if not criteria:
        raise ValueError("a search needs at least one criterion")
    branches = list(dict.fromkeys(criterion.branch for criterion in criteria))
    configs = tables.configs_of(*branches)
    for criterion in criteria:
        configs = configs.where(
            (F.col("branch") != criterion.branch) | criterion.is_met()
        )
    links = tables.links_of(*branches).where(F.col("vehicle_id").isNotNull())
    matching_configs = with_accurate_size_stats(
        configs.select(*_CONFIG_KEY).distinct(), "qualifying-configs"
    )
    matching_links = lookup_join(links, matching_configs, _CONFIG_KEY, "left_semi")

    def collect_config_ids(branch: str) -> Column:
        branch_config_id = F.when(F.col("branch") == branch, F.col("config_id"))
        return F.sort_array(F.collect_set(branch_config_id)).alias(f"{branch}_ids")

    branch_count = F.size(F.collect_set("branch")).alias("branches_met")
    per_vehicle = matching_links.groupBy("vehicle_id").agg(
        *map(collect_config_ids, branches), branch_count
    )
    matches = per_vehicle.where(F.col("branches_met") == len(branches)).drop(
        "branches_met"
    )
    enriched = lookup_join(
        tables.vehicles("make", "model", "year"), matches, ["vehicle_id"]
    )
    return enriched.withColumnRenamed("vehicle_id", "vehicleid")


@dataclass(frozen=True)
class Facet:
    """A catalog filter on a hub column or, if ``branch`` is set, a column of that branch's view."""

    letter: str
    column: str
    branch: str | None = None


def _select_facet_labels(tables: VehicleTables, facet: Facet) -> DataFrame:
    df = tables.hub.withColumnRenamed("id", "vehicle_id")
    if facet.branch:
        configs = (
            tables.configs_of(facet.branch).select("config_id", facet.column).distinct()
        )
        df = lookup_join(tables.links_of(facet.branch), configs, ["config_id"], "left")
    # Wrap labels in a struct so nulls survive collect_set and stay distinct from subtotals.
    return df.select(
        "vehicle_id", F.struct(F.col(facet.column).alias("label")).alias("choice")
    )


def count_facets(tables: VehicleTables, facets: Sequence[Facet]) -> DataFrame:
    """Count distinct vehicles for every combination of facet labels, including all subtotals.

    Vehicles are pre-aggregated by their label sets, which are bounded by facet cardinality. Only
    distinct sets are exploded into combinations, so exact counts need no ``count(distinct)``.
    """
    hub = tables.hub.selectExpr("id AS vehicle_id", "NULL AS choice", "'' AS letter")
    label_dfs = [
        _select_facet_labels(tables, f).withColumn("letter", F.lit(f.letter))
        for f in facets
    ]

    def collect_labels(facet: Facet) -> Column:
        facet_label = F.when(F.col("letter") == facet.letter, F.col("choice"))
        return F.sort_array(F.collect_set(facet_label)).alias(facet.column)

    columns = [facet.column for facet in facets]
    counts = (
        union_all([*label_dfs, hub])
        .where(F.col("vehicle_id").isNotNull())
        .groupBy("vehicle_id")
        .agg(
            *map(collect_labels, facets),
            F.some(F.col("letter") == "").alias("is_known"),
        )
        .where("is_known")
        .groupBy(*columns)
        .count()
    )
    null_label_array = F.array(F.struct(F.lit(None).cast("string").alias("label")))
    for column in columns:
        labels = F.when(F.size(column) > 0, F.col(column)).otherwise(null_label_array)
        counts = counts.withColumn(
            column, F.explode(F.concat(labels, F.array(F.lit(None))))
        )
    letters = [
        F.when(F.col(facet.column).isNotNull(), facet.letter) for facet in facets
    ]
    grouping_set = F.coalesce(
        F.nullif(F.concat_ws("", *letters), F.lit("")), F.lit("total")
    )
    label_columns = [F.col(column)["label"].alias(column) for column in columns]
    return counts.groupBy(grouping_set.alias("facets"), *label_columns).agg(
        F.sum("count").alias("vehicles")
    )


def compute_engine_year_ranges(tables: VehicleTables) -> DataFrame:
    """Return contiguous year ranges (gaps and islands) per model and engine, with vehicle counts.

    Both windows run over distinct four-digit years, so neither grows with model or engine skew.
    """
    year = parse_as("year", "[0-9]{4}", "int").alias("year")
    years = tables.hub.select(F.col("id").alias("vehicle_id"), "model_id", year)
    vehicle_window = Window.partitionBy("vehicle_id", "model_id").orderBy("year")
    years = (
        years.dropna()
        .distinct()
        .withColumn("year_before", F.lag("year").over(vehicle_window))
    )
    links = tables.links_of("engine").selectExpr(
        "vehicle_id", "config_id AS engineconfigid"
    )
    model_engine_key = ["model_id", "engineconfigid"]
    counts = (
        lookup_join(links.dropna().distinct(), years, ["vehicle_id"])
        .groupBy(*model_engine_key, "year", "year_before")
        .count()
    )
    range_id = F.col("year") - F.dense_rank().over(
        Window.partitionBy(*model_engine_key).orderBy("year")
    )
    from_year = F.min("year").over(Window.partitionBy(*model_engine_key, "run"))
    # Count a vehicle listed under several years only once per range, in its first year.
    is_first_in_range = F.col("year_before").isNull() | (
        F.col("year_before") < F.col("from_year")
    )
    return (
        counts.withColumn("run", range_id)
        .withColumn("from_year", from_year)
        .groupBy(*model_engine_key, "from_year")
        .agg(
            F.max("year").alias("to_year"),
            F.sum(F.when(is_first_in_range, F.col("count"))).alias("vehicles"),
        )
    )


def group_identical_vehicles(tables: VehicleTables) -> DataFrame:
    """Return vehicles whose configuration set is identical to another vehicle's, with group ids.

    Sets are compared by size and an order-independent 128-bit fingerprint, so they never have to
    be collected.
    """
    links = tables.links.select("vehicle_id", *_CONFIG_KEY).dropna().distinct()
    hashes = [F.bit_xor(F.xxhash64(F.lit(seed), *_CONFIG_KEY)) for seed in range(2)]
    fingerprints = links.groupBy("vehicle_id").agg(
        F.array(*hashes).alias("fingerprint"), F.count("*").alias("config_count")
    )
    fingerprints = materialize(
        fingerprints.join(tables.vehicles(), "vehicle_id"), "config-sets"
    )
    group_key = ["fingerprint", "config_count"]
    groups = fingerprints.groupBy(*group_key).agg(
        F.min("vehicle_id").alias("group_id"), F.count("*").alias("group_size")
    )
    return lookup_join(
        fingerprints, groups.where("group_size > 1"), group_key
    ).selectExpr("vehicle_id AS vehicleid", "group_id", "group_size", "config_count")
