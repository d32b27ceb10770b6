"""Compute each vehicle's join fan-out from match counts, without materializing the wide rows."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from axleyard.scaling.joins import lookup_join
from axleyard.scaling.scratch import with_accurate_size_stats
from axleyard.vehicle_model import BRANCH_NAMES, VehicleTables


def _count_combinations(count_columns: Iterable[str]) -> Column:
    """Return the product of the non-zero counts, or null on bigint overflow."""
    return reduce(
        F.try_multiply, (F.expr(f"greatest({column}, 1)") for column in count_columns)
    )


def _fail_on_overflow(combinations: Column, id_column: str) -> Column:
    error_message = F.format_string(
        "vehicle %s has more combinations than a bigint holds", id_column
    )
    return F.coalesce(combinations, F.raise_error(error_message))


def _totals(branches: Iterable[str], value_expr: str) -> list[Column]:
    return [
        F.expr(f"sum(if(branch = '{name}', {value_expr}, 0)) AS {name}")
        for name in branches
    ]


def count_join_matches(tables: VehicleTables) -> DataFrame:
    """Return ``hub_rows``, a match count named after each branch, and ``wide_rows`` per hub id.

    ``wide_rows`` is null on bigint overflow.
    """
    config_key = ["branch", "config_id"]
    duplicate_configs = (
        tables.configs_of(*BRANCH_NAMES).groupBy(*config_key).count().where("count > 1")
    )
    duplicate_configs = with_accurate_size_stats(duplicate_configs, "repeated-configs")
    links = tables.links.where(F.col("vehicle_id").isNotNull()).select(
        "vehicle_id", *config_key
    )
    matches = lookup_join(links, duplicate_configs, config_key, "left").selectExpr(
        "vehicle_id AS vehicleid", "branch", "coalesce(count, 1) AS matches"
    )
    hub = tables.hub.selectExpr(
        "id AS vehicleid", "'hub_rows' AS branch", "1L AS matches"
    )
    count_columns = ("hub_rows", *BRANCH_NAMES)
    counts = (
        matches.unionByName(hub)
        .groupBy("vehicleid")
        .agg(*_totals(count_columns, "matches"))
    )
    return counts.where("hub_rows > 0").withColumn(
        "wide_rows", _count_combinations(count_columns)
    )


def fanout_report(tables: VehicleTables) -> DataFrame:
    """Report each vehicle's wide row count and the branch with the highest fan-out."""
    branch_structs = ", ".join(
        f"struct(-{name} AS rank, '{name}' AS name)" for name in BRANCH_NAMES
    )
    linked_branches = F.expr(
        f"filter(array({branch_structs}), branch -> branch.rank < 0)"
    )
    return (
        count_join_matches(tables)
        .withColumn("linked", linked_branches)
        .select(
            "vehicleid",
            "hub_rows",
            _fail_on_overflow(F.col("wide_rows"), "vehicleid").alias("wide_rows"),
            F.size("linked").alias("linked_branches"),
            F.array_min("linked")["name"].alias("widest_branch"),
            F.coalesce(-F.array_min("linked")["rank"], F.lit(0)).alias(
                "widest_matches"
            ),
        )
    )


def fanout_quantiles(tables: VehicleTables, accuracy: int = 1_000) -> DataFrame:
    """Estimate quantiles of link combinations per vehicle by make, within 1/accuracy rank error."""
    link_counts = tables.links.groupBy("vehicle_id").agg(*_totals(BRANCH_NAMES, "1"))
    fanouts = link_counts.select(
        "vehicle_id", F.array(_count_combinations(BRANCH_NAMES)).alias("own")
    )
    vehicles = lookup_join(tables.vehicles("make_id"), fanouts, ["vehicle_id"], "left")
    fanout = F.when(F.col("own").isNull(), 1).otherwise(
        _fail_on_overflow(F.col("own")[0], "vehicle_id")
    )
    quantiles = F.percentile_approx("fanout", [0.5, 0.9, 0.99], accuracy)
    return (
        vehicles.withColumn("fanout", fanout)
        .groupBy("make_id")
        .agg(
            F.count("*").alias("vehicles"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(["p50", "p90", "p99"])
            ),
            F.max("fanout").alias("max_fanout"),
        )
    )


def find_hot_configs(links: DataFrame, min_share: float = 0.015) -> DataFrame:
    """Return config ids whose estimated share of their branch's links is at least ``min_share``.

    Each task emits one frequent-items sketch per branch, so no link rows are shuffled. The sketch
    is sized to keep its error below a tenth of ``min_share``.
    """
    top_k = F.expr(
        f"approx_top_k(config_id, {int(2 / min_share)}, {int(50 / min_share)})"
    )
    sketches = (
        links.where(F.col("config_id").isNotNull())
        .groupBy("branch")
        .agg(top_k.alias("top"), F.count("*").alias("branch_links"))
    )
    candidates = sketches.select(
        "branch", F.inline("top").alias("config_id", "links_estimate"), "branch_links"
    )
    return candidates.where(
        F.col("links_estimate") >= F.col("branch_links") * min_share
    )
