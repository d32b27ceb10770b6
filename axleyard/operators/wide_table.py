"""Build the wide vehicle table: one row per vehicle and combination of its ten config branches.

Each bridge is joined to its view first, while it is still narrow. The hub is then joined to the
ten results on one key, so those joins share a partitioning and the wide rows are never shuffled.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from axleyard.datasets import VEHICLE_DATASET, Namespace
from axleyard.operators.fanout import count_join_matches
from axleyard.operators.publishing import build_and_publish
from axleyard.scaling.jobs import run_concurrently
from axleyard.scaling.joins import (
    skew_aware_left_join,
    make_hot_key_finder_factory,
    make_hot_key_finder,
    lookup_join,
)
from axleyard.scaling.scratch import materialize
from axleyard.scaling.sizing import estimated_bytes, fits_broadcast, shuffle_partitions
from axleyard.scaling.slicing import compute_split_factors, with_slices
from axleyard.sinks.table_jobs import Outcome, Progress
from axleyard.sinks.warehouse import Warehouse
from axleyard.vehicle_model import (
    BRANCHES,
    VEHICLE_COLUMNS,
    WIDE_COLUMNS,
    WIDE_TABLE,
    Branch,
    VehicleTables,
)

WIDE_HISTORY = Namespace.history(VEHICLE_DATASET).table(WIDE_TABLE)
NESTED_HISTORY = Namespace.history(VEHICLE_DATASET).table(f"{WIDE_TABLE}_NESTED")
ROWS_PER_SLICE = 100_000
# Maximum number of vehicles to slice per partition. Each remaining vehicle contributes only a small
# fraction of one task's rows and goes through the same joins unsliced.
SLICED_VEHICLES_PER_PARTITION = 8
_MIN_ROWS_PER_TASK = 10_000


def _join_links_to_configs(
    tables: VehicleTables, columns_by_branch: Mapping[Branch, Sequence[str]]
) -> Iterator[tuple[Branch, DataFrame]]:
    """Yield each branch's links with their configuration packed into a struct named for the branch.

    Packing lets downstream joins copy a single struct instead of each column separately.
    """
    join_keys = ["config_id"]
    link_finder_factory = make_hot_key_finder_factory(tables.links, "branch", join_keys)
    config_finder_factory = make_hot_key_finder_factory(
        tables.configs.where("id IS NOT NULL"), "branch", ["id"]
    )
    for branch, columns in columns_by_branch.items():
        links = tables.links_of(branch.name).where("vehicle_id IS NOT NULL")
        configs = tables.view_of(branch).selectExpr(
            "id AS config_id", "true AS resolved", *columns
        )
        hot_key_finders = link_finder_factory(branch.name), config_finder_factory(
            branch.name
        )
        struct_sql = (
            f"struct(config_id AS {branch.config_key}, resolved, {', '.join(columns)})"
        )
        joined = skew_aware_left_join(links, configs, join_keys, *hot_key_finders)
        yield branch, joined.selectExpr(
            "vehicle_id AS vehicleid", f"{struct_sql} AS {branch.name}"
        )


def _partition_by_branch(tables: VehicleTables) -> VehicleTables:
    """Materialize a large links table partitioned by branch, so each join scans one partition."""
    if fits_broadcast(tables.links):
        return tables
    # Links read from a separate table per branch need no further partitioning.
    scanned_bytes = sum(
        estimated_bytes(tables.links_of(branch.name)) for branch in BRANCHES
    )
    if scanned_bytes <= 2 * estimated_bytes(tables.links):
        return tables
    links = tables.links.select("vehicle_id", "config_id", "branch")
    return replace(tables, links=materialize(links, "links", "branch"))


def _plan_slices(
    tables: VehicleTables, branches: Sequence[Branch], rows_per_slice: int
) -> tuple[int, dict[str, list[int]]]:
    """Return the number of tasks to use and the split factors for each oversized vehicle."""
    num_partitions = shuffle_partitions(tables.hub.sparkSession)
    match_counts = F.array("hub_rows", *(branch.name for branch in branches))
    is_oversized = (F.col("wide_rows") > rows_per_slice) & F.col(
        "vehicleid"
    ).isNotNull()
    groups = (
        count_join_matches(tables)
        .withColumn("wide_rows", F.coalesce("wide_rows", F.lit(sys.maxsize)))
        .groupBy(
            F.when(is_oversized, F.struct("vehicleid", match_counts)).alias("vehicle")
        )
        .agg(F.sum(F.col("wide_rows").cast("double")).alias("wide_rows"))
        .orderBy(F.desc("wide_rows"))
        .take(SLICED_VEHICLES_PER_PARTITION * num_partitions)
    )
    target_tasks = math.ceil(
        sum(row_count for _, row_count in groups) / _MIN_ROWS_PER_TASK
    )
    num_tasks = max(1, min(target_tasks, num_partitions))
    return num_tasks, {
        vehicle[0]: compute_split_factors(
            vehicle[1], min(math.ceil(row_count / rows_per_slice), 8 * num_tasks)
        )
        for vehicle, row_count in groups
        if vehicle
    }


def _join_branches(
    tables: VehicleTables,
    hub_columns: Sequence[str],
    columns_by_branch: Mapping[Branch, Sequence[str]],
    rows_per_slice: int,
) -> DataFrame:
    """Left-join the ``hub`` struct to one struct per branch, which is null if there is no link."""
    branches = sorted(
        columns_by_branch, key=lambda branch: len(columns_by_branch[branch])
    )
    tables = tables if len(branches) > 1 else tables.restricted_to(branches)
    hub = tables.hub.selectExpr(
        "id AS vehicleid", f"struct({', '.join(hub_columns)}) AS hub"
    )
    jobs = [
        lambda: dict(
            _join_links_to_configs(
                _partition_by_branch(tables) if len(branches) > 1 else tables,
                columns_by_branch,
            )
        ),
        lambda: _plan_slices(tables, branches, rows_per_slice),
    ]
    branch_dfs, (num_tasks, split_factors) = run_concurrently(hub.sparkSession, jobs)
    sides = [hub.where("vehicleid IS NOT NULL"), *map(branch_dfs.get, branches)]
    join_keys = ["vehicleid", "slice"] if split_factors else ["vehicleid"]
    if split_factors:
        sides = [
            with_slices(df, "vehicleid", split_factors, side)
            for side, df in enumerate(sides)
        ]

    # Use a fixed partition count, because AQE would size the tasks by their small input.
    wide_df = sides[0].repartition(num_tasks, *join_keys)
    for side, branch in enumerate(branches, start=1):
        wide_df = wide_df.join(sides[side], join_keys, "left")
        if split_ids := [
            vehicle_id
            for vehicle_id, factors in split_factors.items()
            if factors[side] > 1
        ]:
            # An empty slice of a split branch doesn't mean the vehicle has no link, so drop it.
            wide_df = wide_df.where(
                F.col(branch.name).isNotNull() | ~F.col("vehicleid").isin(split_ids)
            )
    return wide_df.unionByName(hub.where("vehicleid IS NULL"), allowMissingColumns=True)


def denormalise(
    tables: VehicleTables, rows_per_slice: int = ROWS_PER_SLICE
) -> DataFrame:
    """Build the 97 flat columns of the wide table.

    All hub rows are preserved. A link without a configuration keeps its id, and a branch without
    links yields nulls. Ids are compared as exact strings, nulls never match, and duplicate keys
    fan out. A vehicle with more than ``rows_per_slice`` combinations is split across tasks.
    """
    columns_by_branch = {branch: branch.columns for branch in BRANCHES}
    joined = _join_branches(tables, VEHICLE_COLUMNS, columns_by_branch, rows_per_slice)
    flat_df = joined.selectExpr(
        "vehicleid", "hub.*", *(f"{branch.name}.*" for branch in BRANCHES)
    )
    return flat_df.selectExpr(*WIDE_COLUMNS)


def join_branch(
    tables: VehicleTables,
    branch: Branch,
    hub_columns: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Join the hub to one branch and add ``match_state``: no_link, no_config or matched."""
    branch_col = F.col(branch.name)
    match_state = F.when(branch_col.isNull(), "no_link").when(
        branch_col["resolved"], "matched"
    )
    return _join_branches(
        tables, hub_columns, {branch: columns}, ROWS_PER_SLICE
    ).select(
        "vehicleid",
        "hub.*",
        f"{branch.name}.{branch.config_key}",
        match_state.otherwise("no_config").alias("match_state"),
        *(f"{branch.name}.{column}" for column in columns),
    )


def _array_sql(expressions: Iterable[str]) -> str:
    return f"array({', '.join(expressions)})"


def group_by_branch(wide_df: DataFrame) -> DataFrame:
    """Pack each wide row into one array of hub values and one array per branch."""
    return wide_df.selectExpr(
        "vehicleid",
        f"{_array_sql(VEHICLE_COLUMNS)} AS vehicle_values",
        *(
            f"{_array_sql([branch.config_key, *branch.columns])} AS {branch.name}_config"
            for branch in BRANCHES
        ),
    )


def rebuild_wide_table(
    warehouse: Warehouse, tables: VehicleTables, progress: Progress | None = None
) -> list[Outcome]:
    """Write the wide table to history and, on success, publish it to replace the live table."""
    return build_and_publish(
        warehouse, WIDE_HISTORY, lambda: denormalise(tables), progress
    )


def summarise_by_make_and_year(wide_df: DataFrame) -> DataFrame:
    """Count rows, vehicles, engines and transmissions per make and year to validate a publish."""
    group_keys = ("make_id", "year_id")
    # The other branches only fan out these rows, so pre-aggregate before the distinct counts.
    row_counts = wide_df.groupBy(
        *group_keys, "vehicleid", "engineconfigid", "transmissionid"
    ).count()
    no_engine_count = F.when(
        F.col("engineconfigid").isNull(), F.col("count")
    ).otherwise(0)
    return row_counts.groupBy(*group_keys).agg(
        F.sum("count").alias("wide_rows"),
        F.count_distinct("vehicleid").alias("vehicles"),
        F.count_distinct("engineconfigid").alias("engines"),
        F.count_distinct("transmissionid").alias("transmissions"),
        F.sum(no_engine_count).alias("rows_without_engine"),
    )


def nest(tables: VehicleTables) -> DataFrame:
    """Build the nested wide table: one row per hub row, with a sorted struct array per branch.

    This avoids row explosion: a row grows with the sum of its vehicle's per-branch link counts,
    whereas the flat table grows with their product.
    """
    when_clauses = " ".join(
        f"WHEN '{branch.name}' THEN {_array_sql(branch.columns)}" for branch in BRANCHES
    )
    configs = tables.configs.selectExpr(
        "branch", "id AS config_id", f"CASE branch {when_clauses} END AS cells"
    )
    links = tables.links.selectExpr("vehicle_id AS vehicleid", "branch", "config_id")
    enriched_links = lookup_join(links, configs, ["branch", "config_id"], "left")
    vehicles = tables.vehicles().toDF("vehicleid")
    entries = (
        lookup_join(
            enriched_links, vehicles, ["vehicleid"], find_hot=make_hot_key_finder(links)
        )
        .groupBy("vehicleid")
        .agg(F.collect_list(F.struct("branch", "config_id", "cells")).alias("entries"))
    )

    def build_branch_array_sql(branch: Branch) -> str:
        fields = [
            f"get(e.cells, {index}) AS {name}"
            for index, name in enumerate(branch.columns)
        ]
        entry_sql = f"struct(e.config_id AS {branch.config_key}, {', '.join(fields)})"
        filtered_sql = f"filter(entries, e -> e.branch = '{branch.name}')"
        sorted_sql = f"sort_array(transform({filtered_sql}, e -> {entry_sql}))"
        return f"coalesce({sorted_sql}, array()) AS {branch.name}_configs"

    hub = tables.hub.withColumnRenamed("id", "vehicleid")
    return lookup_join(hub, entries, ["vehicleid"], "left").selectExpr(
        "vehicleid", *VEHICLE_COLUMNS, *map(build_branch_array_sql, BRANCHES)
    )


def nested_as_lists(nested_df: DataFrame) -> DataFrame:
    """Pack the nested table's values into arrays, as ``group_by_branch`` does for flat rows."""

    def build_branch_array_sql(branch: Branch) -> str:
        entry_sql = _array_sql(
            f"e.{field}" for field in (branch.config_key, *branch.columns)
        )
        return f"transform({branch.name}_configs, e -> {entry_sql}) AS {branch.name}_configs"

    return nested_df.selectExpr(
        "vehicleid",
        f"{_array_sql(VEHICLE_COLUMNS)} AS vehicle_values",
        *map(build_branch_array_sql, BRANCHES),
    )
