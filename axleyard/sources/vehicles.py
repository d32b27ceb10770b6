"""Read and write the vehicle hub, bridges and views as separate warehouse tables and views."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from axleyard.datasets import VEHICLE_DATASET, Namespace, Table
from axleyard.functions.cells import select_by_name
from axleyard.scaling.joins import union_all
from axleyard.scaling.sizing import metadata_frame
from axleyard.sinks.table_jobs import for_each_table, raise_on_failure
from axleyard.sinks.warehouse import Warehouse
from axleyard.sources.tables import SCHEMAS
from axleyard.vehicle_model import (
    BRANCHES,
    VEHICLE_COLUMNS,
    VEHICLE_VIEW,
    Branch,
    VehicleTables,
)

_LIVE = Namespace.live(VEHICLE_DATASET)


def bridge_columns(branch: Branch) -> dict[str, str]:
    """Map link column names to the column names in the branch's bridge table."""
    return {
        "link_id": f"{branch.bridge}ID",
        "vehicle_id": "VEHICLEID",
        "config_id": branch.config_key.upper(),
        "source": "SOURCE",
    }


def read_bridges(
    warehouse: Warehouse, namespace: Namespace, branches: Sequence[Branch] = BRANCHES
) -> DataFrame:
    """Union a namespace's existing bridge tables as links, filling missing columns with null."""
    link_dfs = []
    for branch in branches:
        bridge = namespace.table(branch.bridge)
        columns = bridge_columns(branch)
        if warehouse.exists(bridge):
            links = select_by_name(warehouse.read(bridge), list(columns.values())).toDF(
                *columns
            )
            link_dfs.append(
                links.selectExpr(
                    "link_id",
                    f"'{branch.name}' AS branch",
                    "vehicle_id",
                    "config_id",
                    "source",
                )
            )
    return union_all(
        link_dfs or [metadata_frame(warehouse.spark, [], SCHEMAS["vehicle_links"])]
    )


def read_live_vehicle_tables(warehouse: Warehouse) -> VehicleTables:
    """Read the live hub, bridges and views; raises ``LookupError`` if a view is missing."""
    view_names = [VEHICLE_VIEW, *(branch.view for branch in BRANCHES)]
    missing = [name for name in view_names if not warehouse.exists(_LIVE.table(name))]
    if missing:
        raise LookupError(f"the live layer lacks {', '.join(missing)}")

    def read_view(name: str, columns: Sequence[str]) -> DataFrame:
        return select_by_name(warehouse.read(_LIVE.table(name)), ["id", *columns])

    configs = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        (
            read_view(branch.view, branch.columns).withColumn(
                "branch", F.lit(branch.name)
            )
            for branch in BRANCHES
        ),
    )
    return VehicleTables(
        read_view(VEHICLE_VIEW, VEHICLE_COLUMNS),
        read_bridges(warehouse, _LIVE),
        configs,
    )


def _store(
    warehouse: Warehouse,
    dfs: Mapping[str, DataFrame],
    write: Callable[[Table, DataFrame], None],
) -> None:
    def write_table(table: Table) -> None:
        write(table, dfs[table.name])

    warehouse.ensure(_LIVE)
    raise_on_failure(
        for_each_table(warehouse, "import", map(_LIVE.table, dfs), write_table)
    )


def store_bridges(warehouse: Warehouse, links: DataFrame) -> None:
    """Create or replace the ten live bridge tables from the combined links."""
    bridges = {}
    for branch in BRANCHES:
        aliases = [
            f"{name} AS {target}" for name, target in bridge_columns(branch).items()
        ]
        bridges[branch.bridge] = links.where(F.col("branch") == branch.name).selectExpr(
            *aliases
        )
    _store(warehouse, bridges, warehouse.replace)


def store_views(warehouse: Warehouse, tables: VehicleTables) -> None:
    """Create or replace the eleven live views from the combined vehicle tables."""
    _store(warehouse, tables.views(), warehouse.replace_view)


def store_vehicle_tables(warehouse: Warehouse, tables: VehicleTables) -> None:
    """Create or replace the live layer's ten bridge tables and eleven views."""
    store_bridges(warehouse, tables.links)
    store_views(warehouse, tables)
