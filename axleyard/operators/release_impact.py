"""Preview the per-vehicle impact of publishing a loaded release."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from axleyard.datasets import VEHICLE_DATASET, Namespace
from axleyard.scaling.joins import flag_matches
from axleyard.sinks.warehouse import Warehouse
from axleyard.sources.vehicles import read_bridges
from axleyard.vehicle_model import BRANCHES, VehicleTables


def compare_with_live(warehouse: Warehouse, live: VehicleTables) -> DataFrame:
    """Diff history bridges against live, listing added and removed config IDs per vehicle."""
    history = Namespace.history(VEHICLE_DATASET)
    branches = [
        branch for branch in BRANCHES if warehouse.exists(history.table(branch.bridge))
    ]
    new_links = read_bridges(warehouse, history, branches).withColumn(
        "is_new", F.lit(True)
    )
    old_links = live.restricted_to(branches).links.withColumn("is_new", F.lit(False))
    diff = (
        new_links.unionByName(old_links)
        .dropna(subset=["vehicle_id", "config_id"])
        .groupBy("branch", "vehicle_id", "config_id")
        .agg(
            F.every("is_new").alias("added"), F.every(~F.col("is_new")).alias("removed")
        )
        .where("added OR removed")
    )

    def collect_ids(flag: str) -> Column:
        return F.sort_array(
            F.collect_list(F.when(F.col(flag), F.col("config_id")))
        ).alias(flag)

    changes = diff.groupBy("branch", "vehicle_id").agg(
        collect_ids("added"), collect_ids("removed")
    )
    return flag_matches(changes, live.vehicles(), "known_vehicle").select(
        *changes.columns, "known_vehicle"
    )
