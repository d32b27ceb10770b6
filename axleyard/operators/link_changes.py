"""Apply link changes to bridge tables between releases and update the wide table incrementally."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from axleyard.datasets import VEHICLE_DATASET, Namespace, Table
from axleyard.functions.cells import select_by_name
from axleyard.operators.wide_table import denormalise
from axleyard.scaling.jobs import run_concurrently
from axleyard.scaling.joins import lookup_join
from axleyard.scaling.ordering import first_per_key
from axleyard.scaling.scratch import ScratchSpace
from axleyard.sinks.audit import quarantine, save_report
from axleyard.sinks.batches import BatchLog, KeyedTable
from axleyard.sinks.table_jobs import (
    Outcome,
    Progress,
    collect_table_list,
    for_each_table,
)
from axleyard.sinks.warehouse import Warehouse
from axleyard.sources.vehicles import bridge_columns, read_bridges
from axleyard.vehicle_model import (
    BRANCH_NAMES,
    BRANCHES,
    LINK_COLUMNS,
    Branch,
    VehicleTables,
)

LINK_KEY = ("branch", "link_id")
_LIVE = Namespace.live(VEHICLE_DATASET)
_MERGED_CHANGES = Namespace.audit(VEHICLE_DATASET).table("MERGED_CHANGES")


def is_valid_change() -> Column:
    """Check that a change is an upsert or delete with a timestamp, link ID and known branch."""
    is_complete = F.col("changed_at").isNotNull() & F.col("link_id").isNotNull()
    is_known = F.col("branch").isin(*BRANCH_NAMES) & F.col("change_type").isin(
        "upsert", "delete"
    )
    return is_complete & F.coalesce(is_known, F.lit(False))


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest valid change per link, ordered by ``changed_at``, then ``change_id``."""
    newest_first = [F.desc("changed_at"), F.desc("change_id")]
    return first_per_key(changes.where(is_valid_change()), LINK_KEY, newest_first)


def apply_changes(links: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Apply deletes and upserts to the links, tagging upserted rows with their ``change_id``."""
    unchanged = lookup_join(
        links, latest_changes.select(*LINK_KEY), LINK_KEY, "left_anti"
    )
    upserts = latest_changes.where(F.col("change_type") == "upsert").select(
        *LINK_COLUMNS, "change_id"
    )
    return upserts.unionByName(unchanged, allowMissingColumns=True)


def _merge_bridge(warehouse: Warehouse, branch: Branch, changes: DataFrame) -> None:
    """Merge changes into a bridge table. Non-link columns are kept, and null in upserted rows."""
    bridge = _LIVE.table(branch.bridge)
    col_map = bridge_columns(branch)
    upserts = (
        changes.where(F.col("change_type") == "upsert")
        .select(*col_map)
        .toDF(*col_map.values())
    )
    existing = warehouse.read(bridge) if warehouse.exists(bridge) else upserts.limit(0)
    existing_names = {name.upper() for name in existing.columns}
    columns = existing.columns + [
        name for name in col_map.values() if name not in existing_names
    ]
    keys = changes.select(F.col("link_id").alias(col_map["link_id"]))
    unchanged = lookup_join(
        select_by_name(existing, columns), keys, keys.columns, "left_anti"
    )
    merged = select_by_name(unchanged, columns).union(select_by_name(upserts, columns))
    warehouse.replace(bridge, merged)


def merge_changes(
    warehouse: Warehouse, changes: DataFrame, progress: Progress | None = None
) -> list[Outcome]:
    """Merge each link's latest change into its live bridge table, skipping unaffected tables.

    Each table is replaced atomically and the merge is idempotent, so it is safe to retry after an
    interruption. The latest changes are saved to the MERGED_CHANGES audit table, and invalid
    changes are quarantined in INVALID_CHANGES.
    """
    audit = _MERGED_CHANGES.namespace
    quarantine(warehouse, "INVALID_CHANGES", changes.where(~is_valid_change()), audit)
    latest_changes = save_report(
        warehouse, _MERGED_CHANGES.name, get_latest_changes(changes), audit
    )
    changed = {
        row.branch
        for row in collect_table_list(latest_changes.select("branch").distinct())
    }
    bridges = {
        _LIVE.table(branch.bridge): branch
        for branch in BRANCHES
        if branch.name in changed
    }

    def merge(bridge: Table) -> None:
        branch = bridges[bridge]
        _merge_bridge(
            warehouse, branch, latest_changes.where(F.col("branch") == branch.name)
        )

    return for_each_table(warehouse, "merge", bridges, merge, progress)


def read_merged_links(warehouse: Warehouse) -> DataFrame:
    """Read the live links, with ``change_id`` set on those written by the last merge."""
    merged_changes = warehouse.read(_MERGED_CHANGES).select(*LINK_KEY, "change_id")
    links = lookup_join(
        read_bridges(warehouse, _LIVE), merged_changes, LINK_KEY, "left"
    )
    return links.select(*LINK_COLUMNS, "change_id")


class IncrementalWideTable:
    """The wide table for one release, stored in a folder and updated in numbered batches.

    Each batch rebuilds and writes only the vehicles whose links changed. To avoid a full scan,
    the hub and current links are indexed by vehicle, and links are also indexed by link key.
    The latest change per link is retained, including delete tombstones, so stale changes that
    arrive late are ignored.
    """

    def __init__(self, release: VehicleTables, folder: str) -> None:
        def make_keyed_table(name: str, *keys: str) -> KeyedTable:
            return KeyedTable(self._spark, f"{folder}/{name}", keys, lookup_by=keys)

        self._spark = release.hub.sparkSession
        self._release = release
        self._wide = KeyedTable(self._spark, f"{folder}/wide", ["vehicleid"])
        self._hub = make_keyed_table("hub", "id")
        self._links = make_keyed_table("links", "vehicle_id")
        self._owners = make_keyed_table("owners", *LINK_KEY)
        self._winners = make_keyed_table("winners", *LINK_KEY)
        self.invalid_changes = BatchLog(self._spark, f"{folder}/invalid")

    def build(self) -> None:
        """Write the release as batch 0, unless that batch is already committed."""
        if self._wide.holds(0):
            return
        links = self._release.links.dropna(subset=["vehicle_id"])
        jobs = [
            lambda: self._hub.upsert(0, self._release.hub),
            lambda: self._links.upsert(0, links),
            lambda: self._owners.upsert(0, links.select(*LINK_KEY, "vehicle_id")),
            lambda: denormalise(self._release),
        ]
        self._wide.upsert(0, run_concurrently(self._spark, jobs)[-1])

    def read(self) -> DataFrame:
        """Read the 97-column wide table as of the last committed batch."""
        return self._wide.read_in_place()

    def apply(self, batch_id: int, changes: DataFrame) -> None:
        """Apply the next batch, skipping it if already committed. Batch IDs start at 1."""
        self.build()
        if self._wide.holds(batch_id):
            return
        if batch_id != self._wide.next_batch():
            raise ValueError(f"batch {self._wide.next_batch()} must be finished first")
        invalid = changes.where(~is_valid_change()).distinct()
        with ScratchSpace(self._spark) as scratch:
            filter_jobs = [
                lambda: self.invalid_changes.append(batch_id, invalid),
                lambda: self._overriding(batch_id, changes, scratch),
            ]
            self._winners.upsert(
                batch_id, run_concurrently(self._spark, filter_jobs)[-1]
            )
            updates = self._winners.written_by(batch_id)
            new_links = (
                updates.where("change_type = 'upsert'")
                .select(*LINK_KEY, "vehicle_id")
                .dropna()
            )
            old_links = self._owners.rows_of(updates.select(*LINK_KEY), before=batch_id)
            affected_ids = scratch.store(
                old_links.unionByName(new_links).select("vehicle_id").distinct()
            )
            lookup_jobs = [
                lambda: self._corrected_links(batch_id, affected_ids, updates, scratch),
                lambda: scratch.store(self._hub.rows_of(affected_ids.toDF("id"))),
                lambda: self._owners.upsert(batch_id, new_links, cleared=updates),
            ]
            links, hub, _ = run_concurrently(self._spark, lookup_jobs)
            rebuild_jobs = [
                lambda: self._links.upsert(batch_id, links, cleared=affected_ids),
                lambda: denormalise(replace(self._release, hub=hub, links=links)),
            ]
            rebuilt = run_concurrently(self._spark, rebuild_jobs)[-1]
            # This write commits the batch, so it must come last.
            self._wide.upsert(batch_id, rebuilt, cleared=affected_ids.toDF("vehicleid"))

    def _corrected_links(
        self,
        batch_id: int,
        vehicle_ids: DataFrame,
        updates: DataFrame,
        scratch: ScratchSpace,
    ) -> DataFrame:
        """Return the given vehicles' links with the batch's changes applied."""
        # Materialize first so that hot key detection does not recompute the lookup.
        previous_links = scratch.store(
            self._links.rows_of(vehicle_ids, before=batch_id)
        )
        links = apply_changes(previous_links, updates).drop("change_id")
        return scratch.store(links.dropna(subset=["vehicle_id"]))

    def _overriding(
        self, batch_id: int, changes: DataFrame, scratch: ScratchSpace
    ) -> DataFrame:
        """Return each link's latest change in the batch, if newer than any already applied."""
        if batch_id == 1:
            return get_latest_changes(changes)
        latest_changes = scratch.store(get_latest_changes(changes))
        version = F.struct("changed_at", "change_id")
        previous_changes = self._winners.rows_of(
            latest_changes.select(*LINK_KEY), before=batch_id
        )
        previous_versions = previous_changes.select(*LINK_KEY, version.alias("rival"))
        joined = latest_changes.join(previous_versions, list(LINK_KEY), "left")
        return joined.where(F.col("rival").isNull() | (version > F.col("rival"))).drop(
            "rival"
        )
