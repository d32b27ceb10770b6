"""Compare archive and graph traversal plans with plain Python reference implementations."""

from collections import defaultdict
from hashlib import sha256

import pytest

from axleyard.plans import archives, catalogs, refreshes, streams
from axleyard.plans.vehicles_sql import FULL_VEHICLE
from axleyard.sources.tables import SCHEMAS
from tests import brute_force
from tests.brute_force import (
    read_current_archives,
    read_archive_tables,
    read_warehouse_tables,
    table_name_from_path,
)
from tests.helpers import assert_same_rows, read_rows, run_sql, write_tables

PLANS = [
    archives.archive_members,
    archives.archive_integrity,
    archives.load_archives,
    archives.stale_tables,
    archives.delivery_impact,
    streams.stream_archive_intake,
    refreshes.refresh_dataset,
    refreshes.refresh_restart,
    refreshes.refresh_several_datasets,
    refreshes.refresh_vehicle_dataset,
    catalogs.engine_sharing_families,
]


def test_archive_members(run, folder):
    expected = [
        (archive["file_id"], member_no, archive["dataset"], name, name.endswith("/"))
        + (
            None if name.endswith("/") else table_name_from_path(name),
            len(data),
            sha256(data).hexdigest(),
        )
        for archive in read_current_archives(folder)
        for member_no, (name, data) in enumerate(archive["members"] or ())
    ]
    assert_same_rows(run(archives.archive_members).rows, expected)


def test_archive_integrity(run, folder):
    def check_integrity(archive):
        members = archive["members"]
        if members is None:
            return (
                "missing" if archive["content"] is None else "damaged",
                None,
                None,
                None,
            )
        json_member_count = sum(name.endswith(".json") for name, _ in members)
        return (
            "ok",
            len(members),
            json_member_count,
            sum(len(data) for _, data in members),
        )

    expected = [
        (
            archive["file_id"],
            archive["dataset"],
            archive["file_name"],
            *check_integrity(archive),
        )
        for archive in read_current_archives(folder)
    ]
    assert_same_rows(run(archives.archive_integrity).rows, expected)


def test_load_archives(run, folder):
    tables = read_archive_tables(folder).items()
    expected = [
        (*table, columns, row) for table, (columns, rows) in tables for row in rows
    ]
    assert_same_rows(run(archives.load_archives).rows, expected)


def row_count(tables, table):
    return len(tables[table][1]) if table in tables else None


def test_stale_tables(run, folder):
    live = read_warehouse_tables(folder, "live")
    history = read_warehouse_tables(folder, "history")
    expected = [
        (
            *table,
            row_count(live, table),
            row_count(history, table),
            table[1].endswith("_TEMP"),
        )
        for table in (live | history).keys() - read_archive_tables(folder).keys()
    ]
    assert_same_rows(run(archives.stale_tables).rows, expected)


def test_delivery_impact(run, folder):
    delivered_links = brute_force.read_bridge_links(folder)
    new_links = {
        (branch, *pair) for branch, pairs in delivered_links.items() for pair in pairs
    }
    old_links = {
        (link["branch"], link["vehicle_id"], link["config_id"])
        for link in read_rows(folder, "vehicle_links")
        if link["branch"] in delivered_links
    }
    changes = defaultdict(lambda: ([], []))
    for link in sorted(link for link in new_links ^ old_links if None not in link):
        changes[link[:2]][link in old_links].append(link[2])
    vehicle_ids = {vehicle["id"] for vehicle in read_rows(folder, "vehicles")}
    expected = [
        (*key, *config_diff, key[1] in vehicle_ids)
        for key, config_diff in changes.items()
    ]
    assert_same_rows(run(archives.delivery_impact).rows, expected)


def test_stream_archive_intake(run, folder):
    stats_by_table = defaultdict(list)
    for archive, name, records, non_object_count in brute_force.read_loadable_members(
        folder
    ):
        member_stats = (
            archive["file_id"],
            len(records),
            non_object_count,
            archive["modified_at"],
        )
        stats_by_table[archive["dataset"], table_name_from_path(name)].append(
            member_stats
        )
    expected = []
    for table, members in stats_by_table.items():
        file_ids, object_counts, non_object_counts, mtimes = zip(*members)
        expected.append(
            (
                *table,
                len(set(file_ids)),
                len(file_ids),
                sum(object_counts),
                sum(non_object_counts),
                max(mtimes),
            )
        )
    assert_same_rows(run(streams.stream_archive_intake).rows, expected)


@pytest.mark.parametrize(
    ("plan", "dataset"),
    [(refreshes.refresh_dataset, "PCDB"), (refreshes.refresh_restart, "PADB")],
)
def test_refresh_single_dataset(run, folder, plan, dataset):
    before = read_warehouse_tables(folder, "live")
    after = (
        before | read_warehouse_tables(folder, "history") | read_archive_tables(folder)
    )
    expected = [
        (layer, name, columns, row)
        for layer, tables in [("snapshot", before), ("live", after)]
        for (table_dataset, name), (columns, rows) in tables.items()
        if table_dataset == dataset
        for row in rows
    ]
    assert_same_rows(run(plan).rows, expected)


def test_refresh_several_datasets(run, folder):
    before = read_warehouse_tables(folder, "live")
    expected = {}
    for outcome, tables in [
        ("kept", before),
        ("republished", read_warehouse_tables(folder, "history")),
        ("loaded", read_archive_tables(folder)),
    ]:
        for table, (columns, rows) in tables.items():
            expected[table] = (
                *table,
                outcome,
                len(columns),
                len(rows),
                row_count(before, table),
            )
    non_vehicle_rows = [row for row in expected.values() if row[0] != "VCDB"]
    assert_same_rows(run(refreshes.refresh_several_datasets).rows, non_vehicle_rows)


def test_refresh_vehicle_dataset(run, folder, tmp_path):
    tables = {name: read_rows(folder, name) for name in SCHEMAS}
    delivered_links = brute_force.read_bridge_links(folder)
    links = [
        link
        for link in tables["vehicle_links"]
        if link["branch"] not in delivered_links
    ]
    links += [
        (None, branch, *pair)
        for branch, pairs in delivered_links.items()
        for pair in pairs
    ]
    published_dir = write_tables(tmp_path, **tables | {"vehicle_links": links})
    _, expected = run_sql(published_dir, FULL_VEHICLE)
    assert_same_rows(run(refreshes.refresh_vehicle_dataset).rows, expected)


def test_engine_sharing_families(run, folder):
    engine_ids = {engine["id"] for engine in read_rows(folder, "engine_configs")} - {
        None
    }
    engines_by_vehicle = defaultdict(set)
    engines_by_model = defaultdict(set)
    models_by_engine = defaultdict(set)
    for link in read_rows(folder, "vehicle_links"):
        if link["branch"] == "engine" and link["vehicle_id"] is not None:
            engines_by_vehicle[link["vehicle_id"]] |= {link["config_id"]} & engine_ids
    for vehicle in read_rows(folder, "vehicles"):
        if vehicle["model_id"] is not None:
            engines_by_model[vehicle["model_id"]] |= engines_by_vehicle[vehicle["id"]]
            for engine in engines_by_vehicle[vehicle["id"]]:
                models_by_engine[engine].add(vehicle["model_id"])
    expected = [
        (model, len(engines_by_model[model]), min(family), len(family))
        + (len(set().union(*map(engines_by_model.get, family))),)
        for family in brute_force.components(
            [*models_by_engine.values(), *([model] for model in engines_by_model)]
        )
        for model in family
    ]
    assert_same_rows(run(catalogs.engine_sharing_families).rows, expected)
