"""Views are rebuilt from base tables without dropping or duplicating rows."""

from collections import Counter, defaultdict
from datetime import date

from axleyard.datasets import Namespace
from axleyard.operators.refresh import refresh
from axleyard.operators.vehicle_views import VIEWS, rebuild_views
from axleyard.plans.vehicles import build_vehicle_views
from axleyard.sinks.table_jobs import raise_on_failure
from axleyard.sources.tables import read_vehicle_tables
from axleyard.sources.vehicles import store_views
from axleyard.vehicle_model import VEHICLE_VIEW
from tests.brute_force import read_archive_tables
from tests.helpers import (
    assert_same_rows,
    create_landing_df,
    write_string_table,
    read_rows,
    write_tables,
    create_zip_bytes,
)

AUDIT_NAMESPACE = Namespace.audit("VCDB")
HISTORY = Namespace.history("VCDB")
LIVE = Namespace.live("VCDB")


def test_columns_have_one_source_and_join_keys_precede_their_lookups():
    for view in VIEWS.values():
        available_columns = list(view.root.columns)
        for lookup in view.lookups:
            assert lookup.key in available_columns
            available_columns += lookup.columns
        assert len(set(available_columns)) == len(available_columns) and set(
            view.columns
        ) <= set(available_columns)
        assert set(available_columns) - set(view.columns) <= {
            lookup.key for lookup in view.lookups
        }


def test_rebuilds_views_and_reports_missing_base_tables(warehouse):
    columns = "BRAKECONFIGID FRONTBRAKETYPEID REARBRAKETYPEID BRAKESYSTEMID BRAKEABSID"
    configs = [
        ("1", "d", "r", "p", "9"),
        ("1", "d", "r", "p", "9"),
        ("2", "d", None, "p", "y"),
    ]
    write_string_table(warehouse, HISTORY.table("BRAKECONFIG"), columns, *configs)
    labels = {
        "BRAKETYPE": [("d", "Disc"), ("d", "DISC"), ("r", "Drum"), (None, "Lost")],
        "BRAKESYSTEM": [("p", "Power"), ("p", "Power"), ("p", "U/K")],
        "BRAKEABS": [("y", "ABS")],
    }
    for name, rows in labels.items():
        write_string_table(
            warehouse, HISTORY.table(name), f"{name}ID {name}NAME", *rows
        )
    write_string_table(
        warehouse, HISTORY.table("DRIVETYPE"), "DRIVETYPEID DRIVETYPE", ("4", "AWD")
    )

    outcomes = rebuild_views(warehouse)

    assert_same_rows(
        warehouse.read(LIVE.table("VIEW_BRAKE_CONFIGS")),
        [
            (*configs[0], "Disc", "Drum", "Power", None),
            (*configs[2], "Disc", None, "Power", "ABS"),
        ],
    )
    assert_same_rows(warehouse.read(LIVE.table("VIEW_DRIVE_CONFIGS")), [("4", "AWD")])
    errors = {
        outcome.table_name: outcome.error for outcome in outcomes if outcome.error
    }
    assert (
        len(errors) == 9
        and "BEDCONFIG, BEDLENGTH, BEDTYPE" in errors["VIEW_BED_CONFIGS"]
    )
    assert warehouse.tables(LIVE) == []
    conflicts_df = warehouse.read(AUDIT_NAMESPACE.table("VIEW_CONFLICTS"))
    assert_same_rows(conflicts_df, [("BRAKETYPE", "d", 2), ("BRAKESYSTEM", "p", 2)])


def test_loading_one_lookup_table_updates_only_its_labels(
    spark, warehouse, awkward_folder
):
    tables = read_vehicle_tables(spark, awkward_folder)
    store_views(warehouse, tables)
    make_id = tables.hub.where("make_id RLIKE '^[0-9]+$'").first().make_id
    makes_zip = create_zip_bytes(
        ("Make.json", f'[{{"MakeID":"{make_id}","MakeName":"Delivered"}}]')
    )
    landing_df = create_landing_df(spark, ("VCDB", makes_zip))
    raise_on_failure(
        refresh(warehouse, landing_df, "VCDB", date(2026, 7, 31), with_views=True)
    )

    hub_rows = [row.asDict() for row in tables.hub.collect()]
    relabelled = [
        row | {"make": "Delivered"} if row["make_id"] == make_id else row
        for row in hub_rows
    ]
    for name, rows in (
        tables.views() | {VEHICLE_VIEW: [[*r.values()] for r in relabelled]}
    ).items():
        assert_same_rows(warehouse.read(LIVE.table(name)), rows)
    loaded_df = warehouse.read(AUDIT_NAMESPACE.table("VIEW_SOURCES")).where(
        "was_loaded"
    )
    assert_same_rows(loaded_df, [(VEHICLE_VIEW, "MAKE", True)])


def test_wide_table_is_skipped_when_a_view_fails(spark, warehouse):
    outcomes = refresh(
        warehouse, create_landing_df(spark), "VCDB", date(2026, 7, 31), with_views=True
    )
    assert {outcome.step for outcome in outcomes if outcome.error} == {"view"}
    assert "denormalise" not in {outcome.step for outcome in outcomes}


def test_views_from_sample_archives_match_python_reference(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.01"
    files = read_rows(folder, "landing_files")
    base_files = read_rows(folder, "vehicle_base_files")
    files += [file | {"file_id": file["file_id"] + 10**9} for file in base_files]
    loaded_tables = read_archive_tables(write_tables(tmp_path, landing_files=files))

    def get_source_rows(source):
        columns, rows = loaded_tables["VCDB", source.table]
        indices = [columns.index(name) for name in source.stored_columns]
        return [
            [row[index] for index in indices]
            for row in rows
            if row[indices[0]] is not None
        ]

    expected = []
    for name, view in VIEWS.items():
        root_rows = set(map(tuple, get_source_rows(view.root)))
        rows = [dict(zip(["id", *view.root.columns], values)) for values in root_rows]
        for lookup in view.lookups:
            variants_by_key = defaultdict(Counter)
            for key, *values in get_source_rows(lookup):
                variants_by_key[key][
                    tuple((value is not None, value) for value in values)
                ] += 1
            for row in rows:
                no_match = 0, [(False, None)] * len(lookup.columns)
                variant_counts = variants_by_key[row[lookup.key]]
                _, most_frequent = max(
                    zip(variant_counts.values(), variant_counts), default=no_match
                )
                row |= {
                    column: value
                    for column, (_, value) in zip(lookup.columns, most_frequent)
                }
        columns = ["id", *view.columns]
        assert all(any(row[column] for row in rows) for column in columns)
        expected += [
            (name, columns, [row[column] for column in columns]) for row in rows
        ]
    assert_same_rows(build_vehicle_views(spark, folder), expected)
