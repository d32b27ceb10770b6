"""End-to-end CLI tests, including loading two releases from real landing directories."""

import json

import pytest

from axleyard.cli import parse_arguments
from axleyard.datasets import Namespace
from axleyard.operators.vehicle_views import VIEWS
from axleyard.vehicle_model import BRANCHES
from tests.helpers import assert_same_rows, read_namespace_tables, create_zip_bytes


def command(spark, *args):
    options = parse_arguments(list(map(str, args)))
    return options.command(spark, options)


def test_refresh_restore_and_expire(spark, warehouse, tmp_path, capsys):
    live_namespace = Namespace.live("QDB")
    warehouse_args = ["--warehouse", warehouse.root, "--prefix", warehouse.prefix]
    refresh_args = ["refresh", "QDB", "--landing", tmp_path, *warehouse_args]
    (tmp_path / "QDB").mkdir()
    for run_date in ("2026-06-30", "2026-07-31"):
        (tmp_path / "QDB/current.zip").write_bytes(
            create_zip_bytes(("Note.json", f'[{{"Day":"{run_date}"}}]'))
        )
        assert command(spark, *refresh_args, "--run-date", run_date) == 0
        assert read_namespace_tables(warehouse, live_namespace) == {
            "NOTE": [(run_date,)]
        }
    assert "QDB publish NOTE ok" in capsys.readouterr().out

    assert command(spark, "restore", "QDB", "2026-01-01", *warehouse_args) == 1
    assert command(spark, "restore", "QDB", "2026-07-31", *warehouse_args) == 0
    assert command(spark, "expire", "--keep", "0", *warehouse_args) == 0
    assert read_namespace_tables(warehouse, live_namespace) == {
        "NOTE": [("2026-06-30",)]
    }
    assert not warehouse.namespaces("snapshot")


def test_refresh_builds_wide_table_from_base_tables_only(spark, warehouse, tmp_path):
    sources = [
        source for view in VIEWS.values() for source in (view.root, *view.lookups)
    ]
    columns_by_table = {source.table: source.stored_columns for source in sources}
    columns_by_table |= {
        branch.bridge: ["VehicleID", branch.config_key] for branch in BRANCHES
    }
    zip_members = [
        (name, json.dumps([dict.fromkeys(columns, 1)]))
        for name, columns in columns_by_table.items()
    ]
    (tmp_path / "VCDB").mkdir()
    (tmp_path / "VCDB/current.zip").write_bytes(create_zip_bytes(*zip_members))

    warehouse_args = ["--warehouse", warehouse.root, "--prefix", warehouse.prefix]
    assert (
        command(
            spark,
            "refresh",
            "VCDB",
            "--with-views",
            "--landing",
            tmp_path,
            *warehouse_args,
        )
        == 0
    )
    assert_same_rows(
        spark.table(f"{warehouse.prefix}_live_vcdb.full_vehicle"), [("1",) * 97]
    )


def test_loads_directory_into_target_namespace(spark, warehouse, tmp_path, capsys):
    (tmp_path / "current.zip").write_bytes(create_zip_bytes(("Note.json", '[{"X":1}]')))
    (tmp_path / "cut_current.zip").write_bytes(b"")
    warehouse_args = ["--warehouse", warehouse.root, "--prefix", warehouse.prefix]
    assert (
        command(spark, "load", "QDB", tmp_path, "--into", "TRIAL", *warehouse_args) == 1
    )
    assert capsys.readouterr().out == "1 damaged\n1 loaded\n"
    assert read_namespace_tables(warehouse, Namespace.history("TRIAL")) == {
        "NOTE": [("1",)]
    }


def test_query_writes_result_to_parquet(spark, awkward_folder, tmp_path):
    output_path = tmp_path / "result"
    assert (
        command(
            spark, "query", "label_conflicts", awkward_folder, "--output", output_path
        )
        == 0
    )
    assert "is_preferred" in spark.read.parquet(str(output_path)).columns


def test_rejects_unknown_dataset_keyword():
    with pytest.raises(SystemExit):
        parse_arguments(["refresh", "qdb", "--landing", "in", "--warehouse", "out"])
