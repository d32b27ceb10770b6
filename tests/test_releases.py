"""Tests for replacing, snapshotting, publishing, restoring and expiring warehouse tables."""

from datetime import date
from pathlib import Path

import pytest

from axleyard.datasets import SNAPSHOT, Namespace
from axleyard.operators.publishing import publish_history, publish_if_valid
from axleyard.operators.refresh import refresh, refresh_datasets
from axleyard.operators.snapshots import (
    expire_snapshots,
    restore_snapshot,
    take_snapshots,
)
from axleyard.sinks.table_jobs import (
    JobPaused,
    TablesFailed,
    pause_after,
    raise_on_failure,
)
from axleyard.sinks.warehouse import Warehouse
from tests.helpers import (
    assert_same_rows,
    read_namespace_tables,
    get_input_files,
    create_landing_df,
    write_string_table,
    create_zip_bytes,
)

DAY = date(2026, 7, 31)
LIVE = Namespace.live("QDB")
HISTORY = Namespace.history("QDB")
CURRENT_SNAPSHOT = Namespace.snapshot("QDB", DAY)
TABLES_BEFORE = {"A": [("old",), ("old",)], "B": [("old",)], "LOCAL": []}
TABLES_AFTER = {"A": [("new", "1")], "B": [("new",)], "C": [("new",)], "LOCAL": []}


@pytest.fixture
def stocked(warehouse):
    """Return a warehouse whose live layer is seeded with ``TABLES_BEFORE`` and a view."""
    for name, rows in TABLES_BEFORE.items():
        write_string_table(warehouse, LIVE.table(name), "X", *rows)
    warehouse.replace_view(LIVE.table("VIEW_A"), warehouse.read(LIVE.table("A")))
    return warehouse


@pytest.fixture
def landing(spark):
    members = [
        ("A.json", '[{"X":"new","Y":1}]'),
        *((name, '[{"X":"new"}]') for name in "BC"),
    ]
    return create_landing_df(
        spark,
        ("QDB", create_zip_bytes(*members)),
        ("PADB", create_zip_bytes(members[1])),
    )


def corrupt_table_files(warehouse, table):
    """Overwrite a table's data files with invalid bytes."""
    for file in get_input_files(warehouse.read(table)):
        file.write_bytes(b"junk")


def test_failed_write_preserves_existing_table(spark, stocked):
    failing_df = spark.range(1).selectExpr("string(raise_error('on purpose')) AS X")
    with pytest.raises(Exception, match="on purpose"):
        stocked.replace(LIVE.table("A"), failing_df)
    assert read_namespace_tables(stocked, LIVE) == TABLES_BEFORE


def test_existing_reader_sees_old_version_after_replace(stocked):
    original_df = stocked.read(LIVE.table("B"))
    stocked.replace(LIVE.table("B"), original_df.selectExpr("'new' AS Y", "X"))
    assert_same_rows(original_df, [("old",)])
    assert_same_rows(stocked.read(LIVE.table("B")), [("new", "old")])


def test_interrupted_swap_leaves_complete_table(spark, stocked, monkeypatch):
    def fail_on_rename(statement, original_sql=spark.sql):
        if "RENAME" in statement:
            raise RuntimeError("stopped on purpose")
        return original_sql(statement)

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="on purpose"
    ):
        patch.setattr(spark, "sql", fail_on_rename)
        write_string_table(stocked, LIVE.table("B"), "Y", ("new",))
    assert read_namespace_tables(stocked, LIVE) == TABLES_BEFORE | {"B": [("new",)]}
    write_string_table(stocked, LIVE.table("B"), "Y", ("newer",))
    assert_same_rows(spark.table(stocked.sql_name(LIVE.table("B"))), [("newer",)])


def test_append_to_published_table_does_not_modify_history(warehouse):
    write_string_table(warehouse, HISTORY.table("A"), "X", ("1",))
    publish_history(warehouse, ["QDB"])
    warehouse.append(LIVE.table("A"), warehouse.read(HISTORY.table("A")))
    assert read_namespace_tables(warehouse, LIVE) == {"A": [("1",), ("1",)]}
    assert read_namespace_tables(warehouse, HISTORY) == {"A": [("1",)]}


def test_snapshot_includes_empty_tables_excludes_views_and_is_immutable(stocked):
    take_snapshots(stocked, ["QDB"], DAY)
    write_string_table(stocked, LIVE.table("A"), "X", ("later",))
    with pytest.raises(FileExistsError):
        take_snapshots(stocked, ["QDB"], DAY)
    assert read_namespace_tables(stocked, CURRENT_SNAPSHOT) == TABLES_BEFORE


def test_precreated_namespace_is_not_treated_as_existing_snapshot(stocked, landing):
    stocked.ensure(CURRENT_SNAPSHOT)
    raise_on_failure(refresh(stocked, landing, "QDB", DAY))
    assert read_namespace_tables(stocked, CURRENT_SNAPSHOT) == TABLES_BEFORE


def test_unknown_dataset_fails_before_any_write(warehouse, landing):
    with pytest.raises(ValueError, match="unknown dataset 'qdb'"):
        refresh_datasets(warehouse, landing, ["QDB", "qdb"], DAY)
    with pytest.raises(ValueError, match="unknown dataset 'qdb'"):
        refresh(warehouse, landing, "qdb", DAY)
    assert not warehouse.namespaces("live", "history", "snapshot", "audit")


def test_initial_refresh_creates_only_its_own_namespaces(warehouse, landing):
    raise_on_failure(refresh(warehouse, landing, "QDB", DAY))
    assert set(warehouse.namespaces("live", "history", "snapshot")) == {
        LIVE,
        HISTORY,
        CURRENT_SNAPSHOT,
    }
    assert read_namespace_tables(warehouse, CURRENT_SNAPSHOT) == {}
    assert (
        read_namespace_tables(warehouse, LIVE)
        == read_namespace_tables(warehouse, HISTORY)
        == {n: TABLES_AFTER[n] for n in "ABC"}
    )


def test_interrupted_refresh_leaves_complete_tables_and_resumes(
    spark, stocked, landing
):
    def run_refresh(progress=None):
        reopened_warehouse = Warehouse(
            spark, stocked.root, stocked.prefix, parallel_tables=1
        )
        raise_on_failure(refresh(reopened_warehouse, landing, "QDB", DAY, progress))

    with pytest.raises(JobPaused):
        run_refresh(pause_after("snapshot"))
    assert (
        read_namespace_tables(stocked, CURRENT_SNAPSHOT),
        read_namespace_tables(stocked, LIVE),
    ) == ({"A": TABLES_BEFORE["A"]}, TABLES_BEFORE)
    initial_snapshot_files = stocked.read(CURRENT_SNAPSHOT.table("A")).inputFiles()
    with pytest.raises(ValueError, match="incomplete"):
        restore_snapshot(stocked, "QDB", DAY)

    with pytest.raises(JobPaused):
        run_refresh(pause_after("publish"))
    assert read_namespace_tables(stocked, LIVE) == TABLES_BEFORE | {
        "A": TABLES_AFTER["A"]
    }

    for _ in range(2):
        run_refresh()
        assert (
            read_namespace_tables(stocked, CURRENT_SNAPSHOT),
            read_namespace_tables(stocked, LIVE),
        ) == (TABLES_BEFORE, TABLES_AFTER)
    assert (
        stocked.read(CURRENT_SNAPSHOT.table("A")).inputFiles() == initial_snapshot_files
    )


def test_failed_snapshot_blocks_only_its_own_dataset(stocked, landing):
    corrupt_table_files(stocked, LIVE.table("B"))
    outcomes = refresh_datasets(stocked, landing, ["QDB", "PADB"], DAY)
    failures = [(o.dataset, o.step, o.table_name) for o in outcomes if o.error]
    assert failures == [("QDB", "snapshot", "B")]
    with pytest.raises(TablesFailed):
        raise_on_failure(outcomes)
    assert_same_rows(stocked.read(LIVE.table("A")), TABLES_BEFORE["A"])
    assert read_namespace_tables(stocked, Namespace.live("PADB")) == {"B": [("new",)]}
    run_log_df = stocked.read(Namespace.audit("QDB").table("RUN_LOG"))
    assert run_log_df.where("error IS NOT NULL").count() == 1


def test_dataset_level_failure_is_logged(stocked, landing):
    invalid_landing_df = landing.drop("content")
    (outcome,) = refresh_datasets(stocked, invalid_landing_df, ["QDB"], DAY)
    run_log_df = stocked.read(Namespace.audit("QDB").table("RUN_LOG"))
    assert_same_rows(
        run_log_df.select("step", "table_name", "error"),
        [("refresh", None, outcome.error)],
    )
    assert outcome.error and read_namespace_tables(stocked, LIVE) == TABLES_BEFORE


def test_publish_failure_is_reported_without_blocking_other_tables(
    stocked, monkeypatch
):
    def fail_on_table_a(source, target, original_mirror=stocked.mirror):
        if source.name == "A":
            raise RuntimeError("failed on purpose")
        original_mirror(source, target)

    for name in "AB":
        write_string_table(stocked, HISTORY.table(name), "X", ("new",))
    monkeypatch.setattr(stocked, "mirror", fail_on_table_a)
    errors = {
        outcome.table_name: outcome.error
        for outcome in publish_history(stocked, ["QDB"])
    }
    assert errors == {"A": "RuntimeError: failed on purpose", "B": None}
    assert read_namespace_tables(stocked, LIVE) == TABLES_BEFORE | {"B": [("new",)]}


def test_append_does_not_modify_directory_visible_to_readers(stocked):
    data_dir = get_input_files(stocked.read(LIVE.table("B")))[0].parent
    files_before = set(data_dir.iterdir())
    stocked.append(LIVE.table("B"), stocked.read(LIVE.table("A")))
    assert (
        set(data_dir.iterdir()) == files_before
        and stocked.read(LIVE.table("B")).count() == 3
    )


def test_publishes_only_valid_datasets(stocked):
    write_string_table(stocked, HISTORY.table("A"), "X", ("shrunk",))
    write_string_table(stocked, HISTORY.table("B"), "X", ("fine",))
    write_string_table(stocked, Namespace.history("PADB").table("A"), "X", ("fine",))
    publish_if_valid(stocked)
    assert read_namespace_tables(stocked, LIVE) == TABLES_BEFORE
    assert read_namespace_tables(stocked, Namespace.live("PADB")) == {"A": [("fine",)]}


def test_restored_table_survives_snapshot_expiry(stocked, landing):
    refresh(stocked, landing, "QDB", DAY)
    history = read_namespace_tables(stocked, HISTORY)
    raise_on_failure(restore_snapshot(stocked, "QDB", DAY))
    assert (
        read_namespace_tables(stocked, CURRENT_SNAPSHOT),
        read_namespace_tables(stocked, HISTORY),
    ) == (TABLES_BEFORE, history)
    expire_snapshots(stocked, keep=0)
    assert read_namespace_tables(stocked, LIVE) == TABLES_BEFORE | {
        "C": TABLES_AFTER["C"]
    }


def test_expiry_deletes_current_run_files_and_lists_previous_run_files_for_purge(
    spark, stocked
):
    def get_snapshot_files(snapshot_date):
        return get_input_files(
            stocked.read(Namespace.snapshot("QDB", snapshot_date).table("A"))
        )

    may, june = date(2026, 5, 1), date(2026, 6, 1)
    take_snapshots(Warehouse(spark, stocked.root, stocked.prefix), ["QDB"], may)
    for snapshot_date in (june, DAY):
        take_snapshots(stocked, ["QDB"], snapshot_date)
    previous_run_files = get_snapshot_files(may)
    current_run_files = get_snapshot_files(june)

    assert expire_snapshots(stocked, keep=1).where("action = 'dropped'").count() == 2
    assert stocked.namespaces(SNAPSHOT) == [CURRENT_SNAPSHOT]
    assert (
        read_namespace_tables(stocked, CURRENT_SNAPSHOT)
        == read_namespace_tables(stocked, LIVE)
        == TABLES_BEFORE
    )
    assert all(map(Path.exists, previous_run_files)) and not any(
        map(Path.exists, current_run_files)
    )
    assert ["20260501" in folder for folder in stocked.unused_folders()] == [
        True
    ] * len(TABLES_BEFORE)
    assert expire_snapshots(stocked, keep=1).where("action = 'dropped'").isEmpty()
    pending_purge = stocked.read(Namespace.audit().table("PENDING_PURGE")).collect()
    assert {(row.snapshot_date, row.table_name) for row in pending_purge} == {
        (may, n) for n in TABLES_BEFORE
    }
    assert all(row.bytes > 0 and "20260501" in row.folder for row in pending_purge)
