"""Tests for the wide table's schema, handling of high-fanout vehicles and incremental updates."""

from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from axleyard.datasets import Namespace
from axleyard.operators.fanout import fanout_quantiles, fanout_report
from axleyard.operators.link_changes import IncrementalWideTable, merge_changes
from axleyard.operators.link_checks import find_orphans
from axleyard.operators.wide_table import (
    WIDE_HISTORY,
    denormalise,
    group_by_branch,
    nest,
    rebuild_wide_table,
)
from axleyard.plans.vehicles_sql import FULL_VEHICLE, FULL_VEHICLE_INCREMENTAL
from axleyard.scaling import joins
from axleyard.sinks.table_jobs import JobPaused, pause_after, raise_on_failure
from axleyard.sinks.warehouse import Warehouse
from axleyard.sources.tables import read_table, read_vehicle_tables
from axleyard.sources.vehicles import read_live_vehicle_tables, store_vehicle_tables
from axleyard.vehicle_model import BRANCH_NAMES
from tests.helpers import (
    assert_same_rows,
    create_input_df,
    get_physical_plan,
    write_string_table,
    run_sql,
)


@pytest.fixture
def tables(spark, awkward_folder):
    return read_vehicle_tables(spark, awkward_folder)


def test_schema(tables):
    wide_df = denormalise(tables)
    nested_schema = nest(tables).schema
    assert len(set(wide_df.columns)) == 97 and {
        dtype for _, dtype in wide_df.dtypes
    } == {"string"}
    assert (
        wide_df.columns[0] == "vehicleid" and wide_df.columns[-1] == "transmission_mfr"
    )
    assert wide_df.columns[11:15] == [
        "region",
        "bedconfigid",
        "bodystyleconfigid",
        "bed_length_id",
    ]
    entry_fields = [
        name
        for field in nested_schema[12:]
        for name in field.dataType.elementType.names
    ]
    assert sorted(nested_schema.names[:12] + entry_fields) == sorted(wide_df.columns)


def test_slicing_does_not_change_results(tables, awkward_folder):
    sliced_df = group_by_branch(denormalise(tables, rows_per_slice=2))
    assert_same_rows(sliced_df, run_sql(awkward_folder, FULL_VEHICLE)[1])


@pytest.mark.parametrize(("copies", "links_per_branch"), [(1, 50), (5_000, 2)])
def test_skewed_vehicle_is_distributed_across_tasks(
    spark, tables, as_if_large, copies, links_per_branch
):
    branches = ("bed", "body", "engine")
    links = [
        (str(n), branch, "7", "same")
        for branch in branches
        for n in range(links_per_branch)
    ]
    hub_df = create_input_df(spark, "vehicles", [("7",)] * copies).coalesce(1)
    skewed_tables = replace(
        tables, hub=hub_df, links=create_input_df(spark, "vehicle_links", links)
    )
    wide_df = denormalise(skewed_tables, rows_per_slice=500).withColumn(
        "task", F.spark_partition_id()
    )
    rows_per_task = [row["count"] for row in wide_df.groupBy("task").count().collect()]
    assert sum(rows_per_task) == copies * links_per_branch**3
    assert max(rows_per_task) < sum(rows_per_task) / 3


def test_publishing_replaces_only_the_stale_wide_table(warehouse, tables):
    live_table = WIDE_HISTORY.live_twin()
    other_table = Namespace.live("VCDB").table("MAKE")
    write_string_table(warehouse, live_table, "OUTDATED", ("row",))
    write_string_table(warehouse, other_table, "MAKEID", ("1",))
    raise_on_failure(rebuild_wide_table(warehouse, tables))
    assert len(warehouse.read(live_table).columns) == 97
    assert_same_rows(warehouse.read(live_table), warehouse.read(WIDE_HISTORY))
    assert_same_rows(warehouse.read(other_table), [("1",)])


def test_retrying_interrupted_merge_propagates_changes_to_wide_table(
    spark, warehouse, tables, awkward_folder
):
    changes_df = read_table(spark, awkward_folder, "link_changes")
    quarantine_table = Namespace.audit("VCDB").table("INVALID_CHANGES")
    store_vehicle_tables(warehouse, tables)
    serial_warehouse = Warehouse(
        spark, warehouse.root, warehouse.prefix, parallel_tables=1
    )
    with pytest.raises(JobPaused):
        merge_changes(serial_warehouse, changes_df, pause_after("merge"))
    invalid_rows = warehouse.read(quarantine_table).collect()
    raise_on_failure(merge_changes(warehouse, changes_df))
    wide_df = group_by_branch(denormalise(read_live_vehicle_tables(warehouse)))
    assert_same_rows(wide_df, run_sql(awkward_folder, FULL_VEHICLE_INCREMENTAL)[1])
    assert invalid_rows
    assert_same_rows(warehouse.read(quarantine_table), invalid_rows)


def test_merge_preserves_extra_bridge_table_columns(spark, warehouse):
    bridge = Namespace.live("VCDB").table("VEHICLETOBEDCONFIG")
    timestamp = datetime(2026, 7, 1)
    write_string_table(
        warehouse, bridge, "NOTE VEHICLETOBEDCONFIGID", ("kept", "1"), ("gone", "2")
    )
    change = (1, timestamp, timestamp, "upsert", "2", "bed", "7", "new")
    raise_on_failure(
        merge_changes(warehouse, create_input_df(spark, "link_changes", [change]))
    )
    expected = [("kept", "1", None, None, None), (None, "2", "7", "new", None)]
    assert_same_rows(warehouse.read(bridge), expected)
    assert warehouse.tables(bridge.namespace) == [bridge]


def test_all_branches_share_one_sample_per_join_side(tables, as_if_large, monkeypatch):
    sample_calls, original_sample = [], joins._sample
    monkeypatch.setattr(
        joins,
        "_sample",
        lambda *args: sample_calls.append(args) or original_sample(*args),
    )
    assert not any("vehicle_links" in file for file in denormalise(tables).inputFiles())
    # One sample of the links, one of the configurations, and one to count the combinations.
    assert len(sample_calls) == 3


@pytest.mark.parametrize("build, lookups", [(nest, 3), (find_orphans, 2)])
def test_sampling_does_not_execute_joins(
    tables, as_if_large, monkeypatch, build, lookups
):
    sample_calls, original_sample = [], joins._sample
    monkeypatch.setattr(
        joins,
        "_sample",
        lambda *args: sample_calls.append(args) or original_sample(*args),
    )
    build(tables)
    assert len(sample_calls) == lookups
    assert not any("Join" in get_physical_plan(df) for df, _ in sample_calls)


@pytest.mark.parametrize("report", [fanout_report, fanout_quantiles])
def test_fanout_count_overflow_raises_clear_error(spark, tables, report):
    links = [(str(n), branch, "7", "1") for branch in BRANCH_NAMES for n in range(100)]
    hub_df = create_input_df(spark, "vehicles", [("7",)])
    links = create_input_df(spark, "vehicle_links", links)
    with pytest.raises(Exception, match="vehicle 7 has more combinations"):
        report(replace(tables, hub=hub_df, links=links)).collect()


def test_batch_rewrites_only_affected_vehicles(spark, tables, tmp_path):
    def create_change(change_id, day, operation, link_id, vehicle_id=None):
        timestamp = datetime(2026, 7, day)
        return (
            change_id,
            timestamp,
            timestamp,
            operation,
            link_id,
            "bed",
            vehicle_id,
            "new",
        )

    def get_written_vehicle_ids(batch_id):
        batch_df = spark.read.parquet(f"{tmp_path}/wide/batch-{batch_id:08d}/*")
        return {row.vehicleid for row in batch_df.select("vehicleid").collect()}

    hub_df = create_input_df(spark, "vehicles", [("a",), ("b",), ("c",), ("d",)])
    links_df = create_input_df(
        spark, "vehicle_links", [(name, "bed", name, "old") for name in "acd"]
    )
    table = IncrementalWideTable(
        replace(tables, hub=hub_df, links=links_df), str(tmp_path)
    )
    moved_and_deleted = [
        create_change(1, 5, "upsert", "a", "b"),
        create_change(2, 5, "delete", "c"),
    ]
    table.apply(1, create_input_df(spark, "link_changes", moved_and_deleted))
    duplicate_and_stale = [*moved_and_deleted, create_change(3, 4, "upsert", "c", "c")]
    table.apply(
        2,
        create_input_df(
            spark,
            "link_changes",
            [*duplicate_and_stale, create_change(4, 6, "undo", "d")],
        ),
    )

    assert (get_written_vehicle_ids(1), get_written_vehicle_ids(2)) == (
        {"a", "b", "c"},
        set(),
    )
    beds_df = table.read().select("vehicleid", "bedconfigid")
    assert_same_rows(beds_df, [("a", None), ("b", "new"), ("c", None), ("d", "old")])
    assert_same_rows(table.invalid_changes.read().select("change_id"), [(4,)])
    with pytest.raises(ValueError, match="batch 3"):
        table.apply(4, create_input_df(spark, "link_changes", []))
    table.apply(
        3,
        create_input_df(
            spark, "link_changes", [create_change(5, 7, "upsert", "a", "c")]
        ),
    )
    assert get_written_vehicle_ids(3) == {"b", "c"}


def test_interrupted_batch_can_be_replayed(
    spark, tables, awkward_folder, tmp_path, monkeypatch
):
    def fail(_tables):
        raise RuntimeError("stopped on purpose")

    changes_df = read_table(spark, awkward_folder, "link_changes")
    IncrementalWideTable(tables, str(tmp_path)).build()
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="on purpose"
    ):
        patch.setattr("axleyard.operators.link_changes.denormalise", fail)
        IncrementalWideTable(tables, str(tmp_path)).apply(1, changes_df)
    table = IncrementalWideTable(tables, str(tmp_path))
    for _ in range(2):
        table.apply(1, changes_df)
    _, expected = run_sql(awkward_folder, FULL_VEHICLE_INCREMENTAL)
    assert_same_rows(group_by_branch(table.read()), expected)


def test_batch_does_not_recompute_lookups_and_read_avoids_sort_merge_join(
    spark, tables, awkward_folder, as_if_large, tmp_path, monkeypatch
):
    sampled_dfs, original_sample = [], joins._sample
    monkeypatch.setattr(
        joins,
        "_sample",
        lambda *args: sampled_dfs.append(args[0]) or original_sample(*args),
    )
    changes_df = read_table(spark, awkward_folder, "link_changes")
    table = IncrementalWideTable(tables, str(tmp_path))
    for batch_id in (1, 2):
        table.apply(batch_id, changes_df.where(F.col("change_id") % 2 == batch_id % 2))
    assert "SortMergeJoin" not in get_physical_plan(table.read())
    assert sampled_dfs and not any(
        "Join" in get_physical_plan(df) for df in sampled_dfs
    )
