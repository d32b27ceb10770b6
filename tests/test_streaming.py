"""Streaming jobs produce the same result regardless of batching, input order and restarts."""

import json
import random
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from axleyard.plans import streams, streams_sql
from axleyard.plans.staged_sql import REJECTED_RECORDS
from axleyard.sinks.batches import BatchLog, KeyedTable
from axleyard.sources.tables import read_table, stream_table
from axleyard.streaming.archives import ArchiveIngestion
from axleyard.streaming.links import ChangesByMake, LinkState
from axleyard.streaming.schemas import SchemaChanges
from axleyard.streaming.staged import DistinctLoad, FileCompleteness, RejectRates
from tests import brute_force
from tests.helpers import (
    assert_same_rows,
    get_input_files,
    get_physical_plan,
    read_rows,
    run_sql,
    settings,
    write_rows,
)


@pytest.fixture
def feed(spark, awkward_folder, tmp_path):
    """Stream a table's rows to a job in three randomised micro-batches, restarting for each one.

    The second batch fails after its writes but before its commit, so that it is replayed.
    """

    def run(table, job_type, *job_args):
        rows = read_rows(awkward_folder, table)
        random.Random(3).shuffle(rows)

        def create_job():
            return job_type(spark, str(tmp_path / "job"), *job_args)

        def process_and_fail(batch_df, batch_id):
            create_job().process(batch_df, batch_id)
            raise RuntimeError("stopped on purpose")

        for part in range(3):
            write_rows(
                tmp_path / f"{table}.parquet" / f"{part}.parquet", table, rows[part::3]
            )
            source_df = stream_table(spark, str(tmp_path), table)
            if part == 1:
                failing_job = create_job()
                failing_job.process = process_and_fail
                with pytest.raises(StreamingQueryException, match="stopped on purpose"):
                    failing_job.catch_up(source_df)
            create_job().catch_up(source_df)
        return create_job()

    return run


@pytest.mark.parametrize(
    ("table", "job_type", "statement"),
    [
        ("staged_records", RejectRates, streams_sql.STREAM_REJECT_RATES),
        ("staged_records", FileCompleteness, streams_sql.STREAM_FILE_COMPLETENESS),
        ("json_files", SchemaChanges, streams_sql.STREAM_SCHEMA_CHANGES),
    ],
    ids=["reject_rates", "file_completeness", "schema_changes"],
)
def test_monitors(feed, awkward_folder, table, job_type, statement):
    assert_same_rows(
        feed(table, job_type).result(), run_sql(awkward_folder, statement)[1]
    )


def test_schema_changes_reads_stored_schemas_only_for_late_files(spark, tmp_path):
    job = SchemaChanges(spark, str(tmp_path / "job"))

    def process_file(batch_id, day, key):
        file = {"file_id": day, "dataset": "QDB", "file_path": "T.json"}
        file |= {"received_at": datetime(2026, 1, day), "body": json.dumps([{key: 1}])}
        write_rows(tmp_path / str(day) / "json_files.parquet", "json_files", [file])
        job.process(read_table(spark, str(tmp_path / str(day)), "json_files"), batch_id)
        return job.result().select("file_id", "previous_file_id", "added")

    process_file(0, 1, "a")
    # Corrupt the stored schemas so that any attempt to read them fails.
    backups = {
        path: path.read_bytes() for path in tmp_path.glob("job/layouts/**/*.parquet")
    }
    assert backups
    for path, content in backups.items():
        path.write_bytes(bytes(len(content)))
    assert_same_rows(process_file(1, 3, "b"), [(3, 1, ["B"])])
    for path, content in backups.items():
        path.write_bytes(content)
    assert_same_rows(process_file(2, 2, "b"), [(2, 1, ["B"])])


def test_distinct_load(feed, awkward_folder):
    job = feed(
        "staged_records",
        DistinctLoad,
        "ATTRIBUTEASSIGNMENT",
        streams.ASSIGNMENT_COLUMNS,
    )
    assert_same_rows(
        job.result(), run_sql(awkward_folder, streams_sql.STREAM_DISTINCT_LOAD)[1]
    )
    rejects_sql = f"""SELECT file_name, record_no, record_text, reason FROM ({REJECTED_RECORDS})
        WHERE table_name = 'ATTRIBUTEASSIGNMENT'"""
    assert_same_rows(job.rejects.read(), run_sql(awkward_folder, rejects_sql)[1])


def test_link_state(feed, awkward_folder):
    job = feed("link_changes", LinkState)
    links = job.result().collect()
    assert_same_rows(links, run_sql(awkward_folder, streams_sql.STREAM_LINK_STATE)[1])
    change_ids = {
        change["change_id"] for change in read_rows(awkward_folder, "link_changes")
    }
    assert job.invalid_changes.read().count() + sum(
        link.changes for link in links
    ) == len(change_ids)


def test_changes_by_make(spark, feed, awkward_folder):
    job = feed(
        "link_changes", ChangesByMake, read_table(spark, awkward_folder, "vehicles")
    )
    assert_same_rows(
        job.result(), run_sql(awkward_folder, streams_sql.STREAM_CHANGES_BY_MAKE)[1]
    )


def test_archive_ingestion(spark, feed, awkward_folder):
    job = feed("landing_files", ArchiveIngestion)
    assert_same_rows(job.result(), streams.stream_archive_intake(spark, awkward_folder))
    expected_count = sum(
        len(records)
        for _, _, records, _ in brute_force.read_loadable_members(awkward_folder)
    )
    assert (
        job.records.read().count()
        == job.records.read().distinct().count()
        == expected_count
    )
    archives = brute_force.read_current_archives(awkward_folder)
    assert_same_rows(
        job.skipped_files.read().where("member_no IS NULL").select("file_id"),
        [(archive["file_id"],) for archive in archives if archive["members"] is None],
    )


def test_many_small_batches_in_one_run(spark, awkward_folder, tmp_path):
    rows = read_rows(awkward_folder, "staged_records")
    num_parts = 19
    for part in range(num_parts):
        path = tmp_path / "staged_records.parquet" / f"{part}.parquet"
        write_rows(path, "staged_records", rows[part::num_parts])
    source_df = stream_table(spark, str(tmp_path), "staged_records", files_per_batch=1)
    statuses_df = FileCompleteness(spark, str(tmp_path / "job")).catch_up(source_df)
    assert_same_rows(
        statuses_df, run_sql(awkward_folder, streams_sql.STREAM_FILE_COMPLETENESS)[1]
    )


def test_batch_log_append_is_atomic_and_idempotent(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path))
    with pytest.raises(Exception, match="failed on purpose"):
        log.append(
            0,
            spark.range(99).where("assert_true(id < 98, 'failed on purpose') IS NULL"),
        )
    assert not log.holds(0)
    for _ in range(2):
        log.append(0, spark.range(99))
    assert log.read().count() == 99


def test_keyed_table_matches_reference_dict_across_compactions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["k"], lookup_by=["k"], max_layers=2)
    keys, expected, rng = [None, *"abcde"], {}, random.Random(5)
    for batch_id in range(6):
        rows = [(key, batch_id) for key in rng.choices(keys, k=4)]
        deleted_key = rng.choice(keys)
        table.upsert(
            batch_id,
            spark.createDataFrame(rows, "k string, batch int"),
            spark.createDataFrame([(deleted_key,)], "k string"),
        )
        expected.pop(deleted_key, None)
        expected |= {key: [row for row in rows if row[0] == key] for key, _ in rows}
        assert_same_rows(
            table.read(), [row for group in expected.values() for row in group]
        )


def test_single_key_batch_reads_one_bucket_and_does_not_rewrite_base_layer(
    spark, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), ["id"], lookup_by=["id"], max_layers=2)
    table.upsert(
        0, spark.range(400_000, numPartitions=1).selectExpr("id", "0 AS batch")
    )
    base_files = set(get_input_files(table.read()))
    for batch_id in range(1, 5):
        updates_df = spark.range(7, 8).selectExpr("id", f"{batch_id} AS batch")
        table.upsert(batch_id, updates_df, cleared=spark.range(batch_id, batch_id + 1))
    reopened = KeyedTable(spark, str(tmp_path), ["id"], lookup_by=["id"])
    layer_files = get_input_files(reopened.read())
    assert (
        base_files <= set(layer_files)
        and len({file.parent for file in layer_files}) <= 3
    )
    assert reopened.read().count() == 400_000 - 4
    matched_df = reopened.rows_of(spark.range(7, 8))
    assert_same_rows(matched_df, [(7, 4)])
    assert_same_rows(reopened.rows_of(spark.range(7, 8), before=3), [(7, 2)])
    scans = [
        line
        for line in get_physical_plan(matched_df).splitlines()
        if "PushedFilters" in line
    ]
    assert scans and all("EqualTo(_bucket," in line for line in scans)


@pytest.mark.parametrize("most_keys", [100, 1])
def test_read_in_place_shuffles_only_above_broadcast_limit(
    spark, tmp_path, monkeypatch, most_keys
):
    monkeypatch.setattr("axleyard.scaling.sizing.UNCOUNTED_BYTES", 0)
    monkeypatch.setattr("axleyard.scaling.sizing.MAX_BROADCAST_ROWS", most_keys)
    table = KeyedTable(spark, str(tmp_path), ["k"])
    for batch_id, keys in enumerate([[None, *"aabcd"], [None, *"bc"], "bb"]):
        batch_df = spark.createDataFrame(
            [(key, batch_id) for key in keys], "k string, batch int"
        )
        table.upsert(batch_id, batch_df, cleared=spark.sql("SELECT 'c' AS k"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        current_df = table.read_in_place()
        assert ("BroadcastHashJoin" in get_physical_plan(current_df)) == (most_keys > 1)
        assert_same_rows(
            current_df, [("a", 0), ("a", 0), ("d", 0), (None, 1), ("b", 2), ("b", 2)]
        )
