"""Tests for the tables, audit records and quarantined data that loads persist."""

import gzip
import json
import os
from datetime import datetime
from pathlib import Path

import pytest

from axleyard.datasets import Namespace
from axleyard.operators import chunking
from axleyard.operators.archive_load import (
    Route,
    check_archives,
    list_members,
    load_archives,
    load_folders,
)
from axleyard.operators.chunking import load_through_chunks, write_chunks
from axleyard.operators.file_load import check_files, load_deliveries, read_delivery
from axleyard.operators.staged_load import (
    audit_load,
    load_staged_files,
    get_rejected_records,
)
from axleyard.operators.table_updates import upsert_records
from axleyard.operators.typed_tables import (
    INT_CONVERSION,
    build_typed_tables,
    write_typed_table,
)
from axleyard.scaling.scratch import ScratchSpace
from axleyard.sinks.audit import SHARED, quarantine
from axleyard.sources.archives import UnpackedArchives
from axleyard.sources.landing import select_current_archives, scan_landing_folders
from axleyard.sources.tables import read_table
from axleyard.sources.unzip import member_digests
from axleyard.streaming.archives import ArchiveIngestion
from tests.helpers import (
    assert_same_rows,
    read_namespace_tables,
    get_input_files,
    create_input_df,
    create_landing_df,
    get_physical_plan,
    write_string_table,
    read_rows,
    settings,
    create_zip_bytes,
)

NOW = datetime(2026, 7, 1)
# Spark's binaryFile reader would reject every archive under this size limit.
FILE_SIZE_LIMIT_CONF = {"spark.sql.sources.binaryFile.maxLength": "10"}


@pytest.fixture
def landing_root(tmp_path):
    """Create landing folders where table A is redelivered in an archive whose name sorts first."""
    files = {
        "QDB/z current.zip": create_zip_bytes(("A.json", '[{"X":"first"}]')),
        "QDB/a Current+1%.zip": create_zip_bytes(("A.json", '[{"X":"resent"}]')),
        "PADB/current.zip": create_zip_bytes(("B.json", '[{"X":"other"}]')),
        "PADB/_current.zip": create_zip_bytes(
            ("B.1.json", '[{"X":"underscore"},{"X":"other"}]')
        ),
        "PADB/.current [1]:{2}.zip": create_zip_bytes(
            ("C.json", '[{"X":"dot"}]'), ("B.2.json", "[]")
        ),
        "PADB/empty_current.zip": b"",
        "PADB/notes_current.zip": create_zip_bytes(("notes.txt", "none")),
    }
    for name in (
        "QDB/old.zip",
        "QDB/current.ZIP",
        "QDB/sub/current.zip",
        "BRANDS/current.zip",
    ):
        files[name] = bytes(1000)
    for mtime_offset, (name, content) in enumerate(files.items()):
        path = tmp_path / "landing" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
        os.utime(path, (NOW.timestamp() + mtime_offset,) * 2)
    return str(tmp_path / "landing")


def test_loads_archives_from_landing_folders(spark, warehouse, landing_root):
    landing_df = scan_landing_folders(spark, landing_root)
    selected_df = select_current_archives(landing_df, ["QDB"]).select("file_name")
    assert_same_rows(selected_df, [("z current.zip",), ("a Current+1%.zip",)])
    with settings(spark, FILE_SIZE_LIMIT_CONF):
        load_archives(warehouse, landing_df)
    assert read_namespace_tables(warehouse, Namespace.history("QDB")) == {
        "A": [("resent",)]
    }
    expected_with_hidden_files = {"B": [("other",), ("underscore",)], "C": [("dot",)]}
    assert (
        read_namespace_tables(warehouse, Namespace.history("PADB"))
        == expected_with_hidden_files
    )
    skipped_df = warehouse.read(SHARED.table("SKIPPED_FILES")).select(
        "file_name", "status"
    )
    expected = [("empty_current.zip", "damaged"), ("notes_current.zip", "malformed")]
    expected += [("z current.zip", "superseded"), (".current [1]:{2}.zip", "empty")]
    assert_same_rows(skipped_df, expected)


def test_list_members_quarantines_corrupt_and_missing_archives(
    spark, warehouse, landing_root
):
    landing_df = scan_landing_folders(spark, landing_root)
    Path(landing_root, "QDB/z current.zip").unlink()
    assert list_members(warehouse, landing_df).count() == 6
    quarantined_df = warehouse.read(SHARED.table("BAD_ARCHIVES")).select(
        "file_name", "status"
    )
    assert_same_rows(
        quarantined_df, [("empty_current.zip", "damaged"), ("z current.zip", "missing")]
    )
    with pytest.raises(FileNotFoundError):
        scan_landing_folders(spark, f"{landing_root}/mistyped")


def test_load_folders_supports_custom_routes(warehouse, landing_root):
    target = Namespace.history("Trial run")
    report_df = load_folders(warehouse, {"VCDB": Route(f"{landing_root}/QDB", target)})
    assert read_namespace_tables(warehouse, target) == {"A": [("first",)]}
    skipped_files = [
        ("a Current+1%.zip", "unused"),
        ("old.zip", "ignored"),
        ("current.ZIP", "ignored"),
    ]
    expected = [
        ("VCDB", name, None, status, None, None) for name, status in skipped_files
    ]
    assert_same_rows(
        report_df, [("VCDB", "z current.zip", "A", "loaded", 1, 1), *expected]
    )


@pytest.mark.parametrize("members", [[], [("large", bytes(3 << 20)), ("small", b"[]")]])
def test_member_digests_match_for_path_and_bytes(tmp_path, members):
    content = create_zip_bytes(*members)
    path = tmp_path / "current.zip"
    path.write_bytes(content)
    rows = list(member_digests(f"file://{path}"))
    assert rows == list(member_digests(content))
    assert rows[0] == {"status": "ok"} and len(rows) == 1 + len(members)


def test_corrupt_last_member_rejects_entire_archive(spark, warehouse):
    # Synthetic archive, deliberately corrupted so that the last member fails its checksum.
    corrupt_zip = create_zip_bytes(
        ("A.2.json", '[{"X":2},0]'), ("z.txt", "sound")
    ).replace(b"sound", b"wrong")
    valid_zip = create_zip_bytes(("A.1.json", '[{"X":1}]'))
    load_archives(
        warehouse, create_landing_df(spark, ("QDB", valid_zip), ("QDB", corrupt_zip))
    )
    assert read_namespace_tables(warehouse, Namespace.history("QDB")) == {"A": [("1",)]}
    skipped_row = (1, "QDB", "current-1.zip", None, None, "damaged")
    assert read_namespace_tables(warehouse, SHARED) == {
        "SKIPPED_ELEMENTS": [],
        "SKIPPED_FILES": [skipped_row],
    }


def test_values_exceeding_json_parser_limits_load_unchanged(spark, warehouse, tmp_path):
    values = [
        "s" * 21_000_000,
        "9" * 1_001,
        "[" * 1_001 + "]" * 1_001,
        "beside a long key",
    ]
    record_texts = [
        json.dumps({"v": values[0]}),
        *(f'{{"v":{value}}}' for value in values[1:3]),
    ]
    record_texts.append(json.dumps({"k" * 60_000: 0, "v": values[3]}))
    body = f"[{','.join(record_texts)}]"
    expected = sorted(values)

    def collect_first_cells(df):
        return sorted(row.cells[0] for row in df.collect())

    staged_rows = [
        ("A.json", n, NOW, text)
        for n, text in enumerate([*record_texts, values[1], record_texts[2][:-2]])
    ]
    records_df = create_input_df(spark, "staged_records", staged_rows)
    result = load_staged_files(records_df, str(tmp_path / "load"))
    assert collect_first_cells(result.rows) == expected
    for rejected_df in (result.skipped, get_rejected_records(records_df)):
        reasons_df = rejected_df.select("record_no", "reason")
        assert_same_rows(reasons_df, [(4, "not_object"), (5, "malformed")])
    assert_same_rows(
        audit_load(warehouse, records_df).select("rejected", "loaded"), [(2, 4)]
    )
    files_df = create_input_df(
        spark, "json_files", [(1, 1, "QDB", "A.json", NOW, body)]
    )
    assert collect_first_cells(load_deliveries(warehouse, files_df)) == expected
    load_archives(
        warehouse, create_landing_df(spark, ("QDB", create_zip_bytes(("A.json", body))))
    )
    assert read_namespace_tables(warehouse, Namespace.history("QDB")) == {
        "A": list(zip(expected))
    }


def test_archive_and_staged_loads_support_long_and_non_ascii_names(
    spark, warehouse, tmp_path
):
    names = ["表" * 100, "A-" * 200, "A-" * 200 + "B", "B" * 300]
    members = [(f"{name}.json", f'[{{"X":{n}}}]') for n, name in enumerate(names)]
    load_archives(
        warehouse, create_landing_df(spark, ("QDB", create_zip_bytes(*members)))
    )
    expected = {name: [(str(n),)] for n, name in enumerate(names)}
    assert read_namespace_tables(warehouse, Namespace.history("QDB")) == expected
    records_df = create_input_df(
        spark, "staged_records", [(path, 0, NOW, body[1:-1]) for path, body in members]
    )
    result = load_staged_files(records_df, str(tmp_path / "load"))
    assert {
        row.table_name: [tuple(row.cells)] for row in result.rows.collect()
    } == expected


def test_streams_archives_from_landing_folders(spark, landing_root, tmp_path):
    job = ArchiveIngestion(spark, str(tmp_path / "job"))
    source = scan_landing_folders(spark, landing_root, streaming=True)
    with settings(spark, FILE_SIZE_LIMIT_CONF):
        totals_df = job.catch_up(source).select("table_name", "archives")
    assert_same_rows(totals_df, [("A", 2), ("B", 2), ("C", 1)])
    late_archive = Path(landing_root, "QDB/_late_current.zip")
    late_archive.write_bytes(create_zip_bytes(("A.1.json", '[{"X":"late"}]')))
    os.utime(late_archive, (1, 1))
    totals_df = job.catch_up(source).select("table_name", "archives")
    assert_same_rows(totals_df, [("A", 3), ("B", 2), ("C", 1)])
    damaged_df = job.skipped_files.read().where("status = 'damaged'")
    assert_same_rows(damaged_df.select("file_name"), [("empty_current.zip",)])


def test_archive_load_audits_skipped_data_and_is_idempotent(spark, warehouse):
    # Synthetic archive with deliberately invalid records and malformed JSON.
    original_zip = create_zip_bytes(
        ("A.1.json", '[{"X":1},0]'), ("A.2.json", '[{"X":2},"n/a"]'), ("B.json", "[{")
    )
    redelivered_zip = create_zip_bytes(("d/", ""), ("d/A.1.json", '[{"X":3}]'))
    landing_df = create_landing_df(
        spark,
        ("QDB", original_zip),
        ("QDB", redelivered_zip),
        ("QDB", original_zip[:50]),
    )
    for _ in range(2):
        load_archives(warehouse, landing_df)
        assert read_namespace_tables(warehouse, Namespace.history("QDB")) == {
            "A": [("2",), ("3",)]
        }
        assert_same_rows(
            warehouse.read(SHARED.table("SKIPPED_FILES")).select(
                "member_name", "status"
            ),
            [("A.1.json", "superseded"), ("B.json", "malformed"), (None, "damaged")],
        )
        skipped_elements_df = warehouse.read(SHARED.table("SKIPPED_ELEMENTS"))
        assert_same_rows(
            skipped_elements_df.select("element_no", "record_text"), [(1, '"n/a"')]
        )
    check_archives(warehouse, landing_df)
    assert read_namespace_tables(warehouse, SHARED)["BAD_ARCHIVES"] == [
        (2, "QDB", "current-2.zip", "damaged")
    ]


@pytest.mark.parametrize("block_bytes", [1, 7, 40])
def test_splitting_members_into_blocks_preserves_results(spark, block_bytes):
    # Synthetic JSON with commas and brackets wherever a block split could go wrong.
    valid_json = json.dumps(
        [0, "],[", *({"k": n, 'a",\\': [n, {"b": "\\"}]} for n in range(9)), "é"]
    )
    malformed_bodies = [
        valid_json[:-1],
        valid_json[:-1] + ",]",
        valid_json + ",[1,2]",
        "[0,," + valid_json[1:],
        "[,1]",
    ]
    bodies = [
        valid_json,
        " " * 50 + valid_json,
        "[" + " " * 90 + "]",
        '{"a":1,"b":[1,2]}',
        *malformed_bodies,
    ]
    landing_df = create_landing_df(
        spark, ("QDB", create_zip_bytes(*((f"T{n}", b) for n, b in enumerate(bodies))))
    )
    with ScratchSpace(spark) as scratch:
        unsplit = UnpackedArchives.stage(landing_df, scratch)
        split = UnpackedArchives.stage(landing_df, scratch, block_bytes)
        statuses = [
            row.status for row in split.members().orderBy("member_no").collect()
        ]
        assert statuses == ["loadable", "loadable", "empty", *["malformed"] * 6]
        assert split.staged.where("section = 'blocks'").count() > 2 * len(bodies)
        for accessor in (
            UnpackedArchives.members,
            UnpackedArchives.records,
            UnpackedArchives.strays,
        ):
            assert_same_rows(
                accessor(split).where("member_no < 2"),
                accessor(unsplit).where("member_no < 2"),
            )


def test_reloading_delivery_overwrites_only_its_rows(spark, warehouse):
    def load_files(*files):
        rows = [
            (n, delivery_id, "QDB", path, NOW, body)
            for n, delivery_id, path, body in files
        ]
        stored_df = load_deliveries(
            warehouse, create_input_df(spark, "json_files", rows)
        )
        return stored_df.select("delivery_id", "table_name", "cells")

    load_files(*((n, n, "A.json", '[{"X":"old"},5]') for n in (1, 2, 3)))
    stored_df = load_files((4, 1, "B.json", '[{"X":"new"}]'), (5, 2, "A.json", "[]"))
    assert_same_rows(stored_df, [(1, "B", ["new"]), (3, "A", ["old"])])
    delivery_df = read_delivery(warehouse, 3, "A")
    assert "EqualTo(delivery_id,3)" in get_physical_plan(delivery_df)
    assert_same_rows(delivery_df.select("cells"), [(["old"],)])
    audit_tables = read_namespace_tables(warehouse, SHARED)
    assert audit_tables["UNUSED_JSON_FILES"] == [(5, 2, "A.json", "empty")]
    assert len(audit_tables["SKIPPED_JSON_ELEMENTS"]) == 3


def test_unreadable_files_are_quarantined(spark, warehouse):
    bodies = [None, "[1,", "{}", "[]", '[{"X":1}]']
    files = [(n, 1, "QDB", "A.json", NOW, body) for n, body in enumerate(bodies)]
    check_files(warehouse, create_input_df(spark, "json_files", files))
    quarantined_df = warehouse.read(SHARED.table("BAD_JSON_FILES"))
    assert_same_rows(quarantined_df, enumerate(["missing", "malformed", "not_array"]))


def test_staged_load_stores_rejected_records_and_partitions_by_table(
    spark, as_if_large, awkward_folder, tmp_path
):
    records_df = read_table(spark, awkward_folder, "staged_records")
    result = load_staged_files(records_df, str(tmp_path / "load"))
    assert_same_rows(result.skipped, get_rejected_records(records_df))
    partition_dirs = [file.parent for file in get_input_files(result.stored)]
    assert len(partition_dirs) == len(set(partition_dirs))
    assert_same_rows(
        result.table("PRODUCTS"), result.rows.where("table_name = 'PRODUCTS'")
    )
    plan = get_physical_plan(result.table("PRODUCTS"))
    assert any(
        "PartitionFilters" in line and "PRODUCTS" in line for line in plan.splitlines()
    )


def test_quarantine_does_not_duplicate_records(spark, warehouse, awkward_folder):
    rejected_df = get_rejected_records(
        read_table(spark, awkward_folder, "staged_records")
    )
    quarantine(warehouse, "REJECTS", rejected_df.where("reason = 'missing'"))
    assert_same_rows(quarantine(warehouse, "REJECTS", rejected_df), rejected_df)


def test_upsert_is_idempotent(spark, warehouse):
    table = Namespace.live("PCDB").table("A")
    write_string_table(
        warehouse,
        table,
        "ID NAME",
        ("1", "old"),
        ("1", "older"),
        ("2", "kept"),
        (None, "kept"),
    )
    record_texts = [
        '{"id":1,"name":"first"}',
        '{"ID":"1"}',
        '{"id":3,"name":"new"}',
        '{"name":"x"}',
        "[]",
    ]
    records_df = create_input_df(
        spark,
        "staged_records",
        [("A.json", n, NOW, t) for n, t in enumerate(record_texts)],
    )
    for _ in range(2):
        upsert_records(warehouse, table, records_df.union(records_df), "ID")
        expected = [("1", None), ("2", "kept"), (None, "kept"), ("3", "new")]
        assert_same_rows(warehouse.read(table), expected)
        unmerged_df = warehouse.read(Namespace.audit("PCDB").table("UNMERGED_RECORDS"))
        assert_same_rows(
            unmerged_df.select("record_no", "reason"),
            [(3, "no_key"), (4, "not_object")],
        )


def test_chunk_files_contain_exactly_the_valid_records_in_order(
    spark, warehouse, awkward_folder
):
    records_df = read_table(spark, awkward_folder, "staged_records")
    write_chunks(warehouse, records_df, records_per_chunk=900)
    chunks_df = write_chunks(warehouse, records_df, records_per_chunk=7)
    rejected_keys = {
        row[:2] for row in read_namespace_tables(warehouse, SHARED)["REJECTED_RECORDS"]
    }
    text_by_key = {
        (row["file_name"], row["record_no"]): row["record_text"]
        for row in read_rows(awkward_folder, "staged_records")
    }
    actual = []
    for chunk in chunks_df.orderBy("file_name", "chunk_no").collect():
        with gzip.open(
            chunk.path.removeprefix("file:"), "rt", encoding="utf-8"
        ) as lines:
            actual += [(chunk.file_name, json.loads(line)) for line in lines]
    assert actual == [
        (key[0], json.loads(text_by_key[key]))
        for key in sorted(text_by_key.keys() - rejected_keys)
    ]


@pytest.mark.parametrize("records_per_chunk", [3, 1_000])
def test_chunk_size_does_not_affect_rejected_records(
    spark, warehouse, awkward_folder, tmp_path, records_per_chunk
):
    records_df = read_table(spark, awkward_folder, "staged_records")
    result = load_through_chunks(
        warehouse, records_df, str(tmp_path / "load"), records_per_chunk
    )
    expected = get_rejected_records(records_df).collect()
    assert_same_rows(result.skipped, expected)
    assert_same_rows(warehouse.read(SHARED.table("REJECTED_RECORDS")), expected)


def test_truncated_chunk_fails_write_and_preserves_previous_chunks(
    spark, warehouse, monkeypatch
):
    def write_truncated_files(
        chunks_df, storage, folder, original_write=chunking._write_files
    ):
        original_write(chunks_df, storage, f"{folder}-whole")
        for complete_file in Path(f"{folder}-whole").glob("*/*.gz"):
            truncated_file = Path(folder, complete_file.parent.name, complete_file.name)
            truncated_file.parent.mkdir(parents=True)
            truncated_file.write_bytes(gzip.compress(b"{}\n"))

    records_df = create_input_df(
        spark, "staged_records", [("A.json", n, NOW, "{}") for n in range(3)]
    )
    previous_chunks = write_chunks(warehouse, records_df).collect()
    monkeypatch.setattr(chunking, "_write_files", write_truncated_files)
    with pytest.raises(Exception, match="chunk 0 of A.json was not written whole"):
        write_chunks(warehouse, records_df)
    assert_same_rows(warehouse.read(SHARED.table("CHUNKS")), previous_chunks)


def test_failed_casts_are_audited_with_original_text(spark, warehouse):
    engines_df = spark.createDataFrame(
        [("a", " 8 "), ("b", " 8+ "), ("c", "N/A")], ["id", "valves"]
    )
    table = Namespace.history("VCDB").table("TYPED")
    write_typed_table(
        warehouse, table, engines_df, {"valves": INT_CONVERSION}, keep=["id"]
    )
    expected = [("a", 8, []), ("b", None, ["valves"]), ("c", None, [])]
    assert_same_rows(warehouse.read(table), expected)
    failures = read_namespace_tables(warehouse, Namespace.audit("VCDB"))
    assert failures == {"TYPED_FAILURES": [("b", "valves", " 8+ ")]}


def test_infers_decimal_type_up_to_max_precision(warehouse):
    values = ("12.5", "-12." + "3" * 36, "0." + "3" * 38, "123." + "3" * 36)
    write_string_table(warehouse, Namespace.live("QDB").table("A"), "W X Y Z", values)
    build_typed_tables(warehouse)
    typed_df = warehouse.read(Namespace.typed("QDB").table("A"))
    expected_types = ["decimal(19,1)", "decimal(38,36)", "decimal(38,38)", "string"]
    assert [dtype for _, dtype in typed_df.dtypes] == expected_types and tuple(
        map(str, typed_df.first())
    ) == values


def test_reads_chunks_by_path_without_listing_directory(spark, warehouse):
    rows = [
        (name, n, NOW, f'{{"n":{n}}}')
        for name in ("A.json", "a/%20 é")
        for n in range(5)
    ]
    chunks_df = write_chunks(
        warehouse, create_input_df(spark, "staged_records", rows), records_per_chunk=2
    )
    # Add a synthetic corrupt file that no chunk references.
    Path(chunks_df.first().path.removeprefix("file:")).with_name(
        "other.txt.gz"
    ).write_bytes(b"junk")
    assert_same_rows(
        chunking.read_chunks(chunks_df), [(name, n, text) for name, n, _, text in rows]
    )


def test_rewriting_chunks_overwrites_their_files(spark, warehouse, monkeypatch):
    original_write = chunking._write_files
    monkeypatch.setattr(
        chunking,
        "_write_files",
        lambda *args: original_write(*args) or original_write(*args),
    )
    record_texts = [
        '{"a":\r\n1}',
        '{"a":[{}]}',
        '{"a":' + "9" * 2_000 + "}",
        '{"a":1,}',
    ]
    records_df = create_input_df(
        spark,
        "staged_records",
        [("A.json", n, NOW, t) for n, t in enumerate(record_texts)],
    )
    (chunk,) = write_chunks(warehouse, records_df).collect()
    (file,) = Path(chunk.folder.removeprefix("file:")).glob("*/*")
    assert gzip.decompress(file.read_bytes()).decode().split("\n") == [
        '{"a":  1}',
        *record_texts[1:3],
        "",
    ]
