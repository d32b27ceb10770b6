"""Pure-Python reference implementations of jobs that can't be expressed in SQL."""

import io
import json
import zipfile
import zlib

from axleyard.datasets import DATASETS
from axleyard.vehicle_model import BRANCHES
from tests.helpers import read_rows


def read_current_archives(folder):
    """Return the current archives ordered by file ID.

    Each has a ``members`` list of (name, bytes) pairs, or None if the archive is corrupt.
    """
    archives = []
    for file in sorted(
        read_rows(folder, "landing_files"), key=lambda file: file["file_id"]
    ):
        name = file["file_name"]
        is_current = (
            "/" not in name and "current" in name.lower() and name.endswith(".zip")
        )
        if file["dataset"] in DATASETS and is_current:
            try:
                archive = zipfile.ZipFile(io.BytesIO(file["content"]))
                members = [
                    (member.filename, archive.read(member))
                    for member in archive.infolist()
                ]
            except (zipfile.BadZipFile, zlib.error):
                members = None
            archives.append(file | {"members": members})
    return archives


def table_name_from_path(path):
    return path.split("/")[-1].split(".")[0].upper()


def _to_compact_json(value):
    if isinstance(value, tuple):
        return (
            "{"
            + ",".join(
                f"{_to_compact_json(key)}:{_to_compact_json(item)}"
                for key, item in value
            )
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(_to_compact_json, value)) + "]"
    return json.dumps(value, ensure_ascii=False)


def read_loadable_members(folder):
    """Yield (archive, name, records, non-object element count) for each loadable member."""
    for archive in read_current_archives(folder):
        for name, data in archive["members"] or ():
            try:
                elements = json.loads(data.decode(), object_pairs_hook=tuple)
            except ValueError:
                continue
            records = [
                {
                    k.upper(): (
                        v if v is None or isinstance(v, str) else _to_compact_json(v)
                    )
                    for k, v in pairs
                }
                for pairs in (elements if isinstance(elements, list) else ())
                if isinstance(pairs, tuple)
            ]
            if records and records[0]:
                yield archive, name, records, len(elements) - len(records)


def read_archive_tables(folder):
    """Return (columns, distinct rows) by (dataset, table name) for the current archives."""
    chunks = {}
    for archive, name, records, _ in read_loadable_members(folder):
        chunk_key = (archive["dataset"], name.split("/")[-1])
        chunks.pop(chunk_key, None)
        chunks[chunk_key] = records
    tables = {}
    for (dataset, name), records in chunks.items():
        columns, rows = tables.setdefault(
            (dataset, table_name_from_path(name)), (list(records[0]), set())
        )
        rows.update(tuple(map(record.get, columns)) for record in records)
    return tables


def read_warehouse_tables(folder, layer):
    """Return (columns, rows) by (dataset, table name) for a layer of the exported warehouse."""
    rows = read_rows(folder, "warehouse_rows")
    return {
        (entry["dataset"], entry["table_name"]): (
            entry["column_names"],
            [row["cells"] for row in rows if row["table_id"] == entry["table_id"]],
        )
        for entry in read_rows(folder, "warehouse_tables")
        if (entry["layer"], entry["kind"]) == (layer, "TABLE")
    }


def read_bridge_links(folder):
    """Return the (vehicle ID, config ID) pairs in each loaded bridge table, keyed by branch."""
    tables, links = read_archive_tables(folder), {}
    for branch in BRANCHES:
        if ("VCDB", branch.bridge) in tables:
            columns, rows = tables["VCDB", branch.bridge]
            records = [dict(zip(columns, row)) for row in rows]
            links[branch.name] = [
                (row.get("VEHICLEID"), row.get(branch.config_key.upper()))
                for row in records
            ]
    return links


def components(groups):
    """Merge overlapping groups into connected components."""
    merged = []
    for group in map(set, groups):
        overlapping = [other for other in merged if other & group]
        merged = [other for other in merged if not other & group] + [
            group.union(*overlapping)
        ]
    return merged
