"""Live, history and snapshot tables, stored as external Parquet tables in the Spark catalog.

Every write goes to a new folder, which is registered in the catalog only after the write
completes. A failed write therefore leaves the old table intact, a running query keeps reading the
version it started with, and publishing a table is a metadata-only operation.
"""

from __future__ import annotations

import json
import re
from datetime import datetime
from hashlib import sha256
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from axleyard.datasets import LAYERS, SNAPSHOT, Namespace, Table
from axleyard.functions.text import quoted
from axleyard.scaling.folders import FolderManager, find_paths, path_basename
from axleyard.scaling.scratch import new_scratch_folder

_VERSIONED_PROPERTY = "axleyard.versioned"
_STATE_PROPERTY = "axleyard.state"
_NAME_PROPERTY = "axleyard.name"
_NEXT_VERSION_SUFFIX = "__next"
# Names are limited to 128 characters in metastores and 255 in file systems.
_MAX_IDENTIFIER_LENGTH = 120
_HASHED_PREFIX = "h__"


def to_identifier(name: str) -> str:
    """Convert a name to a valid catalog identifier and folder name.

    Upper-case alphanumeric words joined by underscores are lower-cased; any other name is
    hex-encoded. An identifier that is too long is truncated and suffixed with a hash.
    """
    is_simple = re.fullmatch(r"[A-Z0-9]+(_[A-Z0-9]+)*", name)
    identifier = name.lower() if is_simple else f"x__{name.encode().hex()}"
    if len(identifier) <= _MAX_IDENTIFIER_LENGTH:
        return identifier
    return f"{_HASHED_PREFIX}{identifier[:32]}_{sha256(name.encode()).hexdigest()}"


def from_identifier(identifier: str) -> str:
    """Reverse ``to_identifier``. Hashed identifiers cannot be reversed."""
    hex_match = re.fullmatch(r"x__((?:[0-9a-f]{2})*)", identifier)
    return bytes.fromhex(hex_match[1]).decode() if hex_match else identifier.upper()


def _to_sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


class Warehouse:
    """Manages the ``<prefix>_<layer>_<dataset>[_<yyyymmdd>]`` databases stored under ``root``.

    ``parallel_tables`` is the number of tables processed concurrently, each as its own Spark job.
    Only one job at a time may write to a dataset.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        prefix: str = "axleyard",
        parallel_tables: int = 8,
    ) -> None:
        if not re.fullmatch(r"[a-z][a-z0-9]*", prefix):
            raise ValueError(f"prefix {prefix!r} must be lower-case letters and digits")
        self.spark = spark
        self.root = root.rstrip("/")
        self.prefix = prefix
        self.parallel_tables = parallel_tables
        self._folders = FolderManager(spark)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the shared checkpoint folder."""
        return cls(
            spark, new_scratch_folder(spark, "warehouse"), f"scratch{uuid4().hex[:12]}"
        )

    def database(self, namespace: Namespace) -> str:
        """Return the database name for a namespace."""
        date_suffix = (
            f"_{namespace.snapshot_date:%Y%m%d}" if namespace.layer == SNAPSHOT else ""
        )
        return f"{self.prefix}_{namespace.layer}_{to_identifier(namespace.dataset)}{date_suffix}"

    def sql_name(self, table: Table, suffix: str = "") -> str:
        """Return the table's qualified SQL name."""
        return f"{self.database(table.namespace)}.{quoted(to_identifier(table.name) + suffix)}"

    def ensure(self, namespace: Namespace) -> None:
        """Create the namespace if it doesn't exist."""
        database = self.database(namespace)
        location = _to_sql_literal(f"{self.root}/databases/{database}")
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {location}")

    def state(self, namespace: Namespace) -> str | None:
        """Return the saved job state: empty if unset, or None if the namespace doesn't exist."""
        database = self.database(namespace)
        if not self.spark.catalog.databaseExists(database):
            return None
        metadata = dict(
            self.spark.sql(f"DESCRIBE DATABASE EXTENDED {database}").collect()
        )
        match = re.search(
            rf"\({re.escape(_STATE_PROPERTY)},([^)]*)\)", metadata["Properties"]
        )
        return match[1] if match else ""

    def set_state(self, namespace: Namespace, state: str) -> None:
        """Save the job state as a database property so that a restarted job can read it."""
        self.spark.sql(
            f"ALTER DATABASE {self.database(namespace)} "
            f"SET DBPROPERTIES ('{_STATE_PROPERTY}' = {_to_sql_literal(state)})"
        )

    def namespaces(self, *layers: str) -> list[Namespace]:
        """List the existing namespaces in the given layers."""
        namespaces = []
        for (database,) in self.spark.sql(
            f"SHOW DATABASES LIKE '{self.prefix}_*'"
        ).collect():
            name = database.removeprefix(f"{self.prefix}_")
            if snapshot_match := re.fullmatch(rf"{SNAPSHOT}_(\w+)_(\d{{8}})", name):
                date = datetime.strptime(snapshot_match[2], "%Y%m%d").date()
                namespaces.append(
                    Namespace.snapshot(from_identifier(snapshot_match[1]), date)
                )
            elif layer_match := re.fullmatch(r"([a-z]+)_(\w+)", name):
                namespaces.append(
                    Namespace(from_identifier(layer_match[2]), layer_match[1])
                )
        return [namespace for namespace in namespaces if namespace.layer in layers]

    def tables(self, namespace: Namespace) -> list[Table]:
        """List a namespace's tables, excluding views. A missing namespace gives an empty list."""
        database = self.database(namespace)
        if not self.spark.catalog.databaseExists(database):
            return []
        entries = {
            row.tableName
            for row in self.spark.sql(f"SHOW TABLES IN {database}").collect()
        }
        entries -= {
            row.viewName
            for row in self.spark.sql(f"SHOW VIEWS IN {database}").collect()
        }
        names = {self._name_of(database, identifier) for identifier in entries}
        return [namespace.table(name) for name in sorted(names)]

    def exists(self, table: Table) -> bool:
        """Return whether a table or view with this exact name exists."""
        return self._find(table) is not None

    def read(self, table: Table) -> DataFrame:
        """Read the current version of a table or view."""
        return self.spark.table(self._find(table) or self.sql_name(table))

    def replace(self, table: Table, df: DataFrame) -> None:
        """Create the table or overwrite its schema and data; ``df`` may read the old version."""
        self._switch(table, df.schema, self._write_version(table, df))

    def create(self, table: Table, df: DataFrame) -> None:
        """Create the table, or raise ``FileExistsError`` if it already exists."""
        if self.exists(table):
            raise FileExistsError(f"{self.sql_name(table)} already exists")
        folder = self._write_version(table, df)
        self.ensure(table.namespace)
        self._register(table, df.schema, folder)

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows to an existing table, matching columns by position.

        The whole table is rewritten as a new version so that the append is atomic for readers.
        """
        self.replace(table, self.read(table).union(df))

    def mirror(self, source: Table, target: Table) -> None:
        """Clone ``source`` to ``target``, sharing data files where possible (a shallow clone)."""
        df = self.read(source)
        folder = self._version_folder(source) or self._write_version(target, df)
        self._switch(target, df.schema, folder)

    def replace_view(self, view: Table, df: DataFrame) -> None:
        """Materialize ``df`` and expose it as a view, which is never snapshotted or published."""
        folder = self._write_version(view, df)
        self.ensure(view.namespace)
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.sql_name(view)} "
            f"AS SELECT * FROM parquet.{quoted(folder)}"
        )

    def folder(self, name: str) -> str:
        """Return a path for data outside the catalog, such as streaming state or chunk files."""
        return f"{self.root}/files/{name}"

    def drop(self, table: Table) -> None:
        """Drop a table or view from the catalog, if it exists."""
        if name := self._find(table):
            self._drop(name)

    def folder_left_behind(self, table: Table) -> str | None:
        """Return a snapshot table's folder if an earlier run wrote it, as a drop would orphan it."""
        folder = self._version_folder(table)
        return (
            None if folder is None or path_basename(folder) in self._folders else folder
        )

    def drop_snapshot(self, snapshot: Namespace) -> None:
        """Drop a snapshot's tables and namespace, and delete the files this instance wrote.

        Files from earlier runs are never deleted; ``unused_folders`` lists them for purging.
        """
        if snapshot.layer != SNAPSHOT:
            raise ValueError(f"{self.database(snapshot)} is not a snapshot")
        for table in self.tables(snapshot):
            folder = self._version_folder(table)
            self.drop(table)
            if folder:
                self._folders.remove(path_basename(folder))
        self.spark.sql(f"DROP DATABASE IF EXISTS {self.database(snapshot)} CASCADE")

    def unused_folders(self) -> list[str]:
        """List the orphaned folders of replaced, dropped or incomplete table versions.

        Call this only while no job is writing.
        """
        table_metadata = "\n".join(
            row.information
            for namespace in self.namespaces(*LAYERS)
            for row in self.spark.sql(
                f"SHOW TABLE EXTENDED IN {self.database(namespace)} LIKE '*'"
            ).collect()
        )
        referenced_ids = set(re.findall(r"\b[0-9a-f]{32}\b", table_metadata))
        folders = find_paths(self.spark, f"{self.root}/tables", f"{self.prefix}_*/*/*")
        return [
            folder for folder in folders if path_basename(folder) not in referenced_ids
        ]

    def _write_version(self, table: Table, df: DataFrame) -> str:
        """Write ``df`` to a new version folder, not yet visible to readers, and return its path."""
        parent = f"{self.root}/tables/{self.database(table.namespace)}/{to_identifier(table.name)}"
        folder = self._folders.new(parent)
        df.write.parquet(folder)
        return folder

    def _find(self, table: Table) -> str | None:
        """Resolve the catalog name, falling back to the staging table of an interrupted swap."""
        candidates = (self.sql_name(table), self.sql_name(table, _NEXT_VERSION_SUFFIX))
        return next(filter(self.spark.catalog.tableExists, candidates), None)

    def _describe(self, name: str) -> dict:
        return json.loads(
            self.spark.sql(f"DESCRIBE EXTENDED {name} AS JSON").collect()[0][0]
        )

    def _version_folder(self, table: Table) -> str | None:
        """Return a versioned table's location, or None for views and manually created tables."""
        metadata = self._describe(name) if (name := self._find(table)) else {}
        return (
            metadata["location"]
            if _VERSIONED_PROPERTY in metadata.get("storage_properties", ())
            else None
        )

    def _name_of(self, database: str, identifier: str) -> str:
        if not identifier.startswith(_HASHED_PREFIX):
            return from_identifier(identifier.removesuffix(_NEXT_VERSION_SUFFIX))
        metadata = self._describe(f"{database}.{quoted(identifier)}")
        return bytes.fromhex(metadata["storage_properties"][_NAME_PROPERTY]).decode()

    def _register(
        self, table: Table, schema: StructType, folder: str, suffix: str = ""
    ) -> None:
        name = self.sql_name(table, suffix)
        properties = {
            _VERSIONED_PROPERTY: "true",
            _NAME_PROPERTY: table.name.encode().hex(),
        }
        # Column names come from supplier files, so they must never be interpolated into SQL.
        self.spark.catalog.createTable(name, folder, "parquet", schema, **properties)

    def _drop(self, name: str) -> None:
        object_type = "VIEW" if self._describe(name)["type"] == "VIEW" else "TABLE"
        self.spark.sql(f"DROP {object_type} {name}")

    def _switch(self, table: Table, schema: StructType, folder: str) -> None:
        """Point the table at a fully written version folder.

        The catalog can't change schema and location atomically, so on a schema change the new
        version is registered as a staging table before the old entry is dropped.
        """
        name = self.sql_name(table)
        staging_name = self.sql_name(table, _NEXT_VERSION_SUFFIX)
        existing_name = self._find(table)
        if existing_name is None:
            self.ensure(table.namespace)
            self._register(table, schema, folder)
            return
        if existing_name == staging_name:
            self.spark.sql(f"ALTER TABLE {staging_name} RENAME TO {name}")
        elif self.spark.catalog.tableExists(staging_name):
            self._drop(staging_name)
        schema_matches = (
            self.spark.table(name).schema.toNullable() == schema.toNullable()
        )
        if schema_matches and self._version_folder(table):
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION {_to_sql_literal(folder)}")
        else:
            self._register(table, schema, folder, _NEXT_VERSION_SUFFIX)
            self._drop(name)
            self.spark.sql(f"ALTER TABLE {staging_name} RENAME TO {name}")
