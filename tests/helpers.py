"""Helpers for building test inputs and comparing results."""

import io
import zipfile
from collections import Counter
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from axleyard.scaling.sizing import metadata_frame
from axleyard.sources.tables import SCHEMAS


def _normalize_value(value):
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    return float(f"{value:.12g}") if isinstance(value, float) else value


def to_multiset(rows):
    """Convert a DataFrame or an iterable of rows to a multiset of normalized rows."""
    return Counter(
        map(_normalize_value, rows.collect() if hasattr(rows, "collect") else rows)
    )


def assert_same_rows(actual, expected):
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    assert (
        not unexpected and not missing
    ), f"unexpected: {unexpected[:3]}\nlacking: {missing[:3]}"


def run_sql(folder, query):
    """Run a DuckDB query on the input tables in ``folder`` and return (column names, rows)."""
    with duckdb.connect() as conn:
        for table_name in SCHEMAS:
            conn.execute(
                f"CREATE VIEW {table_name} AS FROM '{folder}/{table_name}.parquet'"
            )
        result = conn.execute(query)
        return [column[0] for column in result.description], result.fetchall()


def read_rows(folder, table_name):
    """Read an input table as a list of dicts."""
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def write_rows(path, table_name, rows):
    """Write tuples or dicts to Parquet with an input table's schema; missing fields are null."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(folder, **tables):
    """Write all input tables to ``folder``; omitted tables are written empty."""
    for table_name in SCHEMAS:
        write_rows(
            f"{folder}/{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(folder)


def create_zip_bytes(*members):
    """Return the bytes of a ZIP archive built from (name, content) pairs."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, data in members:
            archive.writestr(name, data)
    return buffer.getvalue()


def create_input_df(spark, table_name, rows):
    """Create a DataFrame with an input table's schema, padding short tuples with nulls."""
    num_columns = len(StructType.fromDDL(SCHEMAS[table_name]))
    return metadata_frame(
        spark,
        [(*row, *[None] * num_columns)[:num_columns] for row in rows],
        SCHEMAS[table_name],
    )


def create_landing_df(spark, *archives):
    """Create a DataFrame of current landing files from (dataset, archive content) pairs."""
    rows = [
        (file_id, dataset, f"current-{file_id}.zip", datetime(2026, 7, 1), content)
        for file_id, (dataset, content) in enumerate(archives)
    ]
    return create_input_df(spark, "landing_files", rows)


def write_string_table(warehouse, table, columns, *rows):
    """Write an all-string table; ``columns`` is a space-separated string of column names."""
    schema = ", ".join(f"{name} string" for name in columns.split())
    warehouse.replace(table, metadata_frame(warehouse.spark, rows, schema))


def read_namespace_tables(warehouse, namespace):
    """Return the sorted rows of each table in a namespace, keyed by table name."""
    return {
        table.name: sorted(to_multiset(warehouse.read(table)).elements(), key=str)
        for table in warehouse.tables(namespace)
    }


def get_input_files(df):
    """Return the local paths of a DataFrame's input files."""
    return [Path(uri.removeprefix("file://")) for uri in df.inputFiles()]


def get_physical_plan(df):
    """Return a DataFrame's formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


@contextmanager
def settings(spark, conf):
    """Set Spark session config values and unset them on exit."""
    for key, value in conf.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in conf:
            spark.conf.unset(key)
