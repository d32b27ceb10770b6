"""Convert string columns to typed columns using strict parsing, without dropping rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from axleyard.datasets import LIVE, Namespace, Table
from axleyard.functions.text import parse_as, quoted
from axleyard.operators.profiling import infer_types
from axleyard.sinks.audit import save_report
from axleyard.sinks.table_jobs import (
    collect_table_list,
    for_each_table,
    raise_on_failure,
)
from axleyard.sinks.warehouse import Warehouse
from axleyard.sources.stacked import TABLE_KEY, StackedTables

# Placeholder strings that represent an unknown value.
NULL_PLACEHOLDERS = ("", "-", "N/A", "U/K")


@dataclass(frozen=True)
class Conversion:
    """A target Spark type and the regex that trimmed input must match to be cast to it."""

    data_type: str
    pattern: str

    def __call__(self, text: Column | str) -> Column:
        """Cast ``text`` to the target type, or return null if it doesn't match the pattern."""
        return parse_as(text, self.pattern, self.data_type)


INT_CONVERSION = Conversion("int", "[0-9]{1,9}")
DECIMAL_CONVERSION = Conversion("decimal(9,3)", r"[0-9]{1,6}(?:\.[0-9]{1,3})?")
ENGINE_CONVERSIONS = {
    "engine_liter": DECIMAL_CONVERSION,
    "engine_cc": INT_CONVERSION,
    "engine_cid": INT_CONVERSION,
    "engine_cylinders": INT_CONVERSION,
    "engine_bore_metric": DECIMAL_CONVERSION,
    "engine_stroke_metric": DECIMAL_CONVERSION,
    "valves": INT_CONVERSION,
    "horse_power": INT_CONVERSION,
    "kilowatt_power": INT_CONVERSION,
}


def _conversion_failures(conversions: Mapping[str, Conversion]) -> Column:
    """Return a row's conversion failures sorted by column name, ignoring null placeholders."""
    failures = []
    for name, convert in sorted(conversions.items()):
        text = F.col(quoted(name))
        has_failed = convert(text).isNull() & ~F.trim(text).isin(*NULL_PLACEHOLDERS)
        failure = F.struct(
            F.lit(name).alias("column_name"), text.alias("original_text")
        )
        failures.append(F.when(has_failed, failure))
    return F.array_compact(F.array(*failures))


def convert_columns(
    df: DataFrame, conversions: Mapping[str, Conversion], keep: Sequence[str]
) -> DataFrame:
    """Select the ``keep`` columns as is, the converted columns and a ``failed_columns`` array."""
    return df.select(
        *map(quoted, keep),
        *(convert(quoted(name)).alias(name) for name, convert in conversions.items()),
        _conversion_failures(conversions)["column_name"].alias("failed_columns"),
    )


def write_typed_table(
    warehouse: Warehouse,
    table: Table,
    df: DataFrame,
    conversions: Mapping[str, Conversion],
    keep: Sequence[str],
) -> None:
    """Write the converted rows and record failed values in the <table>_FAILURES audit table."""
    failures = df.select(
        *map(quoted, keep), F.inline(_conversion_failures(conversions))
    )
    save_report(
        warehouse, f"{table.name}_FAILURES", failures, Namespace.audit(table.dataset)
    )
    warehouse.replace(table, convert_columns(df, conversions, keep))


def build_typed_tables(warehouse: Warehouse) -> DataFrame:
    """Copy every live table to its dataset's typed namespace, casting columns to inferred types.

    Blank values in cast columns become null, and string columns are unchanged. Returns the
    COLUMN_TYPES audit table.
    """
    stack = StackedTables.from_warehouse(warehouse, warehouse.namespaces(LIVE))
    report = save_report(warehouse, "COLUMN_TYPES", infer_types(stack))
    type_map = F.map_from_entries(F.collect_list(F.struct("column_name", "data_type")))
    schemas = {
        Namespace.typed(dataset).table(name): schema
        for dataset, name, schema in collect_table_list(
            report.groupBy(*TABLE_KEY).agg(type_map)
        )
    }

    def convert_table(table: Table) -> None:
        casts = {
            name: F.nullif(F.trim(quoted(name)), F.lit("")).cast(data_type)
            for name, data_type in schemas[table].items()
            if data_type != "string"
        }
        warehouse.replace(table, warehouse.read(table.live_twin()).withColumns(casts))

    raise_on_failure(for_each_table(warehouse, "type", schemas, convert_table))
    return report
