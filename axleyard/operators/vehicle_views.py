"""Build the vehicle hub view and the ten configuration views from normalised base tables.

Base table names are upper case with no underscores. Each table is keyed by <TABLE>ID, and simple
lookup tables such as MAKE have a <TABLE>NAME label column. Each view is built from a root table,
such as VEHICLE or BEDCONFIG. A view column ``x`` with a matching foreign key ``x_id`` holds the
label from table X. Front and rear columns share a lookup table, as do engine and transmission
manufacturers.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from axleyard.datasets import VEHICLE_DATASET, Namespace, Table
from axleyard.functions.cells import select_by_name
from axleyard.scaling.joins import lookup_join, union_all
from axleyard.scaling.ordering import first_per_key
from axleyard.scaling.sizing import fits_broadcast, metadata_frame
from axleyard.sinks.table_jobs import Outcome, for_each_table
from axleyard.sinks.warehouse import Warehouse
from axleyard.vehicle_model import BRANCHES, VEHICLE_COLUMNS, VEHICLE_VIEW

# Foreign keys that resolve to a group of columns rather than a single label.
_COLUMN_GROUPS = {
    "base_vehicle_id": "make_id model_id year_id",
    "engine_base_id": """engine_liter engine_cc engine_cid engine_cylinders engine_block_type
        engine_bore_in engine_bore_metric engine_stroke_in engine_stroke_metric""",
    "fuel_delivery_config_id": """fuel_delivery_type_id fuel_delivery_sub_type_id
        fuel_system_control_type_id fuel_system_design_id""",
    "power_output_id": "horse_power kilowatt_power",
    "transmission_base_id": """transmission_type_id transmission_control_type_id
        transmission_num_speeds_id""",
}
_VIEW_SOURCES_SCHEMA = "view_name string, table_name string, was_loaded boolean"


def _to_stored_name(view_column: str) -> str:
    return view_column.replace("_", "").upper()


def _get_lookup_table_name(foreign_key: str) -> str:
    return _to_stored_name(
        re.sub(r"^(front|rear)_|^\w+_(?=mfr_id$)|_id$", "", foreign_key)
    )


@dataclass(frozen=True)
class ViewSource:
    """A base table, the name of its key in the view, and the view columns it provides."""

    table: str
    key: str
    columns: tuple[str, ...]

    @property
    def stored_columns(self) -> list[str]:
        """The base table column names corresponding to ``key`` and ``columns``."""
        return [f"{self.table}ID"] + [
            (
                f"{self.table}NAME"
                if f"{column}_id" == self.key
                else _to_stored_name(column)
            )
            for column in self.columns
        ]

    def select_from(self, base_table: DataFrame) -> DataFrame:
        """Select the base table's rows with a non-null key, using the view's column names."""
        renamed = select_by_name(base_table, self.stored_columns).toDF(
            self.key, *self.columns
        )
        return renamed.where(F.col(self.key).isNotNull())


@dataclass(frozen=True)
class ViewDefinition:
    """A view's columns (excluding ``id``), its root table, and its lookups in join order."""

    columns: Sequence[str]
    root: ViewSource
    lookups: Sequence[ViewSource]

    @classmethod
    def of(cls, root_table: str, columns: Sequence[str]) -> ViewDefinition:
        """Derive the root and lookup sources from the view's column names."""
        cols_by_key = {
            key: _COLUMN_GROUPS[key].split() for key in columns if key in _COLUMN_GROUPS
        }
        all_cols = set(columns).union(*cols_by_key.values())
        cols_by_key |= {
            f"{label}_id": [label] for label in columns if f"{label}_id" in all_cols
        }
        lookups = [
            ViewSource(_get_lookup_table_name(key), key, tuple(cols))
            for key, cols in cols_by_key.items()
        ]
        lookup_cols = {column for lookup in lookups for column in lookup.columns}
        root_cols = tuple(column for column in columns if column not in lookup_cols)
        return cls(columns, ViewSource(root_table, "id", root_cols), lookups)

    @property
    def parts(self) -> dict[str, ViewSource]:
        """One source per base table, keyed by table name."""
        return {source.table: source for source in (self.root, *self.lookups)}


VIEWS = {VEHICLE_VIEW: ViewDefinition.of("VEHICLE", VEHICLE_COLUMNS)} | {
    branch.view: ViewDefinition.of(
        branch.config_key.removesuffix("id").upper(), branch.columns
    )
    for branch in BRANCHES
}


def _join_lookup(df: DataFrame, lookup: ViewSource, base_table: DataFrame) -> DataFrame:
    """Left join a lookup's columns. Unmatched rows keep their existing values, or get nulls."""
    lookup_df = lookup.select_from(base_table)
    variant_counts = lookup_df.groupBy(lookup_df.columns).count()
    sort_order = [F.desc(name) for name in ("count", *lookup.columns)]
    deduplicated = first_per_key(variant_counts, [lookup.key], sort_order)
    lookup_structs = deduplicated.select(
        lookup.key, F.struct(*lookup.columns).alias("found")
    )
    values = {
        name: F.expr(
            f"nvl2(found, found.{name}, {name if name in df.columns else 'NULL'})"
        )
        for name in lookup.columns
    }
    return (
        lookup_join(df, lookup_structs, [lookup.key], "left")
        .withColumns(values)
        .drop("found")
    )


def build_view(
    view: ViewDefinition,
    base_tables: Mapping[str, DataFrame],
    live_df: DataFrame | None = None,
) -> DataFrame:
    """Build a view with one row per distinct root table row; unmatched lookup keys yield nulls.

    If the root table is missing, the rows of ``live_df`` are kept and updated only where their
    keys match an available lookup. Lookups are deduplicated by key, preferring the most frequent
    row and then the greatest values, so that conflicts can't cause join fan-out in the wide table.
    Raises ``LookupError`` if a base table is missing and the live view fallback doesn't apply.
    """
    missing = view.parts.keys() - base_tables.keys()
    if view.root.table in missing and live_df is not None:
        df = select_by_name(live_df, ["id", *view.columns])
    elif missing:
        raise LookupError(f"base tables are missing: {', '.join(sorted(missing))}")
    else:
        df = view.root.select_from(base_tables[view.root.table]).distinct()
    for lookup in view.lookups:
        if lookup.table in base_tables and lookup.key in df.columns:
            df = _join_lookup(df, lookup, base_tables[lookup.table])
    return df.select("id", *view.columns)


def _find_key_conflicts(source: ViewSource, base_table: DataFrame) -> DataFrame:
    version_counts = (
        source.select_from(base_table).distinct().groupBy(source.key).count()
    )
    return version_counts.where("count > 1").selectExpr(
        f"'{source.table}' AS table_name", f"{source.key} AS id", "count AS versions"
    )


def _read_base_tables(
    warehouse: Warehouse, names: Sequence[str]
) -> dict[str, DataFrame]:
    """Read the tables as last loaded, coalescing small ones to one partition to avoid shuffles."""
    history_tables = warehouse.tables(Namespace.history(VEHICLE_DATASET))
    loaded = {
        table.name: warehouse.read(table)
        for table in history_tables
        if table.name in names
    }
    coalesced = {
        name: df.coalesce(1) for name, df in loaded.items() if fits_broadcast(df)
    }
    return loaded | coalesced


def rebuild_views(warehouse: Warehouse) -> list[Outcome]:
    """Rebuild the eleven live views from the loaded tables, leaving any that fail unchanged.

    The VIEW_SOURCES audit table records which base tables were available for each view, and
    VIEW_CONFLICTS lists the ids that have multiple distinct rows in a base table.
    """
    live = Namespace.live(VEHICLE_DATASET)
    audit = Namespace.audit(VEHICLE_DATASET)
    sources = {
        name: source for view in VIEWS.values() for name, source in view.parts.items()
    }
    base_tables = _read_base_tables(warehouse, list(sources))

    def rebuild_view(view: Table) -> None:
        live_df = warehouse.read(view) if warehouse.exists(view) else None
        warehouse.replace_view(view, build_view(VIEWS[view.name], base_tables, live_df))

    def write_report(table: Table) -> None:
        warehouse.replace(table, reports[table.name])

    lineage = [
        (view, name, name in base_tables)
        for view in VIEWS
        for name in VIEWS[view].parts
    ]
    empty_df = metadata_frame(
        warehouse.spark, [], "table_name string, id string, versions bigint"
    )
    conflicts = (
        _find_key_conflicts(sources[name], df) for name, df in base_tables.items()
    )
    reports = {
        "VIEW_SOURCES": metadata_frame(warehouse.spark, lineage, _VIEW_SOURCES_SCHEMA),
        "VIEW_CONFLICTS": union_all([empty_df, *conflicts]),
    }
    outcomes = for_each_table(warehouse, "view", map(live.table, VIEWS), rebuild_view)
    return outcomes + for_each_table(
        warehouse, "report", map(audit.table, reports), write_report
    )
