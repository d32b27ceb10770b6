"""DuckDB queries for the plans in ``vehicles``."""

from axleyard.operators.typed_tables import ENGINE_CONVERSIONS
from axleyard.plans.common_sql import CHANGES_CTE, LINKS_CTE
from axleyard.vehicle_model import BRANCHES, VEHICLE_COLUMNS, Branch

_HUB_PROJECTION = f"v.id AS vehicleid, [{', '.join(f'v.{name}' for name in VEHICLE_COLUMNS)}] AS vehicle_values"


def _branch_entries_sql(branch: Branch, links_table: str) -> str:
    """Build a query for a branch's links: ``vehicle_id`` and ``entry`` (config ID and values)."""
    dedicated_tables = {"engine": "engine_configs", "transmission": "transmissions"}
    config_relation = dedicated_tables.get(
        branch.name, f"(FROM chassis_configs WHERE branch = '{branch.name}')"
    )
    return f"""SELECT vehicle_id, [config_id, {", ".join(branch.columns)}] AS entry
        FROM {links_table} l LEFT JOIN {config_relation} c ON c.id = l.config_id WHERE l.branch = '{branch.name}'"""


def _wide_table_sql(links_table: str) -> str:
    columns, joins = [_HUB_PROJECTION], []
    for branch in BRANCHES:
        name = branch.name
        null_entry = f"list_resize([]::VARCHAR[], {len(branch.columns) + 1})"
        columns.append(f"coalesce({name}.entry, {null_entry}) AS {name}_config")
        joins.append(
            f"LEFT JOIN ({_branch_entries_sql(branch, links_table)}) {name} ON {name}.vehicle_id = v.id"
        )
    return f"SELECT {', '.join(columns)} FROM vehicles v {' '.join(joins)}"


def _nested_list_sql(branch: Branch) -> str:
    nulls_first_key = "list_transform(entry, lambda cell: coalesce('1' || cell, '0'))"
    return f"""(SELECT coalesce(list(entry ORDER BY {nulls_first_key}), [])
        FROM ({_branch_entries_sql(branch, "vehicle_links")}) WHERE vehicle_id = v.id) {branch.name}_configs"""


FULL_VEHICLE = _wide_table_sql("vehicle_links")

FULL_VEHICLE_INCREMENTAL = f"WITH {CHANGES_CTE} {_wide_table_sql('merged')}"

FULL_VEHICLE_NESTED = f"SELECT {_HUB_PROJECTION}, {', '.join(map(_nested_list_sql, BRANCHES))} FROM vehicles v"

VEHICLE_ENGINES = """
SELECT v.id AS vehicleid, make, model, year, config_id AS engineconfigid,
    CASE WHEN branch IS NULL THEN 'no_link' WHEN e.id IS NULL THEN 'no_config'
        ELSE 'matched' END AS match_state,
    engine_liter, engine_cylinders, fuel_type, aspiration, horse_power, engine_mfr
FROM vehicles v
LEFT JOIN vehicle_links ON vehicle_id = v.id AND branch = 'engine'
LEFT JOIN engine_configs e ON e.id = config_id
"""

FULL_VEHICLE_FANOUT = f"""
WITH {LINKS_CTE},
hub AS (SELECT id, count(*) AS hub_rows FROM vehicles GROUP BY id),
matches AS (
    SELECT vehicle_id AS id, branch, count(*) AS n
    FROM links LEFT JOIN configs USING (branch, config_id) GROUP BY ALL
)
SELECT id AS vehicleid, hub_rows, (hub_rows * coalesce(product(n), 1))::BIGINT AS wide_rows,
    count(branch)::INT AS linked_branches, first(branch ORDER BY n DESC, branch) AS widest_branch,
    coalesce(max(n), 0) AS widest_matches
FROM hub LEFT JOIN matches USING (id) GROUP BY id, hub_rows
"""

# Sorted reference values for the ``approx_fanout_quantiles`` estimates.
FANOUTS_BY_MAKE = f"""
WITH {LINKS_CTE},
counts AS (SELECT vehicle_id AS id, branch, count(*) AS n FROM links GROUP BY ALL),
fanouts AS (
    SELECT id, make_id, coalesce(product(n), 1)::BIGINT AS fanout
    FROM (SELECT DISTINCT id, make_id FROM vehicles WHERE id IS NOT NULL)
    LEFT JOIN counts USING (id) GROUP BY ALL
)
SELECT make_id, list(fanout ORDER BY fanout) AS fanouts FROM fanouts GROUP BY ALL
"""

# Exact reference counts for the ``approx_hot_configs`` estimates.
LINKS_BY_CONFIG = f"""
WITH {LINKS_CTE}
SELECT branch, config_id, count(*) AS links,
    (sum(count(*)) OVER (PARTITION BY branch))::BIGINT AS branch_links
FROM links WHERE config_id IS NOT NULL GROUP BY branch, config_id
"""

_TYPED_PROJECTION = ", ".join(
    f"""CASE WHEN regexp_full_match(trim(e.{name}, ' '), '{rule.pattern}')
        THEN trim(e.{name}, ' ')::{rule.data_type} END AS {name}"""
    for name, rule in ENGINE_CONVERSIONS.items()
)
_FAILED_COLUMN_EXPRS = ", ".join(
    f"if(NOT regexp_full_match(trim(e.{name}, ' '), '{rule.pattern}||-|N/A|U/K'), '{name}', NULL)"
    for name, rule in ENGINE_CONVERSIONS.items()
)

TYPED_ENGINE_TABLE = f"""
SELECT id, {_TYPED_PROJECTION}, list_sort(list_distinct([{_FAILED_COLUMN_EXPRS}])) AS failed_columns FROM engine_configs e
"""
