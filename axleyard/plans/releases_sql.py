"""DuckDB queries for the plans in ``releases``."""

from axleyard.plans.common_sql import TABLES_CTE, cells_by_name

_VERSIONS_CTE = f"""
{TABLES_CTE},
labelled AS (
    SELECT *, if(layer = 'snapshot', strftime(snapshot_date, '%Y%m%d'), layer) AS version
    FROM entries
    WHERE layer IN ('live', 'history') OR (layer = 'snapshot' AND snapshot_date IS NOT NULL)
),
versions AS (
    SELECT *, row_number() OVER in_order AS version_no, lag(table_id) OVER in_order AS old_id,
        lag(version) OVER in_order AS old_version, lag(column_names) OVER in_order AS old_names
    FROM labelled
    WINDOW in_order AS (PARTITION BY dataset, table_name ORDER BY layer = 'history', version)
)"""


def _common_columns_cte(relation: str, order_by: str) -> str:
    return f"""
common AS (
    SELECT dataset, table_name, list_filter(layouts[1], lambda name:
        len(list_filter(layouts, lambda layout: NOT list_contains(layout, name))) = 0) AS shared
    FROM (
        SELECT dataset, table_name, list(column_names ORDER BY {order_by} DESC) AS layouts
        FROM {relation} GROUP BY ALL
    ) WHERE len(shared) > 0
)"""


_DELTAS_CTE = f"""
deltas AS (
    SELECT new_id, cells, sum(sign)::BIGINT AS delta FROM (
        SELECT new_id, {cells_by_name("shared", "new_names")} AS cells, 1 AS sign
        FROM pairs JOIN warehouse_rows r ON r.table_id = new_id WHERE len(shared) > 0
        UNION ALL
        SELECT new_id, {cells_by_name("shared", "old_names")}, -1
        FROM pairs JOIN warehouse_rows r ON r.table_id = old_id WHERE len(shared) > 0
    ) GROUP BY ALL HAVING delta <> 0
)"""

_LIVE_HISTORY_PAIRS_CTE = """
pairs AS (
    SELECT dataset, table_name, l.table_id AS old_id, h.table_id AS new_id,
        l.column_names AS old_names, h.column_names AS new_names,
        l.row_count AS live_rows, h.row_count AS history_rows,
        list_filter(h.column_names, lambda name: list_contains(l.column_names, name)) AS shared
    FROM live l FULL JOIN history h USING (dataset, table_name)
)"""

SNAPSHOT_LIVE_TABLES = f"""
WITH {TABLES_CTE}
SELECT dataset || '_20260731' AS snapshot_name, table_name, column_names, cells
FROM live JOIN warehouse_rows USING (table_id)
"""

PUBLISH_HISTORY_TABLES = f"""
WITH {TABLES_CTE},
afterwards AS (FROM history UNION ALL FROM live ANTI JOIN history USING (dataset, table_name))
SELECT dataset, table_name, layer AS origin, column_names, cells
FROM afterwards JOIN warehouse_rows USING (table_id)
"""

PUBLISH_GATE = f"""
WITH {TABLES_CTE}, {_LIVE_HISTORY_PAIRS_CTE},
verdicts AS (
    SELECT dataset, table_name, history_rows, live_rows,
        list_filter(coalesce(old_names, []), lambda name: name NOT IN new_names) AS lost_columns,
        CASE WHEN history_rows = 0 THEN 'empty' WHEN len(lost_columns) > 0 THEN 'lost_columns'
            WHEN 10 * history_rows < 9 * live_rows THEN 'shrunk' ELSE 'ok' END AS verdict
    FROM pairs WHERE new_id IS NOT NULL
)
SELECT *, bool_and(verdict = 'ok') OVER (PARTITION BY dataset) AS dataset_published FROM verdicts
"""

ROLLBACK_TO_SNAPSHOT = f"""
WITH {TABLES_CTE},
chosen AS (FROM entries WHERE layer = 'snapshot' AND snapshot_date = DATE '2026-03-31'),
afterwards AS (FROM chosen UNION ALL FROM live ANTI JOIN chosen USING (dataset, table_name))
SELECT table_name, layer AS origin, column_names, cells
FROM afterwards JOIN warehouse_rows USING (table_id) WHERE dataset = 'PCDB'
"""

EXPIRE_SNAPSHOTS = f"""
WITH {TABLES_CTE}
SELECT dataset, snapshot_date,
    (row_number() OVER (PARTITION BY dataset ORDER BY snapshot_date DESC))::INT AS age_rank,
    if(age_rank <= 2, 'kept', 'dropped') AS action,
    count(DISTINCT table_id) AS table_count, count(cells) AS row_count,
    coalesce(sum(strlen(array_to_string(cells, ''))), 0)::BIGINT AS text_bytes
FROM entries LEFT JOIN warehouse_rows USING (table_id)
WHERE layer = 'snapshot' AND snapshot_date IS NOT NULL GROUP BY dataset, snapshot_date
"""

TABLES_AS_OF = f"""
WITH {TABLES_CTE},
days AS (SELECT *, unnest([DATE '2026-04-30', DATE '2026-06-20']) AS as_of FROM entries),
served AS (
    SELECT *, min(snapshot_date) FILTER (layer = 'snapshot' AND snapshot_date > as_of)
        OVER (PARTITION BY as_of, dataset) AS next_snapshot
    FROM days
)
SELECT as_of, dataset, table_name, next_snapshot AS snapshot_date, column_names, cells
FROM served s JOIN warehouse_rows USING (table_id)
WHERE (layer = 'snapshot' AND s.snapshot_date = next_snapshot)
    OR (layer = 'live' AND next_snapshot IS NULL)
"""

SNAPSHOT_ROW_DIFF = f"""
WITH {_VERSIONS_CTE},
pairs AS (
    SELECT * RENAME (table_id AS new_id, column_names AS new_names),
        list_filter(column_names, lambda name: list_contains(old_names, name)) AS shared
    FROM versions WHERE layer <> 'history'
),
{_DELTAS_CTE}
SELECT dataset, table_name, old_version, version AS new_version,
    shared AS column_names, cells, delta
FROM pairs JOIN deltas USING (new_id)
"""

SNAPSHOT_SCHEMA_DRIFT = f"""
WITH {_VERSIONS_CTE},
places AS (
    SELECT *, (list_position(old_names, column_name) - 1)::INT AS old_position,
        (list_position(column_names, column_name) - 1)::INT AS new_position
    FROM (SELECT *, unnest(list_distinct(old_names || column_names)) AS column_name FROM versions)
    WHERE old_id IS NOT NULL
)
SELECT dataset, table_name, version AS new_version, column_name, old_version,
    CASE WHEN old_position IS NULL THEN 'added' WHEN new_position IS NULL THEN 'dropped'
        ELSE 'moved' END AS change,
    old_position, new_position,
    count(cells[coalesce(new_position, old_position) + 1]) AS filled_cells
FROM places p LEFT JOIN warehouse_rows r ON r.table_id = if(new_position ISNULL, old_id, p.table_id)
WHERE old_position IS DISTINCT FROM new_position GROUP BY ALL
"""

RELEASE_CHANGED_CELLS = f"""
WITH {TABLES_CTE}, {_LIVE_HISTORY_PAIRS_CTE},
sides AS (
    SELECT dataset, table_name, shared, table_id = new_id AS is_new,
        if(is_new, new_names, old_names) AS stored,
        cells[list_position(stored, old_names[1])] AS key_value,
        {cells_by_name("shared", "stored")} AS reduced
    FROM (SELECT *, unnest([old_id, new_id]) AS table_id FROM pairs)
    JOIN warehouse_rows USING (table_id)
    QUALIFY count(*) OVER (PARTITION BY table_id, key_value) = 1
)
FROM (
    SELECT dataset, table_name, key_value, unnest(o.shared) AS column_name,
        unnest(o.reduced) AS old_value, unnest(n.reduced) AS new_value
    FROM sides o JOIN sides n USING (dataset, table_name, key_value) WHERE n.is_new AND NOT o.is_new
) WHERE old_value IS DISTINCT FROM new_value
"""

RECONCILE_HISTORY_LIVE = f"""
WITH {TABLES_CTE}, {_LIVE_HISTORY_PAIRS_CTE}, {_DELTAS_CTE},
totals AS (
    SELECT new_id, sum(greatest(-delta, 0)) AS lost, sum(greatest(delta, 0)) AS gained
    FROM deltas GROUP BY ALL
)
SELECT dataset, table_name,
    CASE WHEN new_id IS NULL THEN 'live_only' WHEN old_id IS NULL THEN 'history_only'
        WHEN old_names <> new_names THEN 'columns_differ'
        WHEN lost + gained > 0 THEN 'rows_differ' ELSE 'identical' END AS state,
    live_rows, history_rows,
    CASE WHEN len(shared) > 0 THEN coalesce(lost, 0)::BIGINT END AS only_live,
    CASE WHEN len(shared) > 0 THEN coalesce(gained, 0)::BIGINT END AS only_history
FROM pairs LEFT JOIN totals USING (new_id)
"""

ROW_LIFETIMES = f"""
WITH {_VERSIONS_CTE},
published AS (FROM versions WHERE layer <> 'history'),
{_common_columns_cte("published", "version_no")},
held AS (
    SELECT DISTINCT dataset, table_name, shared, version, version_no,
        {cells_by_name("shared", "column_names")} AS cells
    FROM published JOIN common USING (dataset, table_name) JOIN warehouse_rows USING (table_id)
),
runs AS (
    SELECT *, version_no - row_number() OVER (
        PARTITION BY dataset, table_name, cells ORDER BY version_no) AS run
    FROM held
)
SELECT dataset, table_name, shared AS column_names, cells, min(version) AS first_version,
    max(version) AS last_version, count(*)::INT AS versions, max(version) = 'live' AS is_current
FROM runs GROUP BY dataset, table_name, shared, cells, run
"""

# Exact reference values for the ``approx_release_overlap`` estimates.
EXACT_RELEASE_OVERLAP = f"""
WITH {TABLES_CTE}, {_common_columns_cte("entries", "table_id")},
sets AS (
    SELECT table_id, dataset, table_name, row_count, list_distinct(list(CASE WHEN cells NOTNULL
        THEN to_json({cells_by_name("shared", "column_names")})::VARCHAR END)) AS held
    FROM entries JOIN common USING (dataset, table_name) LEFT JOIN warehouse_rows USING (table_id)
    GROUP BY ALL
)
SELECT a.table_id AS table_id_a, b.table_id AS table_id_b, dataset, table_name,
    a.row_count AS rows_a, b.row_count AS rows_b,
    if(rows_a + rows_b = 0, 1,
        len(list_intersect(a.held, b.held)) / list_unique(a.held || b.held)) AS similarity
FROM sets a JOIN sets b USING (dataset, table_name) WHERE a.table_id < b.table_id
"""
