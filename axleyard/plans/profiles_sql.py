"""DuckDB reference queries for the plans in ``profiles``."""

from axleyard.plans.common_sql import TABLES_CTE

_CELLS_CTE = f"""
{TABLES_CTE},
cell_values AS (
    SELECT table_id, dataset, layer, table_name, row_count, cells,
        unnest(range(len(column_names))) AS place, unnest(column_names) AS column_name,
        unnest(cells) AS val
    FROM entries LEFT JOIN warehouse_rows USING (table_id)
),
live_values AS (FROM cell_values WHERE layer = 'live')"""

TABLE_INVENTORY = f"""
WITH {TABLES_CTE},
flagged AS (
    SELECT *, bool_or(layer = 'live') OVER (PARTITION BY dataset, table_name) AS is_live
    FROM entries
)
SELECT table_id, dataset, layer, snapshot_date, table_name, len(column_names)::INT AS column_count,
    row_count, count(DISTINCT cells) AS distinct_rows,
    coalesce(sum(strlen(array_to_string(cells, ''))), 0)::BIGINT AS text_bytes, is_live
FROM flagged LEFT JOIN warehouse_rows USING (table_id) GROUP BY ALL
"""

COLUMN_PROFILE = f"""
WITH {_CELLS_CTE},
counted AS (SELECT *, count(val) OVER (PARTITION BY table_id, place, val) AS n FROM live_values)
SELECT dataset, table_name, column_name, row_count, row_count - count(val) AS null_count,
    count(*) FILTER (trim(val, ' ') = '') AS blank_count, count(DISTINCT val) AS distinct_count,
    min(length(val))::INT AS min_length, max(length(val))::INT AS max_length,
    first(val ORDER BY n DESC, val) AS top_value, max(n) AS top_count
FROM counted GROUP BY dataset, table_name, column_name, row_count
"""

COLUMN_TYPE_INFERENCE = rf"""
WITH {_CELLS_CTE},
forms AS (
    SELECT *, nullif(trim(val, ' '), '') AS v,
        regexp_full_match(v, '-?(0|[1-9]\d{{0,17}})(\.\d+)?') AS is_number,
        regexp_full_match(v, '\d{{4}}-\d\d-\d\d') AND v >= '0001'
            AND (v IS NULL OR try_cast(v AS DATE) IS NOT NULL) AS is_day
    FROM live_values
)
SELECT dataset, table_name, column_name,
    CASE WHEN count(v) = 0 THEN 'empty'
        WHEN bool_and(lower(v) IN ('true', 'false')) THEN 'boolean'
        WHEN bool_and(is_number AND v NOT LIKE '%.%') THEN 'bigint'
        WHEN bool_and(is_number) THEN 'decimal'
        WHEN bool_and(is_day) THEN 'date' ELSE 'string' END AS inferred_type,
    count(v) AS value_count, count(*) FILTER (is_number) AS number_count
FROM forms GROUP BY dataset, table_name, column_name
"""

TYPED_LIVE_TABLES = f"""
WITH {_CELLS_CTE},
measured AS (
    SELECT dataset, table_name, column_name, count(val) AS filled,
        max(length(split_part(trim(val, ' '), '.', 2))) AS places,
        max(length(ltrim(split_part(val, '.', 1), ' -0').rtrim(' '))) AS whole_digits
    FROM live_values GROUP BY ALL
)
SELECT dataset, table_name, column_name,
    CASE WHEN inferred_type IN ('boolean', 'bigint', 'date') THEN inferred_type
        WHEN inferred_type = 'decimal' AND whole_digits + places <= 38
        THEN printf('decimal(%d,%d)', least(18 + places, 38), places)
        ELSE 'string' END AS data_type,
    if(data_type = 'string', filled, value_count) AS filled_cells
FROM measured JOIN ({COLUMN_TYPE_INFERENCE}) USING (dataset, table_name, column_name)
"""

# The exact counts that ``approx_column_cardinality`` estimates.
EXACT_COLUMN_CARDINALITY = f"""
WITH {_CELLS_CTE}
SELECT table_id, column_name, count(val) AS filled_cells, count(DISTINCT val) AS distinct_values
FROM cell_values GROUP BY ALL
"""

KEY_CONFLICTS = f"""
WITH {_CELLS_CTE},
differing AS (
    SELECT dataset, table_name, cells[1] AS key_value, place, column_name,
        count(*) AS row_count, count(DISTINCT cells) AS distinct_rows
    FROM live_values WHERE cells[1] IS NOT NULL GROUP BY ALL HAVING count(DISTINCT [val]) > 1
)
SELECT dataset, table_name, key_value, row_count, distinct_rows,
    list(column_name ORDER BY place) AS differing_columns
FROM differing GROUP BY ALL
"""

FOREIGN_KEY_DISCOVERY = f"""
WITH {_CELLS_CTE},
held AS (
    SELECT *, count(*) OVER (PARTITION BY table_id, place) AS n
    FROM (SELECT DISTINCT table_id, place, column_name, val FROM live_values WHERE val IS NOT NULL)
)
SELECT c.table_id AS child_table_id, c.column_name AS child_column,
    p.table_id AS parent_table_id, p.column_name AS parent_column,
    c.n AS child_values, count(*) AS matched_values, count(*) / c.n AS containment,
    c.column_name = p.column_name AS same_name
FROM held c JOIN held p USING (val)
WHERE c.place > 0 AND c.column_name LIKE '%ID' AND p.place = 0 AND c.table_id <> p.table_id
GROUP BY 1, 2, 3, 4, 5 HAVING 10 * count(*) >= 9 * c.n
"""
