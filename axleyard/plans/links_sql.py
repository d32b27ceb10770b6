"""DuckDB reference queries for the plans in ``links``."""

from axleyard.plans.common_sql import CHANGES_CTE, LINKS_CTE
from axleyard.vehicle_model import BRANCH_NAMES

_LINK_ENDPOINTS_CTE = f"""
{LINKS_CTE},
view_rows AS (
    SELECT 'vehicle' AS view_name, id, to_json(v) AS whole FROM vehicles v UNION ALL FROM configs
),
ends AS (
    SELECT branch, 'vehicle' AS side, 'vehicle' AS view_name, vehicle_id AS id FROM links
    UNION ALL SELECT branch, 'config', branch, config_id FROM links
)"""

_NORMALISED_ID = r"regexp_replace(trim(id, ' '), '(?s)^0*(.)', '\1')"

ORPHAN_LINKS = f"""
WITH {LINKS_CTE}
FROM (
    SELECT *,
        CASE WHEN vehicle_id IS NULL THEN 'null' WHEN vehicle_id IN (SELECT id FROM vehicles)
            THEN 'found' ELSE 'unknown' END AS vehicle_state,
        CASE WHEN config_id IS NULL THEN 'null'
            WHEN EXISTS (FROM configs c WHERE c.branch = l.branch AND c.config_id = l.config_id)
            THEN 'found' ELSE 'unknown' END AS config_state
    FROM links l
) WHERE vehicle_state <> 'found' OR config_state <> 'found'
"""

NEAR_MISS_KEYS = f"""
WITH {_LINK_ENDPOINTS_CTE},
missed AS (
    SELECT branch, side, view_name, id, {_NORMALISED_ID} AS plain, count(*) AS links
    FROM ends ANTI JOIN view_rows USING (view_name, id) GROUP BY ALL
),
meant AS (SELECT view_name, {_NORMALISED_ID} AS plain, min(id) suggested_id FROM view_rows GROUP BY ALL)
SELECT branch, side, id AS raw_id, suggested_id, links
FROM missed JOIN meant USING (view_name, plain) WHERE plain <> ''
"""

REPEATED_VIEW_IDS = f"""
WITH {_LINK_ENDPOINTS_CTE}
SELECT view_name, id, count(*) AS row_count, count(DISTINCT whole) AS distinct_rows,
    (SELECT count(*) FROM ends e WHERE e.view_name = r.view_name AND e.id = r.id) AS links
FROM view_rows r WHERE id IS NOT NULL GROUP BY view_name, id HAVING count(*) > 1
"""

LABEL_CONFLICTS = """
SELECT field, code, label, count(*) AS row_count,
    row_number() OVER (PARTITION BY field, code ORDER BY count(*) DESC, label) = 1 AS is_preferred
FROM (
    SELECT unnest(['make', 'model', 'sub_model', 'region', 'year']) AS field,
        unnest([make_id, model_id, sub_model_id, region_id, year_id]) AS code,
        unnest([make, model, sub_model, region, year]) AS label
    FROM vehicles
)
WHERE code IS NOT NULL AND label IS NOT NULL GROUP BY field, code, label
QUALIFY count(*) OVER (PARTITION BY field, code) > 1
"""

BRANCH_COVERAGE = f"""
WITH {LINKS_CTE},
wanted AS (
    SELECT id AS vehicle_id, make_id, unnest({list(BRANCH_NAMES)}) AS branch
    FROM vehicles WHERE id IS NOT NULL
)
SELECT make_id, branch, count(DISTINCT w.vehicle_id) AS vehicles,
    count(DISTINCT l.vehicle_id) AS linked,
    count(DISTINCT l.vehicle_id) FILTER (whole IS NOT NULL) AS resolved,
    resolved / vehicles AS resolved_share
FROM wanted w LEFT JOIN links l USING (vehicle_id, branch)
LEFT JOIN configs USING (branch, config_id) GROUP BY make_id, branch
"""

CONFIG_USAGE = f"""
WITH {LINKS_CTE},
totals AS (SELECT branch, config_id, count(*) AS n FROM links GROUP BY ALL)
SELECT branch, config_id, coalesce(any_value(n), 0) AS links, count(DISTINCT v.id) AS vehicles,
    count(DISTINCT make_id) AS makes
FROM configs LEFT JOIN totals USING (branch, config_id) LEFT JOIN links USING (branch, config_id)
LEFT JOIN vehicles v ON v.id = vehicle_id
WHERE config_id IS NOT NULL GROUP BY ALL
"""

MERGE_LINK_CHANGES = f"WITH {CHANGES_CTE} SELECT * FROM merged"
