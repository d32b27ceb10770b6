"""DuckDB reference queries for the plans in ``catalogs``."""

from axleyard.plans.common_sql import LINKS_CTE

VEHICLE_SEARCH = """
WITH wanted AS (
    SELECT 'engine' AS branch, id AS config_id FROM engine_configs
    WHERE lower(trim(fuel_type, ' ')) = 'diesel'
    UNION SELECT 'transmission', id FROM transmissions
    WHERE lower(trim(transmission_control_type, ' ')) = 'automatic'
    UNION SELECT branch, id FROM chassis_configs
    WHERE branch = 'drive' AND lower(trim(drive_type, ' ')) IN ('4wd', 'awd')
)
SELECT id AS vehicleid, make, model, year,
    list_sort(list(DISTINCT config_id) FILTER (branch = 'engine')) AS engine_ids,
    list_sort(list(DISTINCT config_id) FILTER (branch = 'transmission')) AS transmission_ids,
    list_sort(list(DISTINCT config_id) FILTER (branch = 'drive')) AS drive_ids
FROM vehicles JOIN vehicle_links ON vehicle_id = id JOIN wanted USING (branch, config_id)
GROUP BY ALL HAVING count(DISTINCT branch) = 3
"""

VEHICLE_FACETS = """
WITH combinations AS (
    SELECT v.id, region, body_type, fuel_type
    FROM vehicles v
    LEFT JOIN vehicle_links b ON b.vehicle_id = v.id AND b.branch = 'body'
    LEFT JOIN chassis_configs c ON c.id = b.config_id AND c.branch = 'body'
    LEFT JOIN vehicle_links l ON l.vehicle_id = v.id AND l.branch = 'engine'
    LEFT JOIN engine_configs e ON e.id = l.config_id
    WHERE v.id IS NOT NULL
)
SELECT ['rbf', 'rb', 'rf', 'r', 'bf', 'b', 'f', 'total']
        [grouping(region, body_type, fuel_type) + 1] AS facets,
    region, body_type, fuel_type, count(DISTINCT id) AS vehicles
FROM combinations GROUP BY CUBE (region, body_type, fuel_type) HAVING count(*) > 0
"""

MODEL_YEAR_RANGES = """
WITH paired AS (
    SELECT id, model_id, config_id, try_cast(year AS INT) AS y
    FROM vehicles JOIN vehicle_links ON vehicle_id = id AND branch = 'engine'
    WHERE model_id NOTNULL AND config_id NOTNULL AND regexp_full_match(year, ' *[0-9]{4} *')
),
runs AS (
    SELECT *, y - dense_rank() OVER (PARTITION BY model_id, config_id ORDER BY y) AS run FROM paired
)
SELECT model_id, config_id AS engineconfigid, min(y) AS from_year, max(y) AS to_year,
    count(DISTINCT id) AS vehicles
FROM runs GROUP BY model_id, config_id, run
"""

IDENTICAL_VEHICLES = f"""
WITH {LINKS_CTE},
sets AS (
    SELECT vehicle_id, list_sort(list(DISTINCT [branch, config_id])) AS held
    FROM links WHERE config_id IS NOT NULL AND vehicle_id IN (SELECT id FROM vehicles) GROUP BY ALL
)
SELECT vehicle_id AS vehicleid, min(vehicle_id) OVER (PARTITION BY held) AS group_id,
    count(*) OVER (PARTITION BY held) AS group_size, len(held) AS config_count
FROM sets QUALIFY group_size > 1
"""

# Traverses backwards from the current products, so products leading into a cycle are never reached.
RESOLVE_SUPERSESSIONS = """
WITH RECURSIVE successors AS (
    SELECT old_product_id AS product_id,
        first(new_product_id ORDER BY rev_date DESC NULLS LAST, new_product_id DESC) AS successor_id
    FROM product_supersessions WHERE old_product_id NOTNULL AND new_product_id NOTNULL GROUP BY ALL
),
resolved AS (
    SELECT product_id, successor_id AS current_product_id, 1 AS hops FROM successors
    WHERE successor_id NOT IN (SELECT product_id FROM successors)
    UNION ALL
    SELECT s.product_id, current_product_id, hops + 1
    FROM successors s JOIN resolved r ON r.product_id = s.successor_id
)
SELECT product_id, successor_id, current_product_id, hops, hops IS NULL AS never_ends
FROM successors LEFT JOIN resolved USING (product_id)
"""


def _live_table_sql(dataset: str, table: str, columns: str) -> str:
    select_exprs = (
        f"cells[list_position(column_names, upper('{name}'))] AS {name}"
        for name in columns.split()
    )
    return f"""(SELECT {", ".join(select_exprs)} FROM warehouse_rows JOIN warehouse_tables USING (table_id)
        WHERE (dataset, table_name, layer, kind) = ('{dataset}', '{table}', 'live', 'TABLE'))"""


PRODUCT_ATTRIBUTES = f"""
SELECT p.*, categoryname, s.assignmentid, s.attributeid, required, attributename, datatype,
    unitcode, coalesce(allowed, []) AS valid_values
FROM {_live_table_sql("PCDB", "PRODUCTS", "productid productname categoryid")} p
LEFT JOIN {_live_table_sql("PCDB", "CATEGORY", "categoryid categoryname")} c ON c.categoryid = p.categoryid
LEFT JOIN {_live_table_sql("PADB", "ATTRIBUTEASSIGNMENT", "productid assignmentid attributeid required")} s
    ON s.productid = p.productid
LEFT JOIN {_live_table_sql("PADB", "ATTRIBUTE", "attributeid attributename datatype unitcode")} a
    ON a.attributeid = s.attributeid
LEFT JOIN (
    SELECT assignmentid, list(DISTINCT validvalue ORDER BY validvalue) AS allowed
    FROM {_live_table_sql("PADB", "VALIDVALUE", "assignmentid validvalue")}
    WHERE validvalue IS NOT NULL GROUP BY ALL
) v ON v.assignmentid = s.assignmentid
"""
