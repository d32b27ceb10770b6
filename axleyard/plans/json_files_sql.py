"""DuckDB reference queries for the plans in ``json_files``."""

from axleyard.plans.common_sql import FILES_CTE, field, distinct_in_order, table_name_of

LOAD_JSON_FILES = f"""
WITH {FILES_CTE},
used AS (
    SELECT * FROM loadable
    QUALIFY file_id = max(file_id) OVER (PARTITION BY delivery_id, table_name)
)
SELECT DISTINCT delivery_id, table_name, file_id, column_names,
    list_transform(column_names, lambda name: {field("name")}) AS cells
FROM used JOIN elements USING (file_id) WHERE kind = 'OBJECT'
"""

TABLE_NAME_COLLISIONS = f"""
SELECT delivery_id, {table_name_of("file_path")} AS table_name, count(*) AS files,
    count(DISTINCT file_path) AS distinct_paths, list(file_path ORDER BY file_id) AS file_paths,
    max(file_id) AS last_file_id
FROM json_files WHERE table_name <> '' GROUP BY ALL HAVING count(*) > 1
"""

JSON_FILE_CHECKS = f"""
WITH {FILES_CTE},
counts AS (
    SELECT file_id, count(*) AS n, count(*) FILTER (kind = 'OBJECT') AS n_objects
    FROM elements GROUP BY file_id
)
SELECT file_id,
    CASE WHEN body IS NULL THEN 'missing' WHEN kind IS NULL THEN 'malformed'
        WHEN kind <> 'ARRAY' THEN 'not_array' WHEN n IS NULL THEN 'empty'
        WHEN column_names IS NULL THEN 'no_columns' ELSE 'loadable' END AS status,
    CASE WHEN kind = 'ARRAY' THEN coalesce(n, 0) END AS elements,
    CASE WHEN kind = 'ARRAY' THEN coalesce(n_objects, 0) END AS objects,
    len(column_names)::INT AS column_count
FROM files LEFT JOIN counts USING (file_id) LEFT JOIN loadable USING (file_id)
"""

JSON_ARRAY_ELEMENTS = f"""
WITH {FILES_CTE}
SELECT file_id, element_no,
    CASE WHEN kind IN ('OBJECT', 'ARRAY', 'BOOLEAN', 'NULL') THEN lower(kind)
        WHEN kind = 'VARCHAR' THEN 'string' ELSE 'number' END AS kind,
    {distinct_in_order("keys")} AS key_names, element::VARCHAR AS element
FROM elements
"""

FIRST_RECORD_SCHEMA = f"""
WITH {FILES_CTE}
SELECT file_id, unnest(range(len(column_names)))::INT AS column_no, table_name,
    unnest(column_names) AS column_name, 'STRING' AS column_type
FROM loadable
"""

DROPPED_KEYS = f"""
WITH {FILES_CTE},
written AS (SELECT *, unnest(list_distinct(names)) AS key_name FROM elements)
SELECT file_id, key_name, table_name, count(*) AS records,
    count({field("key_name")}) AS lost_values, min(element_no) AS first_element_no
FROM written JOIN loadable USING (file_id)
WHERE NOT list_contains(column_names, key_name) GROUP BY ALL
"""
