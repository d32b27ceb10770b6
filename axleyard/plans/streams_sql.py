"""DuckDB queries for the final results of the plans in ``streams``."""

from axleyard.plans.common_sql import CHANGES_CTE, FILES_CTE, RECORDS_CTE, fields
from axleyard.plans.streams import ASSIGNMENT_COLUMNS

STREAM_DISTINCT_LOAD = f"""
WITH {RECORDS_CTE}
SELECT DISTINCT {fields(ASSIGNMENT_COLUMNS)} FROM objects WHERE table_name = 'ATTRIBUTEASSIGNMENT'
"""

STREAM_REJECT_RATES = f"""
WITH {RECORDS_CTE}
SELECT table_name, staged_at::DATE AS staged_day, count(*) AS records,
    count(*) - count(names) AS rejected, rejected / count(*) AS reject_share,
    count(DISTINCT file_name) AS files
FROM records GROUP BY 1, 2
"""

STREAM_FILE_COMPLETENESS = """
WITH totals AS (
    SELECT file_name, count(DISTINCT record_no) AS records, count(*) - records AS resent,
        max(record_no) AS highest_no, min(staged_at) AS first_at, max(staged_at) AS last_at
    FROM staged_records GROUP BY file_name
),
holes AS (
    SELECT file_name, count(*) AS n, min(record_no) AS first_missing_no
    FROM (SELECT file_name, unnest(range(highest_no)) AS record_no FROM totals)
    ANTI JOIN staged_records USING (file_name, record_no) GROUP BY file_name
)
SELECT file_name, records, resent, highest_no, coalesce(n, 0) AS missing, first_missing_no,
    first_at AS first_staged_at, last_at AS last_staged_at
FROM totals LEFT JOIN holes USING (file_name)
"""

STREAM_SCHEMA_CHANGES = f"""
WITH {FILES_CTE},
compared AS (
    SELECT *, lag(file_id) OVER in_order AS previous_file_id, lag(column_names) OVER in_order AS old
    FROM loadable
    WINDOW in_order AS (PARTITION BY dataset, table_name ORDER BY received_at, file_id)
)
SELECT file_id, dataset, table_name, previous_file_id,
    list_sort(list_filter(column_names, lambda name: name NOT IN old)) AS added,
    list_sort(list_filter(old, lambda name: name NOT IN column_names)) AS removed
FROM compared WHERE list_sort(old) <> list_sort(column_names)
"""

STREAM_LINK_STATE = f"""
WITH {CHANGES_CTE}
SELECT branch, link_id, change_id, changed_at, change_type = 'delete' AS is_deleted,
    if(is_deleted, NULL, vehicle_id) AS vehicle_id, if(is_deleted, NULL, config_id) AS config_id,
    if(is_deleted, NULL, source) AS source, changes
FROM winners
"""

STREAM_CHANGES_BY_MAKE = f"""
WITH {CHANGES_CTE},
makes AS (SELECT id AS vehicle_id, min(make_id) AS make_id FROM vehicles GROUP BY id)
SELECT changed_at::DATE AS changed_day, make_id, branch, count(*) AS changes,
    count(DISTINCT vehicle_id) AS vehicles,
    count(*) FILTER (received_at > changed_at + INTERVAL 24 HOUR) AS late_changes
FROM valid LEFT JOIN makes USING (vehicle_id) WHERE change_type = 'upsert' GROUP BY ALL
"""
