"""DuckDB queries for the plans in ``staged``."""

from axleyard.plans.common_sql import (
    RECORDS_CTE,
    TABLES_CTE,
    field,
    fields,
    distinct_in_order,
)
from axleyard.plans.staged import POSITION_COLUMNS, PRODUCT_COLUMNS


def _live_product_table_sql(table_name: str, columns: list[str]) -> str:
    select_exprs = [
        f"cells[list_position(column_names, '{c.upper()}')] AS {c}" for c in columns
    ]
    return f"""SELECT {", ".join(select_exprs)} FROM live JOIN warehouse_rows USING (table_id)
        WHERE dataset = 'PCDB' AND table_name = '{table_name}'"""


_LOADED_CTE = f"""
{RECORDS_CTE},
layouts AS (
    SELECT file_name, arg_min({distinct_in_order("names")}, record_no) AS column_names
    FROM objects GROUP BY file_name
),
loaded AS (
    SELECT DISTINCT file_name, table_name, column_names,
        list_transform(column_names, lambda name: {field("name")}) AS cells
    FROM objects JOIN layouts USING (file_name) WHERE len(column_names) > 0
)"""

LOAD_STAGED_RECORDS = f"WITH {_LOADED_CTE} SELECT * FROM loaded"

LOAD_AUDIT = f"""
WITH {_LOADED_CTE},
arrivals AS (SELECT file_name, count(*) AS received FROM staged_records GROUP BY ALL),
kinds AS (SELECT file_name, count(*) AS n, count(names) AS n_objects FROM records GROUP BY ALL),
kept AS (SELECT file_name, count(*) AS n_rows FROM loaded GROUP BY ALL)
SELECT file_name, coalesce(len(column_names), 0)::INT AS column_count, received,
    received - n AS resent, n - n_objects AS rejected,
    n_objects - coalesce(n_rows, 0) AS discarded, coalesce(n_rows, 0) AS loaded
FROM arrivals JOIN kinds USING (file_name)
LEFT JOIN layouts USING (file_name) LEFT JOIN kept USING (file_name)
"""

REJECTED_RECORDS = rf"""
WITH {RECORDS_CTE}
SELECT file_name, record_no, table_name,
    CASE WHEN regexp_full_match(coalesce(record_text, ''), '[ \t\r\n]*') THEN 'missing'
        WHEN kind IS NULL THEN 'malformed' ELSE 'not_object' END AS reason,
    record_text
FROM records WHERE kind IS DISTINCT FROM 'OBJECT'
"""

MATCH_BY_COLUMN_NAME = f"""
WITH {RECORDS_CTE}
SELECT file_name, record_no, {fields(PRODUCT_COLUMNS)} FROM objects WHERE table_name = 'PRODUCTS'
"""

UNION_SCHEMA = f"""
WITH {RECORDS_CTE},
counted AS (SELECT *, count(*) OVER (PARTITION BY table_name) AS table_records FROM objects),
written AS (SELECT *, unnest(list_distinct(names)) AS column_name FROM counted)
SELECT table_name, column_name, count(*) AS records, count({field("column_name")}) AS filled,
    count(DISTINCT file_name) AS files,
    list_sort(list_distinct(flatten(list(DISTINCT
        list_filter(keys, lambda k: upper(k) = column_name))))) AS spellings,
    table_records
FROM written GROUP BY table_name, column_name, table_records
"""

APPEND_DISTINCT = f"""
WITH {RECORDS_CTE}, {TABLES_CTE},
loads AS (
    SELECT DISTINCT file_name, {fields(POSITION_COLUMNS)}
    FROM objects WHERE table_name = 'PRODUCTPOSITION'
)
SELECT *, count(*) AS copies FROM (
    {_live_product_table_sql("PRODUCTPOSITION", POSITION_COLUMNS)}
    UNION ALL SELECT * EXCLUDE (file_name) FROM loads
) GROUP BY ALL
"""

UPSERT_STAGED_PRODUCTS = f"""
WITH {RECORDS_CTE}, {TABLES_CTE},
target AS ({_live_product_table_sql("PRODUCTS", PRODUCT_COLUMNS)}),
latest AS (
    SELECT {fields(PRODUCT_COLUMNS)} FROM objects
    WHERE table_name = 'PRODUCTS' AND productid IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY productid ORDER BY staged_at DESC, file_name DESC, record_no DESC) = 1
)
SELECT *, 'live' AS origin FROM target ANTI JOIN latest USING (productid)
UNION ALL SELECT *, 'updated' FROM latest SEMI JOIN target USING (productid)
UNION ALL SELECT *, 'inserted' FROM latest ANTI JOIN target USING (productid)
"""

SPLIT_COMPRESS_RECORDS = f"""
WITH {RECORDS_CTE},
ranked AS (
    SELECT *, (row_number() OVER (PARTITION BY file_name ORDER BY record_no) - 1) // 500 AS chunk_no
    FROM objects
)
SELECT file_name, chunk_no, count(*) AS records,
    min(record_no) AS first_record_no, max(record_no) AS last_record_no
FROM ranked GROUP BY ALL
"""
