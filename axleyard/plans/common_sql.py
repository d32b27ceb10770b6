"""SQL fragments shared by the DuckDB reference queries."""

from axleyard.vehicle_model import BRANCH_NAMES


def json_kind(json_expr: str) -> str:
    """Return SQL for the DuckDB JSON type name, or null if the input isn't strict JSON.

    The extra check is needed because DuckDB's parser accepts NaN and ``[1,]``.
    """
    without_strings = (
        rf"""regexp_replace({json_expr}, '"(?:[^"\\]|\\.)*"', '""', 'g')"""
    )
    is_nonstandard = rf"regexp_matches({without_strings}, '(?i),\s*[\]}}]|nan|inf')"
    return f"CASE WHEN json_valid({json_expr}) AND NOT {is_nonstandard} THEN json_type({json_expr}) END"


def table_name_of(path_expr: str) -> str:
    """Return SQL for a path's upper-cased base name, up to its first dot."""
    return f"upper(split_part(regexp_extract({path_expr}, '[^/]*$'), '.', 1))"


def distinct_in_order(list_expr: str) -> str:
    """Return SQL that deduplicates a list, preserving order."""
    return f"list_filter({list_expr}, lambda item, place: list_position({list_expr}, item) = place)"


def record_columns(json_expr: str, type_expr: str) -> str:
    """Return SQL for an object's ``keys``, upper-cased ``names`` and ``vals``.

    All three columns are null for other JSON types.
    """
    object_expr = f"CASE WHEN {type_expr} = 'OBJECT' THEN {json_expr} END"
    return f"""json_keys({object_expr}) AS keys,
        list_transform(json_keys({object_expr}), lambda k: upper(k)) AS names,
        json_extract_string({object_expr}, '$.*') AS vals"""


def field(upper_name: str) -> str:
    """Return SQL that looks up the last value for a name in the ``record_columns`` output."""
    return f"list_reverse(vals)[list_position(list_reverse(names), {upper_name})]"


def fields(columns: list[str]) -> str:
    """Return a select list that extracts each column from the JSON key of the same name."""
    return ", ".join(f"{field(repr(column.upper()))} AS {column}" for column in columns)


def cells_by_name(target_columns: str, source_columns: str) -> str:
    """Return SQL that projects a row's ``cells`` from ``source_columns`` to ``target_columns``."""
    return f"list_transform({target_columns}, lambda name: cells[list_position({source_columns}, name)])"


BRANCH_FILTER = f"branch IN {BRANCH_NAMES}"

RECORDS_CTE = f"""
records AS (
    SELECT *, {table_name_of("file_name")} AS table_name, {record_columns("record_text", "kind")}
    FROM (SELECT DISTINCT *, {json_kind("record_text")} AS kind FROM staged_records)
),
objects AS (SELECT * FROM records WHERE kind = 'OBJECT')"""

FILES_CTE = f"""
files AS (
    SELECT *, {table_name_of("file_path")} AS table_name, {json_kind("body")} AS kind
    FROM json_files
),
elements AS (
    SELECT *, json_type(element) AS kind, {record_columns("element", "json_type(element)")}
    FROM (
        SELECT file_id, unnest(range(len(texts))) AS element_no, unnest(texts) AS element
        FROM (SELECT file_id, json_extract(if(kind = 'ARRAY', body, '[]'), '$[*]') texts FROM files)
    )
),
first_objects AS (
    SELECT file_id, arg_min({distinct_in_order("names")}, element_no) AS column_names
    FROM elements WHERE kind = 'OBJECT' GROUP BY file_id
),
loadable AS (
    SELECT * EXCLUDE (body, kind) FROM files JOIN first_objects USING (file_id)
    WHERE len(column_names) > 0
)"""

TABLES_CTE = """
entries AS (
    SELECT t.*, (SELECT count(*) FROM warehouse_rows r WHERE r.table_id = t.table_id) AS row_count
    FROM warehouse_tables t WHERE kind = 'TABLE'
),
live AS (SELECT * FROM entries WHERE layer = 'live'),
history AS (SELECT * FROM entries WHERE layer = 'history')"""

LINKS_CTE = f"""
links AS (SELECT * FROM vehicle_links WHERE {BRANCH_FILTER}),
configs AS (
    SELECT branch, id AS config_id, to_json(c) AS whole FROM chassis_configs c
    WHERE {BRANCH_FILTER} AND branch NOT IN ('engine', 'transmission')
    UNION ALL SELECT 'engine', id, to_json(e) FROM engine_configs e
    UNION ALL SELECT 'transmission', id, to_json(t) FROM transmissions t
)"""

CHANGES_CTE = f"""
valid AS (
    SELECT DISTINCT * FROM link_changes
    WHERE changed_at IS NOT NULL AND link_id IS NOT NULL AND {BRANCH_FILTER}
        AND change_type IN ('upsert', 'delete')
),
winners AS (
    SELECT *, count(*) OVER (PARTITION BY branch, link_id) AS changes FROM valid
    QUALIFY row_number() OVER (
        PARTITION BY branch, link_id ORDER BY changed_at DESC, change_id DESC) = 1
),
merged AS (
    SELECT link_id, branch, vehicle_id, config_id, source, change_id
    FROM winners WHERE change_type = 'upsert'
    UNION ALL BY NAME SELECT * FROM vehicle_links ANTI JOIN winners USING (branch, link_id)
)"""
