"""DuckDB reference queries for the plans in ``archives``; SQL can't read the archive contents."""

from axleyard.datasets import DATASETS

LANDING_FILE_SELECTION = f"""
SELECT file_id, dataset, file_name,
    CASE WHEN dataset NOT IN {DATASETS} THEN 'unknown_dataset'
        WHEN file_name LIKE '%/%' THEN 'in_subfolder'
        WHEN file_name NOT ILIKE '%current%' THEN 'not_current'
        WHEN file_name NOT LIKE '%.zip' THEN 'not_zip'
        ELSE 'selected' END AS decision,
    CASE WHEN decision = 'selected' THEN left(file_name, -4) END AS unpack_folder,
    octet_length(content) AS size_bytes
FROM landing_files
"""
