"""Reference SQL (DuckDB dialect) for the landed-file queries.

Payroll run date 2024-10-12; export retention of 5 days at 2024-12-31, so files
dated before 2024-12-26 expire.
"""

_NAME_DATE = """CASE WHEN length(file_name) >= 12
          AND regexp_full_match(substr(file_name, length(file_name) - 11, 8), '[0-9]{8}')
     THEN CAST(try_strptime(substr(file_name, length(file_name) - 11, 8), '%Y%m%d') AS DATE) END"""

_VISIBLE = "size_bytes > 0 AND NOT starts_with(file_name, '_') AND NOT starts_with(file_name, '.')"

FILE_MANIFEST = f"""
SELECT folder, file_name, size_bytes, modified_at, {_NAME_DATE} AS name_date
FROM landed_files WHERE {_VISIBLE}
"""

EXPORT_RETENTION_PLAN = f"""
SELECT folder, file_name, file_date,
       CASE WHEN file_date IS NULL THEN 'undated'
            WHEN file_date < DATE '2024-12-26' THEN 'expired' ELSE 'kept' END AS status
FROM (SELECT folder, file_name, {_NAME_DATE} AS file_date FROM landed_files
      WHERE starts_with(folder, 'exports/finance'))
"""

PAYROLL_ARCHIVE_PLAN = """
WITH i AS (
  SELECT file_name,
         CASE WHEN substr(file_name, length(file_name) - 11, 8) = '20241012' AND length(file_name) >= 12
              THEN file_name
              ELSE substr(file_name, 1, greatest(length(file_name) - 4, 0)) || '_20241012'
                   || substr(file_name, greatest(length(file_name) - 3, 1)) END AS archive_name
  FROM landed_files WHERE folder = 'payroll/incoming')
SELECT file_name, archive_name,
       CASE WHEN EXISTS (SELECT 1 FROM landed_files a WHERE a.folder = 'payroll/archive'
                         AND a.file_name = i.archive_name) THEN 'discard' ELSE 'archive' END AS action
FROM i
"""

PAYROLL_HEADER_GROUPS = f"""
WITH f AS (SELECT regexp_split_to_array(content, '\\r?\\n') AS l FROM landed_files
           WHERE folder = 'payroll/incoming' AND {_VISIBLE})
SELECT l[1] AS header, count(*) AS files,
       sum(len(list_filter(l[2:], lambda x: trim(x) <> ''))) AS data_rows
FROM f GROUP BY 1
"""
