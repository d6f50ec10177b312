"""Shared pieces of the reference SQL that states what the queries return.

The reference SQL is a second, independent statement of each query in plain
SQL (DuckDB dialect), run by the tests over the same tables to check the
Spark plans. These are the common table expressions it builds on: the file
catalog, the current files, and the position of each file's stored margins.
"""

CATALOG_CTE = r"""
named AS (
  SELECT *, regexp_extract(path, '[^/]*$') AS fname FROM run_files WHERE contains(path, 'out_')
),
cat AS (
  SELECT file_id, run_id, path,
    CAST(NULLIF(regexp_extract(path, 'out_(\d{4})', 1), '') AS INTEGER) AS year,
    CASE WHEN contains(path, 'begin_end_compare') THEN 'begin_end_year'
         ELSE 'single_year' END AS year_type,
    CASE WHEN contains(path, 'lucc_separate') THEN
           CASE WHEN regexp_matches(path, 'lucc_separate/(.*)_\d')
                THEN 'lumap_separate_' || regexp_extract(path, 'lucc_separate/(.*)_\d', 1) END
         WHEN regexp_matches(fname, '^(ag|non_ag)') THEN 'dvar'
         WHEN regexp_matches(fname, '^ammap') THEN 'ammap'
         WHEN regexp_matches(fname, '^GHG') THEN 'GHG'
         WHEN regexp_matches(fname, '^lumap') THEN 'lumap'
         WHEN regexp_matches(fname, '^lmmap') THEN 'lmmap'
         WHEN regexp_matches(fname, '^water') THEN 'water'
         WHEN regexp_matches(fname, '^(Non-)?Agriculture Landuse_\d{2}') THEN 'lumap_separate'
         WHEN regexp_matches(fname, '^(crosstab|switches)') THEN 'cross_table'
         WHEN regexp_matches(fname, '^quantity') THEN 'quantity'
         WHEN regexp_matches(fname, '^revenue') THEN 'revenue'
         WHEN regexp_matches(fname, '^cost') THEN 'cost' END AS category,
    regexp_replace(CASE WHEN contains(fname, '.') THEN regexp_extract(fname, '^(.*)\.[^.]*$', 1)
                        ELSE fname END, '_\d{4}.*\d{2}', '') AS base_name,
    regexp_extract(fname, '(\.[^.]*)$', 1) AS base_ext,
    modified_at
  FROM named
)"""

CURRENT_CTE = """
cur AS (
  SELECT * FROM cat WHERE year IS NOT NULL AND category IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY run_id, year, year_type, base_name
                             ORDER BY modified_at DESC, path DESC) = 1
)"""

SHAPE_CTE = """
shape AS (
  SELECT file_id, max(row_no) AS last_row, max(col_no) AS last_col
  FROM matrix_cells GROUP BY file_id
)"""

BASE = "WITH " + ",".join([CATALOG_CTE, CURRENT_CTE, SHAPE_CTE])
