"""Data checks: cross-tab shape validation, margin reconciliation, restart audits
and labels the lookups do not know.

All checks are per-file aggregates (partial aggregation on every task, one
small record per file shuffled), so their cost grows with the cells scanned,
never with the size of one run.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landledger import config
from landledger.functions.sums import exact_sum
from landledger.plans.catalog import (catalog, current_files, file_selection, single_year_files,
                                     superseded)
from landledger.plans.cells import cells_of, header_at
from landledger.plans.sql_text import BASE
from landledger.session import fresh_folder
from landledger.sources.tables import Tables

log = logging.getLogger(__name__)


def validation_frame(t: Tables) -> DataFrame:
    """Shape and verdict of every cross-tab, from one pass over the cells.

    The pass sums up each file's rows and columns at once. Labels and headers are
    compared by their hashes, so all it keeps are numbers.
    """
    header = F.col("header")
    label_hash = F.when(F.col("row_label").isNotNull(), F.xxhash64("row_label"))
    header_hash = F.when(header.isNotNull(), F.xxhash64("header"))
    margin_row = F.coalesce(F.col("row_label").isin(config.MARGIN_ROW_LABELS), F.lit(False)).cast("long")
    margin_col = F.coalesce(F.try_element_at(header, F.lit(-1)).isin(config.MARGIN_COLUMN_SUFFIXES), F.lit(False)).cast("long")
    cells = t.matrix_cells.select("file_id", "run_id", "row_no", "col_no", label_hash.alias("label"), header_hash.alias("head"),
                                  F.size("header").alias("depth"), margin_row.alias("margin_row"), margin_col.alias("margin_col"))
    lines = cells.groupingSets([["file_id", "row_no"], ["file_id", "col_no"]], "file_id", "row_no", "col_no").agg(
        (F.grouping("col_no") == 1).alias("is_row"), F.max("run_id").alias("run_id"), F.count(F.lit(1)).alias("n"),
        (F.min("label") != F.max("label")).alias("labels"), (F.min("head") != F.max("head")).alias("heads"),
        F.max("depth").alias("depth"), F.min("depth").alias("min_depth"),
        F.max("margin_row").alias("margin_row"), F.max("margin_col").alias("margin_col"))
    row, col = F.col("is_row"), ~F.col("is_row")
    # Number and mark in one value: the greatest is the last line's.
    last_row = F.max(F.when(row, 2 * F.col("row_no").cast("long") + F.col("margin_row")))
    last_col = F.max(F.when(col, 2 * F.col("col_no").cast("long") + F.col("margin_col")))
    per_file = lines.groupBy("file_id").agg(
        F.max("run_id").alias("run_id"), F.sum(F.when(row, F.col("n"))).alias("n_cells"),
        (F.max("row_no") + 1).alias("n_rows"), (F.max("col_no") + 1).alias("n_cols"),
        F.max("depth").alias("header_depth"), F.min("min_depth").alias("min_depth"),
        F.count_if(row & F.col("labels")).alias("mixed_labels"), F.count_if(col & F.col("heads")).alias("mixed_headers"),
        (last_row % 2 == 1).alias("has_margin_row"), (last_col % 2 == 1).alias("has_margin_column"))
    f = per_file.join(catalog(t).select("file_id", "category", "base_name"), "file_id", "left")
    depth = F.create_map(*[x for kv in config.HEADER_DEPTH.items() for x in map(F.lit, kv)])
    want = depth[F.col("category")]
    switches = F.coalesce(F.col("base_name").startswith("switches"), F.lit(False))
    reason = (F.when(F.col("n_cells") != F.col("n_rows") * F.col("n_cols"), F.lit("ragged"))
              .when(F.col("mixed_labels") > 0, F.lit("mixed_row_label"))
              .when((F.col("mixed_headers") > 0) | (F.col("min_depth") != F.col("header_depth")),
                    F.lit("mixed_header"))
              .when(want.isNotNull() & (want != F.col("header_depth")), F.lit("header_depth"))
              .when(~F.col("has_margin_row"), F.lit("no_margin_row"))
              .when(~switches & ~F.col("has_margin_column"), F.lit("no_margin_column")))
    return f.select("file_id", "run_id", "category", F.col("n_rows").cast("int"),
                    F.col("n_cols").cast("int"), F.col("header_depth").cast("int"),
                    F.when(reason.isNull(), F.lit("ok")).otherwise(F.lit("quarantined"))
                    .alias("status"), reason.alias("reason"))


def matrix_file_validation(spark: SparkSession, source) -> DataFrame:
    """Validate every cross-tab's shape; write the quarantine table and rejects log.

    Writes, in a new folder under the job's work folder, ``validation`` (all files),
    ``quarantine`` (failing files) and ``rejects_log`` (one text line per
    failing file with its path and reason), and returns the validation table.
    """
    t = Tables.of(spark, source)
    out = fresh_folder(spark, "matrix_validation", t.folder or "frames")
    validation_frame(t).write.mode("overwrite").parquet(f"{out}/validation")
    v = spark.read.parquet(f"{out}/validation")
    bad = v.filter(F.col("status") == "quarantined")
    bad.write.mode("overwrite").parquet(f"{out}/quarantine")
    paths = t.run_files.select("file_id", "path")
    line = F.format_string("rejected file_id=%d reason=%s path=%s", F.col("file_id"),
                           F.col("reason"), F.coalesce(F.col("path"), F.lit("")))
    (bad.join(paths, "file_id", "left").select(line.alias("value"))
     .write.mode("overwrite").text(f"{out}/rejects_log"))
    log.warning("cross-tab validation: rejects listed in %s/rejects_log", out)
    return v


def margin_reconciliation(spark: SparkSession, source) -> DataFrame:
    """Stored row, column and grand totals against totals recomputed from the body."""
    t = Tables.of(spark, source)
    files = current_files(t).select("file_id", "base_name")
    cells = cells_of(t, files)
    switches = F.col("base_name").startswith("switches")
    v0 = F.coalesce(F.col("value"), F.lit(0.0))
    r, c = F.col("row_no"), F.col("col_no")
    body_col = switches | (c < F.col("last_col"))
    body_row = r < F.col("last_row")
    rows = (cells.groupBy("file_id", "run_id", "base_name", "row_no", "last_row")
            .agg(exact_sum(F.when(body_col, v0).otherwise(0.0)).alias("s"),
                 exact_sum(F.when(~switches & (c == F.col("last_col")), v0).otherwise(0.0))
                 .alias("stored")))
    is_body_row = F.col("row_no") < F.col("last_row")
    diff = F.abs(F.col("stored") - F.col("s"))
    off = diff > 1e-9 * F.greatest(F.lit(1.0), F.abs("stored"))
    sw = F.col("base_name").startswith("switches")
    by_rows = (rows.groupBy("file_id", "run_id", "base_name")
               .agg(F.max(F.when(is_body_row, diff)).alias("row_diff_max"),
                    F.count_if(is_body_row & off & ~sw).alias("rows_off"),
                    exact_sum(F.when(is_body_row, F.col("s")).otherwise(0.0)).alias("body_sum"),
                    exact_sum(F.when(~is_body_row, F.col("stored")).otherwise(0.0)).alias("corner")))
    cols = (cells.filter(body_col)
            .groupBy("file_id", "col_no")
            .agg(exact_sum(F.when(body_row, v0).otherwise(0.0)).alias("s"),
                 exact_sum(F.when(~body_row, v0).otherwise(0.0)).alias("stored"))
            .groupBy("file_id")
            .agg(F.max(F.abs(F.col("stored") - F.col("s"))).alias("col_diff_max")))
    return (by_rows.join(cols, "file_id", "left")
            .select("file_id", "run_id", "base_name",
                    F.when(~sw, F.col("row_diff_max")).alias("row_diff_max"),
                    "col_diff_max",
                    F.when(~sw, F.abs(F.col("corner") - F.col("body_sum"))).alias("grand_diff"),
                    "rows_off"))


def restart_change_audit(spark: SparkSession, source) -> DataFrame:
    """Cell-by-cell comparison of each superseded cross-tab with its replacement.

    Cells match on (row label, header); where a pair repeats in a file the
    cell with the smallest (row_no, col_no) counts.
    """
    t = Tables.of(spark, source)
    pairs = superseded(t).select("file_id", "superseded_by", "run_id")
    first = F.min(F.struct("row_no", "col_no", "value"))
    involved = (pairs.select("file_id")
                .unionByName(pairs.select(F.col("superseded_by").alias("file_id")))
                .distinct())
    cells = (t.matrix_cells.join(file_selection(t, involved), "file_id", "left_semi")
             .groupBy("file_id", "row_label", "header")
             .agg(first.alias("w"))
             .select("file_id", "row_label", "header", F.col("w.value").alias("value")))
    key = ["file_id", "row_label", "header"]
    old = pairs.join(cells, "file_id").select(
        *key, F.col("value").alias("old"), F.lit(True).alias("in_old"))
    new = (pairs.join(cells.withColumnRenamed("file_id", "superseded_by"), "superseded_by")
           .select(*key, F.col("value").alias("new"), F.lit(True).alias("in_new")))
    matched = F.col("in_old") & F.col("in_new")
    same = matched & F.col("old").eqNullSafe(F.col("new"))
    diffs = (old.join(new, key, "full")
             .groupBy("file_id")
             .agg(F.count_if(same).alias("n_same"),
                  F.count_if(matched & ~F.col("old").eqNullSafe(F.col("new"))).alias("n_changed"),
                  F.count_if(F.col("in_old") & F.col("in_new").isNull()).alias("n_only_old"),
                  F.count_if(F.col("in_new") & F.col("in_old").isNull()).alias("n_only_new"),
                  F.max(F.when(matched, F.abs(F.col("new") - F.col("old"))))
                  .alias("max_abs_change"),
                  F.count_if(F.col("in_old")).alias("old_cells"),
                  F.count_if(F.col("in_new")).alias("new_cells")))
    return (pairs.join(diffs, "file_id")
            .filter((F.col("old_cells") > 0) & (F.col("new_cells") > 0))
            .select("file_id", "superseded_by", "run_id", "n_same", "n_changed",
                    "n_only_old", "n_only_new", "max_abs_change"))


def unknown_labels(spark: SparkSession, source) -> DataFrame:
    """Land-use labels and emission codes in current files that the lookups lack."""
    t = Tables.of(spark, source)
    files = (single_year_files(t)
             .filter(F.col("category").isin("revenue", "cost", "GHG")
                     | (F.col("base_name") == config.LUMAP_CROSSTAB))
             .select("file_id", "category", "base_name"))
    body = cells_of(t, files).filter(
        (F.col("row_no") < F.col("last_row")) & (F.col("col_no") < F.col("last_col")))
    lumap = F.col("base_name") == config.LUMAP_CROSSTAB
    items = F.array(
        F.struct(F.lit("land_use").alias("kind"), F.col("row_label").alias("label")),
        F.when(lumap, F.struct(F.lit("land_use").alias("kind"), header_at(0).alias("label"))),
        F.when(F.col("category") == "GHG",
               F.struct(F.lit("source_code").alias("kind"), header_at(2).alias("label"))))
    seen = (body.select("file_id", "run_id", F.explode(F.filter(items, lambda x: x.isNotNull()))
                        .alias("x"))
            .select("file_id", "run_id", "x.kind", "x.label")
            .filter(F.col("label").isNotNull())
            .distinct())
    known = (t.lookup("land_uses").select(F.lit("land_use").alias("kind"),
                                          F.col("land_use").alias("label"))
             .unionByName(t.lookup("emission_sources").select(
                 F.lit("source_code").alias("kind"), F.col("code").alias("label"))))
    return (seen.join(known, ["kind", "label"], "left_anti")
            .groupBy("kind", "label")
            .agg(F.count_distinct("file_id").alias("n_files"),
                 F.count_distinct("run_id").alias("n_runs")))


# ------------------------------------------------------- reference SQL

UNKNOWN_LABELS_SQL = BASE + """,
f AS (SELECT file_id, category, base_name FROM cur WHERE year_type = 'single_year'
      AND (category IN ('revenue', 'cost', 'GHG') OR base_name = 'crosstab-lumap')),
body AS (SELECT m.*, f.category, f.base_name
         FROM f JOIN matrix_cells m USING (file_id) JOIN shape s USING (file_id)
         WHERE m.row_no < s.last_row AND m.col_no < s.last_col),
seen AS (
  SELECT 'land_use' AS kind, row_label AS label, file_id, run_id FROM body
  UNION ALL
  SELECT 'land_use', header[1], file_id, run_id FROM body WHERE base_name = 'crosstab-lumap'
  UNION ALL
  SELECT 'source_code', header[3], file_id, run_id FROM body WHERE category = 'GHG'
)
SELECT kind, label, count(DISTINCT file_id) AS n_files, count(DISTINCT run_id) AS n_runs
FROM seen
WHERE label IS NOT NULL
  AND NOT (kind = 'land_use' AND label IN (SELECT land_use FROM land_uses))
  AND NOT (kind = 'source_code' AND label IN (SELECT code FROM emission_sources))
GROUP BY kind, label"""

MARGIN_RECONCILIATION_SQL = BASE + """,
c AS (SELECT m.*, k.base_name, s.last_row, s.last_col,
             starts_with(k.base_name, 'switches') AS sw, coalesce(m.value, 0) AS v
      FROM cur k JOIN matrix_cells m USING (file_id) JOIN shape s USING (file_id)),
rows AS (
  SELECT file_id, run_id, base_name, sw, row_no, last_row,
         sum(CASE WHEN sw OR col_no < last_col THEN v ELSE 0 END) AS s,
         sum(CASE WHEN NOT sw AND col_no = last_col THEN v ELSE 0 END) AS stored
  FROM c GROUP BY ALL),
by_rows AS (
  SELECT file_id, run_id, base_name, sw,
         max(abs(stored - s)) FILTER (WHERE row_no < last_row) AS row_diff_max,
         count(*) FILTER (WHERE row_no < last_row AND NOT sw
                          AND abs(stored - s) > 1e-9 * greatest(1.0, abs(stored))) AS rows_off,
         sum(s) FILTER (WHERE row_no < last_row) AS body_sum,
         sum(stored) FILTER (WHERE row_no >= last_row) AS corner
  FROM rows GROUP BY ALL),
cols AS (
  SELECT file_id, max(abs(stored - s)) AS col_diff_max FROM (
    SELECT file_id, col_no,
           sum(CASE WHEN row_no < last_row THEN v ELSE 0 END) AS s,
           sum(CASE WHEN row_no >= last_row THEN v ELSE 0 END) AS stored
    FROM c WHERE sw OR col_no < last_col GROUP BY ALL)
  GROUP BY file_id)
SELECT file_id, run_id, base_name,
       CASE WHEN NOT sw THEN row_diff_max END AS row_diff_max, col_diff_max,
       CASE WHEN NOT sw THEN abs(coalesce(corner, 0) - coalesce(body_sum, 0)) END AS grand_diff,
       rows_off
FROM by_rows LEFT JOIN cols USING (file_id)"""

MATRIX_FILE_VALIDATION_SQL = BASE + """,
pf AS (SELECT file_id, any_value(run_id) AS run_id, count(*) AS n_cells,
              max(row_no) + 1 AS n_rows, max(col_no) + 1 AS n_cols,
              max(len(header)) AS header_depth, min(len(header)) AS min_depth
       FROM matrix_cells GROUP BY file_id),
pr AS (SELECT file_id, row_no, count(DISTINCT row_label) AS n_labels, max(row_label) AS label
       FROM matrix_cells GROUP BY ALL),
pc AS (SELECT file_id, col_no, count(DISTINCT header) AS n_headers, max(header) AS h
       FROM matrix_cells GROUP BY ALL),
r AS (SELECT pr.file_id, max(n_labels) AS max_labels,
             max(label) FILTER (WHERE row_no = n_rows - 1) AS last_label
      FROM pr JOIN pf USING (file_id) GROUP BY pr.file_id),
k AS (SELECT pc.file_id, max(n_headers) AS max_headers,
             max(h) FILTER (WHERE col_no = n_cols - 1) AS last_header
      FROM pc JOIN pf USING (file_id) GROUP BY pc.file_id),
v AS (
  SELECT pf.*, r.max_labels, r.last_label, k.max_headers, k.last_header, cat.category,
         cat.base_name,
         CASE WHEN n_cells <> n_rows * n_cols THEN 'ragged'
              WHEN max_labels > 1 THEN 'mixed_row_label'
              WHEN max_headers > 1 OR min_depth <> header_depth THEN 'mixed_header'
              WHEN (category IN ('revenue', 'cost') AND header_depth <> 2)
                OR (category = 'GHG' AND header_depth <> 3)
                OR (category = 'cross_table' AND header_depth <> 1) THEN 'header_depth'
              WHEN last_label IS NULL OR last_label NOT IN ('SUM', 'Total', 'All')
                THEN 'no_margin_row'
              WHEN NOT coalesce(starts_with(cat.base_name, 'switches'), false)
                AND (last_header[-1] IS NULL
                     OR last_header[-1] NOT IN ('SUM', 'Total [km2]', 'All'))
                THEN 'no_margin_column'
         END AS reason
  FROM pf JOIN r USING (file_id) JOIN k USING (file_id) LEFT JOIN cat USING (file_id))
SELECT file_id, run_id, category, CAST(n_rows AS INTEGER) AS n_rows,
       CAST(n_cols AS INTEGER) AS n_cols, CAST(header_depth AS INTEGER) AS header_depth,
       CASE WHEN reason IS NULL THEN 'ok' ELSE 'quarantined' END AS status, reason
FROM v"""

RESTART_CHANGE_AUDIT_SQL = BASE + """,
sup AS (SELECT c.file_id, k.file_id AS superseded_by, c.run_id
        FROM cat c JOIN cur k USING (run_id, year, year_type, base_name)
        WHERE c.year IS NOT NULL AND c.category IS NOT NULL AND c.file_id <> k.file_id),
cells AS (SELECT file_id, row_label, header, arg_min(value, (row_no, col_no)) AS value,
                 count(*) AS n
          FROM matrix_cells GROUP BY ALL),
o AS (SELECT s.file_id, s.superseded_by, s.run_id, c.row_label, c.header, c.value
      FROM sup s JOIN cells c ON c.file_id = s.file_id),
n AS (SELECT s.file_id, c.row_label, c.header, c.value
      FROM sup s JOIN cells c ON c.file_id = s.superseded_by),
j AS (SELECT coalesce(o.file_id, n.file_id) AS file_id, o.value AS ov, n.value AS nv,
             o.row_label IS NOT NULL AS in_old, n.row_label IS NOT NULL AS in_new
      FROM o FULL JOIN n ON o.file_id = n.file_id AND o.row_label = n.row_label
                        AND o.header = n.header),
agg AS (SELECT file_id,
          count(*) FILTER (WHERE in_old AND in_new AND ov IS NOT DISTINCT FROM nv) AS n_same,
          count(*) FILTER (WHERE in_old AND in_new AND ov IS DISTINCT FROM nv) AS n_changed,
          count(*) FILTER (WHERE in_old AND NOT in_new) AS n_only_old,
          count(*) FILTER (WHERE in_new AND NOT in_old) AS n_only_new,
          max(abs(nv - ov)) FILTER (WHERE in_old AND in_new) AS max_abs_change,
          count(*) FILTER (WHERE in_old) AS old_cells, count(*) FILTER (WHERE in_new) AS new_cells
        FROM j GROUP BY file_id)
SELECT s.file_id, s.superseded_by, s.run_id, n_same, n_changed, n_only_old, n_only_new,
       max_abs_change
FROM sup s JOIN agg USING (file_id) WHERE old_cells > 0 AND new_cells > 0"""
