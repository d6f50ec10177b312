"""The file catalog of run trees and the views derived from it.

The catalog is a narrow projection of the listing: every column is parsed
from the path with built-in expressions. "Current" files resolve restarts: a
restarted run writes the same output again under a new time stamp, and the
latest copy of each (run, year, year type, base name) is the one that counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landledger import config
from landledger.functions import paths
from landledger.functions.text import parse_number
from landledger.session import fresh_folder
from landledger.plans.sql_text import BASE
from landledger.sources.tables import Tables, broadcast_if_small

CATALOG_COLUMNS = ["file_id", "run_id", "path", "year", "year_type", "category",
                   "base_name", "base_ext", "modified_at"]


def catalog_frame(run_files: DataFrame) -> DataFrame:
    """Parse listed paths that contain 'out_' into catalog columns."""
    p = F.col("path")
    return (run_files.filter(p.contains("out_"))
            .select("file_id", "run_id", "path",
                    paths.year_of(p).alias("year"),
                    paths.year_type_of(p).alias("year_type"),
                    paths.category_of(p).alias("category"),
                    paths.base_name_of(p).alias("base_name"),
                    paths.base_ext_of(p).alias("base_ext"),
                    "modified_at"))


def micros_between(start, end):
    """Microseconds from start to end; works for zoned and local timestamps."""
    return F.timestamp_diff("MICROSECOND", F.col(start), F.col(end))


def catalog(t: Tables) -> DataFrame:
    return t.memo("catalog", lambda: catalog_frame(t.run_files))


def current_frame(cat: DataFrame) -> DataFrame:
    """Latest copy per (run, year, year type, base name); ties to the greater path.

    A max over a struct is a plain aggregate with a map-side partial step, so
    only one small record per key and task is shuffled.
    """
    keys = ["run_id", "year", "year_type", "base_name"]
    latest = F.max(F.struct("modified_at", "path", "file_id", "category", "base_ext"))
    return (cat.filter(F.col("year").isNotNull() & F.col("category").isNotNull())
            .groupBy(*keys).agg(latest.alias("w"))
            .select(*keys, "w.file_id", "w.path", "w.category", "w.base_ext",
                    "w.modified_at"))


def current_files(t: Tables) -> DataFrame:
    return t.memo("current_files", lambda: current_frame(catalog(t)))


def file_selection(t: Tables, files: DataFrame) -> DataFrame:
    """A selection of current files, broadcast when the current files are few enough.

    Selections drive the joins with the content tables (cells, lines); the
    content side is always the big one and is never broadcast.
    """
    return broadcast_if_small(files, config.MAX_BROADCAST_SELECTION_BYTES)


def single_year_files(t: Tables) -> DataFrame:
    return current_files(t).filter(F.col("year_type") == "single_year")


def superseded_frame(t: Tables) -> DataFrame:
    cat = catalog(t).filter(F.col("year").isNotNull() & F.col("category").isNotNull())
    keys = ["run_id", "year", "year_type", "base_name"]
    kept = current_files(t).select(*keys, F.col("file_id").alias("superseded_by"),
                                   F.col("modified_at").alias("kept_at"))
    lag_s = F.floor(micros_between("modified_at", "kept_at") / 1_000_000)
    return (cat.join(kept, keys)
            .filter(F.col("file_id") != F.col("superseded_by"))
            .select("file_id", "run_id", "path", "year", "base_name", "superseded_by",
                    lag_s.cast("bigint").alias("replaced_after_s")))


def superseded(t: Tables) -> DataFrame:
    return t.memo("superseded", lambda: superseded_frame(t))


# ---------------------------------------------------------------- queries

def catalog_run_files(spark: SparkSession, source) -> DataFrame:
    """Catalog every listed output file and write it as a table partitioned by run.

    Paths that cannot be parsed keep a null year or category. The written
    table is returned, so later steps read it instead of re-parsing the
    listing. Each call writes a folder of its own, which holds the runs that
    are listed now.
    """
    t = Tables.of(spark, source)
    out = fresh_folder(spark, "catalog", t.folder or "frames")
    write_catalog(catalog(t), out)
    return read_catalog(spark, out)


def read_catalog(spark: SparkSession, out: str) -> DataFrame:
    """A written catalog; partition folders alone would give small run ids as int."""
    return spark.read.parquet(out).withColumn("run_id", F.col("run_id").cast("bigint")).select(*CATALOG_COLUMNS)


def write_catalog(cat: DataFrame, out: str) -> None:
    """Write the catalog partitioned by run; other runs' partitions survive.

    Rows are spread by run and year, so the long run that holds a large share
    of all files is written by many tasks rather than one.
    """
    (cat.repartition("run_id", "year").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("run_id").parquet(out))


def current_run_files(spark: SparkSession, source) -> DataFrame:
    """The file version that counts per run, year, year type and base name."""
    return current_files(Tables.of(spark, source)).select(
        "run_id", "year", "year_type", "base_name", "file_id", "path", "category",
        "base_ext", "modified_at")


def superseded_files(spark: SparkSession, source) -> DataFrame:
    """Outputs that a later rewrite replaced, with the replacing file."""
    return superseded(Tables.of(spark, source))


def late_file_arrivals(spark: SparkSession, source) -> DataFrame:
    """Files listed more than a day after they were written."""
    t = Tables.of(spark, source)
    p = F.col("path")
    lag_us = micros_between("modified_at", "listed_at")
    year = F.when(p.contains("out_"), paths.year_of(p))
    return (t.run_files.filter(lag_us > 24 * 3600 * 1_000_000)
            .select("file_id", "run_id", "path", year.alias("year"),
                    F.floor(lag_us / 3_600_000_000).cast("bigint").alias("lag_hours")))


def storage_by_category(spark: SparkSession, source) -> DataFrame:
    """Files and bytes per run and file category (null category is a group)."""
    t = Tables.of(spark, source)
    sized = catalog(t).join(t.run_files.select("file_id", "size_bytes"), "file_id")
    return (sized.groupBy("run_id", "category")
            .agg(F.count(F.lit(1)).alias("n_files"),
                 F.coalesce(F.sum("size_bytes"), F.lit(0)).cast("bigint").alias("total_bytes"),
                 F.count_if(F.col("size_bytes").isNull()).alias("n_unknown_size")))


def run_summary(spark: SparkSession, source) -> DataFrame:
    """One line per model run: status, years covered, files, bytes, superseded."""
    t = Tables.of(spark, source)
    files = (t.run_files.groupBy("run_id")
             .agg(F.count(F.lit(1)).alias("n_files"),
                  F.sum("size_bytes").alias("total_bytes"),
                  F.count_if(F.col("size_bytes").isNull()).alias("n_unknown_size")))
    years = (catalog(t).filter(F.col("year").isNotNull())
             .groupBy("run_id")
             .agg(F.min("year").alias("first_year"), F.max("year").alias("last_year"),
                  F.count_distinct("year").alias("n_years")))
    sup = superseded(t).groupBy("run_id").agg(F.count(F.lit(1)).alias("n_superseded"))
    runs = t.model_runs
    return (runs.join(files, "run_id", "left").join(years, "run_id", "left")
            .join(sup, "run_id", "left")
            .select("run_id", "run_name", "scenario",
                    F.lower(F.regexp_replace("status", r"^\s+|\s+$", "")).alias("status"),
                    F.coalesce("n_files", F.lit(0)).cast("bigint").alias("n_files"),
                    F.coalesce("total_bytes", F.lit(0)).cast("bigint").alias("total_bytes"),
                    F.coalesce("n_unknown_size", F.lit(0)).cast("bigint").alias("n_unknown_size"),
                    "first_year", "last_year",
                    F.coalesce("n_years", F.lit(0)).cast("bigint").alias("n_years"),
                    F.coalesce("n_superseded", F.lit(0)).cast("bigint").alias("n_superseded")))


def input_kinds(t: Tables) -> DataFrame:
    """Base names of report inputs: the fixed ones and every switch/GHG-sector file seen."""
    fixed = [config.QUANTITY_FILE, config.REVENUE_FILE, config.COST_FILE,
             config.LUMAP_CROSSTAB, config.LMMAP_CROSSTAB, config.WATER_FILE]
    b = F.col("base_name")
    seen = (catalog(t).filter(b.startswith(config.SWITCHES_PREFIX)
                              | b.startswith(config.GHG_SEPARATE_PREFIX))
            .select("base_name").distinct())
    fixed_df = t.spark.createDataFrame([(n,) for n in fixed], "base_name string")
    return fixed_df.unionByName(seen).distinct()


def run_completeness(spark: SparkSession, source) -> DataFrame:
    """For each run and input kind, the run's years that lack a file of that kind."""
    t = Tables.of(spark, source)
    cur = single_year_files(t).select("run_id", "year", "base_name")
    run_years = (cur.groupBy("run_id")
                 .agg(F.array_sort(F.collect_set("year")).alias("run_years")))
    kinds = input_kinds(t)
    have = (cur.join(kinds, "base_name", "left_semi")
            .groupBy("run_id", "base_name")
            .agg(F.collect_set("year").alias("have_years")))
    # One row per run and kind; the kinds are a handful of names.
    grid = run_years.crossJoin(F.broadcast(kinds))
    out = grid.join(have, ["run_id", "base_name"], "left")
    have_years = F.coalesce("have_years", F.array().cast("array<int>"))
    return out.select(
        "run_id", "base_name",
        F.size(have_years).cast("bigint").alias("n_years"),
        F.array_sort(F.array_except("run_years", have_years)).alias("missing_years"))


def run_settings_parsed(spark: SparkSession, source) -> DataFrame:
    """Split each run's 'key=value;...' settings into typed columns."""
    t = Tables.of(spark, source)
    items = F.transform(
        F.filter(F.split(F.col("settings"), ";"), lambda s: s.contains("=")),
        lambda s: F.struct(F.trim(F.substring_index(s, "=", 1)).alias("k"),
                           F.trim(F.substr(s, F.instr(s, "=") + 1)).alias("v")))
    parsed = t.model_runs.select("run_id", items.alias("kv"))
    cols = []
    for key, typ in config.SETTINGS_COLUMNS:
        last = F.try_element_at(F.filter("kv", _key_is(key)), F.lit(-1))["v"]
        typed = {"string": last, "double": parse_number(last)}.get(typ, last.try_cast(typ))
        cols.append(typed.alias(key))
    return parsed.select("run_id", *cols)


def _key_is(key: str):
    # A one-argument lambda: Spark reads a second parameter as the index.
    return lambda e: e["k"] == F.lit(key)


def route_files_to_pages(spark: SparkSession, source) -> DataFrame:
    """Each run's paths per report page whose keyword appears in the path."""
    t = Tables.of(spark, source)
    pages = t.lookup("report_pages")
    routed = (t.run_files.select("run_id", "path")
              .join(pages, F.col("path").contains(F.col("keyword")))
              .groupBy("run_id", "page")
              .agg(F.array_sort(F.collect_set("path")).alias("paths")))
    runs = t.run_files.select("run_id").distinct()
    grid = runs.crossJoin(pages)
    out = grid.join(routed, ["run_id", "page"], "left")
    p = F.coalesce("paths", F.array().cast("array<string>"))
    return out.select("run_id", "page", "keyword", p.alias("paths"),
                      F.size(p).cast("int").alias("n_paths"))


# ------------------------------------------------------- reference SQL

CATALOG_RUN_FILES_SQL = BASE + """
SELECT file_id, run_id, path, year, year_type, category, base_name, base_ext, modified_at FROM cat
"""

CURRENT_RUN_FILES_SQL = BASE + """
SELECT run_id, year, year_type, base_name, file_id, path, category, base_ext, modified_at FROM cur
"""

SUPERSEDED_FILES_SQL = BASE + """
SELECT c.file_id, c.run_id, c.path, c.year, c.base_name, k.file_id AS superseded_by,
       CAST(floor(date_diff('microsecond', c.modified_at, k.modified_at) / 1e6) AS BIGINT)
         AS replaced_after_s
FROM cat c JOIN cur k USING (run_id, year, year_type, base_name)
WHERE c.year IS NOT NULL AND c.category IS NOT NULL AND c.file_id <> k.file_id
"""

RUN_SUMMARY_SQL = BASE + """,
f AS (SELECT run_id, count(*) AS n_files, sum(size_bytes) AS total_bytes,
             count(*) FILTER (WHERE size_bytes IS NULL) AS n_unknown_size
      FROM run_files GROUP BY run_id),
y AS (SELECT run_id, min(year) AS first_year, max(year) AS last_year,
             count(DISTINCT year) AS n_years FROM cat WHERE year IS NOT NULL GROUP BY run_id),
s AS (SELECT c.run_id, count(*) AS n_superseded
      FROM cat c JOIN cur k USING (run_id, year, year_type, base_name)
      WHERE c.year IS NOT NULL AND c.category IS NOT NULL AND c.file_id <> k.file_id
      GROUP BY c.run_id)
SELECT r.run_id, r.run_name, r.scenario,
       lower(regexp_replace(r.status, '^\\s+|\\s+$', '', 'g')) AS status,
       coalesce(f.n_files, 0) AS n_files, coalesce(f.total_bytes, 0) AS total_bytes,
       coalesce(f.n_unknown_size, 0) AS n_unknown_size, y.first_year, y.last_year,
       coalesce(y.n_years, 0) AS n_years, coalesce(s.n_superseded, 0) AS n_superseded
FROM model_runs r LEFT JOIN f USING (run_id) LEFT JOIN y USING (run_id) LEFT JOIN s USING (run_id)
"""

STORAGE_BY_CATEGORY_SQL = BASE + """
SELECT c.run_id, c.category, count(*) AS n_files,
       coalesce(sum(f.size_bytes), 0) AS total_bytes,
       count(*) FILTER (WHERE f.size_bytes IS NULL) AS n_unknown_size
FROM cat c JOIN run_files f USING (file_id) GROUP BY c.run_id, c.category
"""

LATE_FILE_ARRIVALS_SQL = """
SELECT file_id, run_id, path,
       CASE WHEN contains(path, 'out_')
            THEN CAST(NULLIF(regexp_extract(path, 'out_(\\d{4})', 1), '') AS INTEGER) END AS year,
       CAST(floor(date_diff('microsecond', modified_at, listed_at) / 3600e6) AS BIGINT) AS lag_hours
FROM run_files WHERE date_diff('microsecond', modified_at, listed_at) > 24 * 3600 * 1e6
"""

RUN_SETTINGS_PARSED_SQL = """
WITH kv AS (
  SELECT run_id,
         list_transform(list_filter(string_split(settings, ';'), lambda x: contains(x, '=')),
                        lambda x: {'k': trim(split_part(x, '=', 1)),
                              'v': trim(x[strpos(x, '=') + 1:])}) AS items
  FROM model_runs
)
SELECT run_id,
  list_filter(items, lambda e: e.k = 'objective')[-1].v AS objective,
  TRY_CAST(list_filter(items, lambda e: e.k = 'resfactor')[-1].v AS INTEGER) AS resfactor,
  TRY_CAST(list_filter(items, lambda e: e.k = 'ghg_target_mt')[-1].v AS DOUBLE) AS ghg_target_mt,
  list_filter(items, lambda e: e.k = 'water_limits')[-1].v AS water_limits,
  TRY_CAST(list_filter(items, lambda e: e.k = 'solver_threads')[-1].v AS INTEGER) AS solver_threads,
  list_filter(items, lambda e: e.k = 'years')[-1].v AS years
FROM kv
"""

ROUTE_FILES_TO_PAGES_SQL = """
WITH runs AS (SELECT DISTINCT run_id FROM run_files),
routed AS (
  SELECT f.run_id, p.page, list_sort(list(DISTINCT f.path)) AS paths
  FROM run_files f JOIN report_pages p ON contains(f.path, p.keyword)
  GROUP BY f.run_id, p.page
)
SELECT r.run_id, p.page, p.keyword, coalesce(x.paths, []) AS paths,
       CAST(len(coalesce(x.paths, [])) AS INTEGER) AS n_paths
FROM runs r CROSS JOIN report_pages p LEFT JOIN routed x ON x.run_id = r.run_id AND x.page = p.page
"""

RUN_COMPLETENESS_SQL = BASE + """,
single AS (SELECT run_id, year, base_name FROM cur WHERE year_type = 'single_year'),
kinds AS (
  SELECT unnest(['quantity_comparison', 'revenue_agricultural_commodity',
                 'cost_agricultural_commodity', 'crosstab-lumap', 'crosstab-lmmap',
                 'water_demand_vs_limit']) AS base_name
  UNION
  SELECT DISTINCT base_name FROM cat
  WHERE starts_with(base_name, 'switches-amstat') OR starts_with(base_name, 'GHG_emissions_separate')
),
run_years AS (SELECT run_id, list_sort(list(DISTINCT year)) AS years FROM single GROUP BY run_id),
have AS (SELECT run_id, base_name, list(DISTINCT year) AS ys FROM single GROUP BY ALL)
SELECT r.run_id, k.base_name, CAST(len(coalesce(h.ys, [])) AS BIGINT) AS n_years,
       list_sort(list_filter(r.years, lambda y: NOT list_contains(coalesce(h.ys, []), y)))
         AS missing_years
FROM run_years r CROSS JOIN kinds k LEFT JOIN have h USING (run_id, base_name)
"""
