"""Read raw run trees: the file listing and the CSV outputs, as input tables.

* :func:`list_run_tree` lists every file under a root with Spark's
  ``binaryFile`` source without reading file contents (only path, size and
  modification time are selected), giving the ``run_files`` table.
* :func:`read_crosstab_cells` reads cross-tab CSVs (row labels in the first
  column, 1 to 3 header lines, stored margins) into the ``matrix_cells``
  table: one row per cell with its header lines.
* :func:`read_quantity_rows` and :func:`read_water_rows` read the flat CSVs
  into ``quantity_rows`` and ``water_rows``.

Each CSV is read whole (one file per task); records and fields are split with
built-in functions, so parsing stays in the JVM. Quoted fields may hold commas,
quotes and line breaks. A line with too few fields lacks the last ones, surplus
fields have no header. ``binaryFile`` skips empty files and names starting with
'_' or '.'.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landledger import config
from landledger.functions import paths as P
from landledger.functions.records import csv_records
from landledger.functions.text import parse_grouped_number, parse_number
from landledger.sources.tables import Tables

# Header lines per category of cross-tab file.
CROSSTAB_GLOB = "{crosstab,switches,revenue,cost,GHG}*.csv"


def _uri_root(spark: SparkSession, root: str) -> str:
    """The root as the fully qualified form Spark reports file paths in."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(root)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(hpath).toString().rstrip("/")


def _relative(spark: SparkSession, root: str, path: Column, encoded: bool = False) -> Column:
    """Path relative to the root; ``encoded`` paths (file metadata) are URL-decoded
    so they compare equal to the listing's paths."""
    prefix = _uri_root(spark, root) + "/"
    rel = F.when(path.startswith(prefix), F.substr(path, F.lit(len(prefix) + 1)))
    return F.try_url_decode(F.regexp_replace(rel, r"\+", "%2B")) if encoded else rel


def list_run_tree(spark: SparkSession, root: str) -> DataFrame:
    """One row per file under ``root``: the ``run_files`` table of the run trees.

    A run is a folder directly under ``root``. Ids are 64-bit hashes of the
    relative path and of the run folder, so relisting gives the same ids.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .load(root).select("path", "length", "modificationTime"))
    rel = _relative(spark, root, F.col("path"))
    run = F.substring_index(rel, "/", 1)
    return files.select(
        F.xxhash64(rel).alias("file_id"), F.xxhash64(run).alias("run_id"), rel.alias("path"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
        F.current_timestamp().cast("timestamp_ntz").alias("listed_at"))


def runs_of_tree(listing: DataFrame) -> DataFrame:
    """A ``model_runs``-shaped table with one row per run folder of a listing."""
    return (listing.groupBy("run_id")
            .agg(F.min(F.substring_index("path", "/", 1)).alias("run_name"),
                 F.min("modified_at").alias("started_at"))
            .select("run_id", "run_name", F.lit(None).cast("string").alias("scenario"),
                    "started_at", F.lit(None).cast("timestamp_ntz").alias("ended_at"),
                    F.lit("finished").alias("status"), F.lit("").alias("settings")))


def _texts(spark: SparkSession, root: str, glob: str) -> DataFrame:
    """(rel path, text) of every file under root whose name matches ``glob``."""
    df = (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", glob)
          .text(root, wholetext=True)
          .select(F.col("_metadata.file_path").alias("uri"), F.col("value").alias("text")))
    return df.select(_relative(spark, root, F.col("uri"), encoded=True).alias("path"), "text")


def csv_fields(texts: DataFrame, depth: Column | None = None, index_names: bool = False) -> DataFrame:
    """One row per field of CSV texts: the columns of ``texts`` but ``text``, row_no, col_no, row_label, header and field.

    Header lines are those at the start with an empty first field; where there are
    none, the first ``depth`` lines (1 by default). ``header`` holds the column's
    header fields, top first; null beyond the header's width. ``row_label`` is the
    line's first field, which is no row of its own, and both numbers count from 0.
    With ``index_names``, a line right after the header with nothing but a first
    field names the index, as pandas writes it, and is left out.
    """
    kept = [c for c in texts.columns if c != "text"]
    records, head = F.col("_records"), F.col("_head")
    first_named = F.array_position(F.transform(records, lambda r: F.get(r, F.lit(0)) != ""), True)
    given = F.lit(1) if depth is None else F.coalesce(depth, F.lit(1))
    depth = F.when(first_named > 1, first_named - 1).otherwise(given).cast("int")
    after = F.get(records, F.col("_depth"))
    named = F.lit(index_names) & (F.size(after) > 1) & F.forall(F.slice(after, 2, F.greatest(F.size(after), F.lit(1))), lambda x: F.trim(x) == "")
    width = F.array_max(F.transform(head, F.size))
    heads = F.when(width > 1, F.transform(F.sequence(F.lit(1), width - 1), lambda j: F.transform(head, lambda h: F.get(h, j))))
    files = (texts.select(*kept, csv_records(F.col("text")).alias("_records"))
             .withColumn("_depth", depth).withColumn("_head", F.slice(records, F.lit(1), F.col("_depth")))
             .withColumn("_start", F.col("_depth") + 1 + F.coalesce(named, F.lit(False)).cast("int")))
    lines = files.select(*kept, heads.alias("_heads"), F.posexplode(F.slice(records, F.col("_start"), F.size(records) + 1)).alias("row_no", "_fields"))
    fields = F.transform(F.slice("_fields", F.lit(2), F.size("_fields")), lambda x, j: F.struct(x.alias("field"), F.get("_heads", j).alias("header")))
    return (lines.select(*kept, "row_no", F.get("_fields", F.lit(0)).alias("row_label"), F.posexplode(fields).alias("col_no", "_field"))
            .select(*kept, "row_no", "col_no", "row_label", "_field.header", "_field.field"))


def read_fields(texts: DataFrame) -> DataFrame:
    """All fields of the CSV outputs in ``texts`` (file_id, run_id, text), numbers apart from other text.

    ``value`` is the field as a decimal number, without thousands commas; ``text`` holds
    any other field, such as 'NaN' or '12d'. Both are null for an empty one.
    """
    value = parse_grouped_number(F.col("field"))
    return csv_fields(texts).select(
        "file_id", "row_no", "col_no", "run_id", "row_label", "header", value.alias("value"),
        F.when(value.isNull() & (F.col("field") != ""), F.col("field")).alias("text"))


def read_crosstab_cells(spark: SparkSession, root: str, listing: DataFrame) -> DataFrame:
    """Cells of every cross-tab CSV under ``root`` that the listing holds.

    The number of header lines follows the file's category (revenue and cost
    2, GHG 3, cross tables 1); other listed files are not read.
    """
    depth_of = F.create_map(*[x for kv in config.HEADER_DEPTH.items() for x in map(F.lit, kv)])
    files = listing.select("file_id", "run_id", "path",
                           depth_of[P.category_of(F.col("path"))].alias("depth")) \
        .filter(F.col("depth").isNotNull())
    texts = _texts(spark, root, CROSSTAB_GLOB).join(files, "path").drop("path")
    return (csv_fields(texts, F.col("depth"), index_names=True).filter(F.col("header").isNotNull())
            .select("run_id", "file_id", "row_no", "col_no", "row_label", "header", parse_number(F.col("field")).alias("value")))


def _flat(spark: SparkSession, root: str, glob: str, listing: DataFrame) -> DataFrame:
    """Lines of flat CSVs: file_id, line_no, the file's column names in lower case, and the line's fields."""
    texts = _texts(spark, root, glob).join(listing.select("file_id", "path"), "path")
    records = texts.select("file_id", csv_records(F.col("text")).alias("records"))
    names = F.transform(F.get("records", F.lit(0)), lambda n: F.lower(F.trim(n)))
    return records.select("file_id", names.alias("names"), F.posexplode(
        F.slice("records", F.lit(2), F.size("records"))).alias("line_no", "fields"))


def _field(prefix: str) -> Column:
    """The value of the first column whose name starts with ``prefix``; null without one, or if the line ends before it."""
    at = F.array_position(F.transform("names", lambda n: n.startswith(prefix)), True)
    return F.get("fields", (at - 1).cast("int"))


def read_quantity_rows(spark: SparkSession, root: str, listing: DataFrame) -> DataFrame:
    """Lines of the production quantity files as ``quantity_rows``."""
    rows = _flat(spark, root, f"{config.QUANTITY_FILE}*.csv", listing)
    return rows.select("file_id", F.col("line_no").cast("int"),
                       _field("commodity").alias("commodity"),
                       parse_number(_field("prod_base_year")).alias("prod_base_year_tonnes_kl"),
                       parse_number(_field("prod_targ_year")).alias("prod_targ_year_tonnes_kl"),
                       parse_number(_field("prop_diff")).alias("prop_diff_pct"))


def read_water_rows(spark: SparkSession, root: str, listing: DataFrame) -> DataFrame:
    """Lines of the water files as ``water_rows`` (numbers kept as their text)."""
    rows = _flat(spark, root, "water*.csv", listing)
    return rows.select("file_id", F.col("fields")[0].try_cast("int").alias("row_index"),
                       _field("region_name").alias("region_name"),
                       _field("water_use_limit").alias("water_use_limit_ml"),
                       _field("tot_water_req").alias("tot_water_req_ml"),
                       _field("abs_diff").alias("abs_diff_ml"),
                       parse_number(_field("proportion")).alias("proportion_pct"))


def tables_from_run_tree(spark: SparkSession, root: str, lookups: str | Tables,
                         runs: DataFrame | None = None) -> Tables:
    """Input tables for the queries, read from run trees under ``root``.

    ``lookups`` is a folder of the four lookup tables (or a bundle holding
    them); ``runs`` is a ``model_runs`` table, derived from the run folders
    when not given.
    """
    lk = Tables.of(spark, lookups)
    listing = list_run_tree(spark, root)
    frames = {
        "run_files": listing,
        "model_runs": runs if runs is not None else runs_of_tree(listing),
        "matrix_cells": read_crosstab_cells(spark, root, listing),
        "quantity_rows": read_quantity_rows(spark, root, listing),
        "water_rows": read_water_rows(spark, root, listing),
    }
    for name in ("land_uses", "emission_sources", "gas_shares", "report_pages"):
        frames[name] = lk.table(name)
    return Tables(spark, None, frames)


def page_data_blocks(spark: SparkSession, root: str, listing: DataFrame, pages: DataFrame,
                     report_folder: str = "DATA_REPORT/data/",
                     glob: str = "*.{csv,json}") -> DataFrame:
    """The data block of each report page per run, from the run's report outputs.

    A report output (a file under ``report_folder``, html excluded) belongs to
    every page whose keyword occurs in its path (case-sensitive). Its text is
    keyed by its base name up to the first dot plus '_csv'. One row per (run,
    page) with the block as a JSON object, keys in sorted order; the block of
    a page is bounded by the number of report files a run writes.
    """
    outputs = listing.filter(F.col("path").contains(report_folder)
                             & ~F.col("path").contains("html"))
    routed = outputs.join(F.broadcast(pages), F.col("path").contains(F.col("keyword")))
    texts = _texts(spark, root, glob)
    name = F.substring_index(F.substring_index("path", "/", -1), ".", 1)
    entries = (routed.join(texts, "path")
               .select("run_id", "page", F.concat(name, F.lit("_csv")).alias("data_id"), "text"))
    return (entries.groupBy("run_id", "page")
            .agg(F.to_json(F.map_from_entries(F.array_sort(
                F.collect_list(F.struct("data_id", "text"))))).alias("data_block"),
                 F.count(F.lit(1)).alias("n_files")))
