"""Incremental catalog, net emissions and emission facts over the listing stream."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landledger import config
from landledger.functions.paths import year_of
from landledger.plans import catalog, emissions
from landledger.sources.tables import Tables, rows_of_runs, table_exists
from landledger.streaming.listing import folder_of, listed_tables, merge_new_files, run_listing_job
from landledger.streaming.segments import current_rows, merge_segments, replace_rows


def catalog_stream_ingest(spark: SparkSession, source,
                          files_per_batch: int | None = None) -> DataFrame:
    """Append catalog rows for newly listed files, surviving stops and restarts.

    Each batch is parsed with the same expressions as the batch catalog and
    appended unless its file_id is already catalogued, so the result equals
    the batch catalog however the listing is split or replayed.
    """
    source = folder_of(source)
    def handle(batch: DataFrame, epoch: int, state: str) -> None:
        merge_new_files(catalog.catalog_frame(batch), f"{state}/catalog").unpersist()

    state = run_listing_job(spark, "catalog_rows", source, handle, files_per_batch)
    if not table_exists(spark, f"{state}/catalog"):
        return spark.createDataFrame([], catalog.catalog_frame(
            spark.read.parquet(f"{source}/run_files.parquet")).schema)
    return catalog.read_catalog(spark, f"{state}/catalog")


def _sector_rows(batch: DataFrame) -> DataFrame:
    c = catalog.catalog_frame(batch)
    return c.filter(F.col("base_name").isin(list(config.GHG_SECTOR_FILES))
                    & F.col("year").isNotNull())


def _replace_years(batch: DataFrame, epoch: int, state: str, source: str, table: str,
                   build: Callable[[Tables], DataFrame]) -> DataFrame | None:
    """Replace the rows of the run-years whose sector files a batch lists.

    ``build`` makes the rows from the current files among everything listed so
    far for these run-years; only the cells of the runs touched are read. Returns
    the runs touched, or None if the batch lists no sector files.
    """
    spark = batch.sparkSession
    merge_segments(spark, table, epoch)
    merge_new_files(batch, f"{state}/listed").unpersist()
    keys = _sector_rows(batch).select("run_id", "year").distinct().cache()
    if keys.isEmpty():
        keys.unpersist()
        return None
    runs = keys.select("run_id").distinct()
    listed = rows_of_runs({"listed": spark.read.parquet(f"{state}/listed")}, runs)["listed"]
    # A file counts for its own year only, so other years are left out before their cells are read.
    touched = listed.withColumn("year", year_of(F.col("path"))).join(keys, ["run_id", "year"], "left_semi").drop("year")
    replace_rows(build(listed_tables(spark, source, touched, runs)), keys, table, epoch)
    keys.unpersist()
    return runs


def net_emissions_stream(spark: SparkSession, source,
                         files_per_batch: int | None = None) -> DataFrame:
    """Keep each run's annual and cumulative net emissions current as files are listed.

    Sector totals are stored per run and year. A batch that lists sector files
    reads the cells of the runs it touches, replaces the totals of its years, and
    adds up these runs' series again from the stored totals, so a late or
    rewritten file for an earlier year also updates the later running totals.
    """
    source = folder_of(source)
    def handle(batch: DataFrame, epoch: int, state: str) -> None:
        table, out = f"{state}/sector_totals", f"{state}/net_emissions"
        merge_segments(spark, out, epoch)
        runs = _replace_years(batch, epoch, state, source, table, emissions.totals)
        if runs is not None:
            totals = current_rows(spark, table).join(runs, "run_id", "left_semi")
            replace_rows(emissions.net_of(totals), runs, out, epoch)

    state = run_listing_job(spark, "net_emission_rows", source, handle, files_per_batch)
    net = current_rows(spark, f"{state}/net_emissions")
    if net is None:
        return spark.createDataFrame([], "run_id bigint, year int, net_mt double, cum_mt double")
    return net.select("run_id", "year", "net_mt", "cum_mt")


def emission_facts_upsert(spark: SparkSession, source,
                          files_per_batch: int | None = None) -> DataFrame:
    """Maintain the emission fact table incrementally, replacing rewritten run-years."""
    source = folder_of(source)
    def handle(batch: DataFrame, epoch: int, state: str) -> None:
        _replace_years(batch, epoch, state, source, f"{state}/emission_facts", emissions.facts)

    state = run_listing_job(spark, "emission_fact_rows", source, handle, files_per_batch)
    facts = current_rows(spark, f"{state}/emission_facts")
    if facts is None:
        return emissions.facts(listed_tables(
            spark, source, spark.read.parquet(f"{source}/run_files.parquet").limit(0)))
    return facts
