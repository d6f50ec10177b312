"""The listing stream and the stored listing it accumulates."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

from landledger.session import job_folder
from landledger.sources.tables import Tables, rows_of_runs, table_exists

LISTING_SCHEMA = ("file_id bigint, run_id bigint, path string, size_bytes bigint, "
                  "modified_at timestamp_ntz, listed_at timestamp_ntz")


def land_new_rows(spark: SparkSession, folder: str, landing: str) -> None:
    """Add the listing's rows that ``landing`` lacks to it, as new files.

    A file stream reads a path once, so it would miss rows that a rewritten
    listing gains. What it reads is therefore this folder, which only grows.
    """
    columns = [x.split(" ")[0] for x in LISTING_SCHEMA.split(", ")]
    rows = spark.read.schema(LISTING_SCHEMA).parquet(f"{folder.rstrip('/')}/run_files.parquet").select(*columns)
    if table_exists(spark, landing):
        have = spark.read.parquet(landing).select(F.col("file_id").alias("landed_id")).distinct()
        rows = rows.join(have, F.col("file_id").eqNullSafe(F.col("landed_id")), "left_anti").cache()
        if rows.isEmpty():
            return
    rows.write.mode("append").parquet(landing)
    rows.unpersist()


def listing_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(LISTING_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def merge_new_files(batch: DataFrame, table: str, key: str = "file_id") -> DataFrame:
    """Append batch rows whose key the table lacks; return the rows appended.

    Keyed on file_id, so a replayed batch or a file listed twice adds nothing.
    Rows are stored in order of their runs, not in a folder per run: the number of
    files follows the amount of data, and the check still skips the files of other runs.
    """
    spark = batch.sparkSession
    rows = batch.dropDuplicates([key])
    if table_exists(spark, table):
        runs = rows.select("run_id").distinct()
        have = rows_of_runs({"have": spark.read.parquet(table)}, runs)["have"].select(key)
        rows = rows.join(have, key, "left_anti")
    rows = rows.cache()
    (rows.repartitionByRange("run_id", key).sortWithinPartitions("run_id", key)
     .write.mode("append").parquet(table))
    return rows


def folder_of(source) -> str:
    """The input folder of a query source (a folder, or a bundle read from one)."""
    folder = source.folder if isinstance(source, Tables) else source
    if not folder:
        raise ValueError("incremental jobs read the listing from a folder of tables")
    return folder


def run_listing_job(spark: SparkSession, job: str, folder: str,
                    handle: Callable[[DataFrame, int, str], None],
                    files_per_batch: int | None = None) -> str:
    """Run a listing stream to the end of the available input; return the job folder."""
    state = job_folder(spark, job, folder)
    land_new_rows(spark, folder, f"{state}/landing")
    q = (listing_stream(spark, f"{state}/landing", files_per_batch).writeStream
         .foreachBatch(lambda df, epoch: handle(df, epoch, state))
         .option("checkpointLocation", f"{state}/checkpoint")
         .trigger(availableNow=True)
         .start())
    q.awaitTermination()
    return state


def listed_tables(spark: SparkSession, folder: str, listed: DataFrame, runs: DataFrame | None = None) -> Tables:
    """Input tables where the listing is what has been listed so far.

    With ``runs`` (run_id, distinct) only these runs' cells are read.
    """
    t = Tables(spark, folder, frames={"run_files": listed})
    if runs is None:
        return t
    return Tables(spark, folder, frames={"run_files": listed, **rows_of_runs({"matrix_cells": t.matrix_cells}, runs)})
