"""A stored index of cross-tab shapes: where each file's totals stand.

A cross-tab's last row and last column hold its totals. To find them takes a pass over
all cells, so the result is kept. When the cell table grows, only the data files that
are new to the index are read.

An index version belongs to one state of the table (names, sizes and times of its data
files) and lies in a folder of its own: ``parts`` holds the shapes per data file, from
which the next version starts, ``shapes`` one row per cross-tab.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landledger.session import job_folder

_PART = ["part", "size", "modified"]


def finished_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Folders matching ``pattern`` that a completed write has left, oldest first."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path) or []
    return [s.getPath().getParent().toString() for s in sorted(found, key=lambda s: s.getModificationTime())]


def file_shape(cells: DataFrame, *keys: str) -> DataFrame:
    """Largest row_no and col_no per file (and ``keys``)."""
    return cells.groupBy(*keys, "file_id").agg(F.max("row_no").alias("last_row"), F.max("col_no").alias("last_col"))


def stored_shapes(spark: SparkSession, table: str) -> DataFrame:
    """file_id, last_row and last_col of every cross-tab in a stored cell table, from its index."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(table)
             .select(F.col("path").alias("part"), F.col("length").alias("size"), F.col("modificationTime").alias("modified")))
    state = files.agg(F.count("*"), F.sum(F.xxhash64(*_PART).cast("decimal(38,0)"))).first()
    index = job_folder(spark, "file_shapes", table)
    version = f"{index}/{state[0]}_{state[1]}"
    known = finished_folders(spark, f"{version}/*/shapes")
    if not known:
        folder = f"{version}/{uuid.uuid4().hex}"
        _extend(spark, files, finished_folders(spark, f"{index}/*/*/parts"), f"{folder}/parts")
        file_shape(spark.read.parquet(f"{folder}/parts").withColumnsRenamed({"last_row": "row_no", "last_col": "col_no"})
                   ).write.parquet(f"{folder}/shapes")
        known = [f"{folder}/shapes"]
    return spark.read.parquet(known[-1])


def _extend(spark: SparkSession, files: DataFrame, earlier: list[str], folder: str) -> None:
    """Writes the shapes per data file: taken over from the last version where the file is the same, else read."""
    new = files
    if earlier:
        before = spark.read.parquet(earlier[-1])
        before.join(files, _PART, "left_semi").write.parquet(folder)
        new = files.join(before.select(*_PART).distinct(), _PART, "left_anti")
    # Only names come to the driver, which lists the table's files for every read anyway.
    names = [row["part"] for row in new.select("part").collect()]
    if names:
        cells = spark.read.parquet(*names).select("file_id", "row_no", "col_no", F.col("_metadata.file_path").alias("part"))
        same = F.regexp_replace("part", "^file:/+", "file:/")
        shapes = file_shape(cells, "part").withColumn("part", same)
        (shapes.join(files.withColumn("name", F.col("part")).withColumn("part", same), "part")
         .select(F.col("name").alias("part"), "size", "modified", "file_id", "last_row", "last_col")
         .write.mode("append").parquet(folder))
