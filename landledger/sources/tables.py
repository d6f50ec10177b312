"""The bundle of input tables every query reads.

A :class:`Tables` opens each input table lazily from a folder of parquet files
(``<folder>/<name>.parquet``) or takes DataFrames the caller already has, and
remembers derived tables so that one job builds each fact table once.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landledger import config

# Tables a job may read; the first four are fixed-size lookups.
LOOKUPS = ("land_uses", "emission_sources", "gas_shares", "report_pages")
GROWING = ("model_runs", "run_files", "matrix_cells", "quantity_rows",
           "water_rows", "report_outputs")
TABLES = LOOKUPS + GROWING


def estimated_bytes(df: DataFrame) -> int:
    """The optimizer's size estimate of a plan, from file sizes; runs no job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def broadcast_if_small(df: DataFrame, max_bytes: int) -> DataFrame:
    """Mark ``df`` for broadcast when its estimated size is at most ``max_bytes``.

    Estimates of filtered or aggregated plans are those of their inputs, so
    the check errs towards not broadcasting; beyond the bound the join is
    left to the planner (a shuffled join, or a broadcast that adaptive
    execution picks from exact runtime sizes).
    """
    return F.broadcast(df) if is_small(df, max_bytes) else df


def is_small(df: DataFrame, max_bytes: int) -> bool:
    """Whether the estimated size of ``df`` is at most ``max_bytes``."""
    return estimated_bytes(df) <= max_bytes


def table_exists(spark: SparkSession, path: str) -> bool:
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def rows_of_runs(tables: dict[str, DataFrame], runs: DataFrame) -> dict[str, DataFrame]:
    """The given tables with only the rows of ``runs`` (run_id, distinct).

    The range of the ids reaches the scans, and a join drops other runs in between.
    """
    low, high, count = runs.agg(F.min("run_id"), F.max("run_id"), F.count("*")).first()
    kept = F.broadcast(runs) if count * 16 <= config.MAX_BROADCAST_SELECTION_BYTES else runs
    return {name: df.filter(F.col("run_id").between(low, high)).join(kept, "run_id", "left_semi")
            for name, df in tables.items()}


class Tables:
    """Input tables of one job, with memoised derived tables."""

    def __init__(self, spark: SparkSession, folder: str | None = None,
                 frames: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.folder = folder.rstrip("/") if folder else None
        self._frames: dict[str, DataFrame] = dict(frames or {})
        self._given = frozenset(self._frames)
        self._derived: dict[str, DataFrame] = {}

    @classmethod
    def of(cls, spark: SparkSession, source: "str | Tables") -> "Tables":
        """Accept a folder of parquet tables or an existing bundle."""
        if isinstance(source, Tables):
            return source
        return cls(spark, source)

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.folder is None:
                raise KeyError(f"no table {name!r} was given")
            self._frames[name] = self.spark.read.parquet(
                f"{self.folder}/{name}.parquet")
        return self._frames[name]

    def path_of(self, name: str) -> str | None:
        """Where a table is stored; None for one that the caller gave as a DataFrame."""
        return f"{self.folder}/{name}.parquet" if self.folder and name not in self._given else None

    def of_runs(self, runs: DataFrame) -> "Tables":
        """The same input tables with only the files and cells of ``runs`` (run_id, distinct)."""
        given = {name: self._frames[name] for name in self._given}
        own = rows_of_runs({name: self.table(name) for name in ("run_files", "matrix_cells")}, runs)
        return Tables(self.spark, self.folder, {**given, **own})

    def with_cells(self, cells: DataFrame, shapes: DataFrame) -> "Tables":
        """The same input tables with other cells, and the places of their margins."""
        given = {name: self._frames[name] for name in self._given}
        bundle = Tables(self.spark, self.folder, {**given, "matrix_cells": cells})
        bundle.replace("file_shapes", shapes)
        return bundle

    def __getattr__(self, name: str) -> DataFrame:
        if name in LOOKUPS or name in GROWING:
            return self.table(name)
        raise AttributeError(name)

    def lookup(self, name: str) -> DataFrame:
        """A lookup table marked for broadcast, after checking its size.

        Lookups are fixed-size by design; the check makes sure a grown or
        wrong table falls back to a shuffled join instead of being copied to
        every task.
        """
        key = f"lookup:{name}"
        if key not in self._derived:
            df = self.table(name)
            if name == "gas_shares":
                # Rows equal in (source_name, gas) are copies; keep one.
                df = df.dropDuplicates(["source_name", "gas"])
            self._derived[key] = broadcast_if_small(df, config.MAX_LOOKUP_BYTES)
        return self._derived[key]

    def memo(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Build a derived table once per bundle."""
        if name not in self._derived:
            self._derived[name] = build()
        return self._derived[name]

    def replace(self, name: str, df: DataFrame) -> None:
        """Swap a derived table, e.g. for its materialised copy."""
        self._derived[name] = df
