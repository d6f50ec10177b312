"""A stored table whose rows are replaced key by key, batch after batch.

Each batch writes one segment: the keys that it replaces and their new rows. A key's rows
are those of the latest segment that names it. Nothing is ever rewritten in place, so a
stop at any point loses nothing, and a batch costs no more than its own rows.

So that reading stays cheap, every eighth batch merges the eight segments before it into
one, every 64th merges eight of those, and so on. After n batches a reader opens at most
7 segments per level, with log8(n) levels, and each row is written log8(n) times at most.
Merged segments stay in the table's folder until you remove them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landledger import config
from landledger.sources.shapes import finished_folders
from landledger.sources.tables import broadcast_if_small

FAN_IN = 8


def live_segments(spark: SparkSession, table: str, start: int = 0, end: int | None = None) -> list[str]:
    """The fewest finished segments that hold all batches from ``start`` up to, but not including, ``end``."""
    found = {}
    for folder in finished_folders(spark, f"{table}/*/*/*/keys"):  # oldest first: the last copy counts
        segment = folder.removesuffix("/keys")
        level, index = map(int, segment.split("/")[-3:-1])
        first, size = index * FAN_IN ** level, FAN_IN ** level
        if first >= start and (end is None or first + size <= end):
            found[-level, first] = segment
    chosen, covered = [], []
    for (level, first), segment in sorted(found.items()):
        if not any(low <= first < high for low, high in covered):
            covered.append((first, first + FAN_IN ** -level))
            chosen.append(segment)
    return chosen


def _latest(spark: SparkSession, segments: list[str]) -> tuple[DataFrame, DataFrame]:
    """Rows that no later segment replaces, and the last batch of every key."""
    if len(segments) == 1:  # holds nothing that was replaced
        return spark.read.parquet(f"{segments[0]}/rows"), spark.read.parquet(f"{segments[0]}/keys")
    keys = spark.read.parquet(*[f"{s}/keys" for s in segments])
    names = [c for c in keys.columns if c != "epoch"]
    keys = keys.groupBy(*names).agg(F.max("epoch").alias("epoch"))
    rows = spark.read.parquet(*[f"{s}/rows" for s in segments])
    latest = broadcast_if_small(keys, config.MAX_BROADCAST_SELECTION_BYTES)
    return rows.join(latest, [*names, "epoch"], "left_semi").select(rows.columns), keys


def _write(rows: DataFrame, keys: DataFrame, table: str, level: int, index: int) -> None:
    folder = f"{table}/{level}/{index}/{uuid.uuid4().hex}"
    rows.write.parquet(f"{folder}/rows")
    keys.write.parquet(f"{folder}/keys")  # the segment counts from here on


def replace_rows(rows: DataFrame, keys: DataFrame, table: str, epoch: int) -> None:
    """Let ``rows`` take the place of all earlier rows of ``keys``; a repeated batch changes nothing."""
    at = F.lit(epoch).cast("bigint")
    _write(rows.withColumn("epoch", at), keys.withColumn("epoch", at), table, 0, epoch)


def merge_segments(spark: SparkSession, table: str, epoch: int) -> None:
    """Merge the segments of the ranges that end where batch ``epoch`` begins."""
    level, size = 1, FAN_IN
    while epoch and epoch % size == 0:
        parts = live_segments(spark, table, epoch - size, epoch)
        if len(parts) > 1:
            _write(*_latest(spark, parts), table, level, epoch // size - 1)
        level, size = level + 1, size * FAN_IN


def current_rows(spark: SparkSession, table: str) -> DataFrame | None:
    """The table as of the last finished batch; None before the first."""
    segments = live_segments(spark, table)
    return _latest(spark, segments)[0].drop("epoch") if segments else None
