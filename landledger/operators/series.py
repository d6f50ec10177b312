"""Order-dependent operators over per-key series: running totals, row scaling,
spells of consecutive flagged rows, top-k and last rows per key.

All are window or aggregate compositions. Callers apply them to series that
are already aggregated (one row per key and year, or per matrix cell), so a
window partition is bounded by the series length, not by the raw data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_total(df: DataFrame, keys: Sequence[str], order: str, value: str,
                  out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the key's rows up to and including this one."""
    w = Window.partitionBy(*keys).orderBy(order) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(out, F.sum(value).over(w))


def row_scaled(value: Column, keys: Sequence[str]) -> Column:
    """(v - min) / (max - min) over the rows sharing ``keys``; 0 when max equals min."""
    w = Window.partitionBy(*keys)
    lo, hi = F.min(value).over(w), F.max(value).over(w)
    return F.when(hi == lo, F.lit(0.0)).otherwise((value - lo) / (hi - lo))


def top_k(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int,
          rank: str = "rank") -> DataFrame:
    """The first ``k`` rows per key in the given order, numbered 1..k in ``rank``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).filter(F.col(rank) <= k)


def last_rows(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Rows holding the largest ``order`` value of their key (all ties kept)."""
    last = F.max(order).over(Window.partitionBy(*keys))
    return df.withColumn("_last", last).filter(F.col(order) == F.col("_last")).drop("_last")


def spells(df: DataFrame, keys: Sequence[str], order: str, position: str,
           flag: Column) -> DataFrame:
    """Label maximal runs of adjacent flagged rows.

    Rows are ordered by ``order`` within each key; two flagged rows belong to
    the same spell when their ``position`` values are consecutive integers.
    Returns the flagged rows with a ``spell`` number per key.
    """
    w = Window.partitionBy(*keys).orderBy(order)
    marked = df.select("*", flag.alias("_b"), F.lag(flag).over(w).alias("_pb"),
                       F.lag(position).over(w).alias("_pp"))
    starts = F.col("_b") & (F.col("_pb").isNull() | ~F.col("_pb")
                            | (F.col("_pp") != F.col(position) - 1))
    numbered = marked.withColumn("spell", F.sum(starts.cast("int")).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return numbered.filter("_b").drop("_b", "_pb", "_pp")
