"""Ranks and best trade-offs within large groups, spread over many tasks.

Rows are dealt to ranges of the ordering value, with bounds taken from
quantiles of all rows. Each (group, range) is ordered by itself, and a small
per-range aggregate tells it what the lower ranges of its group hold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landledger.session import work_root

RANGES = 64


def settled(df: DataFrame) -> DataFrame:
    """``df`` written to the checkpoint folder, so that every later step sees the same values.

    Sums of doubles can change in their last digit when a task runs again,
    which would move a row across the bound of a range.
    """
    work_root(df.sparkSession)  # gives a local session a checkpoint folder
    return df.checkpoint()


def range_of(df: DataFrame, value: str, ranges: int = RANGES) -> Column:
    """The number of the range of ``value`` a row lies in; equal values share one, nulls are in the first."""
    steps = [i / ranges for i in range(1, ranges)]
    bounds = df.select(F.percentile_approx(value, steps, 100 * ranges)).first()[0]
    bounds = F.array(*[F.lit(b) for b in sorted(set(bounds or []))]).cast("array<double>")
    return F.size(F.filter(bounds, lambda b: b < F.col(value)))


def _join_ranges(placed: DataFrame, small: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join a per-range aggregate to its rows; null keys are a group like any other."""
    names = [*keys, "_range"]
    small = small.withColumnsRenamed({k: f"_of_{k}" for k in names})
    same = [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in names]
    return placed.join(small, same).drop(*[f"_of_{k}" for k in names])


def ranked(df: DataFrame, keys: Sequence[str], value: str, ties: Sequence[str] = (),
           rank: str = "rank", size: str = "group_size") -> DataFrame:
    """Add each row's place by ascending ``value``, then ``ties``, in its group, and the group's size.

    ``df`` should be settled, since it is read more than once.
    """
    placed = df.withColumn("_range", range_of(df, value))
    group = Window.partitionBy(*keys)
    lower = group.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = (placed.groupBy(*keys, "_range").agg(F.count(F.lit(1)).alias("_n"))
             .select(*keys, "_range", F.coalesce(F.sum("_n").over(lower), F.lit(0)).alias("_lower"),
                     F.sum("_n").over(group).alias(size)))
    within = Window.partitionBy(*keys, "_range").orderBy(value, *ties)
    return (_join_ranges(placed, sizes, keys)
            .withColumn(rank, F.col("_lower") + F.row_number().over(within))
            .drop("_range", "_lower"))


def unbeaten(df: DataFrame, keys: Sequence[str], low: str, high: str) -> DataFrame:
    """Rows that no other row of their group beats: ``low`` no higher, ``high`` no lower, one strictly.

    Rows equal in both values stay or go together. ``df`` should be settled,
    and neither value null.
    """
    placed = df.withColumn("_range", range_of(df, low))
    lower = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    best = (placed.groupBy(*keys, "_range").agg(F.max(high).alias("_top"))
            .select(*keys, "_range", F.max("_top").over(lower).alias("_lower_top")))
    # Of all rows up to this value of ``low``: the greatest ``high``, at its smallest ``low``.
    point = F.struct(F.col(high), -F.col(low))
    upto = Window.partitionBy(*keys, "_range").orderBy(low).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (_join_ranges(placed, best, keys)
            .withColumn("_best", F.max(point).over(upto))
            .filter((F.col("_best") == point)
                    & (F.col("_lower_top").isNull() | (F.col("_lower_top") < F.col(high))))
            .drop("_range", "_lower_top", "_best"))
