"""Exact and approximate percentile bands per group.

The p-th percentile of a group of n values is the smallest value v with at
least ceil(p/100 * n) values at or below it: the value at that rank in
ascending order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landledger.operators.ordered import ranked


def exact_bands(df: DataFrame, keys: Sequence[str], value: str,
                percentiles: Sequence[int]) -> DataFrame:
    """n, min, max, mean and exact percentiles of ``value`` per group.

    Ranks are found range by range, so a group of any size is spread over many
    tasks. ``df`` should be settled, since it is read more than once.
    """
    places = ranked(df.select(*keys, value), keys, value, rank="_rk", size="_n")
    picks = [F.max(F.when(F.col("_rk") == F.floor((F.col("_n") * p + 99) / 100), F.col(value)))
             .alias(f"p{p}") for p in percentiles]
    return places.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.min(value).alias("min"), F.max(value).alias("max"),
        F.avg(value).alias("mean"), *picks)


def approx_bands(df: DataFrame, keys: Sequence[str], value: str,
                 percentiles: Sequence[int], accuracy: int = 10_000) -> DataFrame:
    """n and approximate percentiles per group with mergeable quantile sketches.

    Sketches are built per task and merged, so no group has to fit in one
    task. The rank error is at most n / accuracy; with accuracy 10,000 a
    group of 100 values or fewer is exact.
    """
    qs = F.percentile_approx(value, [p / 100 for p in percentiles], accuracy)
    g = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), qs.alias("_q"))
    return g.select(*keys, "n", *[F.col("_q")[i].alias(f"p{p}")
                                  for i, p in enumerate(percentiles)])
