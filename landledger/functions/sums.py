"""Sums of floating-point numbers that don't depend on the order of the rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNIT = float(2 ** 32)
#: Larger values, infinities and NaN are added up as they come.
_LARGEST = float(2 ** 62)


def exact_sum(value: Column | str) -> Column:
    """The sum of a group's doubles, the same to the last bit however Spark splits the rows.

    Each value is cut into four whole numbers, counting units of 2^32, 1, 2^-32 and 2^-64.
    These are added without rounding, so 1e16 + 1 - 1e16 is 1. What a value has below 2^-64
    is dropped. A group may have up to 2^31 rows; beyond that the sum can fail, but is never
    wrong. Null if all values are null. For ``agg`` only, not over a window.
    """
    v = (F.col(value) if isinstance(value, str) else value).cast("double")
    usual = F.abs(v) < _LARGEST
    x = F.when(usual, v).when(v.isNotNull(), 0.0)
    high = (x / _UNIT).cast("bigint")
    x = x - high * _UNIT
    ones = x.cast("bigint")
    x = (x - ones) * _UNIT
    low = x.cast("bigint")
    lowest = ((x - low) * _UNIT).cast("bigint")
    whole = F.sum(high).cast("decimal(20,0)") * F.lit(2 ** 32).cast("decimal(10,0)") + F.sum(ones)
    part = (F.sum(low) + F.sum(lowest) / _UNIT) / _UNIT
    return whole.cast("double") + part + F.coalesce(F.sum(F.when(~usual, v)), F.lit(0.0))
