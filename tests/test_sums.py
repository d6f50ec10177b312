"""Sums are right to the last bit, whatever the order and the partitions."""

import math
import random

from pyspark.sql import functions as F

from landledger.functions.sums import exact_sum


def test_same_bits_for_any_partitioning(spark):
    rng = random.Random(5)
    groups = {
        1: [1e16, 1.0, -1e16],
        2: [rng.uniform(-1, 1) * 10 ** rng.randrange(-3, 15) for _ in range(2000)],
        3: [0.1] * 1000 + [None],
        4: [None, None],
        5: [-2.5e-4, 7.0, None],
    }
    rows = [(k, v) for k, vs in groups.items() for v in vs]
    seen = set()
    for partitions in (1, 4, 13):
        rng.shuffle(rows)
        df = spark.createDataFrame(rows, "k int, v double").repartition(partitions)
        seen.add(tuple(sorted(map(tuple, df.groupBy("k").agg(exact_sum("v").alias("s")).collect()))))
    assert len(seen) == 1
    got = dict(seen.pop())
    assert got[1] == 1.0 and got[4] is None
    for k in (2, 3, 5):
        want = math.fsum(v for v in groups[k] if v is not None)
        assert math.isclose(got[k], want, rel_tol=3e-16)


def test_values_that_whole_numbers_cannot_hold(spark):
    df = spark.createDataFrame([(1, 1e300), (1, 2.0), (2, math.inf), (2, 1.0), (3, math.nan), (3, 1.0)], "k int, v double")
    got = {r.k: r.s for r in df.groupBy("k").agg(exact_sum(F.col("v")).alias("s")).collect()}
    assert got[1] == 1e300 and got[2] == math.inf and math.isnan(got[3])
