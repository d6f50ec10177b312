"""Generic operators on small rows the tests build, odd ones included."""

import math
import random

from landledger.operators.percentiles import approx_bands, exact_bands


def _exact(values, p):
    s = sorted(values)
    return s[math.ceil(p * len(s) / 100) - 1]


def test_percentile_bands_small_groups_are_exact(spark):
    rnd = random.Random(7)
    rows = []
    for n in range(1, 101):
        for i in range(n):
            # Repeated values and negative numbers on purpose.
            rows.append((f"g{n}", n % 7, float(rnd.randint(-50, 50)) / 4))
    df = spark.createDataFrame(rows, "g string, y int, v double")
    want = {}
    for n in range(1, 101):
        vals = [v for g, _, v in rows if g == f"g{n}"]
        want[(f"g{n}", n % 7)] = (n, *[_exact(vals, p) for p in (10, 50, 90)])
    exact = {(r.g, r.y): (r.n, r.p10, r.p50, r.p90)
             for r in exact_bands(df, ["g", "y"], "v", (10, 50, 90)).collect()}
    approx = {(r.g, r.y): (r.n, r.p10, r.p50, r.p90)
              for r in approx_bands(df, ["g", "y"], "v", (10, 50, 90)).collect()}
    assert exact == want
    assert approx == want


def test_approx_bands_rank_error_on_a_large_group(spark):
    n = 20_000
    df = spark.range(n).selectExpr("'big' AS g", "CAST((id * 7919) % 20000 AS DOUBLE) AS v")
    r = approx_bands(df, ["g"], "v", (10, 50, 90), accuracy=1000).first()
    for p, got in zip((10, 50, 90), (r.p10, r.p50, r.p90)):
        rank = got + 1  # values are 0..n-1, each once
        assert abs(rank - math.ceil(p * n / 100)) <= 0.01 * n
