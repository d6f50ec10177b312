"""Queries checked against a direct Python computation from their inputs."""

import math
from collections import defaultdict

from pyspark.sql import functions as F

from landledger.plans import emissions, ensemble
from landledger.sources.tables import Tables


def test_approx_quantiles_exact_on_small_groups(spark, sf001):
    t = Tables(spark, sf001)
    exact = {(r.scenario, r.year): (r.n_runs, r.p10_mt, r.p50_mt, r.p90_mt)
             for r in ensemble.ensemble_emission_bands(spark, t).collect()}
    approx = {(r.scenario, r.year): (r.n_runs, r.p10_mt, r.p50_mt, r.p90_mt)
              for r in ensemble.approx_ensemble_quantiles(spark, t).collect()}
    assert approx.keys() == exact.keys()
    for k, (n, *qs) in approx.items():
        assert n == exact[k][0]
        assert all(math.isclose(a, b, rel_tol=1e-12) for a, b in zip(qs, exact[k][1:]))


def test_nested_matches_facts(spark, odd):
    t = Tables(spark, odd)
    facts = emissions.emission_facts(spark, t).filter(
        F.col("sector") == "Agricultural Landuse").collect()
    last = defaultdict(int)
    for f in facts:
        last[f.run_id] = max(last[f.run_id], f.year)
    want = defaultdict(lambda: defaultdict(float))
    for f in facts:
        if f.year == last[f.run_id]:
            want[(f.run_id, f.source)][f.land_use] += f.mt or 0.0
    got = emissions.emissions_nested(spark, t).collect()
    assert len(got) == len(want)
    for r in got:
        assert r.year == last[r.run_id]
        names = [d.name for d in r.data]
        assert names == sorted(want[(r.run_id, r.source)])
        for d in r.data:
            assert math.isclose(d.value, want[(r.run_id, r.source)][d.name], abs_tol=1e-9)


def test_result_independent_of_partitioning(spark, odd):
    base = sorted(tuple(r) for r in emissions.net_emissions(spark, Tables(spark, odd)).collect())
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = sorted(tuple(r) for r in emissions.net_emissions(spark, Tables(spark, odd)).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = sorted(tuple(r) for r in emissions.net_emissions(spark, Tables(spark, odd)).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    for a, b, c in zip(base, one, many):
        assert a[:2] == b[:2] == c[:2]
        assert all(math.isclose(x, y, abs_tol=1e-9) and math.isclose(x, z, abs_tol=1e-9)
                   for x, y, z in zip(a[2:], b[2:], c[2:]))
