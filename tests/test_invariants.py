"""Invariants that hold between reports of the same run and year."""

import math
from collections import defaultdict

from pyspark.sql import functions as F

from landledger.plans import emissions
from landledger.sources.tables import Tables


def totals(df, keys=("run_id", "year"), value="mt"):
    out = defaultdict(float)
    for r in df.collect():
        out[tuple(r[k] for k in keys)] += r[value] or 0.0
    return out


def same(a, b, tol=1e-9):
    assert a.keys() == b.keys()
    for k in a:
        assert math.isclose(a[k], b[k], rel_tol=tol, abs_tol=tol), k


def test_emission_breakdowns_agree(spark, sf001):
    t = Tables(spark, sf001)
    by_irr = totals(emissions.emissions_by_irrigation(spark, t))
    same(by_irr, totals(emissions.emissions_by_gas(spark, t)))
    same(by_irr, totals(emissions.emissions_by_source(spark, t)))
    same(by_irr, totals(emissions.emissions_by_land_category(spark, t)))
    abate = totals(emissions.abatement_by_technique(spark, t))
    same(abate, totals(emissions.abatement_by_irrigation(spark, t)))
    same(abate, totals(emissions.abatement_by_land_category(spark, t)))
    sectors = emissions.emissions_by_sector(spark, t)
    net = totals(sectors.filter(F.col("sector") == "Net emission"))
    same(net, totals(sectors.filter(F.col("sector") != "Net emission")))


def test_gas_allocation_conserves_when_shares_sum_to_one(spark, sf001):
    g = emissions.gas_allocation_check(spark, Tables(spark, sf001)).collect()
    for r in g:
        if math.isclose(r.share_sum, 1.0):
            assert math.isclose(r.allocated_mt, r.source_mt, rel_tol=1e-9, abs_tol=1e-9)
