"""Ranks, trade-offs and representative runs against plain Python on small made-up tables."""

import math
import random

from landledger.operators.ordered import ranked, settled, unbeaten
from landledger.operators.percentiles import exact_bands


def _groups(spark):
    """One group holds most rows, another has no name; values tie often."""
    random.seed(5)
    rows = [(random.choice(["big"] * 8 + ["small", None]), i, float(random.randint(0, 90)),
             float(random.randint(0, 90))) for i in range(900)]
    return rows, settled(spark.createDataFrame(rows, "g string, id long, a double, b double"))


def test_ranks_and_percentiles_of_uneven_groups(spark):
    rows, df = _groups(spark)
    got = {r.id: (r["rank"], r.group_size) for r in ranked(df, ["g"], "a", ["id"]).collect()}
    bands = {r.g: r for r in exact_bands(df, ["g"], "a", (10, 50, 90)).collect()}
    assert len(got) == len(rows)
    for g in {r[0] for r in rows}:
        group = sorted((r for r in rows if r[0] == g), key=lambda r: (r[2], r[1]))
        for place, row in enumerate(group, start=1):
            assert got[row[1]] == (place, len(group))
        for p in (10, 50, 90):
            assert bands[g][f"p{p}"] == group[math.ceil(p * len(group) / 100) - 1][2]


def test_unbeaten_rows(spark):
    rows, df = _groups(spark)
    want = {r[1] for r in rows if not any(
        o[0] == r[0] and o[2] <= r[2] and o[3] >= r[3] and (o[2] < r[2] or o[3] > r[3]) for o in rows)}
    assert {r.id for r in unbeaten(df, ["g"], "a", "b").collect()} == want
    assert ranked(df.limit(0), ["g"], "a").count() == unbeaten(df.limit(0), ["g"], "a", "b").count() == 0
