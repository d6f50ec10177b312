"""Views across runs: scenario summaries, rankings, percentile bands, baselines.

Per-run series are small (one row per run and year), so these aggregate a
table whose size grows with the number of runs, not with the cells behind
them. Ranks, exact percentiles and trade-offs split each group into ranges of
values, so a scenario that holds most runs is still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landledger.functions.sums import exact_sum
from landledger.operators.ordered import ranked, settled, unbeaten
from landledger.operators.percentiles import approx_bands, exact_bands
from landledger.operators.series import last_rows
from landledger.plans.area import land_use_area
from landledger.plans.catalog import run_settings_parsed
from landledger.plans.emissions import EMISSION_CTES, net
from landledger.plans.money import MONEY_CTES, profit
from landledger.plans.sql_text import BASE
from landledger.sources.tables import Tables

# Reference run of the ensemble: the long run that is restarted again and again.
DEFAULT_BASELINE_RUN_ID = 4611686018427387905
PERCENTILES = (10, 50, 90)


def with_scenario(t: Tables, df: DataFrame) -> DataFrame:
    return df.join(t.model_runs.select("run_id", "scenario"), "run_id", "left")


def final_year(df: DataFrame, *cols: str) -> DataFrame:
    """Per run: the largest year and the given columns at that year."""
    return df.groupBy("run_id").agg(
        F.max("year").alias("last_year"),
        *[F.max_by(c, "year").alias(c) for c in cols])


# ---------------------------------------------------------------- queries

def scenario_profit_summary(spark: SparkSession, source) -> DataFrame:
    """Profit across the runs of each scenario per year."""
    t = Tables.of(spark, source)
    p = with_scenario(t, profit(t))
    best = F.max_by("run_id", F.struct(F.col("profit_billion"), -F.col("run_id")))
    return (p.groupBy("scenario", "year")
            .agg(F.count(F.lit(1)).alias("n_runs"),
                 F.avg("profit_billion").alias("mean_profit_billion"),
                 F.min("profit_billion").alias("min_profit_billion"),
                 F.max("profit_billion").alias("max_profit_billion"),
                 best.alias("best_run_id")))


def scenario_emission_ranking(spark: SparkSession, source) -> DataFrame:
    """Rank runs in each scenario by cumulative net emissions at their final year."""
    t = Tables.of(spark, source)
    f = settled(with_scenario(t, final_year(net(t), "cum_mt")))
    return ranked(f, ["scenario"], "cum_mt", ["run_id"]).select(
        "run_id", "scenario", F.col("last_year").cast("int"),
        F.col("cum_mt").alias("final_cum_mt"), F.col("rank").cast("int"))


def emission_target_gap(spark: SparkSession, source) -> DataFrame:
    """Final-year net emissions against the run's emissions target."""
    t = Tables.of(spark, source)
    f = final_year(net(t), "net_mt")
    target = run_settings_parsed(spark, t).select(
        "run_id", F.col("ghg_target_mt").alias("target_mt"))
    gap = F.col("net_mt") - F.col("target_mt")
    return (f.join(target, "run_id", "left")
            .select("run_id", F.col("last_year").cast("int"), "net_mt", "target_mt",
                    gap.alias("gap_mt"),
                    F.when(F.col("target_mt").isNotNull(),
                           F.col("net_mt") <= F.col("target_mt")).alias("met")))


def ensemble_emission_bands(spark: SparkSession, source) -> DataFrame:
    """Count, extremes, mean and exact 10/50/90th percentiles of net emissions per scenario-year.

    The p-th percentile is the smallest value with at least ceil(p/100 * n)
    values at or below it: the value at that rank in ascending order.
    """
    t = Tables.of(spark, source)
    b = exact_bands(settled(with_scenario(t, net(t))), ["scenario", "year"], "net_mt", PERCENTILES)
    return b.select("scenario", "year", F.col("n").alias("n_runs"), F.col("min").alias("min_mt"),
                    *[F.col(f"p{p}").alias(f"p{p}_mt") for p in PERCENTILES],
                    F.col("max").alias("max_mt"), F.col("mean").alias("mean_mt"))


def approx_ensemble_quantiles(spark: SparkSession, source, accuracy: int = 10_000) -> DataFrame:
    """Approximate 10/50/90th percentiles of net emissions per scenario-year.

    Uses Spark's quantile sketch, which merges partial results from every
    task, so a scenario with a large share of all runs never lands in one
    task. The rank error is at most n/accuracy; small groups are exact.
    """
    t = Tables.of(spark, source)
    b = approx_bands(with_scenario(t, net(t)), ["scenario", "year"], "net_mt", PERCENTILES,
                     accuracy)
    return b.select("scenario", "year", F.col("n").alias("n_runs"),
                    *[F.col(f"p{p}").alias(f"p{p}_mt") for p in PERCENTILES])


def baseline_difference(spark: SparkSession, source,
                        baseline_run_id: int = DEFAULT_BASELINE_RUN_ID) -> DataFrame:
    """Net emissions and profit of each run minus those of a baseline run, per year."""
    t = Tables.of(spark, source)
    n, p = net(t), profit(t)
    base_n = n.filter(F.col("run_id") == baseline_run_id) \
        .select("year", F.col("net_mt").alias("base_net"))
    base_p = p.filter(F.col("run_id") == baseline_run_id) \
        .select("year", F.col("profit_billion").alias("base_profit"))
    others = n.filter(F.col("run_id") != baseline_run_id)
    mine_p = p.select("run_id", "year", "profit_billion")
    return (others.join(base_n, "year")
            .join(mine_p, ["run_id", "year"], "left")
            .join(base_p, "year", "left")
            .select("run_id", "year", (F.col("net_mt") - F.col("base_net")).alias("net_diff_mt"),
                    (F.col("profit_billion") - F.col("base_profit")).alias("profit_diff_billion")))


def emission_profit_frontier(spark: SparkSession, source) -> DataFrame:
    """Each year's best trade-offs: runs that no other run beats on both net emissions and profit.

    Only runs with both figures in a year are compared, across all scenarios.
    """
    t = Tables.of(spark, source)
    both = net(t).join(profit(t), ["run_id", "year"]).select("year", "run_id", "net_mt", "profit_billion")
    both = settled(both.dropna(subset=["net_mt", "profit_billion"]))
    compared = both.groupBy("year").agg(F.count(F.lit(1)).alias("n_runs"))
    best = unbeaten(both, ["year"], "net_mt", "profit_billion").join(compared, "year")
    return with_scenario(t, best).select("year", "run_id", "scenario", "net_mt", "profit_billion", "n_runs")


def land_use_shares(t: Tables) -> DataFrame:
    """Per run: the percentage of its land under each land use in its last year, in one fixed order.

    Runs without any land are left out.
    """
    labels = sorted(r[0] for r in t.lookup("land_uses").select("rollup_label").distinct().collect())
    last = last_rows(land_use_area(t), ["run_id"], "year")
    areas = (last.groupBy("run_id")
             .agg(exact_sum("area_km2").alias("total"),
                  F.map_from_entries(F.collect_list(F.struct("land_use", "area_km2"))).alias("areas"))
             .filter(F.col("total") != 0))
    share = lambda k: 100 * F.coalesce(F.try_element_at("areas", k), F.lit(0.0)) / F.col("total")
    return areas.select("run_id", F.transform(F.array(*map(F.lit, labels)), share).alias("shares"))


def _distance(shares: list[float]) -> Column:
    """Half the summed absolute difference between a run's shares and the given ones."""
    apart = F.zip_with("shares", F.array(*map(F.lit, shares)), lambda a, b: F.abs(a - b))
    return F.aggregate(apart, F.lit(0.0), lambda total, x: total + x) / 2


def representative_runs(spark: SparkSession, source, n: int = 10,
                        baseline_run_id: int = DEFAULT_BASELINE_RUN_ID) -> DataFrame:
    """Pick ``n`` runs that together span the land-use outcomes; assign every run to the nearest one.

    The baseline comes first (without it, the smallest run id), then always the
    run that is farthest from its nearest pick. A pick is one short list of
    shares; only those lists pass through the driver.
    """
    runs = settled(land_use_shares(Tables.of(spark, source)))
    picks = runs.orderBy(F.col("run_id") != baseline_run_id, "run_id").limit(1).collect()
    while picks and len(picks) < n:
        rest = runs.filter(~F.col("run_id").isin([p.run_id for p in picks]))
        nearest = F.array_min(F.array(*[_distance(p.shares) for p in picks]))
        farthest = rest.orderBy(F.desc(nearest), "run_id").limit(1).collect()
        if not farthest:
            break
        picks += farthest
    options = [F.struct((F.col("run_id") != p.run_id).alias("other"), _distance(p.shares).alias("distance"),
                        F.lit(i).alias("pick_no"), F.lit(p.run_id).cast("bigint").alias("pick"))
               for i, p in enumerate(picks, start=1)]
    # A pick represents itself; other runs go to the nearest pick, then the earlier one.
    if not options:
        return runs.select("run_id", F.lit(None).cast("int").alias("pick_no"),
                           F.lit(None).cast("bigint").alias("representative_id"),
                           F.lit(None).cast("double").alias("distance_pct"))
    return runs.select("run_id", F.array_min(F.array(*options)).alias("best")).select(
        "run_id", F.when(~F.col("best.other"), F.col("best.pick_no")).alias("pick_no"),
        F.col("best.pick").alias("representative_id"), F.col("best.distance").alias("distance_pct"))


# ------------------------------------------------------- reference SQL

_NET = BASE + EMISSION_CTES + """,
nets AS (SELECT n.*, r.scenario FROM net_cum n LEFT JOIN model_runs r USING (run_id))"""

_PROFIT = BASE + MONEY_CTES + """,
profits AS (SELECT p.*, r.scenario FROM rcp p LEFT JOIN model_runs r USING (run_id))"""

SCENARIO_PROFIT_SUMMARY_SQL = _PROFIT + """
SELECT scenario, year, count(*) AS n_runs, avg(profit_billion) AS mean_profit_billion,
       min(profit_billion) AS min_profit_billion, max(profit_billion) AS max_profit_billion,
       arg_max(run_id, (profit_billion, -run_id)) AS best_run_id
FROM profits GROUP BY scenario, year"""

SCENARIO_EMISSION_RANKING_SQL = _NET + """
SELECT run_id, scenario, CAST(last_year AS INTEGER) AS last_year, final_cum_mt,
       CAST(row_number() OVER (PARTITION BY scenario ORDER BY final_cum_mt, run_id) AS INTEGER)
         AS rank
FROM (SELECT run_id, any_value(scenario) AS scenario, max(year) AS last_year,
             arg_max(cum_mt, year) AS final_cum_mt FROM nets GROUP BY run_id)"""

ENSEMBLE_EMISSION_BANDS_SQL = _NET + """
SELECT scenario, year, count(*) AS n_runs, min(net_mt) AS min_mt,
       max(net_mt) FILTER (WHERE rk = (n * 10 + 99) // 100) AS p10_mt,
       max(net_mt) FILTER (WHERE rk = (n * 50 + 99) // 100) AS p50_mt,
       max(net_mt) FILTER (WHERE rk = (n * 90 + 99) // 100) AS p90_mt,
       max(net_mt) AS max_mt, avg(net_mt) AS mean_mt
FROM (SELECT *, row_number() OVER w AS rk, count(*) OVER (PARTITION BY scenario, year) AS n
      FROM nets WINDOW w AS (PARTITION BY scenario, year ORDER BY net_mt))
GROUP BY scenario, year"""

EMISSION_TARGET_GAP_SQL = _NET + """,
target AS (
  SELECT run_id, TRY_CAST(trim(v) AS DOUBLE) AS target_mt FROM (
    SELECT run_id, list_filter(
             list_transform(list_filter(string_split(settings, ';'), lambda x: contains(x, '=')),
                            lambda x: {'k': trim(split_part(x, '=', 1)),
                                  'v': x[strpos(x, '=') + 1:]}),
             lambda e: e.k = 'ghg_target_mt')[-1].v AS v
    FROM model_runs)
),
last AS (SELECT run_id, max(year) AS last_year, arg_max(net_mt, year) AS net_mt
         FROM nets GROUP BY run_id)
SELECT run_id, CAST(last_year AS INTEGER) AS last_year, net_mt, target_mt,
       net_mt - target_mt AS gap_mt,
       CASE WHEN target_mt IS NOT NULL THEN net_mt <= target_mt END AS met
FROM last LEFT JOIN target USING (run_id)"""

BASELINE_DIFFERENCE_SQL = BASE + EMISSION_CTES + MONEY_CTES + f"""
SELECT n.run_id, n.year, n.net_mt - b.net_mt AS net_diff_mt,
       p.profit_billion - bp.profit_billion AS profit_diff_billion
FROM net_cum n
JOIN (SELECT year, net_mt FROM net_cum WHERE run_id = {DEFAULT_BASELINE_RUN_ID}) b USING (year)
LEFT JOIN rcp p ON p.run_id = n.run_id AND p.year = n.year
LEFT JOIN (SELECT year, profit_billion FROM rcp WHERE run_id = {DEFAULT_BASELINE_RUN_ID}) bp
  ON bp.year = n.year
WHERE n.run_id <> {DEFAULT_BASELINE_RUN_ID}"""

EMISSION_PROFIT_FRONTIER_SQL = BASE + EMISSION_CTES + MONEY_CTES + """,
compared AS (SELECT n.year, n.run_id, n.net_mt, p.profit_billion
             FROM net_cum n JOIN rcp p USING (run_id, year))
SELECT a.year, a.run_id, r.scenario, a.net_mt, a.profit_billion,
       (SELECT count(*) FROM compared c WHERE c.year = a.year) AS n_runs
FROM compared a LEFT JOIN model_runs r USING (run_id)
WHERE NOT EXISTS (
  SELECT 1 FROM compared b
  WHERE b.year = a.year AND b.net_mt <= a.net_mt AND b.profit_billion >= a.profit_billion
    AND (b.net_mt < a.net_mt OR b.profit_billion > a.profit_billion))"""
