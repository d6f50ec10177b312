"""Greenhouse-gas emissions: sector totals, long facts and the emission reports.

Each sector file is a cross-tab with land uses as rows and three header lines
(sector, irrigation, source code). Facts keep crop and livestock rows (or
the non-agricultural list for that sector), roll livestock land types up to
their animal, name each source through a lookup and split it across gases by
configured shares. All three lookups are small and broadcast; the cells are
never shuffled by run, so the one long run that holds a large share of all
cells does not end up in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landledger import config
from landledger.functions.sums import exact_sum
from landledger.functions.text import collapsed_label
from landledger.operators.series import last_rows, running_total, top_k
from landledger.plans.catalog import single_year_files
from landledger.plans.cells import cells_of, header_at, is_body
from landledger.plans.area import AREA_CTES, land_use_area
from landledger.plans.sql_text import BASE
from landledger.sources.tables import Tables

AGL, AGM, NAG, TP = (config.AG_LANDUSE, config.AG_MANAGEMENT, config.NON_AG_LANDUSE,
                     config.TRANSITION_PENALTY)


def sector_files(t: Tables) -> DataFrame:
    sectors = F.create_map(*[x for kv in config.GHG_SECTOR_FILES.items() for x in map(F.lit, kv)])
    return (single_year_files(t)
            .filter(F.col("base_name").isin(list(config.GHG_SECTOR_FILES)))
            .select("file_id", "run_id", "year", sectors[F.col("base_name")].alias("sector")))


def sector_cells(t: Tables) -> DataFrame:
    return t.memo("sector_cells", lambda: cells_of(t, sector_files(t)))


def sector_totals_frame(t: Tables) -> DataFrame:
    corner = (sector_cells(t)
              .filter((F.col("row_no") == F.col("last_row")) & (F.col("col_no") == F.col("last_col")))
              .select("file_id", (F.col("value") / 1e6).alias("mt")))
    return (sector_files(t).join(corner, "file_id", "left")
            .select("run_id", "year", "sector", "mt"))


def totals(t: Tables) -> DataFrame:
    return t.memo("sector_totals", lambda: sector_totals_frame(t))


def kept_cells(t: Tables) -> DataFrame:
    """Body cells of the sector files whose row is a land use the sector reports."""
    def build():
        lu = t.lookup("land_uses").select(
            F.col("land_use").alias("row_label"), "rollup_label", "land_category",
            "land_use_category")
        codes = t.lookup("emission_sources").select(F.col("code"), "source_name")
        luc = F.col("land_use_category")
        keep = F.when(F.col("sector") == NAG, luc == NAG) \
            .otherwise(luc.isin("Crop", "Livestock"))
        return (sector_cells(t).filter(is_body()).join(lu, "row_label").filter(keep)
                .withColumn("code", header_at(2))
                .join(codes, "code", "left")
                .select("run_id", "year", "sector", F.col("rollup_label").alias("land_use"),
                        "land_category", "land_use_category",
                        header_at(1).alias("irrigation"),
                        F.coalesce("source_name", "code").alias("source"), "value"))
    return t.memo("kept_emission_cells", build)


def allocated(t: Tables) -> DataFrame:
    """Kept cells split across gases by share; a source without shares is all CO2."""
    def build():
        shares = t.lookup("gas_shares").select(F.col("source_name").alias("source"),
                                               "gas", "share")
        return (kept_cells(t).join(shares, "source", "left")
                .select("run_id", "year", "sector", "land_use", "land_category",
                        "land_use_category", "irrigation", "source",
                        F.coalesce("gas", F.lit("CO2")).alias("gas"),
                        (F.col("value") / 1e6 * F.coalesce("share", F.lit(1.0))).alias("mt")))
    return t.memo("allocated_emissions", build)


FACT_KEY = ["run_id", "year", "sector", "land_use", "land_category", "irrigation",
            "source", "gas"]


def facts(t: Tables) -> DataFrame:
    """Emission facts, one row per key (rows repeating a key within a file are summed)."""
    return t.memo("emission_facts", lambda: (
        allocated(t).groupBy(*FACT_KEY)
        .agg(F.first("land_use_category").alias("land_use_category"),
             exact_sum("mt").alias("mt"))
        .select("run_id", "year", "sector", "land_use", "land_category",
                "land_use_category", "irrigation", "source", "gas", "mt")))


def _sum0(col="mt") -> F.Column:
    return F.coalesce(exact_sum(col), F.lit(0.0)).alias(col)


def _check_sector(sector: str) -> None:
    if sector not in config.GHG_SECTOR_FILES.values():
        raise ValueError(f"unknown sector {sector!r}; expected one of {', '.join(config.GHG_SECTOR_FILES.values())}")


def by(t: Tables, sector: str, *keys) -> DataFrame:
    """Sum of mt per (run, year, keys) over one sector's facts, nulls as 0."""
    _check_sector(sector)
    return (allocated(t).filter(F.col("sector") == sector)
            .groupBy("run_id", "year", *keys).agg(_sum0()))


def categories(t: Tables) -> DataFrame:
    def build():
        g = (allocated(t).filter(F.col("sector").isin(AGL, AGM, NAG))
             .groupBy("run_id", "year", "sector", "land_use_category", "land_category")
             .agg(_sum0()))
        return g.select("run_id", "year", "sector", "land_use_category", "land_category",
                        collapsed_label(F.col("land_use_category"), F.col("land_category"))
                        .alias("category_label"), "mt")
    return t.memo("category_totals", build)


def net_of(sector_totals: DataFrame) -> DataFrame:
    """Annual and cumulative emissions of each run from its sector totals."""
    y = sector_totals.groupBy("run_id", "year").agg(_sum0().alias("net_mt"))
    return running_total(y, ["run_id"], "year", "net_mt", "cum_mt")


def net(t: Tables) -> DataFrame:
    return t.memo("net_emissions", lambda: net_of(totals(t)))


def last_year_rows(df: DataFrame) -> DataFrame:
    """Rows of each run's largest year in ``df``."""
    return last_rows(df, ["run_id"], "year")


# ---------------------------------------------------------------- queries

def sector_totals(spark: SparkSession, source) -> DataFrame:
    """Stored grand total of each sector file in megatonnes CO2e."""
    return totals(Tables.of(spark, source))


def emission_facts(spark: SparkSession, source) -> DataFrame:
    """Long emission facts per land use, category, irrigation, source and gas (Mt)."""
    return facts(Tables.of(spark, source))


def category_totals(spark: SparkSession, source) -> DataFrame:
    """Emissions by land-use category and land category with the collapsed label."""
    return categories(Tables.of(spark, source))


def net_emissions(spark: SparkSession, source) -> DataFrame:
    """Annual net emissions over the four sectors and their running total."""
    return net(Tables.of(spark, source))


def emissions_by_sector(spark: SparkSession, source) -> DataFrame:
    """Each sector's emissions per year plus a 'Net emission' row."""
    # Each total counts for its sector and for the net row, so both come from one aggregate.
    both = totals(Tables.of(spark, source)).select(
        "run_id", "year", F.explode(F.array("sector", F.lit(config.NET_EMISSION))).alias("sector"), "mt")
    total = F.when(F.col("sector") == config.NET_EMISSION, F.coalesce(exact_sum("mt"), F.lit(0.0))).otherwise(exact_sum("mt"))
    return both.groupBy("run_id", "year", "sector").agg(total.alias("mt"))


def _by_label(t: Tables, sector: str) -> DataFrame:
    _check_sector(sector)
    return (categories(t).filter(F.col("sector") == sector)
            .groupBy("run_id", "year", "category_label").agg(exact_sum("mt").alias("mt")))


def emissions_by_land_category(spark: SparkSession, source) -> DataFrame:
    """Agricultural land-use emissions by collapsed category."""
    return _by_label(Tables.of(spark, source), AGL)


def emissions_by_irrigation(spark: SparkSession, source) -> DataFrame:
    """Agricultural land-use emissions on dry and irrigated land."""
    return by(Tables.of(spark, source), AGL, "irrigation")


def emissions_by_gas(spark: SparkSession, source) -> DataFrame:
    """Agricultural land-use emissions by gas after share allocation."""
    return by(Tables.of(spark, source), AGL, "gas")


def emissions_by_source(spark: SparkSession, source) -> DataFrame:
    """Agricultural land-use emissions by source display name."""
    return by(Tables.of(spark, source), AGL, "source")


def emissions_by_land_use(spark: SparkSession, source) -> DataFrame:
    """Agricultural land-use emissions per land use and irrigation, every year."""
    return by(Tables.of(spark, source), AGL, "land_use", "irrigation")


def emissions_start_end(spark: SparkSession, source) -> DataFrame:
    """Emissions per land use and irrigation in each run's first and last year."""
    t = Tables.of(spark, source)
    g = by(t, AGL, "irrigation", "land_use")
    # A window over the sums of a run's years, not over its cells.
    run, y = Window.partitionBy("run_id"), F.col("year")
    kept = (g.withColumns({"first_year": F.min("year").over(run), "last_year": F.max("year").over(run)})
            .filter((y == F.col("first_year")) | (y == F.col("last_year"))))
    label = F.format_string("%s (%d)", F.col("irrigation"), F.col("year"))
    return kept.select("run_id", "year", "irrigation", "land_use", label.alias("label"), "mt")


def emissions_nested(spark: SparkSession, source) -> DataFrame:
    """Last-year emissions nested as source -> land uses, for a drill-down chart."""
    t = Tables.of(spark, source)
    pairs = last_year_rows(by(t, AGL, "source", "land_use"))
    item = F.struct(F.col("land_use").alias("name"), F.col("mt").alias("value"))
    return (pairs.groupBy("run_id", "source", "year")
            .agg(F.array_sort(F.collect_list(item)).alias("data")))


def non_ag_sequestration(spark: SparkSession, source) -> DataFrame:
    """Non-agricultural emissions (sequestration, negative) by land-use category."""
    return by(Tables.of(spark, source), NAG, "land_use_category")


def abatement_by_technique(spark: SparkSession, source) -> DataFrame:
    """Management emission change per technique (the gas column of that sector)."""
    return by(Tables.of(spark, source), AGM, "gas").withColumnRenamed("gas", "technique")


def abatement_by_land_category(spark: SparkSession, source) -> DataFrame:
    """Management emission change by collapsed land category."""
    return _by_label(Tables.of(spark, source), AGM)


def abatement_by_irrigation(spark: SparkSession, source) -> DataFrame:
    """Management emission change on dry and irrigated land."""
    return by(Tables.of(spark, source), AGM, "irrigation")


def transition_penalty_emissions(spark: SparkSession, source) -> DataFrame:
    """Emissions charged for land-use transitions per land use."""
    return by(Tables.of(spark, source), TP, "land_use")


def cumulative_abatement(spark: SparkSession, source) -> DataFrame:
    """Running total of each technique's emission change over the run's years."""
    a = abatement_by_technique(spark, source)
    return running_total(a, ["run_id", "technique"], "year", "mt", "cum_mt") \
        .select("run_id", "technique", "year", "mt", "cum_mt")


def top_emission_sources(spark: SparkSession, source, k: int = 5) -> DataFrame:
    """The k largest agricultural emission sources of each run in its last year."""
    s = last_year_rows(emissions_by_source(spark, source))
    tot = F.sum("mt").over(Window.partitionBy("run_id"))
    shared = s.withColumn("share_pct", F.when(tot != 0, 100 * F.col("mt") / tot))
    return (top_k(shared, ["run_id"], [F.desc("mt"), F.col("source")], k)
            .select("run_id", F.col("rank").cast("int"), "year", "source", "mt", "share_pct"))


def emission_intensity(spark: SparkSession, source) -> DataFrame:
    """Agricultural emissions per km2 of each land use."""
    t = Tables.of(spark, source)
    e = by(t, AGL, "land_use")
    a = land_use_area(t)
    return (e.join(a, ["run_id", "year", "land_use"])
            .select("run_id", "year", "land_use", "mt", "area_km2",
                    F.when(F.col("area_km2") != 0, F.col("mt") * 1e6 / F.col("area_km2"))
                    .alias("t_per_km2")))


def emission_gas_share_change(spark: SparkSession, source) -> DataFrame:
    """Change of each gas's share of agricultural emissions since the run's previous reported year.

    A gas without emissions in one of the run's years counts as 0 there; a year
    whose emissions sum to 0 has no shares.
    """
    g = by(Tables.of(spark, source), AGL, "gas")
    gases = g.groupBy("run_id").agg(F.collect_set("gas").alias("gases"))
    years = g.groupBy("run_id", "year").agg(
        exact_sum("mt").alias("total"), F.map_from_entries(F.collect_list(F.struct("gas", "mt"))).alias("now"))
    w = Window.partitionBy("run_id").orderBy("year")
    pairs = (years.select("*", F.lag("year").over(w).alias("prev_year"), F.lag("total").over(w).alias("prev_total"),
                          F.lag("now").over(w).alias("before"))
             .filter(F.col("prev_year").isNotNull()).join(gases, "run_id")
             .withColumn("gas", F.explode("gases")))

    def share(amounts: str, total: str) -> F.Column:
        mt = F.coalesce(F.try_element_at(F.col(amounts), F.col("gas")), F.lit(0.0))
        return F.when(F.col(total) != 0, 100 * mt / F.col(total))

    now = share("now", "total")
    return pairs.select("run_id", "year", "gas", "prev_year", now.alias("share_pct"),
                        (now - share("before", "prev_total")).alias("change_pp"))


def emission_change_drivers(spark: SparkSession, source) -> DataFrame:
    """Split each land use's change in emissions into an area and an intensity effect.

    Each effect is its own change times the mean of the other factor, so the two
    sum to the whole change. Without area in either year all of it is the area's.
    """
    w = Window.partitionBy("run_id", "land_use").orderBy("year")
    e = emission_intensity(spark, source).select(
        "run_id", "land_use", "year", "mt", "area_km2",
        *[F.lag(c).over(w).alias(f"prev_{c}") for c in ("year", "mt", "area_km2")])
    mt, area, mt0, area0 = map(F.col, ("mt", "area_km2", "prev_mt", "prev_area_km2"))
    change, split = mt - mt0, (area != 0) & (area0 != 0)
    return e.filter(F.col("prev_year").isNotNull()).select(
        "run_id", "land_use", "year", "prev_year", change.alias("change_mt"),
        F.when(split, (area - area0) * (mt / area + mt0 / area0) / 2).otherwise(change).alias("area_effect_mt"),
        F.when(split, (mt / area - mt0 / area0) * (area + area0) / 2).otherwise(0.0).alias("intensity_effect_mt"))


def sector_detail_reconciliation(spark: SparkSession, source) -> DataFrame:
    """Stored sector totals against the sum of the detail the facts keep."""
    t = Tables.of(spark, source)
    detail = allocated(t).groupBy("run_id", "year", "sector").agg(_sum0().alias("detail_mt"))
    d = F.coalesce("detail_mt", F.lit(0.0))
    return (totals(t).join(detail, ["run_id", "year", "sector"], "left")
            .select("run_id", "year", "sector", F.col("mt").alias("total_mt"),
                    d.alias("detail_mt"), (F.col("mt") - d).alias("diff_mt")))


def gas_allocation_check(spark: SparkSession, source) -> DataFrame:
    """Does splitting sources across gases keep each source's total?"""
    t = Tables.of(spark, source)
    keys = ["run_id", "year", "sector", "source"]
    before = kept_cells(t).groupBy(*keys).agg(
        F.coalesce(exact_sum(F.col("value") / 1e6), F.lit(0.0)).alias("source_mt"))
    after = allocated(t).groupBy(*keys).agg(_sum0().alias("allocated_mt"))
    share_sum = (t.lookup("gas_shares").groupBy(F.col("source_name").alias("source"))
                 .agg(exact_sum("share").alias("share_sum")))
    return (before.join(after, keys).join(share_sum, "source", "left")
            .select(*keys, "source_mt", "allocated_mt",
                    F.coalesce("share_sum", F.lit(1.0)).alias("share_sum"),
                    (F.col("allocated_mt") - F.col("source_mt")).alias("diff_mt")))


# ------------------------------------------------------- reference SQL

EMISSION_CTES = """,
sf AS (
  SELECT file_id, run_id, year,
    CASE base_name
      WHEN 'GHG_emissions_separate_agricultural_landuse' THEN 'Agricultural Landuse'
      WHEN 'GHG_emissions_separate_agricultural_management' THEN 'Agricultural Management'
      WHEN 'GHG_emissions_separate_no_ag_reduction' THEN 'Non-Agricultural Landuse'
      WHEN 'GHG_emissions_separate_transition_penalty' THEN 'Transition Penalty' END AS sector
  FROM cur
  WHERE year_type = 'single_year' AND base_name IN (
    'GHG_emissions_separate_agricultural_landuse', 'GHG_emissions_separate_agricultural_management',
    'GHG_emissions_separate_no_ag_reduction', 'GHG_emissions_separate_transition_penalty')
),
st AS (
  SELECT sf.run_id, sf.year, sf.sector, c.value / 1e6 AS mt
  FROM sf LEFT JOIN (SELECT m.file_id, m.value FROM matrix_cells m JOIN shape s USING (file_id)
                     WHERE m.row_no = s.last_row AND m.col_no = s.last_col) c USING (file_id)
),
kept AS (
  SELECT sf.run_id, sf.year, sf.sector, lu.rollup_label AS land_use, lu.land_category,
         lu.land_use_category, m.header[2] AS irrigation,
         coalesce(es.source_name, m.header[3]) AS source, m.value
  FROM sf JOIN matrix_cells m USING (file_id) JOIN shape s USING (file_id)
  JOIN land_uses lu ON lu.land_use = m.row_label
  LEFT JOIN emission_sources es ON es.code = m.header[3]
  WHERE m.row_no < s.last_row AND m.col_no < s.last_col
    AND CASE WHEN sf.sector = 'Non-Agricultural Landuse'
             THEN lu.land_use_category = 'Non-Agricultural Landuse'
             ELSE lu.land_use_category IN ('Crop', 'Livestock') END
),
alloc AS (
  SELECT k.*, coalesce(g.gas, 'CO2') AS gas, k.value / 1e6 * coalesce(g.share, 1.0) AS mt
  FROM kept k LEFT JOIN (SELECT DISTINCT source_name, gas, share FROM gas_shares) g
    ON g.source_name = k.source
),
net AS (
  SELECT run_id, year, coalesce(sum(mt), 0) AS net_mt FROM st GROUP BY run_id, year
),
net_cum AS (
  SELECT run_id, year, net_mt,
         sum(net_mt) OVER (PARTITION BY run_id ORDER BY year
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_mt
  FROM net
)"""

_SECTOR_FILES = BASE + EMISSION_CTES

SECTOR_TOTALS_SQL = _SECTOR_FILES + "\nSELECT run_id, year, sector, mt FROM st"

NET_EMISSIONS_SQL = _SECTOR_FILES + "\nSELECT * FROM net_cum"

EMISSIONS_BY_SECTOR_SQL = _SECTOR_FILES + """
SELECT run_id, year, sector, mt FROM st
UNION ALL SELECT run_id, year, 'Net emission', net_mt FROM net"""

EMISSION_FACTS_SQL = _SECTOR_FILES + """
SELECT run_id, year, sector, land_use, land_category, any_value(land_use_category)
         AS land_use_category, irrigation, source, gas, sum(mt) AS mt
FROM alloc GROUP BY run_id, year, sector, land_use, land_category, irrigation, source, gas"""


def _by_sql(sector: str, *keys: str) -> str:
    k = ", ".join(keys)
    return _SECTOR_FILES + f"""
SELECT run_id, year, {k}, coalesce(sum(mt), 0) AS mt FROM alloc
WHERE sector = '{sector}' GROUP BY run_id, year, {k}"""


EMISSIONS_BY_GAS_SQL = _by_sql(AGL, "gas")
EMISSIONS_BY_SOURCE_SQL = _by_sql(AGL, "source")
EMISSIONS_BY_IRRIGATION_SQL = _by_sql(AGL, "irrigation")
EMISSIONS_BY_LAND_USE_SQL = _by_sql(AGL, "land_use", "irrigation")
NON_AG_SEQUESTRATION_SQL = _by_sql(NAG, "land_use_category")
ABATEMENT_BY_IRRIGATION_SQL = _by_sql(AGM, "irrigation")
TRANSITION_PENALTY_EMISSIONS_SQL = _by_sql(TP, "land_use")

CATEGORY_TOTALS_SQL = _SECTOR_FILES + """
SELECT run_id, year, sector, land_use_category, land_category,
       CASE WHEN land_use_category = land_category THEN land_use_category
            ELSE land_use_category || ' - ' || land_category END AS category_label,
       coalesce(sum(mt), 0) AS mt
FROM alloc WHERE sector IN ('Agricultural Landuse', 'Agricultural Management',
                            'Non-Agricultural Landuse')
GROUP BY run_id, year, sector, land_use_category, land_category"""

EMISSIONS_START_END_SQL = _SECTOR_FILES + """,
ag AS (SELECT * FROM alloc WHERE sector = 'Agricultural Landuse'),
ends AS (SELECT run_id, min(year) AS fy, max(year) AS ly FROM ag GROUP BY run_id)
SELECT run_id, year, irrigation, land_use, irrigation || ' (' || year || ')' AS label,
       coalesce(sum(mt), 0) AS mt
FROM ag JOIN ends USING (run_id) WHERE year = fy OR year = ly
GROUP BY run_id, year, irrigation, land_use"""

ABATEMENT_BY_TECHNIQUE_SQL = _by_sql(AGM, "gas").replace(
    "SELECT run_id, year, gas,", "SELECT run_id, year, gas AS technique,")


def _label_sql(sector: str) -> str:
    return _SECTOR_FILES + f"""
SELECT run_id, year,
       CASE WHEN land_use_category = land_category THEN land_use_category
            ELSE land_use_category || ' - ' || land_category END AS category_label,
       coalesce(sum(mt), 0) AS mt
FROM alloc WHERE sector = '{sector}' GROUP BY ALL"""


EMISSIONS_BY_LAND_CATEGORY_SQL = _label_sql(AGL)
ABATEMENT_BY_LAND_CATEGORY_SQL = _label_sql(AGM)

CUMULATIVE_ABATEMENT_SQL = _SECTOR_FILES + """
SELECT run_id, technique, year, mt,
       sum(mt) OVER (PARTITION BY run_id, technique ORDER BY year
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_mt
FROM (SELECT run_id, year, gas AS technique, coalesce(sum(mt), 0) AS mt FROM alloc
      WHERE sector = 'Agricultural Management' GROUP BY ALL)"""

TOP_EMISSION_SOURCES_SQL = _SECTOR_FILES + """,
bs AS (SELECT run_id, year, source, coalesce(sum(mt), 0) AS mt FROM alloc
       WHERE sector = 'Agricultural Landuse' GROUP BY ALL),
ly AS (SELECT * FROM bs QUALIFY year = max(year) OVER (PARTITION BY run_id))
SELECT run_id, CAST(rank AS INTEGER) AS rank, year, source, mt,
       CASE WHEN total <> 0 THEN 100 * mt / total END AS share_pct
FROM (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY mt DESC, source) AS rank,
             sum(mt) OVER (PARTITION BY run_id) AS total FROM ly)
WHERE rank <= 5"""

SECTOR_DETAIL_RECONCILIATION_SQL = _SECTOR_FILES + """
SELECT st.run_id, st.year, st.sector, st.mt AS total_mt, coalesce(d.detail_mt, 0) AS detail_mt,
       st.mt - coalesce(d.detail_mt, 0) AS diff_mt
FROM st LEFT JOIN (SELECT run_id, year, sector, sum(mt) AS detail_mt FROM alloc GROUP BY ALL) d
  USING (run_id, year, sector)"""

GAS_ALLOCATION_CHECK_SQL = _SECTOR_FILES + """
SELECT b.run_id, b.year, b.sector, b.source, b.source_mt, a.allocated_mt,
       coalesce(g.share_sum, 1.0) AS share_sum, a.allocated_mt - b.source_mt AS diff_mt
FROM (SELECT run_id, year, sector, source, coalesce(sum(value / 1e6), 0) AS source_mt
      FROM kept GROUP BY ALL) b
JOIN (SELECT run_id, year, sector, source, coalesce(sum(mt), 0) AS allocated_mt
      FROM alloc GROUP BY ALL) a USING (run_id, year, sector, source)
LEFT JOIN (SELECT source_name AS source, sum(share) AS share_sum
           FROM (SELECT DISTINCT source_name, gas, share FROM gas_shares) GROUP BY ALL) g
  USING (source)"""

EMISSION_INTENSITY_SQL = BASE + EMISSION_CTES + AREA_CTES + """
SELECT e.run_id, e.year, e.land_use, e.mt, a.area_km2,
       CASE WHEN a.area_km2 <> 0 THEN e.mt * 1e6 / a.area_km2 END AS t_per_km2
FROM (SELECT run_id, year, land_use, coalesce(sum(mt), 0) AS mt FROM alloc
      WHERE sector = 'Agricultural Landuse' GROUP BY ALL) e
JOIN area_lu a USING (run_id, year, land_use)"""

EMISSION_GAS_SHARE_CHANGE_SQL = _SECTOR_FILES + """,
gas_mt AS (SELECT run_id, year, gas, coalesce(sum(mt), 0) AS mt FROM alloc
           WHERE sector = 'Agricultural Landuse' GROUP BY ALL),
full_grid AS (
  SELECT y.run_id, y.year, g.gas, coalesce(m.mt, 0) AS mt
  FROM (SELECT DISTINCT run_id, year FROM gas_mt) y JOIN (SELECT DISTINCT run_id, gas FROM gas_mt) g USING (run_id)
  LEFT JOIN gas_mt m ON m.run_id = y.run_id AND m.year = y.year AND m.gas = g.gas),
shares AS (SELECT run_id, year, gas,
                  100 * mt / nullif(sum(mt) OVER (PARTITION BY run_id, year), 0) AS share_pct FROM full_grid)
SELECT * FROM (
  SELECT run_id, year, gas, lag(year) OVER w AS prev_year, share_pct,
         share_pct - lag(share_pct) OVER w AS change_pp
  FROM shares WINDOW w AS (PARTITION BY run_id, gas ORDER BY year))
WHERE prev_year IS NOT NULL"""

EMISSION_CHANGE_DRIVERS_SQL = f"""
WITH e AS ({EMISSION_INTENSITY_SQL}),
p AS (SELECT *, lag(year) OVER w AS prev_year, lag(mt) OVER w AS mt0, lag(area_km2) OVER w AS area0
      FROM e WINDOW w AS (PARTITION BY run_id, land_use ORDER BY year))
SELECT run_id, land_use, year, prev_year, mt - mt0 AS change_mt,
       CASE WHEN area_km2 = 0 OR area0 = 0 THEN mt - mt0
            ELSE (area_km2 - area0) * (mt / area_km2 + mt0 / area0) / 2 END AS area_effect_mt,
       CASE WHEN area_km2 = 0 OR area0 = 0 THEN 0.0
            ELSE (mt / area_km2 - mt0 / area0) * (area_km2 + area0) / 2 END AS intensity_effect_mt
FROM p WHERE prev_year IS NOT NULL"""
