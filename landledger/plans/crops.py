"""Crops across the model's outputs: production, area, money and emissions side by side."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landledger import config
from landledger.plans.area import AREA_CTES, land_use_area
from landledger.plans.emissions import AGL, EMISSION_CTES, by
from landledger.plans.money import MONEY_CTES, source_sides
from landledger.plans.production import QUANTITY_CTES, production
from landledger.plans.sql_text import BASE
from landledger.sources.tables import Tables, broadcast_if_small

MEASURES = ["quantity_kt", "area_km2", "revenue_billion", "cost_billion", "emissions_mt"]


def crop_scorecard(spark: SparkSession, source) -> DataFrame:
    """Each crop's production, area, money and emissions per run and year, and ratios between them.

    The reports are stacked and grouped once. A measure that a report lacks is
    null, and so is a ratio without both parts or with a divisor of 0.
    Commodity names are matched whatever their case.
    """
    t = Tables.of(spark, source)
    crops = broadcast_if_small(
        t.lookup("land_uses").filter(F.col("land_use_category") == "Crop")
        .select(F.col("rollup_label").alias("crop")).distinct(), config.MAX_LOOKUP_BYTES)
    named = (land_use_area(t).withColumnRenamed("land_use", "crop")
             .unionByName(source_sides(t).withColumnRenamed("source", "crop"), allowMissingColumns=True)
             .unionByName(by(t, AGL, "land_use").withColumnsRenamed({"land_use": "crop", "mt": "emissions_mt"}),
                          allowMissingColumns=True)
             .join(crops, "crop"))
    made = production(t).join(crops, F.lower("commodity") == F.lower("crop")).drop("commodity")
    rows = (named.unionByName(made, allowMissingColumns=True)
            .groupBy("run_id", "year", "crop").agg(*[F.max(m).alias(m) for m in MEASURES]))

    def ratio(part: F.Column, divisor: F.Column) -> F.Column:
        return F.when(divisor != 0, part / divisor)

    tonnes = F.col("quantity_kt") * 1e3
    return rows.select("run_id", "year", "crop", *MEASURES,
                       ratio(tonnes, F.col("area_km2")).alias("t_per_km2"),
                       ratio(F.col("revenue_billion") * 1e9, tonnes).alias("dollars_per_t"),
                       ratio(F.col("emissions_mt") * 1e6, tonnes).alias("co2e_t_per_t"))


# ------------------------------------------------------- reference SQL

CROP_SCORECARD_SQL = BASE + EMISSION_CTES + MONEY_CTES + AREA_CTES + QUANTITY_CTES + """,
crops AS (SELECT DISTINCT rollup_label AS crop FROM land_uses WHERE land_use_category = 'Crop'),
q AS (SELECT run_id, year, crop, quantity_kt FROM prod JOIN crops ON lower(commodity) = lower(crop)),
a AS (SELECT run_id, year, land_use AS crop, area_km2 FROM area_lu WHERE land_use IN (FROM crops)),
m AS (SELECT run_id, year, source AS crop, revenue_billion, cost_billion FROM sides WHERE source IN (FROM crops)),
e AS (SELECT run_id, year, land_use AS crop, coalesce(sum(mt), 0) AS emissions_mt FROM alloc
      WHERE sector = 'Agricultural Landuse' AND land_use IN (FROM crops) GROUP BY ALL)
SELECT run_id, year, crop, quantity_kt, area_km2, revenue_billion, cost_billion, emissions_mt,
       quantity_kt * 1e3 / nullif(area_km2, 0) AS t_per_km2,
       revenue_billion * 1e9 / nullif(quantity_kt * 1e3, 0) AS dollars_per_t,
       emissions_mt * 1e6 / nullif(quantity_kt * 1e3, 0) AS co2e_t_per_t
FROM q FULL JOIN a USING (run_id, year, crop) FULL JOIN m USING (run_id, year, crop)
FULL JOIN e USING (run_id, year, crop)"""
