"""The whole reporting job: catalog, facts once, every report of every run.

Fact tables are built once, written as parquet under the job's folder
and read back, which cuts their lineage: each report
then reads the written facts instead of recomputing them from the cells,
and a lost executor only costs the tasks of the step it was running. Each
report is written per run (wide CSV, JSON or HTML) and counted per run for
the returned manifest.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landledger import config
from landledger.plans import area, catalog, emissions, money, production, transitions, water
from landledger.plans.cells import shapes_of
from landledger.session import job_folder
from landledger.sinks import reports as sink
from landledger.sources.tables import Tables

# Derived tables shared by several reports, in build order.
SHARED_FACTS = [
    ("catalog", catalog.catalog),
    ("current_files", catalog.current_files),
    ("quantity_facts", production.quantity),
    ("money_facts", money.money),
    ("sector_totals", emissions.totals),
    ("allocated_emissions", emissions.allocated),
    ("managed_area_facts", area.managed),
    ("area_by_land_use", area.land_use_area),
    ("area_by_irrigation", area.irrigation_area),
    ("transition_cells", transitions.transition_cells),
    ("water_facts", water.water),
]

# Report writes are small jobs; several run at once to keep all cores busy.
PARALLEL_WRITES = 4


def _wide(index, pivot, value, last=()):
    return lambda df, out, runs: sink.write_wide_csv(df, out, index, pivot, value, last, runs)


def _breakdowns(df: DataFrame, out: str, runs: DataFrame) -> None:
    for n, (dim, _) in enumerate(config.MONEY_DIMENSIONS, start=1):
        sink.write_wide_csv(df.filter(F.col("dimension") == dim),
                            f"{out}/{n}_{dim}", ["year"], "member", "value_billion", runs=runs)


# Report name -> (query, writer of its per-run output).
REPORTS = {
    "production_by_commodity": (production.production_by_commodity,
                                _wide(["year"], "commodity", "quantity_kt")),
    "revenue_breakdowns": (money.revenue_breakdowns, _breakdowns),
    "cost_breakdowns": (money.cost_breakdowns, _breakdowns),
    "revenue_cost_profit": (money.revenue_cost_profit, lambda df, out, runs: sink.write_long_csv(
        df, out, ["year", "revenue_billion", "cost_billion", "profit_billion", "rev_color",
                  "cost_color"], ["year"], runs)),
    "area_by_land_use": (area.area_by_land_use, _wide(["year"], "land_use", "area_km2")),
    "area_by_irrigation": (area.area_by_irrigation, _wide(["year"], "irrigation", "area_km2")),
    "managed_area_by_technique": (area.managed_area_by_technique,
                                  _wide(["year"], "technique", "area_km2")),
    "managed_area_by_land_use": (area.managed_area_by_land_use,
                                 _wide(["year"], "land_use", "area_km2")),
    "transition_area_heatmap": (transitions.transition_area_heatmap, sink.write_heatmap_html),
    "transition_pct_heatmap": (transitions.transition_pct_heatmap, sink.write_heatmap_html),
    "net_emissions": (emissions.net_emissions, lambda df, out, runs: sink.write_long_csv(
        df, out, ["year", "net_mt", "cum_mt"], ["year"], runs)),
    "emissions_by_sector": (emissions.emissions_by_sector,
                            _wide(["year"], "sector", "mt", last=[config.NET_EMISSION])),
    "emissions_by_land_category": (emissions.emissions_by_land_category,
                                   _wide(["year"], "category_label", "mt")),
    "emissions_by_irrigation": (emissions.emissions_by_irrigation,
                                _wide(["year"], "irrigation", "mt")),
    "emissions_by_gas": (emissions.emissions_by_gas, _wide(["year"], "gas", "mt")),
    "emissions_by_source": (emissions.emissions_by_source, _wide(["year"], "source", "mt")),
    "emissions_start_end": (emissions.emissions_start_end,
                            _wide(["year", "label"], "land_use", "mt")),
    "emissions_nested": (emissions.emissions_nested, sink.write_nested_json),
    "non_ag_sequestration": (emissions.non_ag_sequestration,
                             _wide(["year"], "land_use_category", "mt")),
    "abatement_by_technique": (emissions.abatement_by_technique,
                               _wide(["year"], "technique", "mt")),
    "abatement_by_land_category": (emissions.abatement_by_land_category,
                                   _wide(["year"], "category_label", "mt")),
    "abatement_by_irrigation": (emissions.abatement_by_irrigation,
                                _wide(["year"], "irrigation", "mt")),
    "water_percent_of_limit": (water.water_percent_of_limit,
                               _wide(["year"], "region", "proportion_pct")),
    "water_volume": (water.water_volume, _wide(["year"], "region", "required_ml")),
}

# Written beside the reports, but not counted in the manifest.
SIDE_TABLES = {
    "emission_gas_share_change": (emissions.emission_gas_share_change,
                                  _wide(["year"], "gas", "change_pp")),
    # Regions that the water reports leave out because a file repeats them.
    "water_duplicate_regions": (water.water_duplicate_regions, lambda df, out, runs: sink.write_long_csv(
        df, out, [c for c in df.columns if c != "run_id"], ["year", "region"], runs)),
}


def materialise_facts(t: Tables, folder: str) -> None:
    """Write the shared derived tables once and swap in the written copies.

    Each is written as it is partitioned, without a shuffle or a folder per run,
    and read back so that every report starts from the written copy instead of
    the cells.
    """
    folder = f"{folder}/{uuid.uuid4().hex}"  # the bundle may still read an earlier copy

    def write(name, build):
        path = f"{folder}/{name}"
        build(t).write.mode("overwrite").parquet(path)
        return name, t.spark.read.parquet(path)

    for name, build in SHARED_FACTS[:2]:  # the others read these
        t.replace(*write(name, build))
    shapes_of(t)  # threads that start without it would each read all cells for it
    with ThreadPoolExecutor(PARALLEL_WRITES) as pool:
        for name, df in pool.map(lambda nb: write(*nb), SHARED_FACTS[2:]):
            t.replace(name, df)


def _write_report(spark: SparkSession, t: Tables, name: str, out: str, runs: DataFrame) -> DataFrame:
    query, write = (REPORTS | SIDE_TABLES)[name]
    stored = query(spark, t).persist(StorageLevel.MEMORY_AND_DISK)
    # A writer reads the report several times; its many small parts would each be a task every time.
    df = stored.coalesce(spark.sparkContext.defaultParallelism)
    write(df, f"{out}/{name}", runs)
    counts = (df.groupBy("run_id").count()
              .select("run_id", F.lit(name).alias("report"), F.col("count").alias("n")))
    path = f"{out}/_manifest/{name}"
    counts.write.mode("overwrite").parquet(path)
    stored.unpersist()
    return spark.read.parquet(path)


def report_build_all(spark: SparkSession, source, out_dir: str | None = None) -> DataFrame:
    """Catalog every run, build the facts once, write every report of every run.

    Reports go to ``<out_dir>/<report>/run_id=<id>/``; by default ``out_dir``
    is a folder for this input under the session's shared work folder.
    A report without rows is written too, with its header only, so that no run
    keeps a report that no longer holds. Returns a manifest with the number of
    rows each report has per run.
    """
    t = Tables.of(spark, source)
    out = out_dir or job_folder(spark, "reports", t.folder or "frames")
    materialise_facts(t, f"{out}/_facts")
    runs = (catalog.current_files(t).select("run_id").distinct()
            .join(t.model_runs.select("run_id"), "run_id", "left_semi")
            .coalesce(spark.sparkContext.defaultParallelism)).cache()
    with ThreadPoolExecutor(PARALLEL_WRITES) as pool:
        written = list(pool.map(lambda n: _write_report(spark, t, n, out, runs), [*REPORTS, *SIDE_TABLES]))
    runs.unpersist()
    parts = written[:len(REPORTS)]
    n = parts[0]
    for c in parts[1:]:
        n = n.unionByName(c)
    names = spark.createDataFrame([(r,) for r in REPORTS], "report string")
    # Every run with current files x every report; the report list is fixed.
    grid = runs.crossJoin(F.broadcast(names))
    return (grid.join(n, ["run_id", "report"], "left")
            .select("run_id", "report", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_rows")))
