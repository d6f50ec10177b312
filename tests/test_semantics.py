"""Hand-computed results on tiny tables the test builds.

Every row here is made up for the test: two runs, a restart that rewrites a
file, a margin cell left empty, a zero-sum revenue group, a source without
gas shares, and an unknown land use.
"""

import datetime as dt

import pytest

from landledger.plans import emissions
from landledger.sources.tables import Tables

T0 = dt.datetime(2030, 1, 1)


def ts(minutes):
    return T0 + dt.timedelta(minutes=minutes)


@pytest.fixture(scope="module")
def tables(spark):
    land_uses = [("Barley", "Barley", "Crop", "Crop"),
                 ("Cattle - modified land", "Cattle", "Modified land", "Livestock"),
                 ("Cattle - natural land", "Cattle", "Natural land", "Livestock"),
                 ("Dairy - natural land", "Dairy", "Natural land", "Livestock"),
                 ("Unallocated - natural land", "Unallocated - natural land", "Natural land",
                  "Unallocated"),
                 ("Mixed Plantings", "Mixed Plantings", "Non-Agricultural Landuse",
                  "Non-Agricultural Landuse")]
    sources = [("TCO2E_A", "Source A"), ("TCO2E_B", "Source B")]
    shares = [("Source A", "CH4", 0.5), ("Source A", "N2O", 0.5), ("Source A", "N2O", 0.5)]
    runs = [(1, "r1", "s", ts(0), None, "finished", "a=1"),
            (2, "r2", None, ts(0), None, "running", "")]
    f = [  # file_id, run_id, path, size, modified, listed
        (11, 1, "r1/out_2011/revenue_agricultural_commodity_2030_01_01__00_00_00.csv", 10, ts(1), ts(2)),
        (12, 1, "r1/out_2011/GHG_emissions_separate_agricultural_landuse_2030_01_01__00_00_00.csv", 10, ts(1), ts(2)),
        (13, 1, "r1/out_2012/GHG_emissions_separate_agricultural_landuse_2030_01_01__00_10_00.csv", 10, ts(10), ts(11)),
        (14, 1, "r1/out_2012/GHG_emissions_separate_agricultural_landuse_2030_01_02__00_00_00.csv", 10, ts(900), ts(901)),
        (15, 1, "r1/out_2012/GHG_emissions_separate_no_ag_reduction_2030_01_01__00_00_00.csv", 10, ts(20), ts(21)),
        (16, 1, "r1/out_2013/begin_end_compare/crosstab-lumap_2030_01_01__00_00_00.csv", 10, ts(30), ts(31)),
        (21, 2, "r2/out_2011/quantity_comparison_2030_01_01__00_00_00.csv", 10, ts(1), ts(2)),
        (22, 2, "r2/out_2012/quantity_comparison_2030_01_01__00_00_00.csv", 10, ts(5), ts(6)),
        (23, 2, "r2/out_2011/water_demand_vs_limit_2030_01_01__00_00_00.csv", 10, ts(1), ts(2)),
    ]
    cells = []

    def matrix(fid, run, headers, rows):
        for r, (label, values) in enumerate(rows):
            for c, v in enumerate(values):
                cells.append((run, fid, r, c, label, headers[c], v))

    # Revenue: Cattle modified + natural roll up; Dairy sums to zero and is dropped.
    matrix(11, 1, [["dry", "Meat"], ["dry", "Milk"], ["irr", "Revenue"], ["SUM", "SUM"]], [
        ("Barley", [0.0, 0.0, 2e9, 2e9]),
        ("Cattle - modified land", [1e9, None, 0.0, 1e9]),
        ("Cattle - natural land", [5e8, 0.0, 0.0, 5e8]),
        ("Dairy - natural land", [0.0, 0.0, 0.0, 0.0]),
        ("SUM", [1.5e9, 0.0, 2e9, 3.5e9])])
    ghg_head = [["Ag", "dry", "TCO2E_A"], ["Ag", "irr", "TCO2E_B"], ["Ag", "dry", "TCO2E_X"],
                ["SUM", "SUM", "SUM"]]
    matrix(12, 1, ghg_head, [
        ("Barley", [2e6, 1e6, 0.0, 3e6]),
        ("Unallocated - natural land", [4e6, 0.0, 0.0, 4e6]),
        ("SUM", [6e6, 1e6, 0.0, None])])  # empty stored grand total
    matrix(13, 1, ghg_head, [("Barley", [9e6, 0.0, 0.0, 9e6]), ("SUM", [9e6, 0.0, 0.0, 9e6])])
    matrix(14, 1, ghg_head, [("Barley", [1e6, 0.0, 0.0, 1e6]),
                             ("Cattle - natural land", [0.0, 0.0, 1e6, 1e6]),
                             ("SUM", [1e6, 0.0, 1e6, 2e6])])
    matrix(15, 1, [["N", "dry", "TCO2E_B"], ["SUM", "SUM", "SUM"]],
           [("Mixed Plantings", [-3e6, -3e6]), ("Barley", [-1e6, -1e6]), ("SUM", [-4e6, -4e6])])
    matrix(16, 1, [["Barley"], ["Oats"], ["Total [km2]"]], [
        ("Barley", [6.0, 2.0, 8.0]), ("Oats", [0.0, 0.0, 0.0]), ("Total", [6.0, 2.0, 8.0])])
    quantity = [(21, 0, "barley", 1000.0, 1200.0, 0.0), (21, 1, "BARLEY", 3000.0, None, 0.0),
                (22, 0, "Barley", 1100.0, 1300.0, 0.0)]
    water_rows = [(23, 0, "North", "2,000.00", "1,500.00", "500", 75.0),
                  (23, 1, "South", "1,000", "n/a", "-200.00", 120.0),
                  (23, 2, "South", "1,000", "1,100", "-100.00", 110.0)]
    mk = spark.createDataFrame
    frames = {
        "land_uses": mk(land_uses, "land_use string, rollup_label string, land_category string, "
                                   "land_use_category string"),
        "emission_sources": mk(sources, "code string, source_name string"),
        "gas_shares": mk(shares, "source_name string, gas string, share double"),
        "report_pages": mk([("GHG", "emissions.html")], "keyword string, page string"),
        "model_runs": mk(runs, "run_id long, run_name string, scenario string, "
                               "started_at timestamp_ntz, ended_at timestamp_ntz, status string, "
                               "settings string"),
        "run_files": mk(f, "file_id long, run_id long, path string, size_bytes long, "
                           "modified_at timestamp_ntz, listed_at timestamp_ntz"),
        "matrix_cells": mk(cells, "run_id long, file_id long, row_no int, col_no int, "
                                  "row_label string, header array<string>, value double"),
        "quantity_rows": mk(quantity, "file_id long, line_no int, commodity string, "
                                      "prod_base_year_tonnes_kl double, "
                                      "prod_targ_year_tonnes_kl double, prop_diff_pct double"),
        "water_rows": mk(water_rows, "file_id long, row_index int, region_name string, "
                                     "water_use_limit_ml string, tot_water_req_ml string, "
                                     "abs_diff_ml string, proportion_pct double"),
    }
    return Tables(spark, None, frames)


def rows(df, *cols):
    got = [tuple(r[c] for c in cols) for r in df.collect()]
    return sorted(got, key=lambda t: tuple((0, 0) if v is None else (1, v) for v in t))


def test_sector_totals_and_net(spark, tables):
    st = rows(emissions.sector_totals(spark, tables), "year", "sector", "mt")
    assert st == [(2011, "Agricultural Landuse", None),
                  (2012, "Agricultural Landuse", 2.0),
                  (2012, "Non-Agricultural Landuse", -4.0)]
    net = rows(emissions.net_emissions(spark, tables), "year", "net_mt", "cum_mt")
    assert net == [(2011, 0.0, 0.0), (2012, -2.0, -2.0)]


def test_emission_facts_allocation(spark, tables):
    got = rows(emissions.emission_facts(spark, tables), "year", "sector", "land_use",
               "irrigation", "source", "gas", "mt")
    assert got == [
        (2011, "Agricultural Landuse", "Barley", "dry", "Source A", "CH4", 1.0),
        (2011, "Agricultural Landuse", "Barley", "dry", "Source A", "N2O", 1.0),
        (2011, "Agricultural Landuse", "Barley", "dry", "TCO2E_X", "CO2", 0.0),
        (2011, "Agricultural Landuse", "Barley", "irr", "Source B", "CO2", 1.0),
        (2012, "Agricultural Landuse", "Barley", "dry", "Source A", "CH4", 0.5),
        (2012, "Agricultural Landuse", "Barley", "dry", "Source A", "N2O", 0.5),
        (2012, "Agricultural Landuse", "Barley", "dry", "TCO2E_X", "CO2", 0.0),
        (2012, "Agricultural Landuse", "Barley", "irr", "Source B", "CO2", 0.0),
        (2012, "Agricultural Landuse", "Cattle", "dry", "Source A", "CH4", 0.0),
        (2012, "Agricultural Landuse", "Cattle", "dry", "Source A", "N2O", 0.0),
        (2012, "Agricultural Landuse", "Cattle", "dry", "TCO2E_X", "CO2", 1.0),
        (2012, "Agricultural Landuse", "Cattle", "irr", "Source B", "CO2", 0.0),
        (2012, "Non-Agricultural Landuse", "Mixed Plantings", "dry", "Source B", "CO2", -3.0),
    ]
