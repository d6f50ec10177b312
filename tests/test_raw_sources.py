"""Reading a run tree written by the test: listing, cross-tabs and flat files.

All file contents below are made up for the test; labels come from the
lookup tables so that roll-ups apply.
"""

import json
import os

import pytest
from pyspark.sql import functions as F

from landledger.plans import catalog, emissions
from landledger.sources import raw

TS = "_2030_01_02__03_04_05"

REVENUE = """,dry,dry,irr,SUM
,Meat,Revenue,Revenue,SUM
Barley,0,1e9,2e9,3e9
Cattle - modified land,3e9,0,0,3e9
Cattle - natural land,1e9,0,0,1e9
SUM,4e9,1e9,2e9,7e9
"""

COST = """,dry,irr,SUM
,Area cost,Area cost,SUM
Barley,5e8,0,5e8
Cattle - natural land,2e8,0,2e8
SUM,7e8,0,7e8
"""

LUMAP = """,Barley,Cattle - modified land,Oats,Total [km2]
Barley,6,2,0,8
Cattle - modified land,3,9,0,12
Oats,0,0,0,0
Total,9,11,0,20
"""

# As pandas writes a named index: a name line with no values after the header.
LUMAP_NAMED = """,Barley,Cattle - modified land,Oats,Total [km2]
From land use,,,,
Barley,6,2,0,8
Cattle - modified land,3,9,0,12
Oats,0,0,0,0
Total,9,11,0,20
"""

LMMAP = """,0,1,All\r
0,10,2,12\r
1,1,7,8\r
All,11,9,20\r
"""

SWITCHES = """,Area prior [ km2 ],Area after [ km2 ],Switches (%)
Barley (Feed Additive),0,5,
Berries (cane) (Feed Additive),1,2,100
Total,1,7,
"""

GHG_AG = """,Agricultural Landuse,Agricultural Landuse,Agricultural Landuse,SUM
,dry,dry,irr,SUM
,TCO2E_EXCRETA,TCO2E_RUMEN,TCO2E_SOIL_N2O,SUM
Barley,0,0,1e6,1e6
Cattle - natural land,2e6,4e6,0,6e6
Unallocated - natural land,0,0,5e5,5e5
SUM,2e6,4e6,1.5e6,7.5e6
"""

QUANTITY = """Commodity,"Prod_base_year (tonnes, KL)","Prod_targ_year (tonnes, KL)",Prop_diff (%)
barley,1000,1200,120
CATTLE meat,4000,3500,87.5
"""

WATER = """,REGION_NAME,WATER_USE_LIMIT_ML,TOT_WATER_REQ_ML,ABS_DIFF_ML,PROPORTION_%
0,North Basin,"2,000.00","1,500.00",500.00,75.0
1,South Coast (East),"1,000.00","1,200.00",-200.00,120.0
"""


def _write(root, rel, text):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as f:
        f.write(text)


@pytest.fixture(scope="module")
def tree(tmp_path_factory, sf001):
    root = str(tmp_path_factory.mktemp("runs"))
    for year in (2011, 2012):
        d = f"run a/out_{year}"
        _write(root, f"{d}/revenue_agricultural_commodity{TS}.csv", REVENUE)
        _write(root, f"{d}/cost_agricultural_commodity{TS}.csv", COST)
        _write(root, f"{d}/crosstab-lumap{TS}.csv", LUMAP if year == 2011 else LUMAP_NAMED)
        _write(root, f"{d}/crosstab-lmmap{TS}.csv", LMMAP)
        _write(root, f"{d}/switches-amstat-Feed Additive{TS}.csv", SWITCHES)
        _write(root, f"{d}/GHG_emissions_separate_agricultural_landuse{TS}.csv", GHG_AG)
        _write(root, f"{d}/quantity_comparison{TS}.csv", QUANTITY)
        _write(root, f"{d}/water_demand_vs_limit{TS}.csv", WATER)
        _write(root, f"{d}/lucc_separate/lumap_00_Barley.tiff", "x")
    _write(root, "run a/run.log", "log")
    _write(root, "run b/out_2011/quantity_comparison.csv", QUANTITY)
    return root


@pytest.fixture(scope="module")
def tables(spark, tree, sf001):
    return raw.tables_from_run_tree(spark, tree, sf001)


def test_listing(spark, tables):
    listing = tables.run_files
    assert listing.count() == 20
    cat = {r.path: r for r in catalog.catalog_frame(listing).collect()}
    r = cat[f"run a/out_2011/revenue_agricultural_commodity{TS}.csv"]
    assert (r.year, r.category, r.base_name, r.base_ext) == (
        2011, "revenue", "revenue_agricultural_commodity", ".csv")
    sep = cat["run a/out_2012/lucc_separate/lumap_00_Barley.tiff"]
    assert sep.category == "lumap_separate_lumap"
    assert "run a/run.log" not in cat


def test_cells_of_crosstabs(spark, tables):
    cells = tables.matrix_cells
    files = {r.path: r.file_id for r in tables.run_files.collect()}
    ghg = cells.filter(F.col("file_id") == files[
        f"run a/out_2011/GHG_emissions_separate_agricultural_landuse{TS}.csv"])
    assert ghg.count() == 16
    corner = ghg.filter((F.col("row_no") == 3) & (F.col("col_no") == 3)).first()
    assert corner.value == 7.5e6 and corner.header == ["SUM", "SUM", "SUM"]
    named = cells.filter(F.col("file_id") == files[f"run a/out_2012/crosstab-lumap{TS}.csv"])
    assert named.count() == 16
    assert {r.row_label for r in named.filter(F.col("row_no") == 0).collect()} == {"Barley"}
    lm = cells.filter(F.col("file_id") == files[f"run a/out_2011/crosstab-lmmap{TS}.csv"])
    assert sorted(r.value for r in lm.collect()) == sorted([10, 2, 12, 1, 7, 8, 11, 9, 20])
    sw = cells.filter(F.col("file_id") == files[
        f"run a/out_2011/switches-amstat-Feed Additive{TS}.csv"])
    assert sw.filter(F.col("value").isNull()).count() == 2


def test_page_data_blocks(spark, tmp_path, sf001):
    root = str(tmp_path / "runs")
    _write(root, "r1/DATA_REPORT/data/GHG_1_net.csv", "year,net\n2011,1.5\n")
    _write(root, "r1/DATA_REPORT/data/GHG_8_nested.json", "[]")
    _write(root, "r1/DATA_REPORT/data/area_5_begin_end.html", "<table></table>")
    _write(root, "r1/DATA_REPORT/data/water_1_pct.csv", "year,A\n2011,3\n")
    _write(root, "r1/out_2011/water_demand_vs_limit.csv", WATER)
    listing = raw.list_run_tree(spark, root)
    pages = spark.read.parquet(f"{sf001}/report_pages.parquet")
    got = {r.page: (json.loads(r.data_block), r.n_files)
           for r in raw.page_data_blocks(spark, root, listing, pages).collect()}
    assert got["emissions.html"] == ({"GHG_1_net_csv": "year,net\n2011,1.5\n",
                                      "GHG_8_nested_csv": "[]"}, 2)
    assert got["water.html"] == ({"water_1_pct_csv": "year,A\n2011,3\n"}, 1)
    assert "area.html" not in got


def test_odd_files_are_read_as_far_as_they_go(spark, tmp_path, sf001):
    root = str(tmp_path / "runs")
    d = "r/out_2011"
    _write(root, f"{d}/revenue_agricultural_commodity.csv",
           ',"dry,\nold",irr,SUM\r\n,Revenue,"Meat ""x""",SUM\r\n"Barley,\r\nwinter",NaN,12d,3\r\nOats,1\r\nRye,1,2,3,4,5\r\nSUM,1e3,,4\r\n')
    _write(root, f"{d}/quantity_comparison.csv",
           'Commodity,"Prod_base_year\n(tonnes)",Prod_targ_year,Prod_targ_year,Prop_diff\n"wheat,\nred",5,6,7,NaN\nrice,8\n\noats,1,2,3,4,5\n')
    _write(root, f"{d}/water_demand_vs_limit.csv", ',REGION_NAME,WATER_USE_LIMIT_ML,REGION_NAME\n0,"North,\nBasin","2,000.00",x\n1\n')
    t = raw.tables_from_run_tree(spark, root, sf001)
    cells = {(r.row_no, r.col_no): (r.row_label, r.header[0], r.header[1], r.value) for r in t.matrix_cells.collect()}
    assert cells == {
        (0, 0): ("Barley,\r\nwinter", "dry,\nold", "Revenue", None), (0, 1): ("Barley,\r\nwinter", "irr", 'Meat "x"', None),
        (0, 2): ("Barley,\r\nwinter", "SUM", "SUM", 3.0), (1, 0): ("Oats", "dry,\nold", "Revenue", 1.0),
        (2, 0): ("Rye", "dry,\nold", "Revenue", 1.0), (2, 1): ("Rye", "irr", 'Meat "x"', 2.0), (2, 2): ("Rye", "SUM", "SUM", 3.0),
        (3, 0): ("SUM", "dry,\nold", "Revenue", 1000.0), (3, 1): ("SUM", "irr", 'Meat "x"', None), (3, 2): ("SUM", "SUM", "SUM", 4.0)}
    assert sorted(tuple(r)[1:] for r in t.quantity_rows.collect()) == [
        (0, "wheat,\nred", 5.0, 6.0, None), (1, "rice", 8.0, None, None), (2, "oats", 1.0, 2.0, 4.0)]
    assert sorted(tuple(r)[1:4] for r in t.water_rows.collect()) == [(0, "North,\nBasin", "2,000.00"), (1, None, None)]
