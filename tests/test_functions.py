"""Path parsing and text helpers on hand-made rows, odd ones included.

The paths below are made up for the test.
"""

import pytest
from pyspark.sql import functions as F

from landledger.functions import paths, text

CASES = [
    # path, year, year_type, category, base_name, base_ext
    ("r/out_2011/quantity_comparison_2030_01_02__03_04_05.csv", 2011, "single_year", "quantity",
     "quantity_comparison", ".csv"),
    ("r/out_2050/begin_end_compare/crosstab-lumap_2030_01_02__03_04_05.csv", 2050,
     "begin_end_year", "cross_table", "crosstab-lumap", ".csv"),
    ("r/out_2011/ammap_2011.tiff", 2011, "single_year", "ammap", "ammap_2011", ".tiff"),
    ("r/out_2011/ag_X_mrj_2030_01_02__03_04_05.npy", 2011, "single_year", "dvar", "ag_X_mrj", ".npy"),
    ("r/out_2011/non_ag_X_rk.npy", 2011, "single_year", "dvar", "non_ag_X_rk", ".npy"),
    ("r/out_2011/Non-Agriculture Landuse_01_Mixed.tiff", 2011, "single_year", "lumap_separate",
     "Non-Agriculture Landuse_01_Mixed", ".tiff"),
    ("r/out_2011/Agriculture Landuse_1x.tiff", 2011, "single_year", None,
     "Agriculture Landuse_1x", ".tiff"),
    ("r/out_2011/lucc_separate/lumap_00_Barley.tiff", 2011, "single_year", "lumap_separate_lumap",
     "lumap_00_Barley", ".tiff"),
    ("r/out_2011/lucc_separate/nodigits.tiff", 2011, "single_year", None, "nodigits", ".tiff"),
    ("r/out_tmp/scratch.csv", None, "single_year", None, "scratch", ".csv"),
    ("r/out_2011/Switches-upper.csv", 2011, "single_year", None, "Switches-upper", ".csv"),
    ("r/out_2011/archive.tar.gz", 2011, "single_year", None, "archive.tar", ".gz"),
    ("r/out_2011/README", 2011, "single_year", None, "README", ""),
    ("r/out_20x1/out_2013/water_demand_vs_limit.csv", 2013, "single_year", "water",
     "water_demand_vs_limit", ".csv"),
    ("r/with blank/out_2012/GHG_emissions_2030_01_02__03_04_05.csv", 2012, "single_year", "GHG",
     "GHG_emissions", ".csv"),
]


def test_path_parsing(spark):
    df = spark.createDataFrame([(c[0],) for c in CASES], "path string")
    p = F.col("path")
    got = df.select("path", paths.year_of(p), paths.year_type_of(p), paths.category_of(p),
                    paths.base_name_of(p), paths.base_ext_of(p)).collect()
    assert [tuple(r) for r in got] == CASES


@pytest.mark.parametrize("raw,want", [
    ("apples", "Apples"), ("BEEF MEAT", "Beef meat"), ("wool", "Wool"), ("", ""),
    (" sheep", " sheep"), ("x", "X"), (None, None)])
def test_capitalize_first(spark, raw, want):
    df = spark.createDataFrame([(raw,)], "s string")
    assert df.select(text.capitalize_first(F.col("s"))).first()[0] == want


@pytest.mark.parametrize("raw,want", [
    ("1,234.50", 1234.5), ("2,000", 2000.0), ("500.00", 500.0), ("-1,200.00", -1200.0),
    ("n/a", None), (None, None), ("1e3", 1000.0)])
def test_parse_grouped_number(spark, raw, want):
    df = spark.createDataFrame([(raw,)], "s string")
    assert df.select(text.parse_grouped_number(F.col("s"))).first()[0] == want


@pytest.mark.parametrize("v,want", [
    (1234.5, "1,234"), (1235.5, "1,236"), (0.0, "0"), (2.5, "2"), (3.5, "4"),
    (-1234.5, "-1,234"), (1e7, "10,000,000")])
def test_whole_number_label(spark, v, want):
    df = spark.createDataFrame([(v,)], "v double")
    assert df.select(text.whole_number_label(F.col("v"))).first()[0] == want
