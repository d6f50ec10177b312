"""The whole reporting job and the per-run writers."""

import csv
import glob
import io
import json
import os

from pyspark.sql import functions as F

from landledger.plans import build, catalog, emissions
from landledger.sinks import reports as sink
from landledger.sources.tables import Tables


def _read_run(folder, run_id):
    files = sorted(glob.glob(os.path.join(folder, f"run_id={run_id}", "part-*")))
    return "".join(open(f).read() for f in files)


def test_report_build_all(spark, odd, tmp_path):
    out = str(tmp_path / "reports")
    t = Tables(spark, odd)
    manifest = {(r.run_id, r.report): r.n_rows
                for r in build.report_build_all(spark, t, out_dir=out).collect()}
    runs = {r.run_id for r in spark.read.parquet(f"{odd}/model_runs.parquet").collect()}
    assert {run for run, _ in manifest} <= runs
    assert {rep for _, rep in manifest} == set(build.REPORTS)
    fresh = Tables(spark, odd)
    for name, (query, _) in build.REPORTS.items():
        counts = {r.run_id: r["count"] for r in query(spark, fresh).groupBy("run_id").count().collect()}
        for (run, rep), n in manifest.items():
            if rep == name:
                assert n == counts.get(run, 0), name

    run = next(iter(r for r, rep in manifest if rep == "emissions_by_sector" and manifest[(r, rep)]))
    rows = list(csv.reader(io.StringIO(_read_run(f"{out}/emissions_by_sector", run))))
    header, body = rows[0], rows[1:]
    assert header[0] == "year" and header[-1] == "Net emission"
    assert header[1:-1] == sorted(header[1:-1])
    years = [int(r[0]) for r in body]
    assert years == sorted(years)
    want = {(r.year, r.sector): r.mt for r in
            emissions.emissions_by_sector(spark, fresh).filter(F.col("run_id") == run).collect()}
    for r in body:
        for col, cell in zip(header[1:], r[1:]):
            if cell:
                assert abs(float(cell) - want[(int(r[0]), col)]) <= 1e-9 * max(1, abs(float(cell)))
            else:
                assert want.get((int(r[0]), col)) is None

    doc = json.loads(_read_run(f"{out}/emissions_nested", run))
    assert [d["name"] for d in doc] == sorted(d["name"] for d in doc)
    assert all([x["name"] for x in d["data"]] == sorted(x["name"] for x in d["data"]) for d in doc)
    gases = _read_run(f"{out}/emission_gas_share_change", run).splitlines()[0].split(",")
    assert gases[0] == "year" and gases[1:] == sorted(gases[1:]) != []
    assert os.path.isdir(f"{out}/water_duplicate_regions")
    html = _read_run(f"{out}/transition_area_heatmap", run)
    assert html.startswith("<table>") and html.rstrip().endswith("</table>")


def test_rewriting_one_run_keeps_others(spark, tmp_path):
    out = str(tmp_path / "wide")
    df = spark.createDataFrame(
        [(1, 2011, "a", 1.0), (1, 2011, "b", 2.0), (2, 2011, "a", 3.0), (2, 2012, "c,d", None)],
        "run_id long, year int, k string, v double")
    sink.write_wide_csv(df, out, ["year"], "k", "v")
    assert _read_run(out, 2).splitlines() == ["year,a,\"c,d\"", "2011,3.0,", "2012,,"]
    sink.write_wide_csv(df.filter("run_id = 1").withColumn("v", F.col("v") * 10), out,
                        ["year"], "k", "v")
    assert _read_run(out, 1).splitlines() == ["year,a,b", "2011,10.0,20.0"]
    assert _read_run(out, 2).splitlines() == ["year,a,\"c,d\"", "2011,3.0,", "2012,,"]


def test_emptied_reports_replace_old_ones(spark, tmp_path):
    rows = spark.createDataFrame([(1, 2011, "a", 1.0), (2, 2011, "a", 3.0), (3, 2011, "a", 4.0)],
                                 "run_id long, year int, k string, v double")
    runs = spark.createDataFrame([(1,), (2,)], "run_id long")
    wide, long = str(tmp_path / "wide"), str(tmp_path / "long")
    for df in (rows, rows.filter("run_id = 1")):
        sink.write_wide_csv(df, wide, ["year"], "k", "v", runs=runs)
        sink.write_long_csv(df, long, ["year", "v"], ["year"], runs)
    assert [_read_run(wide, x).splitlines() for x in (1, 2, 3)] == [["year,a", "2011,1.0"], ["year"], ["year,a", "2011,4.0"]]
    assert [_read_run(long, x).splitlines() for x in (1, 2, 3)] == [["year,v", "2011,1.0"], ["year,v"], ["year,v", "2011,4.0"]]
    nested = str(tmp_path / "nested")
    sink.write_nested_json(spark.createDataFrame([], "run_id long, source string, data array<string>"), nested, runs)
    assert json.loads(_read_run(nested, 2)) == []


def test_wide_report_refuses_repeated_keys(spark, tmp_path):
    import pytest
    df = spark.createDataFrame([(1, 2011, "a", 1.0), (1, 2011, "a", 2.0)],
                               "run_id long, year int, k string, v double")
    with pytest.raises(Exception, match="repeated k"):
        sink.write_wide_csv(df, str(tmp_path / "dup"), ["year"], "k", "v")


def test_shared_tables_have_no_folder_per_run(spark, odd, tmp_path):
    t = Tables(spark, odd)
    build.materialise_facts(t, str(tmp_path))
    assert not [d for _, folders, _ in os.walk(tmp_path) for d in folders if "run_id=" in d]
    assert catalog.catalog(t).count() == catalog.catalog(Tables(spark, odd)).count() > 0


def test_many_small_files_are_written_by_all_cores(spark, tmp_path):
    lines = spark.range(64).selectExpr("id AS run_id", "0 AS k", "concat('run ', id) AS value")
    sink.write_run_text(lines, str(tmp_path / "report"))
    files = list((tmp_path / "report").glob("run_id=*/part-*"))
    assert len(files) == 64
    assert len({f.name.split("-")[1] for f in files}) > spark.sparkContext.defaultParallelism / 2
