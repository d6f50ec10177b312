"""Incremental jobs over a listing that arrives in several parts, with a restart.

The listing is split in listed_at order into five files; the stream reads one
file per micro-batch. The job is stopped after three parts, resumed when the
rest has arrived, and run once more with nothing new. Each time, and at the
end, the stored table must equal the batch query over what has been listed.
"""

import os

import pyarrow.parquet as pq
import pytest

from landledger.plans import catalog, emissions
from landledger.sources.tables import TABLES
from landledger.streaming import jobs
from landledger.streaming.listing import listed_tables, merge_new_files
from tests.helpers import assert_same_rows, spark_rows

PARTS = 5


def _stage(src: str, dst: str, parts: int) -> None:
    """A source folder whose listing holds the first ``parts`` of the split listing."""
    listing = pq.read_table(os.path.join(src, "run_files.parquet")).sort_by("listed_at")
    n = listing.num_rows
    folder = os.path.join(dst, "run_files.parquet")
    os.makedirs(folder, exist_ok=True)
    for k in range(parts):
        chunk = listing.slice(k * n // PARTS, (k + 1) * n // PARTS - k * n // PARTS)
        path = os.path.join(folder, f"part-{k:03d}.parquet")
        if not os.path.exists(path):
            pq.write_table(chunk, path)
    for t in TABLES:
        if t != "run_files" and not os.path.exists(os.path.join(dst, f"{t}.parquet")):
            os.symlink(os.path.join(src, f"{t}.parquet"), os.path.join(dst, f"{t}.parquet"))


@pytest.mark.parametrize("job,batch", [
    (jobs.catalog_stream_ingest, catalog.catalog_run_files),
    (jobs.net_emissions_stream, emissions.net_emissions),
    (jobs.emission_facts_upsert, emissions.emission_facts),
])
def test_stream_matches_batch_across_restarts(spark, odd, tmp_path, job, batch):
    dst = str(tmp_path / "src")
    _stage(odd, dst, 3)
    first = job(spark, dst, files_per_batch=1)
    assert_same_rows(spark_rows(first), spark_rows(batch(spark, dst)))
    _stage(odd, dst, PARTS)
    resumed = job(spark, dst, files_per_batch=1)
    want = spark_rows(batch(spark, odd))
    assert_same_rows(spark_rows(resumed), want)
    again = job(spark, dst, files_per_batch=1)
    assert_same_rows(spark_rows(again), want)


def test_batch_reads_only_the_cells_of_its_runs(spark, odd):
    listing = spark.read.parquet(f"{odd}/run_files.parquet")
    cells = spark.read.parquet(f"{odd}/matrix_cells.parquet")
    ids = sorted(r.run_id for r in cells.select("run_id").distinct().collect())
    chosen = [ids[0], ids[2]]
    runs = listing.select("run_id").where(listing["run_id"].isin(chosen)).distinct()
    read = listed_tables(spark, odd, listing, runs).matrix_cells
    assert read.count() == cells.where(cells["run_id"].isin(chosen)).count() > 0
    assert "GreaterThanOrEqual(run_id" in read._jdf.queryExecution().executedPlan().toString()


def _many_runs(spark):
    """A made-up listing of 40 runs with two years each."""
    return spark.range(80).selectExpr(
        "id AS file_id", "id % 40 AS run_id",
        "concat('run', id % 40, '/out_', 2011 + id div 40, '/GHG_emissions_separate_no_ag_reduction.csv') AS path",
        "id AS size_bytes", "timestamp_ntz'2030-01-01' AS modified_at", "timestamp_ntz'2030-01-02' AS listed_at")


def _data_files(folder):
    return [f for _, _, files in os.walk(folder) for f in files if f.endswith(".parquet")]


def test_stored_listing_has_few_files_whatever_the_number_of_runs(spark, tmp_path):
    table, rows = str(tmp_path / "listed"), _many_runs(spark)
    merge_new_files(rows.where("file_id < 60"), table).unpersist()
    merge_new_files(rows, table).unpersist()
    stored = spark.read.parquet(table)
    assert sorted(r.file_id for r in stored.collect()) == list(range(80))
    assert len(_data_files(table)) <= 8
    assert stored.schema["run_id"].dataType.typeName() == "long"


def test_batch_builds_only_the_years_it_lists(spark, odd, tmp_path):
    rows, seen, state = _many_runs(spark), [], str(tmp_path)

    def build(t):
        seen.append(sorted(r.file_id for r in t.run_files.select("file_id").collect()))
        return t.run_files.selectExpr("run_id", "2011 AS year", "file_id")
    for epoch, batch in enumerate([rows.where("file_id < 40"), rows.where("file_id IN (41, 45)")]):
        jobs._replace_years(batch, epoch, state, odd, f"{state}/table", build)
    assert set(map(tuple, seen)) == {tuple(range(40)), (41, 45)}


def test_net_emissions_are_not_stored_run_by_run(spark, odd, tmp_path):
    dst = str(tmp_path / "src")
    _stage(odd, dst, PARTS)
    net = jobs.net_emissions_stream(spark, dst)
    assert net.select("run_id").distinct().count() > 4 >= len(net.inputFiles())
