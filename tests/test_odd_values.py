"""Missing keys, empty headers and texts that only look like numbers."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from landledger.functions.text import parse_grouped_number
from landledger.plans import catalog, emissions
from landledger.sources.tables import TABLES, Tables
from landledger.streaming import jobs
from tests.helpers import assert_same_rows, spark_rows


def test_only_numbers_are_parsed(spark):
    texts = {"1,234.50": 1234.5, "-3": -3.0, " 7. ": 7.0, ".5": 0.5, "1e3": 1000.0,
             "NaN": None, "nan": None, "Infinity": None, "12d": None, "": None, "-": None, None: None}
    rows = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "k int, t string")
    got = rows.select("k", parse_grouped_number(F.col("t")).alias("v")).orderBy("k").collect()
    assert [r.v for r in got] == list(texts.values())


def test_settings_without_a_key_are_null(spark):
    runs = spark.createDataFrame([(1, "objective=maxprofit;ghg_target_mt=nan"), (2, ""), (3, None)],
                                 "run_id bigint, settings string")
    t = Tables(spark, None, frames={"model_runs": runs})
    got = {r.run_id: r for r in catalog.run_settings_parsed(spark, t).collect()}
    assert got[1].objective == "maxprofit" and got[1].ghg_target_mt is None and got[1].resfactor is None
    assert got[2].objective is None and got[3].objective is None


@pytest.mark.parametrize("job,batch", [
    (jobs.catalog_stream_ingest, catalog.catalog_run_files),
    (jobs.net_emissions_stream, emissions.net_emissions),
    (jobs.emission_facts_upsert, emissions.emission_facts),
])
def test_rewritten_single_file_listing_loses_no_rows(spark, odd, tmp_path, job, batch):
    listing = pq.read_table(os.path.join(odd, "run_files.parquet"))
    for t in TABLES:
        if t != "run_files":
            os.symlink(os.path.join(odd, f"{t}.parquet"), tmp_path / f"{t}.parquet")
    for rows in (listing.num_rows // 2, listing.num_rows):
        pq.write_table(listing.slice(0, rows), tmp_path / "run_files.parquet")
        spark.catalog.clearCache()
        assert_same_rows(spark_rows(job(spark, str(tmp_path))), spark_rows(batch(spark, str(tmp_path))))


def test_catalog_of_an_earlier_call_stays_readable(spark, odd):
    first = catalog.catalog_run_files(spark, odd)
    second = catalog.catalog_run_files(spark, odd)
    assert dict(first.dtypes)["run_id"] == "bigint"
    assert first.count() == second.count() == catalog.catalog(Tables.of(spark, odd)).count()
