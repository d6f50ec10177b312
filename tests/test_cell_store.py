"""The shape index and the cell store: what they hold, and what growth, repeats and stops do to them."""

import re

import pytest
from pyspark.sql import functions as F
from landledger.plans.catalog import catalog_frame, superseded
from landledger.sources import shapes
from landledger.sources.tables import Tables


def rows(df):
    return sorted(map(str, df.collect()))


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def listing(spark, sf001):
    return spark.read.parquet(f"{sf001}/run_files.parquet")


def bundle(spark, folder, listing):
    return Tables(spark, folder, frames={"run_files": listing})


@pytest.fixture(scope="module")
def early(spark, sf001, listing):
    """The listing before restarted runs had written their files again, and without one run."""
    again = superseded(bundle(spark, sf001, listing)).select(F.col("superseded_by").alias("file_id"))
    return listing.join(again, "file_id", "left_anti").where("run_id != 8")


def test_index_reads_only_new_data_files(spark, sf001, tmp_path, monkeypatch):
    cells = spark.read.parquet(f"{sf001}/matrix_cells.parquet").select("file_id", "row_no", "col_no").where("file_id % 5 = 0")
    table = str(tmp_path / "cells")
    # Two data files, cut so that files have cells in both.
    for low, high in ((0, 4), (4, 1 << 30)):
        cells.where(F.col("row_no").between(low, high - 1)).coalesce(1).write.mode("append").parquet(table)
        read = []
        monkeypatch.setattr(shapes, "file_shape", lambda df, *keys, real=shapes.file_shape: (read.append((df, keys)), real(df, *keys))[1])
        found = shapes.stored_shapes(spark, table)
        monkeypatch.undo()
        assert rows(found) == rows(shapes.file_shape(spark.read.parquet(table)))
        [scan] = [df for df, keys in read if keys]
        assert len(scan.inputFiles()) == 1
    # Without a change, nothing is read again.
    monkeypatch.setattr(shapes, "_extend", None)
    assert rows(shapes.stored_shapes(spark, table)) == rows(found)
