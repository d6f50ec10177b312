"""Cross-tab shape validation on hand-made files (all made up for the test)."""

import glob
import os

from landledger.plans import checks
from landledger.session import job_folder
from landledger.sources.tables import Tables


def test_validation_reasons_and_quarantine(spark, tmp_path):
    cells = []

    def matrix(fid, path_rows, headers, skip=()):
        for r, (label, n) in enumerate(path_rows):
            for c in range(n):
                if (r, c) not in skip:
                    cells.append((1, fid, r, c, label if not callable(label) else label(c),
                                  headers(c), 1.0))

    rev = lambda c: ["dry", "Meat"] if c < 1 else ["SUM", "SUM"]
    matrix(1, [("A", 2), ("SUM", 2)], rev)                            # ok
    matrix(2, [("A", 2), ("SUM", 2)], rev, skip={(0, 0)})             # ragged
    matrix(3, [(lambda c: "A" if c == 0 else "B", 2), ("SUM", 2)], rev)  # mixed_row_label
    matrix(4, [("A", 2), ("SUM", 2)], lambda c: ["dry"] if c == 0 else ["SUM", "SUM"])
    matrix(5, [("A", 2), ("SUM", 2)], lambda c: ["Total [km2]"])      # header_depth (revenue)
    matrix(6, [("A", 2), ("Sum", 2)], rev)                            # no_margin_row
    matrix(7, [("A", 2), ("SUM", 2)], lambda c: ["dry", "Meat"])      # no_margin_column
    matrix(8, [("A (x)", 2), ("Total", 2)], lambda c: [f"h{c}"])      # switches: no total column
    files = [(i, 1, f"r/out_2011/revenue_agricultural_commodity_{i}.csv") for i in range(1, 8)]
    files.append((8, 1, "r/out_2011/switches-amstat-x.csv"))
    frames = {
        "matrix_cells": spark.createDataFrame(
            cells, "run_id long, file_id long, row_no int, col_no int, row_label string, "
                   "header array<string>, value double"),
        "run_files": spark.createDataFrame(
            [(f, r, p, 1, None, None) for f, r, p in files],
            "file_id long, run_id long, path string, size_bytes long, "
            "modified_at timestamp_ntz, listed_at timestamp_ntz"),
    }
    t = Tables(spark, str(tmp_path / "frames"), frames)
    got = {r.file_id: (r.status, r.reason) for r in checks.matrix_file_validation(spark, t).collect()}
    assert got == {1: ("ok", None), 2: ("quarantined", "ragged"),
                   3: ("quarantined", "mixed_row_label"), 4: ("quarantined", "mixed_header"),
                   5: ("quarantined", "header_depth"), 6: ("quarantined", "no_margin_row"),
                   7: ("quarantined", "no_margin_column"), 8: ("ok", None)}
    (out,) = glob.glob(f"{job_folder(spark, 'matrix_validation', str(tmp_path / 'frames')).removeprefix('file:')}/*")
    q = spark.read.parquet(f"{out}/quarantine")
    assert sorted(r.file_id for r in q.collect()) == [2, 3, 4, 5, 6, 7]
    log = "".join(open(f).read() for f in glob.glob(os.path.join(out, "rejects_log", "part-*")))
    assert "rejected file_id=2 reason=ragged path=r/out_2011/revenue_agricultural_commodity_2.csv" in log
    assert log.count("rejected") == 6
