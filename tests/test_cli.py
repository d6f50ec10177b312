"""The command line lists queries and writes a query's result."""

import csv
import glob
import os

from landledger.cli import main


def test_query_to_csv(spark, sf001, tmp_path):
    out = str(tmp_path / "net")
    main(["query", "net_emissions", "--tables", sf001, "--out", out, "--format", "csv"])
    rows = []
    for f in sorted(glob.glob(os.path.join(out, "part-*.csv"))):
        with open(f) as fh:
            rows += list(csv.DictReader(fh))
    assert rows and set(rows[0]) == {"run_id", "year", "net_mt", "cum_mt"}
