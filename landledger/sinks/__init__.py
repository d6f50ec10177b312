"""Writers for report outputs: per-run wide CSVs, JSON documents and HTML tables.

Each run's outputs go to their own ``run_id=<id>`` folder and are overwritten
per run (dynamic partition overwrite), so rewriting some runs leaves the
others' outputs intact. A run's report is a small aggregate (one row per
year), so it is written by one task; the files are produced by Spark's text
writer, never on the driver.
"""
