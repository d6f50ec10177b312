"""Command line: run the whole reporting job or one query.

    python -m landledger build  --tables DIR --out DIR
    python -m landledger build  --run-tree ROOT --lookups DIR --out DIR
    python -m landledger query  NAME --tables DIR --out DIR [--format parquet|csv]
    python -m landledger list

The session is taken from the environment (``spark-submit`` settings); when
none is configured, a local session is started.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from landledger.plans import (area, build, catalog, checks, emissions, ensemble, money,
                              production, refresh, transitions, water)
from landledger.sources import raw
from landledger.sources.tables import Tables
from landledger.streaming import jobs

MODULES = [catalog, production, money, area, transitions, emissions, water, ensemble, checks,
           build, refresh, jobs]


def available_queries() -> dict:
    """Every public query function ``(spark, source, ...)`` of the plan modules."""
    out = {}
    for mod in MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if (fn.__module__ == mod.__name__ and not name.startswith("_")
                    and params[:2] == ["spark", "source"]):
                out[name] = fn
    return out


def _session() -> SparkSession:
    active = SparkSession.getActiveSession()
    if active is not None:
        return active
    builder = (SparkSession.builder.appName("landledger")
               .config("spark.ui.showConsoleProgress", "false"))
    spark = builder.getOrCreate()
    if spark.sparkContext.master.startswith("local"):
        spark.conf.set("spark.sql.shuffle.partitions", str(spark.sparkContext.defaultParallelism))
    return spark


def _tables(spark: SparkSession, args) -> Tables:
    if args.run_tree:
        return raw.tables_from_run_tree(spark, args.run_tree, args.lookups)
    return Tables(spark, args.tables)


def main(argv=None) -> None:
    ap = argparse.ArgumentParser(prog="landledger")
    sub = ap.add_subparsers(dest="cmd", required=True)
    for cmd in ("build", "query"):
        p = sub.add_parser(cmd)
        if cmd == "query":
            p.add_argument("name")
            p.add_argument("--format", choices=["parquet", "csv"], default="parquet")
        src = p.add_mutually_exclusive_group(required=True)
        src.add_argument("--tables", help="folder of input tables as <name>.parquet")
        src.add_argument("--run-tree", help="root folder of run trees")
        p.add_argument("--lookups", help="folder of the lookup tables (with --run-tree)")
        p.add_argument("--out", required=True)
    sub.add_parser("list")
    args = ap.parse_args(argv)

    if args.cmd == "list":
        for name in sorted(available_queries()):
            print(name)
        return
    spark = _session()
    t = _tables(spark, args)
    if args.cmd == "build":
        manifest = build.report_build_all(spark, t, out_dir=args.out)
        manifest.write.mode("overwrite").parquet(f"{args.out}/_manifest_all")
        return
    df = available_queries()[args.name](spark, t)
    writer = df.write.mode("overwrite")
    if args.format == "csv":
        writer.option("header", True).csv(args.out)
    else:
        writer.parquet(args.out)
