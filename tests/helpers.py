"""Comparison of a Spark result with rows computed another way."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["land_uses", "emission_sources", "gas_shares", "report_pages", "model_runs",
          "run_files", "matrix_cells", "quantity_rows", "water_rows", "report_outputs"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def sql_rows(folder: str, sql: str, columns: list[str]) -> list[tuple]:
    con = duck(folder)
    rel = con.sql(sql)
    got = rel.columns
    assert got == columns, f"columns differ: {got} != {columns}"
    return [tuple(r) for r in rel.fetchall()]


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return ("nan",)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple((k, _norm(x)) for k, x in v.items())
    return v


def _key(row) -> tuple:
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((1, round(v, 6)))
        elif v is None:
            out.append((0, ""))
        else:
            out.append((2, repr(_norm(v))))
    return tuple(out)


def close(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if hasattr(a, "asDict") and isinstance(b, dict):
        a = a.asDict()
    if isinstance(a, (list, tuple)):
        return len(a) == len(b) and all(close(x, y, rel, abs_tol) for x, y in zip(a, b))
    if isinstance(a, dict):
        return a.keys() == b.keys() and all(close(a[k], b[k], rel, abs_tol) for k in a)
    return a == b


def assert_same_rows(got: list[tuple], want: list[tuple], key_len: int | None = None,
                     abs_tol: float = 1e-9):
    """Same multiset of rows, floats compared with a tolerance."""
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    k = key_len
    g = sorted(got, key=lambda r: _key(r[:k] if k else r))
    w = sorted(want, key=lambda r: _key(r[:k] if k else r))
    for a, b in zip(g, w):
        assert len(a) == len(b)
        assert all(close(x, y, abs_tol=abs_tol) for x, y in zip(a, b)), \
            f"row differs:\n {a}\n {b}"
