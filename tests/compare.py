"""Helpers that compare a Spark result with DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["observations", "payloads", "stations", "route_responses", "public_trips", "providers",
          "zones", "stops", "pois", "road_nodes", "road_edges"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(root, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _coarse(v):
    if isinstance(v, float):
        return round(v, 3)
    if isinstance(v, tuple):
        return tuple(_coarse(x) for x in v)
    return v


def _close(a, b, rel, abs_tol):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def rows_of(records, columns):
    rows = [tuple(_norm(r[c]) for c in columns) for r in records]
    return sorted(rows, key=lambda r: repr(_coarse(r)))


def assert_rows_close(got, want, rel=1e-9, abs_tol=1e-6):
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    bad = [(a, b) for a, b in zip(got, want) if not _close(a, b, rel, abs_tol)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"


def duck_rows(con, sql, columns):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    return rows_of([dict(zip(names, r)) for r in res.fetchall()], columns)


def spark_rows(df, columns):
    return rows_of([r.asDict(recursive=True) for r in df.select(*columns).collect()], columns)


def assert_same(spark_df, con, sql: str, columns: list[str] | None = None, rel=1e-9, abs_tol=1e-6):
    """Multiset equality of rows, floats within a tolerance."""
    cols = columns or spark_df.columns
    assert_rows_close(spark_rows(spark_df, cols), duck_rows(con, sql, cols), rel, abs_tol)
