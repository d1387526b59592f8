"""Comparison helpers for the tests."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
import pandas as pd

LANDED = [
    "countries", "markets", "price_pages", "indicator_pages", "catalog_docs",
    "price_csv_rows", "request_counters", "latency_buckets",
]


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    """Run DuckDB SQL over the landed tables of ``data_dir`` registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in LANDED:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v, places):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, pd.Timestamp):
        v = (v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v).to_pydatetime()
    if isinstance(v, dt.datetime):
        v = v.replace(tzinfo=None)
        return v.date() if v.time() == dt.time(0) else v
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        return float(v)
    return v


def rows(df: pd.DataFrame, cols: list[str], places: int = 6) -> list[tuple]:
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(v, places) for v in rec))
    def key(r):
        return tuple((x is None, f"{x:.{places}f}" if isinstance(x, float) else str(x)) for x in r)

    return sorted(out, key=key)


def spark_rows(sdf, cols: list[str], places: int = 6) -> list[tuple]:
    pdf = pd.DataFrame([r.asDict() for r in sdf.select(*cols).collect()], columns=cols)
    return rows(pdf, cols, places)


def assert_same(spark_df, duck_df: pd.DataFrame, cols: list[str], places: int = 6, tol_cols: dict | None = None):
    """Assert equal multisets of rows; ``tol_cols`` maps a column to an absolute tolerance."""
    tol_cols = tol_cols or {}
    a = spark_rows(spark_df, cols, places)
    b = rows(duck_df, cols, places)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs reference {len(b)}"
    bad = 0
    for x, y in zip(a, b):
        for c, u, v in zip(cols, x, y):
            if u == v:
                continue
            if isinstance(u, float) and isinstance(v, float) and math.isclose(u, v, rel_tol=1e-9, abs_tol=1e-9):
                continue
            t = tol_cols.get(c)
            if t is not None and u is not None and v is not None and abs(float(u) - float(v)) <= t:
                continue
            bad += 1
            if bad <= 5:
                print("mismatch", c, x, y)
            break
    assert bad == 0, f"{bad} rows differ"
