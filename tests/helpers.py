"""Comparison of Spark results with DuckDB statements over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ["batch_sales", "api_responses", "upload_lines", "dim_products", "dim_customers", "dim_stores"]


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6) if v != v.to_integral_value() or abs(v) > 1e15 else int(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def assert_same_rows(spark_df, folder: str, sql: str, ordered: bool = False) -> int:
    """Spark result equals the DuckDB result as a multiset of rows (or as a
    sequence when ``ordered``); floats compare with a small tolerance."""
    cols = spark_df.columns
    got = [tuple(_norm(r[c]) for c in cols) for r in spark_df.collect()]
    dcols, drows = duckdb_rows(folder, sql)
    assert [c.lower() for c in dcols] == [c.lower() for c in cols], (dcols, cols)
    want = [tuple(_norm(v) for v in r) for r in drows]
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} from SQL"
    if not ordered:
        got = sorted(got, key=_key)
        want = sorted(want, key=_key)
    for i, (g, w) in enumerate(zip(got, want)):
        assert len(g) == len(w)
        for c, a, b in zip(cols, g, w):
            assert _close(a, b), f"row {i} column {c}: spark={a!r} sql={b!r}\n{g}\n{w}"
    return len(got)
