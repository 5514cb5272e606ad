"""Helpers comparing a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

SOURCE_TABLES = [
    "company", "people", "funds", "funding_rounds", "investments", "ipos", "acquisition",
    "relationships", "milestones",
]


def data_dir(sf: str) -> str:
    """A table folder under $TEST_DATA_DIR (sf0.001, sf0.01, sf0.1 or odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck_rows(sql: str, sf_dir: str, tables=SOURCE_TABLES):
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalise(rows):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(df, sql: str, sf_dir: str, columns=None):
    """The Spark DataFrame holds exactly the rows of the DuckDB statement (as a multiset)."""
    cols, expected = duck_rows(sql, sf_dir)
    columns = columns or cols
    got = [tuple(r[c] for c in columns) for r in df.select(*columns).collect()]
    exp_idx = [cols.index(c) for c in columns]
    expected = [tuple(r[i] for i in exp_idx) for r in expected]
    g, e = normalise(got), normalise(expected)
    if g != e:
        gs, es = set(g), set(e)
        missing = [r for r in e if r not in gs][:5]
        extra = [r for r in g if r not in es][:5]
        raise AssertionError(
            f"rows differ: got {len(g)}, expected {len(e)}\nmissing: {missing}\nextra: {extra}"
        )
