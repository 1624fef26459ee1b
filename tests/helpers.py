"""Comparison helpers: Spark rows against DuckDB rows."""

from __future__ import annotations

import glob
import math
import os
from decimal import Decimal

import duckdb


def duckdb_rows(sf_dir: str, sql: str):
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(sf_dir, "*.parquet"))):
        name = os.path.basename(path).removesuffix(".parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", float(f"{v:.9g}"))
    if isinstance(v, Decimal):
        return ("d", v.normalize() if v == v else v)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("i", v)
    if v is None:
        return ("null",)
    return ("v", v)


def _key(row):
    return tuple((0,) if x == ("null",) else (1, repr(x)) for x in row)


def normalized(rows):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=_key)


def assert_same_rows(spark_df, sf_dir: str, sql: str, ordered: bool = False):
    got_rows = [tuple(r) for r in spark_df.collect()]
    cols, want_rows = duckdb_rows(sf_dir, sql)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    if ordered:
        g = [tuple(_norm(v) for v in r) for r in got_rows]
        w = [tuple(_norm(v) for v in r) for r in want_rows]
    else:
        g, w = normalized(got_rows), normalized(want_rows)
    assert len(g) == len(w), (len(g), len(w))
    for a, b in zip(g, w):
        assert a == b, (a, b)
