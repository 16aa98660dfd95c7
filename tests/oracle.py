"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["user_behavior", "access_lines", "ad_clicks", "logins", "market_events", "log_lines"]


def duck(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, float):
        return round(v, 9) if not math.isnan(v) else "nan"
    return v


def rows_of(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def canon(rows, cols, order):
    idx = [cols.index(c) for c in order]
    return sorted((tuple(_norm(r[i]) for i in idx) for r in rows), key=repr)


def assert_same(df, folder: str, sql: str):
    scols, srows = rows_of(df)
    dcols, drows = duck(folder, sql)
    assert set(scols) == set(dcols), (scols, dcols)
    a, b = canon(srows, scols, scols), canon(drows, dcols, scols)
    assert len(a) == len(b), (len(a), len(b))
    if a != b:
        diff = [x for x in a if x not in set(b)][:5]
        raise AssertionError(f"{len(a)} rows differ, e.g. spark-only {diff}")
