"""Compare a DataFrame with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = [
    "cdw_sapp_branch", "cdw_sapp_creditcard", "cdw_sapp_customer", "benefits_cost_sharing",
    "service_area", "insurance", "feed_lines", "feed_fetches", "plan_attributes",
    "cdw_sapp_customer_closure", "service_area_reload",
]


def connect(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def normalised(rows, ordered: bool = False) -> list:
    out = [tuple(norm(x) for x in r) for r in rows]
    return out if ordered else sorted(out, key=repr)


def sql_rows(base_dir: str, sql: str):
    res = connect(base_dir).execute(sql)
    return [d[0] for d in res.description], res.fetchall()


def assert_matches_sql(df, base_dir: str, sql: str, ordered: bool = False) -> None:
    cols, expected = sql_rows(base_dir, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    got = normalised([tuple(r) for r in df.collect()], ordered)
    want = normalised(expected, ordered)
    assert len(got) == len(want)
    assert got == want
