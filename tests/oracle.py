"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = [
    "source1_craft_market_wide", "source2_masters_products", "source2_orders_customers", "source3_orders",
    "source3_craftsmans", "source3_customers", "external_products_orders", "external_customers",
    "d_craftsman", "d_product", "d_customer", "f_order", "load_quarantine",
]


def duck(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, Decimal):
        return Decimal(v).normalize()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of_spark(df):
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


def rows_of_duck(con, sql: str):
    return Counter(tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall())


def assert_same(df, con, sql: str, limit: int = 5):
    got, want = rows_of_spark(df), rows_of_duck(con, sql)
    extra = got - want
    missing = want - got
    assert not extra and not missing, (
        f"spark rows={sum(got.values())} oracle rows={sum(want.values())}\n"
        f"only in spark: {list(extra.items())[:limit]}\nonly in oracle: {list(missing.items())[:limit]}"
    )
