"""Compare a Spark result with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import os
from collections import Counter

import duckdb

LAKE_TABLES = (
    "customer_changes",
    "customer_changes_v2",
    "order_changes",
    "item_changes",
    "payment_changes",
    "shipping_changes",
    "topic_records",
    "schema_versions",
    "wide_orders",
)


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, decimal.Decimal):
        return ("dec", str(v.normalize()) if v == v else "nan")
    if isinstance(v, float):
        return ("f", round(v, 6))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("b", bytes(v))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("dec", str(decimal.Decimal(v).normalize()))
    return v


def duck_rows(sql: str, root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in LAKE_TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def normalized(rows):
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_matches(df, sql: str, root: str, check_columns: bool = True):
    cols, expected = duck_rows(sql, root)
    got = [tuple(r) for r in df.collect()]
    if check_columns:
        assert list(df.columns) == cols, f"columns differ: {df.columns} vs {cols}"
    g, e = normalized(got), normalized(expected)
    if g != e:
        missing = list((e - g).items())[:5]
        extra = list((g - e).items())[:5]
        raise AssertionError(f"{len(got)} rows vs {len(expected)} expected; missing {missing}; extra {extra}")
