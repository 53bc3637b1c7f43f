"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["user_visit_action", "user_info", "product_info", "city_info", "task", "ad_click_log", "visit_log",
          "access_log", "item_log", "user_events", "word_feed", "web_messages", "documents", "embeddings", "labels",
          "orders", "customer", "nation"]


def duck(root: str, sql: str, columns: list[str]):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = f"{root}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    got_cols = rel.columns
    rows = rel.fetchall()
    idx = [got_cols.index(c) for c in columns]
    return [tuple(r[i] for i in idx) for r in rows]


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return ("f", float(f"{f:.9g}"))
    if isinstance(v, int):
        return ("f", float(v)) if abs(v) < 2 ** 53 else ("i", v)
    if isinstance(v, (list, tuple)):
        return ("l", tuple(norm(x) for x in v))
    if isinstance(v, dict):
        return ("m", tuple(sorted((k, norm(x)) for k, x in v.items())))
    if hasattr(v, "asDict"):
        return norm(v.asDict())
    return ("s", str(v))


def key(row):
    return tuple(repr(x) for x in row)


def rows_equal(spark_rows, duck_rows, rel_tol=1e-6):
    a = sorted((tuple(norm(x) for x in r) for r in spark_rows), key=key)
    b = sorted((tuple(norm(x) for x in r) for r in duck_rows), key=key)
    if len(a) != len(b):
        return False, f"row count {len(a)} != {len(b)}"
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if x == y:
                continue
            if isinstance(x, tuple) and isinstance(y, tuple) and x[0] == "f" and y[0] == "f" and math.isclose(
                    x[1], y[1], rel_tol=rel_tol, abs_tol=1e-9):
                continue
            return False, f"first difference: {ra} vs {rb}"
    return True, ""
