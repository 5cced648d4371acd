"""Run a query in Spark and its SQL statement in DuckDB, and compare the rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ["products", "stock_levels", "shop_customers", "shop_orders", "order_lines", "personnel",
          "salary_sheet", "raise_sheet", "punches", "roster_lines", "share_files", "order_refunds", "shift_plans", "sheet_files"]


def duck_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        return v
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, round(x, 6)) if isinstance(x, float) else (2, str(x))
                 for x in row)


def close(a, b, rel=1e-9, abs_=1e-6) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    return a == b


def compare_rows(spark_cols, spark_rows, duck_cols, duck_rows_, float_tol=1e-6):
    """Return None when the two row sets are equal as multisets, else a message."""
    if list(spark_cols) != list(duck_cols):
        return f"columns differ: spark={spark_cols} duck={duck_cols}"
    a = sorted((tuple(norm(x) for x in r) for r in spark_rows), key=_key)
    b = sorted((tuple(norm(x) for x in r) for r in duck_rows_), key=_key)
    if len(a) != len(b):
        ca, cb = Counter(map(_key, a)), Counter(map(_key, b))
        only_a = list((ca - cb).elements())[:5]
        only_b = list((cb - ca).elements())[:5]
        return f"row counts differ: spark={len(a)} duck={len(b)}; only spark {only_a}; only duck {only_b}"
    for ra, rb in zip(a, b):
        if len(ra) != len(rb) or not all(close(x, y, abs_=float_tol) for x, y in zip(ra, rb)):
            return f"row differs: spark={ra} duck={rb}"
    return None
