"""Compare a Spark DataFrame with the rows DuckDB returns for reference SQL.

The SQL runs over the same Parquet tables, registered as views under their
table names. Rows are compared as multisets (order-insensitive), with column
names checked and floating values compared to 9 significant digits.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLE_NAMES = (
    "meals", "delivery_orders", "meal_stock", "diner_menu", "diner_members", "diner_sales",
    "pizza_orders", "runner_orders", "baby_names", "game_countries", "athletes",
    "game_results", "customer", "nation", "region", "part", "orders", "lineitem", "supplier",
    "documents",
)


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    for name in TABLE_NAMES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return ("null",)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, (int, decimal.Decimal)) and not isinstance(v, bool):
        d = decimal.Decimal(v)
        if d == d.to_integral_value():
            return ("n", int(d))
        return ("n", float(d))
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        if v == int(v) and abs(v) < 1e15:
            return ("n", int(v))
        return ("n", float(f"{v:.9g}"))
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None))
    if isinstance(v, dt.date):
        return ("d", v)
    if isinstance(v, (list, tuple)):
        return ("a", tuple(_norm(x) for x in v))
    return ("s", str(v))


def normalise(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def compare(df, folder: str, sql: str):
    """Return None when equal, else a short description of the difference."""
    cols, expected = duckdb_rows(folder, sql)
    got = [tuple(r) for r in df.collect()]
    if list(df.columns) != cols:
        return f"columns differ: spark {df.columns} vs sql {cols}"
    a, b = normalise(got), normalise(expected)
    if a == b:
        return None
    sa, sb = set(a), set(b)
    return (f"rows differ: spark {len(a)} vs sql {len(b)}; only spark {sorted(sa - sb, key=repr)[:3]}; "
            f"only sql {sorted(sb - sa, key=repr)[:3]}")
