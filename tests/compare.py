"""Compare a Spark DataFrame with the rows of a DuckDB query, as multisets of rows."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

TABLES = ("till_lines", "reviews", "products", "watch_sets")


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(sf_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return ("f", round(v, 9) if math.isfinite(v) else v)
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if hasattr(v, "asDict"):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, datetime.datetime):
        return ("t", v.replace(tzinfo=None).isoformat())
    if isinstance(v, datetime.date):
        return ("d", v.isoformat())
    if v is not None and type(v).__name__ == "Decimal":
        return ("f", round(float(v), 9))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("f", float(v))
    return ("s", v)


def rows_key(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def compare(df, con, sql: str, rel: float = 1e-9):
    """Return (ok, message) comparing the DataFrame with the SQL result, columns by name."""
    cols = df.columns
    spark_rows = [tuple(r[c] for c in cols) for r in df.collect()]
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    duck_rows = res.fetchall()
    missing = [c for c in cols if c not in names]
    if missing:
        return False, f"columns {missing} not in SQL result {names}"
    idx = [names.index(c) for c in cols]
    duck_rows = [tuple(r[i] for i in idx) for r in duck_rows]
    a, b = rows_key(spark_rows), rows_key(duck_rows)
    if len(a) != len(b):
        return False, f"row count {len(a)} != {len(b)}"
    for x, y in zip(a, b):
        if x != y:
            if _close(x, y, rel):
                continue
            return False, f"first difference: spark {x} vs sql {y}"
    return True, f"{len(a)} rows"


def _close(x, y, rel):
    if len(x) != len(y):
        return False
    for u, v in zip(x, y):
        if u == v:
            continue
        if u[0] == "f" and v[0] == "f" and math.isclose(u[1], v[1], rel_tol=rel, abs_tol=1e-12):
            continue
        return False
    return True
