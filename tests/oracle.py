"""Compare a Spark result with the same question asked of DuckDB.

Both sides are normalised to plain Python values (decimals and floats to
rounded floats, timestamps without zone) and compared as multisets.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("sales_geo", "sales_flat", "sales_landing", "load_batches", "alert_rules",
          "chart_specs")


def duck(root: str, tables=TABLES):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in tables:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (decimal.Decimal, float)):
        return round(float(v), digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def rows_of_spark(df, columns=None, digits=6):
    columns = columns or df.columns
    return sorted((tuple(_norm(r[c], digits) for c in columns) for r in df.select(*columns).collect()),
                  key=_key)


def rows_of_duck(con, sql, columns=None, digits=6):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    data = cur.fetchall()
    idx = [names.index(c) for c in (columns or names)]
    return sorted((tuple(_norm(r[i], digits) for i in idx) for r in data), key=_key)


def _close(a, b, rel):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same(spark_rows, duck_rows, rel=1e-9):
    assert len(spark_rows) == len(duck_rows), f"{len(spark_rows)} rows vs {len(duck_rows)} expected"
    for i, (a, b) in enumerate(zip(spark_rows, duck_rows)):
        assert len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b)), \
            f"row {i} differs: {a} vs {b}"


def check(df, root, sql, columns=None, rel=1e-9, digits=6):
    columns = columns or df.columns
    con = duck(root)
    assert_same(rows_of_spark(df, columns, digits), rows_of_duck(con, sql, columns, digits), rel)
