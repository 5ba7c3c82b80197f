"""Helpers to compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = ("dim_customers", "dim_products", "fact_orders", "sales_export", "dashboard_snapshots")


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v, rel_tol: float):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) if rel_tol else v
    if isinstance(v, Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, rel_tol) for x in v)
    if isinstance(v, dict):
        return tuple((k, _norm(x, rel_tol)) for k, x in v.items())
    return v


def _row_key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def _close(a, b, rel_tol: float) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if a == "nan" or b == "nan":
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel_tol, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel_tol) for x, y in zip(a, b))
    return a == b


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    return df.columns, [tuple(_to_py(v) for v in r) for r in rows]


def _to_py(v):
    from pyspark.sql import Row
    if isinstance(v, Row):
        return {k: _to_py(x) for k, x in v.asDict().items()}
    if isinstance(v, list):
        return [_to_py(x) for x in v]
    return v


def assert_same_rows(spark_result, duck_result, rel_tol: float = 1e-9, ordered: bool = False):
    s_cols, s_rows = spark_result
    d_cols, d_rows = duck_result
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    s_rows = [tuple(_norm(v, rel_tol) for v in r) for r in s_rows]
    d_rows = [tuple(_norm(v, rel_tol) for v in r) for r in d_rows]
    assert len(s_rows) == len(d_rows), f"row counts differ: {len(s_rows)} vs {len(d_rows)}"
    if not ordered:
        s_rows = sorted(s_rows, key=_row_key)
        d_rows = sorted(d_rows, key=_row_key)
    for i, (a, b) in enumerate(zip(s_rows, d_rows)):
        assert len(a) == len(b) and all(_close(x, y, rel_tol) for x, y in zip(a, b)), \
            f"row {i} differs:\n spark  {a}\n duckdb {b}"
