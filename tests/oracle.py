"""Compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = ("payments", "model_scores", "payment_csv_lines")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if math.isinf(v):
            return v
        return float(f"{v:.{digits}g}")
    if isinstance(v, Decimal):
        return float(f"{float(v):.{digits}g}") if v.as_tuple().exponent < -6 else v.normalize()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def rows_equal(spark_rows, duck_rows, digits: int = 10):
    a = sorted((tuple(_norm(v, digits) for v in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(v, digits) for v in r) for r in duck_rows), key=_key)
    if len(a) != len(b):
        return False, f"row count {len(a)} != {len(b)}"
    for x, y in zip(a, b):
        if x != y:
            return False, f"first difference: spark={x} duckdb={y}"
    return True, ""


def compare(df, sql: str, data_dir: str, digits: int = 10):
    spark_rows = [tuple(r) for r in df.collect()]
    con = duck(data_dir)
    rel = con.execute(sql)
    duck_cols = [d[0] for d in rel.description]
    duck_rows = rel.fetchall()
    if [c.lower() for c in df.columns] != [c.lower() for c in duck_cols]:
        return False, f"columns {df.columns} != {duck_cols}"
    return rows_equal(spark_rows, duck_rows, digits)
