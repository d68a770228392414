"""Helpers to compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

PROJECT_TABLES = ("markets", "products", "keyword_replies", "catalog_snapshots", "interest_scores",
                  "provider_calls", "trend_files")


def duckdb_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in PROJECT_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalized(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def spark_rows(df, columns):
    return [tuple(r[c] for c in columns) for r in df.select(*columns).collect()]


def duck_rows(con, sql, columns):
    rel = con.sql(sql)
    got = rel.columns
    missing = [c for c in columns if c not in got]
    if missing:
        raise AssertionError(f"oracle lacks columns {missing}")
    return con.sql(f"SELECT {', '.join(chr(34) + c + chr(34) for c in columns)} FROM ({sql})").fetchall()


def diff(spark_df, con, sql, limit=5):
    columns = spark_df.columns
    a = normalized(spark_rows(spark_df, columns))
    b = normalized(duck_rows(con, sql, columns))
    if a == b:
        return None
    from collections import Counter
    ca, cb = Counter(a), Counter(b)
    only_spark = list((ca - cb).elements())[:limit]
    only_duck = list((cb - ca).elements())[:limit]
    return f"spark={len(a)} duckdb={len(b)} only_spark={only_spark} only_duckdb={only_duck}"
