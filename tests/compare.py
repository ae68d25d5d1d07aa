"""Helpers to compare Spark results with DuckDB results as multisets of rows."""

import datetime as dt
import math

import duckdb

TABLES = ["feed_pages", "paper_records", "repo_records", "doc_snapshots"]


def norm(v):
    if v is None:
        return None
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    return v


def key(row):
    return repr(row)


def canon(rows):
    return sorted((tuple(norm(x) for x in r) for r in rows), key=key)


def duck(base_dir: str):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con


def duck_rows(base_dir: str, sql: str):
    return duck(base_dir).sql(sql).fetchall()


def first_diff(a, b, limit=3):
    sa, sb = set(map(key, a)), set(map(key, b))
    only_a = [r for r in a if key(r) not in sb][:limit]
    only_b = [r for r in b if key(r) not in sa][:limit]
    return only_a, only_b
