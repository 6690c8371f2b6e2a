"""Order-free comparison of a Spark result with the same result from DuckDB."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

TABLES = ("train_reviews", "val_reviews", "rating_uploads", "user_profiles",
          "business_profiles", "business_photos")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def _norm(value, places: int):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, places)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v, places)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        if value and isinstance(value[0], tuple) and len(value[0]) == 2 and not isinstance(value, tuple):
            return tuple(sorted((k, _norm(v, places)) for k, v in value))
        return tuple(_norm(v, places) for v in value)
    if hasattr(value, "asDict"):
        return tuple(_norm(v, places) for v in value)
    if hasattr(value, "tzinfo") and value.tzinfo is not None:
        return value.replace(tzinfo=None)
    return value


def spark_rows(df, places: int = 9) -> Counter:
    return Counter(tuple(_norm(v, places) for v in row) for row in df.collect())


def duck_rows(con, sql: str, places: int = 9) -> tuple[list[str], Counter]:
    rel = con.sql(sql)
    cols = rel.columns
    return cols, Counter(tuple(_norm(v, places) for v in row) for row in rel.fetchall())


def assert_same(df, con, sql: str, places: int = 9) -> None:
    cols, expected = duck_rows(con, sql, places)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    got = spark_rows(df, places)
    missing = expected - got
    extra = got - expected
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}")
