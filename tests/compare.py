"""Row-set comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter


def normalise(value, places: int = 6):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, places) + 0.0
    if isinstance(value, decimal.Decimal):
        return str(value.normalize()) if value != 0 else "0"
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, dict):
        return tuple(sorted((k, normalise(v, places)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v, places) for v in value)
    if hasattr(value, "asDict"):
        return tuple(normalise(v, places) for v in value)
    return value


def rows_of_spark(df, places: int = 6) -> Counter:
    return Counter(tuple(normalise(v, places) for v in row) for row in df.collect())


def rows_of_duckdb(con, sql: str, places: int = 6) -> Counter:
    return Counter(tuple(normalise(v, places) for v in row) for row in con.execute(sql).fetchall())


def diff(spark_rows: Counter, duck_rows: Counter, limit: int = 5) -> str:
    extra = list((spark_rows - duck_rows).elements())[:limit]
    missing = list((duck_rows - spark_rows).elements())[:limit]
    return f"only in Spark: {extra}\nonly in DuckDB: {missing}"


def duckdb_with_tables(tables_dir: str, names: list[str]):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in names:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con
