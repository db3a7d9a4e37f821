"""Compare a Spark result with a DuckDB answer as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame


def duckdb_connection(table_dir: str) -> duckdb.DuckDBPyConnection:
    """In-process DuckDB with every Parquet table of ``table_dir`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in sorted(os.listdir(table_dir)):
        if name.endswith(".parquet"):
            view = name[: -len(".parquet")]
            con.execute(f"CREATE VIEW {view} AS SELECT * FROM read_parquet('{table_dir}/{name}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, digits)
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple((k, _norm(x, digits)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return tuple((k, _norm(x, digits)) for k, x in v.asDict().items())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def normalise_rows(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def spark_rows(df: DataFrame):
    return [tuple(r) for r in df.collect()]


def duckdb_rows(con, sql: str):
    return con.execute(sql).fetchall()


def diff(spark_result: DataFrame, con, sql: str, digits: int = 6, show: int = 5):
    """``(ok, message)``: whether both sides hold the same multiset of rows."""
    a = normalise_rows(spark_rows(spark_result), digits)
    b = normalise_rows(duckdb_rows(con, sql), digits)
    if a == b:
        return True, f"{sum(a.values())} rows match"
    only_a = list((a - b).elements())[:show]
    only_b = list((b - a).elements())[:show]
    return False, (f"spark {sum(a.values())} rows, duckdb {sum(b.values())} rows; "
                   f"only spark: {only_a}; only duckdb: {only_b}")
