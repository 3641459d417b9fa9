"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

SOURCE_TABLES = ("event_messages", "bronze_events", "silver_events", "app_users", "app_products",
                 "incoming_users", "incoming_products", "gold_facts_events", "gold_facts_purchases", "gold_facts_user_sessions")


def duckdb_over(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each source table of ``root`` registered as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SOURCE_TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _canon(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v != 0 else decimal.Decimal(0)
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return round(v.timestamp() * 1_000_000)
    return v


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    cols = [F.unix_micros(f.name).alias(f.name) if isinstance(f.dataType, TimestampType) else F.col(f"`{f.name}`")
            for f in df.schema.fields]
    rows = df.select(*cols).collect()
    return df.columns, [tuple(_canon(v) for v in r) for r in rows]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    names = rel.columns
    types = [str(t) for t in rel.types]
    rows = rel.fetchall()
    out = []
    for r in rows:
        vals = []
        for v, t in zip(r, types):
            if isinstance(v, dt.datetime) and t.startswith("TIMESTAMP WITH"):
                vals.append(round(v.timestamp() * 1_000_000))
            else:
                vals.append(_canon(v))
        out.append(tuple(vals))
    return names, out


def assert_same(df: DataFrame, con, sql: str, label: str = "") -> int:
    """Assert equal column names and equal row multisets; returns the row count."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(con, sql)
    assert s_cols == d_cols, f"{label}: columns differ\n spark {s_cols}\n duck  {d_cols}"
    sc, dc = Counter(s_rows), Counter(d_rows)
    if sc != dc:
        only_s = list((sc - dc).elements())[:5]
        only_d = list((dc - sc).elements())[:5]
        raise AssertionError(f"{label}: {len(s_rows)} vs {len(d_rows)} rows\n spark only {only_s}\n duck only  {only_d}")
    return len(s_rows)
