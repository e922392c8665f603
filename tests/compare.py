"""Compare a Spark DataFrame with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ["object_notices", "landed_objects", "subscription_rows", "analytics_records",
          "trigger_messages", "profile_snapshot", "stored_events", "events", "customer", "nation", "region"]


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, json_col: bool):
    if v is None:
        return None
    if json_col and isinstance(v, str):
        try:
            return json.dumps(json.loads(v), sort_keys=True)
        except ValueError:
            return v
    if isinstance(v, Decimal):
        return str(v.normalize()) if v != 0 else "0"
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (bytes, bytearray)):
        return bytes(v).hex()
    return v


def normalized_rows(rows, columns, json_columns=()):
    out = []
    for r in rows:
        out.append(tuple(_norm(r[i], c in json_columns) for i, c in enumerate(columns)))
    return Counter(out)


def spark_rows(df):
    return [tuple(r) for r in df.collect()], df.columns


def duck_rows(con, sql: str):
    rel = con.sql(sql)
    return rel.fetchall(), rel.columns


def diff(spark_df, con, sql: str, json_columns=(), ignore=()):
    """Return (missing_in_spark, extra_in_spark) multisets; both empty when equal."""
    s_rows, s_cols = spark_rows(spark_df)
    d_rows, d_cols = duck_rows(con, sql)
    assert list(s_cols) == list(d_cols), (s_cols, d_cols)
    keep = [i for i, c in enumerate(s_cols) if c not in ignore]
    cols = [s_cols[i] for i in keep]
    s = normalized_rows([[r[i] for i in keep] for r in s_rows], cols, json_columns)
    d = normalized_rows([[r[i] for i in keep] for r in d_rows], cols, json_columns)
    return d - s, s - d
