"""Comparing a Spark result with expected rows, order-insensitively."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["landing_lines", "order_messages", "customer_updates", "products", "crm_scores",
          "predict_requests"]


def _canon(value):
    if value is None or value is pd.NaT or value is pd.NA:
        return None
    if isinstance(value, Decimal):
        value = float(value)
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return float(f"{value:.10g}")
    if isinstance(value, pd.Timestamp):
        if pd.isna(value):
            return None
        if value.tzinfo is not None:
            value = value.tz_convert("UTC").tz_localize(None)
        return value.to_pydatetime().isoformat()
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, np.generic):
        return _canon(value.item())
    if isinstance(value, (np.ndarray, list, tuple)):
        return tuple(_canon(v) for v in list(value))
    if value is pd.NaT:
        return None
    return value


def canonical_rows(frame: pd.DataFrame) -> list[tuple]:
    rows = [tuple(_canon(v) for v in row) for row in frame.itertuples(index=False, name=None)]
    return sorted(rows, key=repr)


def spark_rows(df) -> list[tuple]:
    return canonical_rows(df.toPandas())


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        path = os.path.join(data_dir, f"{table}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    result = con.sql(sql)
    columns = list(result.columns)
    rows = [tuple(_canon(v) for v in row) for row in result.fetchall()]
    return columns, sorted(rows, key=repr)


def assert_matches_sql(df, data_dir: str, sql: str) -> None:
    columns, expected = duckdb_rows(data_dir, sql)
    assert df.columns == columns, (df.columns, columns)
    actual = spark_rows(df)
    assert len(actual) == len(expected), (len(actual), len(expected))
    for got, want in zip(actual, expected):
        assert got == want, (got, want)
