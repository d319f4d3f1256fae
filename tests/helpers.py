"""Comparison helpers for tests."""

from __future__ import annotations

import datetime
import decimal
import math
from collections import Counter

import duckdb
import pandas as pd

TABLES = [
    "process_calendar", "product_map", "finance_loans", "card_accounts",
    "instalment_loans", "delinquency_history",
]


def cell(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (pd.Timestamp, datetime.datetime)):
        return v.date().isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if isinstance(v, bool) or type(v).__name__ == "bool_":
        return str(bool(v))
    if isinstance(v, (int, float, decimal.Decimal)) or type(v).__module__ == "numpy":
        return repr(round(float(v), 6))
    return str(v)


def rows(df: pd.DataFrame) -> list[tuple]:
    out = [tuple(cell(v) for v in r) for r in df.astype(object).values.tolist()]
    return sorted(out, key=lambda r: tuple("" if x is None else x for x in r))


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def assert_same(spark_df, expected: pd.DataFrame) -> None:
    got = spark_df.toPandas()
    expected = expected[list(got.columns)]
    a, b = rows(got), rows(expected)
    if a != b:
        ca, cb = Counter(a), Counter(b)
        missing = list((cb - ca).elements())[:5]
        extra = list((ca - cb).elements())[:5]
        raise AssertionError(f"rows differ: {len(a)} vs {len(b)}; missing {missing}; extra {extra}")
