"""Exact comparison of a Spark DataFrame with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ["facility_messages", "facility_assessments", "consumed_records", "offset_commits", "classifier_polls", "events"]


def duck(base: str):
    con = duckdb.connect()
    # A non-UTC zone on purpose: the statements must not depend on it.
    con.execute("SET TimeZone = 'America/Los_Angeles'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, Decimal):
        return ("dec", str(v.normalize()) if v != 0 else "0")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, float):
        return ("num", round(v, 9))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", v)
    return v


def rows(table) -> Counter:
    return Counter(tuple(_norm(r[c]) for c in table.column_names) for r in table.to_pylist())


def assert_same(spark_df, base: str, sql: str, show: int = 10) -> int:
    expected = duck(base).execute(sql).to_arrow_table()
    got = spark_df.toArrow()
    assert got.column_names == expected.column_names, (got.column_names, expected.column_names)
    a, b = rows(got), rows(expected)
    missing, extra = b - a, a - b
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} unexpected; "
        f"missing e.g. {list(missing)[:show]}; unexpected e.g. {list(extra)[:show]}")
    return sum(a.values())
