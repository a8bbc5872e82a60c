"""Run a statement with DuckDB over the Parquet tables and compare rows."""

import datetime as dt
import decimal
import math
import os

import duckdb


def _norm(value):
    if isinstance(value, float) and math.isnan(value):
        return ("nan",)
    if isinstance(value, decimal.Decimal):
        return value.normalize()
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def _sort_key(row):
    return tuple((v is None, str(type(v)), str(v)) for v in row)


def duckdb_rows(sql, tables_dir):
    con = duckdb.connect()
    for name in ("fare_lines", "trip_fares", "total_lines"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, name + '.parquet')}')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def assert_same_rows(df, sql, tables_dir, ordered=False):
    columns, expected = duckdb_rows(sql, tables_dir)
    assert df.columns == columns
    got = [tuple(_norm(v) for v in r) for r in df.collect()]
    want = [tuple(_norm(v) for v in r) for r in expected]
    if not ordered:
        got, want = sorted(got, key=_sort_key), sorted(want, key=_sort_key)
    assert len(got) == len(want)
    assert got == want
