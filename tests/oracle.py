"""Compare Spark results with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["play_log", "user_prefs", "item_links", "user_recs", "rec_updates", "llr_counts"]


def connect(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def rows(table, columns, digits=6):
    out = [tuple(_norm(r[c], digits) for c in columns) for r in table.select(columns).to_pylist()]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(spark_df, con, sql, digits=6):
    """Spark result equals the SQL result as a multiset of rows (floats to ``digits`` places)."""
    got = spark_df.toArrow()
    ref = con.sql(sql).to_arrow_table()
    cols = list(got.column_names)
    assert sorted(cols) == sorted(ref.column_names)
    a, b = rows(got, cols, digits), rows(ref, cols, digits)
    assert len(a) == len(b)
    if a != b:
        # values that depend on summation order may differ in the last places
        a, b = rows(got, cols, digits - 3), rows(ref, cols, digits - 3)
        mismatches = [(x, y) for x, y in zip(a, b) if x != y]
        assert not mismatches, mismatches[:3]
