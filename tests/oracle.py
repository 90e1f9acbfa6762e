"""Helpers comparing a Spark DataFrame with a DuckDB query over the same tables."""

import math

import duckdb
import pandas as pd

from dugout.sources.tables import RAW_TABLES, table_path


def duck(base: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(base, name)}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        return tuple(_norm(x) for x in list(v))
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None).to_pydatetime() if v.tzinfo else v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of(records, columns):
    out = [tuple(_norm(r[c]) for c in columns) for r in records]
    # Only the order uses rounded numbers: sums may differ in their last digits.
    return sorted(out, key=lambda t: tuple((x is None, str(round(x, 6) if isinstance(x, float) else x)) for x in t))


def assert_same(spark_df, con, sql, columns=None):
    columns = columns or spark_df.columns
    got = rows_of([r.asDict() for r in spark_df.collect()], columns)
    rel = con.sql(sql)
    names = rel.columns
    want = rows_of([dict(zip(names, t)) for t in rel.fetchall()], columns)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert abs(a - b) <= 1e-6 * max(1.0, abs(b)), (g, w)
            else:
                assert a == b, (g, w)
