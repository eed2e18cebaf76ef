"""Row-multiset comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb
import pandas as pd

TABLES = ("award_lines", "notices", "institutions", "supplier_registry", "release_records", "listing_pages",
          "source_catalog", "country_catalog", "run_history", "run_row_counts", "known_entities")


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every landed table as a view of its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _value(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if v is pd.NaT:
        return None
    return v


def rows_of_spark(df, columns) -> Counter:
    return Counter(tuple(_value(r[c]) for c in columns) for r in df.collect())


def rows_of_duck(con, sql: str, columns) -> Counter:
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    out = Counter()
    for r in res.fetchall():
        rec = dict(zip(names, r))
        out[tuple(_value(rec[c]) for c in columns)] += 1
    return out


def assert_same_rows(spark_df, con, sql: str) -> None:
    columns = spark_df.columns
    got = rows_of_spark(spark_df, columns)
    want = rows_of_duck(con, sql, columns)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} unexpected, e.g. {list(extra)[:3]}")
