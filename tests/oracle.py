"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ("wait_log", "feed_polls", "name_labels", "tier_lists", "watch_lists")


def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd, from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


def tables_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duck_rows(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def compare(spark_df, folder: str, sql: str) -> tuple[bool, str]:
    got = normalise(tuple(r) for r in spark_df.collect())
    want = normalise(duck_rows(folder, sql))
    if got == want:
        return True, f"{sum(got.values())} rows match"
    extra = list((got - want).items())[:5]
    missing = list((want - got).items())[:5]
    return False, f"got {sum(got.values())} want {sum(want.values())}; extra {extra}; missing {missing}"
