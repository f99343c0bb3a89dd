"""Compare a Spark result with DuckDB SQL over the same tables."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

from tests.conftest import TABLES


def duck(base_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def assert_same(df, base_dir: str, sql: str, ordered: bool = False):
    cols, expected = duck(base_dir, sql)
    assert list(df.columns) == list(cols), (df.columns, cols)
    got = rows_of(df)
    exp = [tuple(_norm(x) for x in r) for r in expected]
    if ordered:
        assert got == exp
    else:
        diff_missing = Counter(exp) - Counter(got)
        diff_extra = Counter(got) - Counter(exp)
        assert not diff_missing and not diff_extra, (
            f"missing {list(diff_missing.items())[:5]} extra {list(diff_extra.items())[:5]} "
            f"({len(got)} vs {len(exp)} rows)"
        )
    return len(got)
