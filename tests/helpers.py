"""Comparison helpers for tests: multisets of rows with NaN and null handled."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, list):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x, digits) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, tuple):
        return tuple(_norm(x, digits) for x in v)
    return v


def rows_of(df, columns=None, digits=10):
    cols = columns or df.columns
    return Counter(tuple(_norm(r[c], digits) for c in cols) for r in df.select(*cols).collect())


def duck_rows(sql: str, tables_dir: str, tables, columns, digits=10):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    out = Counter()
    for r in rel.fetchall():
        rec = dict(zip(names, r))
        out[tuple(_norm(rec[c], digits) for c in columns)] += 1
    return out


def assert_same(got: Counter, want: Counter):
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} missing e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra e.g. {list(extra)[:3]}"
    )


def shuffled_rows(df) -> int:
    """Runs a query and counts the rows that its final plan shuffled."""
    spark = df.sparkSession
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = df._jdf.queryExecution().executedPlan()
        df.collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")

    def count(node) -> int:
        written = node.metrics().get("shuffleRecordsWritten")
        below = node.children()
        return (written.get().value() if written.isDefined() else 0) + sum(count(below.apply(i)) for i in range(below.size()))

    return count(plan)


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    import os

    return os.environ["TEST_DATA_DIR"]
