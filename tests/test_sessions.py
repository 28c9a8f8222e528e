"""Daily sessions: enrichment, rollups, the store-and-export job; word counts."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tickbars import jobs
from tickbars.operators.text import WORD_COUNT_SQL
from tickbars.plans import sessions as plans
from tickbars.sources.catalog import schema_of

from helpers import data_root
from helpers import assert_same, duck_rows, rows_of

# Made-up sessions covering up, down, flat and incomplete days.
SMALL = [
    ("X", "2024-01-01", 10.0, 14.0, 8.0, 12.0, 100),
    ("X", "2024-01-02", 12.0, 13.0, 9.0, 10.0, 110),
    ("X", "2024-01-26", 10.0, 11.0, 10.0, 10.0, 120),
    ("X", " 2024-01-27 ", None, 20.0, 16.0, 18.0, 130),
    ("X", "2024-01-28", 18.0, None, 15.0, 19.0, 140),
    ("X", None, 1.0, 3.0, 1.0, 2.0, 150),
    ("X", "2024-02-31", 1.0, 3.0, 1.0, 2.0, 160),
    ("X", "2024/01/05", 1.0, 3.0, 1.0, 2.0, 170),
]


def test_small_enrich_and_rollup(spark):
    df = spark.createDataFrame(SMALL, schema_of("daily_sessions"))
    daily = plans.enrich_daily(df).collect()
    assert [r["state"] for r in daily] == [1, -1, -1, -1, 1, 1, 1, 1]
    assert [r["avg"] for r in daily][:5] == [11.0, 11.0, 10.5, 18.0, None]
    assert daily[3]["Date"] == dt.datetime(2024, 1, 27)
    assert daily[5]["Date"] is None and daily[6]["Date"] is None and daily[7]["Date"] is None
    rolled = {r["start"]: r for r in plans.rollup(df).collect()}
    assert set(rolled) == {dt.datetime(2023, 12, 29), dt.datetime(2024, 1, 27)}
    first = rolled[dt.datetime(2023, 12, 29)]
    assert first["end"] == dt.datetime(2024, 1, 27) and first["interval"] == "1m"
    assert abs(first["avg"] - 10.833333333333334) < 1e-12 and first["High"] == 14 and first["Low"] == 8
    second = rolled[dt.datetime(2024, 1, 27)]
    assert (second["avg"], second["High"], second["Low"]) == (18.0, 20.0, 15.0)
    assert second["Date"] == second["start"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_enrich_matches_sql(spark, folder):
    root = os.path.join(data_root(), folder)
    cols = ["symbol", "Date", "Open", "High", "Low", "Close", "Volume", "state", "avg", "interval"]
    assert_same(rows_of(jobs.session_daily_enrich(spark, root), cols),
                duck_rows(plans.DAILY_ENRICH_SQL, root, ["daily_sessions"], cols))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rollups_match_sql(spark, folder):
    root = os.path.join(data_root(), folder)
    cols = ["symbol", "start", "end", "avg", "High", "Low", "interval", "Date"]
    assert_same(rows_of(jobs.session_rollup_29d(spark, root), cols),
                duck_rows(plans.SESSION_ROLLUP_29D_SQL, root, ["daily_sessions"], cols))
    assert_same(rows_of(jobs.session_rollup_custom(spark, root, days=7), cols),
                duck_rows(plans.SESSION_ROLLUP_7D_SQL, root, ["daily_sessions"], cols))


def test_session_job_is_idempotent(spark, sf001, scratch_dir):
    store = os.path.join(scratch_dir, "store")
    export = os.path.join(scratch_dir, "export")
    first = rows_of(jobs.session_batch(spark, sf001, store, export))
    second = rows_of(jobs.session_batch(spark, sf001, store, export))
    assert first == second
    n_daily = spark.read.parquet(sf001 + "/daily_sessions.parquet").count()
    assert sum(n for k, n in first.items() if k[1] == "1d") == n_daily
    assert spark.read.csv(os.path.join(export, "daily")).count() == n_daily
    n_roll = jobs.session_rollup_29d(spark, sf001).count()
    assert spark.read.csv(os.path.join(export, "rollup")).count() == n_roll
    back = jobs.session_export_csv(spark, sf001, os.path.join(scratch_dir, "export2"))
    assert back.where(F.col("export") == "daily").count() == n_daily


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_word_count_matches_sql(spark, folder, scratch_dir):
    root = os.path.join(data_root(), folder)
    got = jobs.word_count_batch(spark, root, os.path.join(scratch_dir, "wc"))
    assert_same(rows_of(got), duck_rows(WORD_COUNT_SQL, root, ["purchase_lines"], ["word", "count"]))
