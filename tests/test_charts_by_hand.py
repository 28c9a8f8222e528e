"""Raw points, price charts and CSV exports on a few rows with values worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from tickbars.operators.bars import raw_points
from tickbars.plans import prices, sessions
from tickbars.sources.catalog import schema_of

T0 = dt.datetime(2024, 1, 1)
T1 = dt.datetime(2024, 1, 1, 0, 1)


@pytest.fixture(scope="module")
def store(spark):
    rows = [
        ("1", T1, None, "S", 2.5, None, None, None, "0"),
        ("2", T0, None, "S", 1.5, None, None, None, "0"),
        ("3", T0, None, "s", 9.0, None, None, None, "0"),
        ("4", T0, T1, "S", 2.0, 3, 4.0, None, "1mn"),
        ("5", T0, T1, None, 8.0, 3, 8.0, 8.0, "1mn"),
        ("6", T0, T0 + dt.timedelta(minutes=5), "S", 5.0, 2, 7.0, 3.0, "5mn"),
    ]
    return spark.createDataFrame(rows, schema_of("coin_values"))


def test_price_charts(store):
    assert [tuple(r) for r in prices.panel_raw(store, "S").collect()] == [("S", 1.5, T0), ("S", 2.5, T1)]
    assert {tuple(r) for r in prices.panel_1min(store, "S").collect()} == {("Avg", 2.0, T0), ("Max", 4.0, T0), ("Min", None, T0)}
    assert {tuple(r) for r in prices.panel_5min(store, "S").collect()} == {("Avg", 5.0, T0), ("Max", 7.0, T0), ("Min", 3.0, T0)}
    assert prices.panel_raw(store, "none").isEmpty()


def test_exported_lines(spark, scratch_dir):
    """One session, up from 1 to 2, alone in its 29-day window."""
    days = spark.createDataFrame(
        [("A", "2024-01-02", 1.0, 4.0, 1.0, 2.0, 5)],
        "symbol string, Date string, Open double, High double, Low double, Close double, Volume bigint",
    )
    daily, rolled = sessions.export_store(sessions.write_store(days, f"{scratch_dir}/store"), f"{scratch_dir}/csv")
    zero, day = "T00:00:00.000Z", "2024-01-02T00:00:00.000Z"
    assert [r[0] for r in spark.read.text(daily).collect()] == [f"A,{day},1.0,4.0,1.0,2.0,5,1,2.5,1d"]
    assert [r[0] for r in spark.read.text(rolled).collect()] == [
        f"A,2023-12-29{zero},2024-01-27{zero},2.5,4.0,1.0,1m,2023-12-29{zero}"
    ]
