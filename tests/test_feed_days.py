"""Daily sessions, outages and combined tables on hand-made rows."""

from __future__ import annotations

import datetime as dt

import pytest
from tickbars.plans import feed, sessions
from tickbars.sources.catalog import schema_of
from tickbars.sources.files import export_sessions, read_session_exports
from tickbars.sources.store import SESSION_STORE_SCHEMA, read_store

from test_live_store import record

DAY = 86_400
SESSION = "symbol string, Date string, Open double, High double, Low double, Close double, Volume bigint"


@pytest.fixture(scope="module")
def ticks(spark):
    rows = [
        record(3, "A", 5, "2"),
        record(1, "A", 5, "1"),  # of equal times the earlier message opens the day
        record(2, "A", DAY - 1, "NaN"),
        record(4, "A", DAY - 1, "3"),
        record(5, "A", DAY, "9"),
        record(6, "A", DAY + 7, "n/a"),
        record(7, ' b", ', 700, "4"),
        record(8, "", 700, "6"),
        record(9, None, 2 * DAY, "5"),
    ]
    return spark.createDataFrame(rows, schema_of("feed_records"))


def test_daily_sessions_survive_the_export(spark, ticks, scratch_dir):
    export_sessions(feed.daily_sessions(ticks), f"{scratch_dir}/days")
    back = read_session_exports(spark, f"{scratch_dir}/days")
    found = {(r["symbol"], r["Date"]): tuple(map(str, r[2:])) for r in back.collect()}
    assert found == {
        ("A", "2024-01-01"): ("1.0", "nan", "1.0", "3.0", "None"),
        ("A", "2024-01-02"): ("9.0", "9.0", "9.0", "9.0", "None"),
        (' b", ', "2024-01-01"): ("4.0", "4.0", "4.0", "4.0", "None"),
        ("", "2024-01-01"): ("6.0", "6.0", "6.0", "6.0", "None"),
    }
    store = sessions.write_store(back, f"{scratch_dir}/store")
    assert store.where("interval = '1d'").count() == 4


@pytest.mark.parametrize("slice_seconds", [1, 60, 3600, 10 * DAY])
def test_outages_do_not_depend_on_slices(ticks, slice_seconds):
    found = feed.outages(ticks, 600, slice_seconds).collect()
    start = dt.datetime(2024, 1, 1)

    def at(second):
        return start + dt.timedelta(seconds=second)

    assert {tuple(r) for r in found} == {
        ("A", at(5), at(DAY - 1), DAY - 6),
        (' b", ', at(700), None, DAY + 7 - 700),
        ("", at(700), None, DAY + 7 - 700),
    }
    with pytest.raises(ValueError, match="positive"):
        feed.outages(ticks, 0)


def test_no_outages_in_an_empty_feed(ticks):
    assert feed.outages(ticks.limit(0), 600).isEmpty()


def test_session_store_holds_only_the_last_run(spark, scratch_dir):
    one = spark.createDataFrame([("A", "2024-01-02", 1.0, 2.0, 1.0, 2.0, 5)], SESSION)
    other = spark.createDataFrame([("B", "unreadable", 1.0, 2.0, 1.0, 2.0, 5)], SESSION)
    sessions.write_store(one, scratch_dir)
    sessions.write_store(other, scratch_dir)
    rows = read_store(spark, scratch_dir, SESSION_STORE_SCHEMA).collect()
    assert [(r["symbol"], r["interval"]) for r in rows] == [("B", "1d")]
