"""Price alerts from the running feed, correlations of symbols, and the repaired price store."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest

from tickbars import jobs
from tickbars.plans import correlations as co
from tickbars.plans import prices
from tickbars.sources.store import PRICE_STORE_SCHEMA, read_store
from tickbars.streaming import alerts
from tickbars.streaming.jobs import await_all
from tickbars.sources.feed import archived_feed_stream

from helpers import assert_same, data_root, duck_rows, rows_of
from test_live_store import T0, record, write_files

BAR_COLUMNS = ["start", "end", "symbol", "averageRate", "count", "max", "min", "interval"]


def plain_alerts(ticks, share: float) -> set[tuple]:
    """Alerts of (partition, offset, symbol, time, price) ticks, one tick after the other."""
    state, found = {}, set()
    for partition, offset, symbol, when, price in sorted(ticks, key=lambda tick: tick[:2]):
        if symbol is None or when is None or price is None or not 0 < price < float("inf"):
            continue
        base, latest = state.get((partition, symbol), (price, when))
        if when < latest:
            continue
        if abs(price - base) >= share * base:
            found.add((partition, offset, symbol, when, base, price))
            base = price
        state[partition, symbol] = base, when
    return found


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_alerts_equal_a_plain_version(spark, folder):
    root = os.path.join(data_root(), folder)
    ticks = jobs.feed_decode(spark, root).select("topic_partition", "msg_offset", "symbol", "timestamp", "rateUsd")
    found = [tuple(r) for r in alerts.live_price_alerts(spark, root).collect()]
    assert set(found) == plain_alerts(map(tuple, ticks.collect()), 0.02) and len(found) == len(set(found)) > 0


def test_alerts_survive_a_restart_and_any_cut(spark, scratch_dir):
    rng = random.Random(3)
    # Made-up feed of two symbols and partitions, in the order of offsets.
    rows = [
        record(n, rng.choice("AB"), n - rng.choice([0, 0, 0, 30]), str(rng.choice([1, 1.1, 1.5, 2, "n/a", 0])), partition=n % 2)
        for n in range(120)
    ]
    shown = []
    for name, cuts in (("one", [120]), ("many", [1, 40, 41, 90, 120])):
        feed, out = f"{scratch_dir}/{name}/feed", f"{scratch_dir}/{name}/out"
        for low, high in zip([0, *cuts], cuts):
            write_files(spark, feed, [rows[low:high]])
            # Each part of the feed is read by a query started anew.
            records = archived_feed_stream(spark, f"{feed}/*")
            await_all(spark, [alerts.start_alerts(records, out, f"{scratch_dir}/{name}/state", 0.1)])
        shown.append(rows_of(spark.read.parquet(out)))
    assert shown[0] == shown[1] and sum(shown[0].values()) > 10
    with pytest.raises(ValueError, match="positive"):
        alerts.price_alerts(records, 0)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("block_symbols", [64, 7])
def test_correlations_match_sql_for_any_block(spark, monkeypatch, folder, block_symbols):
    monkeypatch.setattr(co, "BLOCK_SYMBOLS", block_symbols)
    root = os.path.join(data_root(), folder)
    columns = ["symbol_a", "symbol_b", "windows", "correlation"]
    want = duck_rows(co.PRICE_CORRELATIONS_SQL, root, ["feed_records"], columns, digits=7)
    assert_same(rows_of(jobs.price_correlations(spark, root), columns, digits=7), want)


def test_correlations_of_made_up_prices(spark):
    hour = dt.timedelta(hours=1)
    moves = [1, 2, 1, 3, 1, 5]
    prices_of = {
        "up": moves,
        "more": [10 * m for m in moves],
        "still": [2] * 6,
        "gap": [1, 2, 0, 3, 1, 5],  # no change leads to or from a price of 0
        None: moves,
    }
    rows = [(T0 + n * hour, T0 + (n + 1) * hour, name, float(p)) for name, of in prices_of.items() for n, p in enumerate(of)]
    changes = co.price_changes(spark.createDataFrame(rows, "start timestamp, end timestamp, symbol string, averageRate double"))
    found = {(r["symbol_a"], r["symbol_b"]): (r["windows"], r["correlation"]) for r in co.correlations(changes, 4).collect()}
    assert found == {("more", "up"): (5, pytest.approx(1.0)), ("more", "still"): (5, None), ("still", "up"): (5, None)}
    assert co.correlations(changes.limit(0)).isEmpty()


def test_repair_counts_late_ticks_and_keeps_the_rest(spark, scratch_dir):
    minute = dt.timedelta(minutes=1)

    def bar(start, symbol, price, count, width=1, tag="1mn"):
        return start, start + width * minute, symbol, price, count, price, price, tag

    def point(start, symbol, price):
        return start, None, symbol, price, None, None, None, "0"

    old = T0 - 60 * minute
    rows = [
        point(T0, "A", 1.0),
        point(T0, "A", 1.0),  # a copy from a restart
        point(T0 + minute, None, 4.0),
        point(None, None, None),
        bar(T0, "A", 3.0, 1),
        bar(T0, "A", 3.0, 1),
        bar(old, "A", 7.0, 2),  # its points are gone
        bar(old, "A", 7.0, 2),
        bar(T0, "a", 9.0, 1),
        bar(T0, "A", 8.0, 1, 60, "1h"),
    ]
    prices.write_repaired(spark.createDataFrame(rows, PRICE_STORE_SCHEMA), scratch_dir)
    once = read_store(spark, scratch_dir, PRICE_STORE_SCHEMA)
    expected = rows[:4] + rows[6:] + [
        bar(T0, "A", 1.0, 2), bar(T0 + minute, None, 4.0, 1), bar(T0, "A", 1.0, 2, 5, "5mn"), bar(T0, None, 4.0, 1, 5, "5mn"),
    ]
    assert_same(rows_of(once), rows_of(spark.createDataFrame(expected, PRICE_STORE_SCHEMA)))
    prices.write_repaired(once, scratch_dir)
    assert_same(rows_of(read_store(spark, scratch_dir, PRICE_STORE_SCHEMA)), rows_of(once))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_repaired_store_matches_sql(spark, folder):
    root = os.path.join(data_root(), folder)
    want = duck_rows(prices.PRICE_STORE_REPAIR_SQL, root, ["coin_values"], BAR_COLUMNS)
    assert_same(rows_of(jobs.price_store_repair(spark, root), BAR_COLUMNS), want)
