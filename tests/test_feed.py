"""Feed decoding, quarantine, health, bars and replay."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tickbars.plans import feed as plans
from tickbars.sources.catalog import read_table, schema_of

from feedref import decode
from helpers import assert_same, rows_of

# Made-up payloads covering each kind of dirt a producer sends.
PAYLOADS = [
    '{"data":{"id":"a","symbol":"AAA","rateUsd":"10.5"},"timestamp":1704067200999}',
    "{'data': {'id': 'a', 'symbol': 'AAA', 'extra': 'x', 'rateUsd': '11.5'}, 'timestamp': 1704067201000}",
    "{'data': {'id': 'a', 'symbol': 'AAA', 'extra': None, 'rateUsd': '11.5'}, 'timestamp': 1704067202000}",
    '{"data":{"id":"a","symbol":"AAA","rateUsd":12.5},"timestamp":1704067203000}',
    '{"data":{"id":"a","symbol":"AAA","rateUsd":"n/a"},"timestamp":1704067204000}',
    '{"error":"busy","timestamp":1704067205000}',
    '{"data":{"id":"a","symbol":"AAA","rateUsd":"13"}}',
    '{"data":{"id":"a","symbol":"AAA","rateUsd":"14"},"timestamp":"1704067206000"}',
    "feed started",
]


def _feed(spark, payloads, partition=0):
    rows = [
        (i, partition, "prices", None, None if p is None else p.encode("utf-8"),
         dt.datetime(2024, 1, 1, 0, 0, 30) + dt.timedelta(seconds=i))
        for i, p in enumerate(payloads)
    ]
    return spark.createDataFrame(rows, schema_of("feed_records"))


def test_small_payloads_decode_and_bar(spark):
    feed = _feed(spark, PAYLOADS)
    ticks = {r["msg_offset"]: r for r in plans.decode_feed(feed).collect()}
    assert ticks[0]["rateUsd"] == 10.5 and ticks[0]["timestamp"] == dt.datetime(2024, 1, 1)
    assert ticks[1]["symbol"] == "AAA" and ticks[1]["rateUsd"] == 11.5
    assert ticks[2]["symbol"] is None and ticks[2]["timestamp"] is None
    assert ticks[3]["rateUsd"] == 12.5
    assert ticks[4]["rateUsd"] is None and ticks[4]["symbol"] == "AAA"
    assert ticks[5]["symbol"] is None and ticks[5]["timestamp"] is not None
    assert ticks[6]["timestamp"] is None and ticks[6]["rateUsd"] == 13.0
    assert ticks[7]["timestamp"] is None and ticks[7]["rateUsd"] == 14.0
    assert all(ticks[8][c] is None for c in ("id", "symbol", "rateUsd", "timestamp"))

    assert plans.raw_point_rows(feed).count() == 9
    bars = {r["symbol"]: r for r in plans.bars_1min(feed).collect()}
    assert set(bars) == {"AAA", None}
    aaa = bars["AAA"]
    assert (aaa["count"], aaa["averageRate"], aaa["min"], aaa["max"]) == (4, 11.5, 10.5, 12.5)
    assert bars[None]["count"] == 1 and bars[None]["averageRate"] is None


def test_quarantine_reasons(spark):
    feed = _feed(spark, PAYLOADS + ["", None, "{}", '{"data":{"symbol":"X"},"timestamp":"1"}'])
    got = {r["msg_offset"]: r["reason"] for r in plans.quarantine(feed).collect()}
    assert got == {
        2: "undecodable", 4: "no_price", 5: "no_symbol", 6: "no_time", 7: "no_time",
        8: "undecodable", 9: "undecodable", 10: "undecodable", 11: "no_symbol", 12: "no_time",
    }


def test_nan_price_is_a_price_and_wins(spark):
    feed = _feed(spark, [
        '{"data":{"id":"a","symbol":"N","rateUsd":"NaN"},"timestamp":1704067200000}',
        '{"data":{"id":"a","symbol":"N","rateUsd":"5"},"timestamp":1704067201000}',
        '{"data":{"id":"a","symbol":"N","rateUsd":"1d"},"timestamp":1704067202000}',
    ])
    bar = plans.bars_1min(feed).collect()[0]
    assert math.isnan(bar["averageRate"]) and math.isnan(bar["max"]) and bar["min"] == 5.0
    assert bar["count"] == 3
    assert plans.quarantine(feed).collect()[0]["reason"] == "no_price"


def _plain_decoded(spark, root):
    rows = read_table(spark, root, "feed_records").select("topic_partition", "msg_offset", "value", "msg_ts").collect()
    return [(r["topic_partition"], r["msg_offset"], r["value"], r["msg_ts"], *decode(r["value"])) for r in rows]


@pytest.fixture(scope="module")
def plain(spark, sf001):
    return _plain_decoded(spark, sf001)


def test_decode_matches_plain_decoder(spark, sf001, plain):
    got = rows_of(plans.decode_feed(read_table(spark, sf001, "feed_records")))
    want = Counter((tp, off, i, s, p if p is None or not math.isnan(p) else "NaN", ts)
                   for tp, off, _v, _m, _d, i, s, p, ts in plain)
    want = Counter({tuple(float(f"{x:.10g}") if isinstance(x, float) else x for x in k): n for k, n in want.items()})
    assert_same(got, want)


def test_bars_match_plain_decoding(spark, sf001, plain):
    groups = defaultdict(list)
    for _tp, _off, _v, _m, _d, _i, sym, price, ts in plain:
        if ts is None:
            continue
        start = dt.datetime(1970, 1, 1) + dt.timedelta(minutes=(ts - dt.datetime(1970, 1, 1)) // dt.timedelta(minutes=5) * 5)
        groups[(sym, start)].append(price)
    want = Counter()
    for (sym, start), prices in groups.items():
        vals = [p for p in prices if p is not None]
        nan = any(math.isnan(v) for v in vals)
        avg = None if not vals else ("NaN" if nan else float(f"{sum(vals) / len(vals):.6g}"))
        mx = None if not vals else ("NaN" if nan else float(f"{max(vals):.6g}"))
        mn = None if not vals else float(f"{min(v for v in vals if not math.isnan(v)):.6g}") if any(not math.isnan(v) for v in vals) else "NaN"
        want[(sym, start, len(prices), avg, mx, mn)] += 1
    got = rows_of(plans.bars_5min(read_table(spark, sf001, "feed_records")),
                  ["symbol", "start", "count", "averageRate", "max", "min"], digits=6)
    assert_same(got, want)


def test_quality_daily_matches_plain_decoding(spark, sf001, plain):
    ordered = sorted(plain, key=lambda r: (r[0], r[1]))
    want = defaultdict(lambda: [0] * 6)
    prev = {}
    for tp, off, value, msg_ts, ok, _i, _s, price, ts in ordered:
        day = msg_ts.astimezone(dt.timezone.utc).date() if msg_ts.tzinfo else msg_ts.date()
        c = want[day]
        c[0] += 1
        c[1] += not ok
        c[2] += ts is None
        c[3] += price is None
        c[4] += prev.get(tp) is not None and bytes(prev[tp]) == bytes(value) if value is not None else False
        naive = msg_ts.replace(tzinfo=None)
        c[5] += ts is not None and (naive - ts) > dt.timedelta(seconds=60)
        prev[tp] = value
    got = {r["day"]: [r["messages"], r["undecodable"], r["no_time"], r["no_price"], r["repeats"], r["late"]]
           for r in plans.quality_daily(read_table(spark, sf001, "feed_records"), chunk=1000).collect()}
    assert got == dict(want)


def test_replay_round_trips(spark, sf001):
    feed = read_table(spark, sf001, "feed_records")
    published = plans.replay_envelopes(feed)
    back = plans.ticks_of(published.select(F.col("value").cast("binary").alias("value")))
    original = plans.ticks_of(feed).where(F.col("symbol").isNotNull() & F.col("timestamp").isNotNull())
    assert_same(rows_of(back), rows_of(original))
    assert published.where(F.col("key") != F.get_json_object("value", "$.data.symbol")).count() == 0


def test_symbol_catalog_counts(spark, sf001, plain):
    want = defaultdict(lambda: [0, 0, None, None])
    for _tp, _off, _v, _m, _ok, ident, sym, price, ts in plain:
        if sym is None:
            continue
        c = want[(ident, sym)]
        c[0] += 1
        c[1] += price is not None
        if ts is not None:
            c[2] = ts if c[2] is None else min(c[2], ts)
            c[3] = ts if c[3] is None else max(c[3], ts)
    got = {(r["id"], r["symbol"]): [r["ticks"], r["priced"], r["first_ts"], r["last_ts"]]
           for r in plans.symbol_catalog(read_table(spark, sf001, "feed_records")).collect()}
    assert got == dict(want)


def test_split_writes_good_and_held_apart(spark, sf001, scratch_dir):
    import os

    feed = read_table(spark, sf001, "feed_records")
    good_path, held_path = plans.write_split(feed, os.path.join(scratch_dir, "split"))
    good = spark.read.schema(plans.GOOD_TICK_SCHEMA).parquet(good_path)
    held = spark.read.schema(plans.QUARANTINE_SCHEMA).parquet(held_path)
    assert_same(rows_of(held), rows_of(plans.quarantine(feed)))
    assert_same(rows_of(good), rows_of(plans.usable_ticks(feed)))
    assert good.count() + held.count() == feed.count()
