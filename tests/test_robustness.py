"""Payloads cut short, reruns on less input, reordered exports: made up for these tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tickbars import jobs
from tickbars.functions.decode import decode_text, with_ticks
from tickbars.plans.feed import write_backfill, lateness_profile
from tickbars.plans.prices import compact, store_scan
from tickbars.plans.sensors import sensor_compare
from tickbars.sources.catalog import SCHEMAS
from tickbars.sources.files import read_session_exports
from tickbars.sources.store import PRICE_STORE_SCHEMA, read_store

PAYLOADS = [
    '{"timestamp": 1772409601500, "data": {"id": "a", "symbol": "AAA", "rateUsd": "2.5"}}',
    '{"data": {"id": "a", "symbol": "AAA", "rateUsd": "2.5"}, "timestamp": 1772409601500}',
    "{'timestamp': 1772409601500, 'data': {'id': 'a', 'symbol': 'AAA', 'rateUsd': '2.5'}}",
]
FIELDS = ["id", "symbol", "rateUsd", "timestamp"]


def feed(spark, payloads):
    """Messages of one partition, each delivered at 2026-03-02 00:00:02 UTC."""
    at = dt.datetime(2026, 3, 2, 0, 0, 2, tzinfo=dt.timezone.utc)
    rows = [(n, 0, "prices", None, p.encode(), at) for n, p in enumerate(payloads)]
    return spark.createDataFrame(rows, SCHEMAS["feed_records"])


def test_only_whole_payloads_decode(spark):
    bad = [p[:n] for p in PAYLOADS for n in range(len(p))]
    bad += [PAYLOADS[0] + " more", PAYLOADS[1] + PAYLOADS[1], PAYLOADS[0].replace('"2.5"', "None")]
    found = decode_text(spark.createDataFrame([(p,) for p in bad], "value string"))
    assert found.where(F.coalesce(*[F.col(c).cast("string") for c in FIELDS]).isNotNull()).collect() == []
    assert found.where("decoded").count() == 0
    whole = decode_text(spark.createDataFrame([(p,) for p in PAYLOADS], "value string"))
    assert {tuple(r) for r in whole.select("id", "symbol", "rateUsd").collect()} == {("a", "AAA", 2.5)}


def test_latest_event_times_survive(spark):
    payload = '{"timestamp": 9223372036854775, "data": {"symbol": "AAA"}}'
    found = with_ticks(feed(spark, [payload])).select(F.unix_micros("timestamp")).first()[0]
    assert found == 9_223_372_036_854_000_000


def test_delay_uses_milliseconds(spark):
    row = lateness_profile(feed(spark, PAYLOADS[:1])).first()
    assert (row.on_time, row.max_delay_s) == (1, 0.5)


def test_quarantine_of_a_clean_feed_is_empty(spark, scratch_dir):
    feed(spark, PAYLOADS).write.parquet(os.path.join(scratch_dir, "feed_records.parquet"))
    assert jobs.feed_quarantine(spark, scratch_dir).count() == 0


def test_backfill_rerun_keeps_nothing_old(spark, scratch_dir):
    store = os.path.join(scratch_dir, "store")
    write_backfill(feed(spark, PAYLOADS), store)
    assert read_store(spark, store, PRICE_STORE_SCHEMA).count() == 5
    write_backfill(feed(spark, ['{"data": {"symbol": "BBB"}}']), store)
    rows = read_store(spark, store, PRICE_STORE_SCHEMA)
    assert [(r.interval, r.symbol) for r in rows.collect()] == [("0", "BBB")]
    assert store_scan(rows, ["0"]).count() == compact(rows).count() == 1


def test_panels_keep_empty_symbols(spark, scratch_dir):
    at = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    rows = [("1", at, at, "", 1.0, 1, 1.0, 1.0, "1mn")]
    spark.createDataFrame(rows, SCHEMAS["coin_values"]).write.parquet(f"{scratch_dir}/coin_values.parquet")
    assert {r.symbol for r in jobs.price_panels_all(spark, scratch_dir).collect()} == {""}


def test_session_columns_are_found_by_name(spark, scratch_dir):
    os.makedirs(f"{scratch_dir}/a")
    with open(f"{scratch_dir}/a/XYZ.csv", "w") as file:
        file.write("Date,Close,Open,High,Low,Adj Close,Volume\n2025-01-02,4,1,5,0.5,9,100\n")
    row = read_session_exports(spark, f"{scratch_dir}/a").first()
    assert (row.symbol, row.Open, row.High, row.Low, row.Close, row.Volume) == ("XYZ", 1, 5, 0.5, 4, 100)
    os.makedirs(f"{scratch_dir}/b")
    with open(f"{scratch_dir}/b/XYZ.csv", "w") as file:
        file.write("Date,Open,High,Low,Close\n2025-01-02,1,5,0.5,4\n")
    with pytest.raises(ValueError, match="Volume"):
        read_session_exports(spark, f"{scratch_dir}/b")


def test_probes_with_one_label_stay_apart(spark):
    start = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    rows = [(str(n), start, "h", "temperature", f"p{n}", float(n)) for n in (1, 2)]
    readings = spark.createDataFrame(rows, SCHEMAS["sensor_value"])
    end = start + dt.timedelta(minutes=1)
    found = sensor_compare(readings, "h", "temperature", start, end, 60_000, [("p1", "x"), ("p2", "x")])
    assert sorted(r.value for r in found.collect()) == [1.0, 2.0]
