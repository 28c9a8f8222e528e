"""Streams: watermarks, late ticks, restarts and agreement with batch results."""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from tickbars.sources.catalog import schema_of
from tickbars.sources.feed import archived_feed_stream
from tickbars.sources.store import PRICE_STORE_SCHEMA, read_store
from tickbars.streaming import jobs as sj

from helpers import assert_same, rows_of

BASE_MS = 1_704_067_200_000  # 2024-01-01 00:00:00 UTC
T0 = dt.datetime(2024, 1, 1)

# Made-up micro-batches of one symbol: (seconds after T0, price).
BATCHES = [
    [(10, 10), (50, 20)],
    [(90, 30)],
    [(20, 60)],
    [(120, 40)],
    [(125, 50)],
    [(30, 999), (70, 50)],
    [(180, 70)],
]


def _payload(sec, price):
    return f'{{"data":{{"id":"x","symbol":"LATE","rateUsd":"{price}"}},"timestamp":{BASE_MS + sec * 1000}}}'


def _write_batches(spark, folder, batches, first_offset=0):
    """One Parquet file per micro-batch, with increasing modification times."""
    offset = first_offset
    stamp = time.time() - 1000
    for i, batch in enumerate(batches):
        rows = []
        for sec, price in batch:
            rows.append((offset, 0, "prices", None, _payload(sec, price).encode(), T0 + dt.timedelta(seconds=sec)))
            offset += 1
        path = os.path.join(folder, f"batch-{first_offset + i:04d}")
        spark.createDataFrame(rows, schema_of("feed_records")).coalesce(1).write.parquet(path)
        for name in os.listdir(path):
            os.utime(os.path.join(path, name), (stamp + first_offset + i, stamp + first_offset + i))
    return offset


def _files(folder):
    return os.path.join(folder, "batch-*")


def test_late_ticks_follow_the_watermark(spark, scratch_dir):
    src = os.path.join(scratch_dir, "feed")
    _write_batches(spark, src, BATCHES)
    ticks = sj.stream_ticks(archived_feed_stream(spark, _files(src), max_files_per_trigger=1))
    store, ckpt = os.path.join(scratch_dir, "store"), os.path.join(scratch_dir, "ck")
    q = sj.start_bars(ticks, "1mn", 60, 60, store, ckpt)
    sj.await_all(spark, [q])
    bars = {r["start"]: r for r in sj.read_streamed_store(spark, store, ["1mn"]).collect()}
    assert set(bars) == {T0, T0 + dt.timedelta(seconds=60)}
    first, second = bars[T0], bars[T0 + dt.timedelta(seconds=60)]
    assert (first["averageRate"], first["count"], first["min"], first["max"]) == (30.0, 3, 10.0, 60.0)
    assert (second["averageRate"], second["count"], second["min"], second["max"]) == (40.0, 2, 30.0, 50.0)
    # A restart from the checkpoint emits nothing more.
    q = sj.start_bars(sj.stream_ticks(archived_feed_stream(spark, _files(src), max_files_per_trigger=1)),
                      "1mn", 60, 60, store, ckpt)
    sj.await_all(spark, [q])
    assert sj.read_streamed_store(spark, store, ["1mn"]).count() == 2


def test_late_tick_report_finds_the_dropped_tick(spark, scratch_dir):
    from tickbars.plans.feed import ticks_of

    src = os.path.join(scratch_dir, "feed")
    _write_batches(spark, src, BATCHES)
    batch = ticks_of(spark.read.schema(schema_of("feed_records")).parquet(_files(src)))
    report = sj.late_tick_report(
        spark, lambda: archived_feed_stream(spark, _files(src), max_files_per_trigger=1), batch,
        os.path.join(scratch_dir, "store"), os.path.join(scratch_dir, "ck"),
    )
    # The batch is decoded once for all bar widths.
    assert report._jdf.queryExecution().optimizedPlan().toString().count("from_json") == 1
    report = report.collect()
    assert len(report) == 1
    row = report[0]
    assert (row["interval"], row["symbol"], row["start"]) == ("1mn", "LATE", T0)
    assert (row["ticks"], row["counted"], row["dropped"]) == (4, 3, 1)
    assert row["watermark"] == T0 + dt.timedelta(seconds=120)


def test_ingest_restart_adds_no_duplicates(spark, scratch_dir):
    src = os.path.join(scratch_dir, "feed")
    store, ckpt = os.path.join(scratch_dir, "store"), os.path.join(scratch_dir, "ck")

    def feed():
        return archived_feed_stream(spark, _files(src), max_files_per_trigger=2)

    nxt = _write_batches(spark, src, BATCHES[:4])
    sj.run_ingest(spark, feed, store, ckpt)
    sj.run_ingest(spark, feed, store, ckpt)
    _write_batches(spark, src, BATCHES[4:], first_offset=nxt)
    sj.run_ingest(spark, feed, store, ckpt)
    got = sj.read_streamed_store(spark, store)
    n_msgs = sum(len(b) for b in BATCHES)
    assert got.where(F.col("interval") == "0").count() == n_msgs
    one = {r["start"]: r["count"] for r in got.where(F.col("interval") == "1mn").collect()}
    assert one == {T0: 3, T0 + dt.timedelta(seconds=60): 2}


def test_streamed_bars_equal_batch_bars_on_closed_windows(spark, sf001):
    from tickbars.plans import feed as plans
    from tickbars.sources.catalog import read_table

    streamed = sj.stream_bars_5min(spark, sf001)
    feed = read_table(spark, sf001, "feed_records")
    max_ts = plans.ticks_of(feed).agg(F.max("timestamp")).collect()[0][0]
    batch = plans.bars_5min(feed).where(F.col("end") <= F.lit(max_ts - dt.timedelta(minutes=5)))
    assert_same(rows_of(streamed), rows_of(batch))


def test_stream_raw_points_equal_batch(spark, sf001):
    from tickbars import jobs

    assert_same(rows_of(sj.stream_raw_points(spark, sf001)), rows_of(jobs.raw_points(spark, sf001)))


def test_line_stream_decodes_every_line(spark, scratch_dir):
    lines = os.path.join(scratch_dir, "lines")
    os.makedirs(lines)
    # Made-up text feed, with an empty line and a stray carriage return.
    with open(os.path.join(lines, "part-0.txt"), "w", encoding="utf-8") as fh:
        fh.write('{"data":{"id":"a","symbol":"AAA","rateUsd":"1"},"timestamp":1704067200000}\n')
        fh.write("\n")
        fh.write("{'data': {'id': 'b', 'symbol': 'BBB', 'rateUsd': '2'}, 'timestamp': 1704067201000}\r\n")
        fh.write("feed started\n")
    out = sj.decode_line_stream(spark, lines, os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck"))
    rows = sorted(out.collect(), key=lambda r: (r["symbol"] is None, r["symbol"] or ""))
    assert len(rows) == 4
    assert [r["symbol"] for r in rows[:2]] == ["AAA", "BBB"]
    assert rows[1]["rateUsd"] == 2.0


def test_ingest_on_rocksdb_state(spark, scratch_dir):
    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key)
    spark.conf.set(key, sj.ROCKSDB_STATE_STORE)
    try:
        src = os.path.join(scratch_dir, "feed")
        _write_batches(spark, src, BATCHES)
        store, ckpt = os.path.join(scratch_dir, "store"), os.path.join(scratch_dir, "ck")
        sj.run_ingest(spark, lambda: archived_feed_stream(spark, _files(src), max_files_per_trigger=1), store, ckpt,
                      max_log_files=1)
    finally:
        spark.conf.set(key, before)
    one = {r["start"]: r["count"] for r in sj.read_streamed_store(spark, store, ["1mn"]).collect()}
    assert one == {T0: 3, T0 + dt.timedelta(seconds=60): 2}


@pytest.mark.parametrize("backfill_first", [True, False])
def test_backfill_and_live_job_share_a_store(spark, scratch_dir, backfill_first):
    """Made-up feed: the archive ends within a minute, and the live job starts before that."""
    from tickbars.plans.feed import bars, raw_points, ticks_of, write_backfill

    src, store, ckpt = (os.path.join(scratch_dir, d) for d in ("feed", "store", "ck"))
    old = [(-700, 1), (-650, 2), (10, 10), (10, 10), (50, 20)]
    both = [(90, 30), (130, 35)]
    new = [(20, 60), (140, 40), (310, 5), (1000, 6), (1300, 7), (2000, 8)]
    nxt = _write_batches(spark, src, [old, both, new])
    feed = spark.read.schema(schema_of("feed_records")).parquet(_files(src))
    archive = feed.where(F.col("msg_offset") < len(old + both))
    topic = os.path.join(scratch_dir, "topic")

    def ingest():
        sj.run_ingest(spark, lambda: archived_feed_stream(spark, _files(topic)), store, ckpt)

    if backfill_first:
        write_backfill(archive, store)
    _write_batches(spark, topic, [both, new], first_offset=len(old))
    ingest()
    if not backfill_first:
        write_backfill(archive, store)
    more = [(2100, 9), (2900, 3)]
    _write_batches(spark, topic, [more], first_offset=nxt)
    ingest()

    _write_batches(spark, src, [more], first_offset=nxt)
    whole = spark.read.schema(schema_of("feed_records")).parquet(_files(src))
    found = read_store(spark, store, PRICE_STORE_SCHEMA)
    points = ["start", "interval", "averageRate", "symbol"]
    assert_same(rows_of(found.where("interval = '0'"), points), rows_of(raw_points(ticks_of(whole)), points))
    for tag, width in (("1mn", 60), ("5mn", 300)):
        closed = bars(whole, width, tag).where(F.col("end") <= F.lit(T0 + dt.timedelta(seconds=2900 - width)))
        assert_same(rows_of(read_store(spark, store, PRICE_STORE_SCHEMA, [tag])), rows_of(closed))
