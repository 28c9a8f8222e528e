"""The live job's outputs: the price board in any sink, bars from the tick log, and the store's layout."""

from __future__ import annotations

import datetime as dt
import json
import os
import random

import pytest
from pyspark.sql import functions as F

from tickbars.plans.feed import LIVE_PRICE_BOARD_SQL, PRICE_STORE_LIVE_CHARTS_SQL, write_backfill
from tickbars.sources.catalog import read_table, schema_of
from tickbars.sources.feed import archived_feed_stream
from tickbars.sources.store import PRICE_STORE_SCHEMA, read_store
from tickbars.streaming import board as pb
from tickbars.streaming import jobs as sj

from helpers import assert_same, data_root, duck_rows, rows_of

T0 = dt.datetime(2024, 1, 1)
T0_MS = 1_704_067_200_000


def record(offset: int, symbol: str | None, second: int, price: str, partition: int = 0) -> tuple:
    """A made-up feed message."""
    payload = {"data": {"id": "x", "symbol": symbol, "rateUsd": price}, "timestamp": T0_MS + second * 1000}
    return offset, partition, "prices", None, json.dumps(payload).encode(), T0


def write_files(spark, folder: str, batches: list[list[tuple]]) -> None:
    """One more file per micro-batch."""
    start = len(os.listdir(folder)) if os.path.isdir(folder) else 0
    for n, rows in enumerate(batches, start):
        spark.createDataFrame(rows, schema_of("feed_records")).coalesce(1).write.parquet(f"{folder}/batch-{n:03d}")


TICKS = [
    record(0, "A", 10, "1"),
    record(1, "A", 30, "3"),
    record(2, "A", 20, "2"),  # late, never shown
    record(3, "A", 30, "4"),  # of equal times the later message counts
    record(1, "A", 30, "9", partition=1),
    record(4, "B", 5, "NaN"),
    record(5, "B", 50, "n/a"),
    record(6, None, 60, "7"),
    record(7, " b", 1, "8"),
]
LATEST = {("A", 30, 9.0), ("B", 5, "NaN"), (" b", 1, 8.0)}


def shown(board) -> set[tuple]:
    return {
        (r["symbol"], int((r["timestamp"] - T0).total_seconds()), "NaN" if r["rateUsd"] != r["rateUsd"] else r["rateUsd"])
        for r in board.collect()
    }


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_board_is_the_same_however_the_feed_arrives(spark, scratch_dir, seed):
    ticks = list(TICKS)
    random.Random(seed).shuffle(ticks)
    src, board, checkpoint = (f"{scratch_dir}/{n}" for n in ("feed", "board", "ck"))
    sink, repeated = pb.board_folder(spark, board), []

    def twice(changes, number):
        repeated.append(number)
        sink(changes, number)
        sink(changes, number)

    for part in (ticks[:4], ticks[4:]):  # the second run starts from the first one's checkpoint
        write_files(spark, src, [part[:2], part[2:]])
        records = archived_feed_stream(spark, f"{src}/batch-*", max_files_per_trigger=1)
        sj.await_all(spark, [pb.start_board(records, twice, checkpoint)])
    assert repeated == [0, 1, 2, 3]
    assert shown(pb.read_board(spark, board)) == LATEST


def test_board_hands_changes_to_the_callers_sink(spark, scratch_dir):
    write_files(spark, f"{scratch_dir}/feed", [TICKS])
    seen = []
    records = archived_feed_stream(spark, f"{scratch_dir}/feed/batch-*")
    query = pb.start_board(records, lambda changes, n: seen.append((n, shown(changes))), f"{scratch_dir}/ck")
    sj.await_all(spark, [query])
    assert seen == [(0, LATEST)]
    assert pb.read_board(spark, f"{scratch_dir}/none").isEmpty()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "job,sql", [(pb.live_price_board, LIVE_PRICE_BOARD_SQL), (sj.price_store_live_charts, PRICE_STORE_LIVE_CHARTS_SQL)]
)
def test_live_queries_match_sql(spark, folder, job, sql):
    root = os.path.join(data_root(), folder)
    got = job(spark, root)
    assert_same(rows_of(got, digits=9), duck_rows(sql, root, ["feed_records"], got.columns, digits=9))


def test_bars_come_from_the_tick_log_across_restarts(spark, scratch_dir):
    """Only one query reads the feed; two runs leave each tick and bar once."""
    src, store, checkpoints = (f"{scratch_dir}/{n}" for n in ("feed", "store", "ck"))
    opened = []

    def feed():
        opened.append(1)
        return archived_feed_stream(spark, f"{src}/batch-*")

    write_files(spark, src, [[record(0, "A", 10, "1"), record(1, "A", 400, "3")]])
    sj.run_ingest(spark, feed, store, checkpoints)
    write_files(spark, src, [[record(2, "A", 410, "5"), record(3, "A", 2000, "7")]])
    sj.run_ingest(spark, feed, store, checkpoints)
    assert len(opened) == 2
    rows = read_store(spark, store, PRICE_STORE_SCHEMA)
    seconds = {(r["interval"], int((r["start"] - T0).total_seconds())): r["averageRate"] for r in rows.collect()}
    assert seconds == {
        ("0", 10): 1.0, ("0", 400): 3.0, ("0", 410): 5.0, ("0", 2000): 7.0,
        ("1mn", 0): 1.0, ("1mn", 360): 4.0, ("5mn", 0): 1.0, ("5mn", 300): 4.0,
    }
    assert rows.count() == len(seconds)


def test_a_failing_output_stops_the_others(spark, scratch_dir):
    write_files(spark, f"{scratch_dir}/feed", [TICKS])

    def fail(changes, number):
        raise ValueError("sink is gone")

    endless = {"processingTime": "1 second"}
    healthy = sj.start_raw_points(
        sj.stream_ticks(archived_feed_stream(spark, f"{scratch_dir}/feed/batch-*")), f"{scratch_dir}/store",
        f"{scratch_dir}/ck", endless,
    )
    broken = pb.start_board(archived_feed_stream(spark, f"{scratch_dir}/feed/batch-*"), fail, f"{scratch_dir}/ck2", endless)
    with pytest.raises(Exception, match="sink is gone"):
        sj.await_all(spark, [healthy, broken])
    assert not healthy.isActive


def rows_scanned(df) -> int:
    """Rows that the Parquet scans of a query gave, after row groups were skipped."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    plan = plan.finalPhysicalPlan() if hasattr(plan, "finalPhysicalPlan") and "Adaptive" in plan.nodeName() else plan
    leaves = plan.collectLeaves()
    return sum(leaves.apply(i).metrics().apply("numOutputRows").value() for i in range(leaves.size()))


def test_a_chart_of_one_symbol_skips_most_rows(spark, scratch_dir):
    feed = read_table(spark, os.path.join(data_root(), "sf0.1"), "feed_records")
    write_backfill(feed, scratch_dir)
    store = read_store(spark, scratch_dir, PRICE_STORE_SCHEMA)
    raw = store.where(F.col("interval") == "0")
    symbol = raw.where("symbol <> 'KVT'").groupBy("symbol").count().orderBy("count", "symbol").first()["symbol"]
    chart = store.where((F.col("interval") == "0") & (F.col("symbol") == symbol)).select("start", "averageRate")
    assert 0 < chart.count() <= rows_scanned(chart) < raw.count() / 3
