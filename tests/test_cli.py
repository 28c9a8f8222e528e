"""Command-line jobs: session exports from CSV files and word counts."""

from __future__ import annotations

import datetime as dt
import os

from tickbars.__main__ import main
from tickbars.sources.store import PRICE_STORE_SCHEMA, read_store, write_partitioned


def test_session_batch_needs_an_export_path(capsys, scratch_dir):
    code = main(["session-batch", "--store", os.path.join(scratch_dir, "s"), "--exports", os.path.join(scratch_dir, "e")])
    assert code == 2
    assert "missing" in capsys.readouterr().err


def test_session_batch_reads_one_csv_per_instrument(spark, scratch_dir):
    exports = os.path.join(scratch_dir, "in")
    os.makedirs(exports)
    # Made-up session exports for two instruments.
    with open(os.path.join(exports, "AAA.csv"), "w") as fh:
        fh.write("Date,Open,High,Low,Close,Volume\n2024-01-01,10,14,8,12,100\n2024-01-02,12,13,9,10,110\n")
    with open(os.path.join(exports, "BBB.csv"), "w") as fh:
        fh.write("Date,Open,High,Low,Close,Volume\n2024/01/03,1,3,1,2,5\n2024-01-04,,3,1,2,\n")
    store, out = os.path.join(scratch_dir, "store"), os.path.join(scratch_dir, "out")
    assert main(["session-batch", exports, "--store", store, "--exports", out]) == 0
    rows = spark.read.parquet(store).collect()
    daily = [r for r in rows if r["interval"] == "1d"]
    assert sorted(r["symbol"] for r in daily) == ["AAA", "AAA", "BBB", "BBB"]
    bbb = sorted((r for r in daily if r["symbol"] == "BBB"), key=lambda r: r["Volume"] is None)
    assert bbb[0]["Date"] is None and bbb[1]["Open"] is None and bbb[1]["state"] == -1
    rolled = {r["symbol"]: r for r in rows if r["interval"] == "1m"}
    assert set(rolled) == {"AAA", "BBB"} and rolled["AAA"]["High"] == 14.0
    assert spark.read.csv(os.path.join(out, "daily")).count() == 4
    assert spark.read.csv(os.path.join(out, "rollup")).count() == 2


def test_repair_puts_missing_bars_in_the_store(spark, scratch_dir):
    point = spark.createDataFrame([(dt.datetime(2024, 1, 1), None, "A", 2.0, None, None, None, "0")], PRICE_STORE_SCHEMA)
    write_partitioned(point, scratch_dir)
    assert main(["repair", scratch_dir]) == 0
    assert sorted(r["interval"] for r in read_store(spark, scratch_dir, PRICE_STORE_SCHEMA).collect()) == ["0", "1mn", "5mn"]


def test_word_count_cli(spark, scratch_dir):
    src = os.path.join(scratch_dir, "log.txt")
    # Made-up purchase log lines.
    with open(src, "w", encoding="utf-8") as fh:
        fh.write("2025-01-01\t10:00\tStraße\tCafé\t5.00\tCash\n\n  cash  Cash \r\n")
    out = os.path.join(scratch_dir, "wc")
    assert main(["word-count", src, out]) == 0
    got = {r["word"]: r["count"] for r in spark.read.parquet(out).collect()}
    assert got == {"2025-01-01": 1, "10:00": 1, "Straße": 1, "Café": 1, "5.00": 1, "Cash": 2, "cash": 1}
