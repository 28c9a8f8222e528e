"""Laws the queries promise, checked on the odd tables (nulls, repeats, NaN)."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tickbars import jobs
from tickbars.plans import prices, sensors
from tickbars.sources.catalog import read_table

from helpers import assert_same, data_root, rows_of

ODD = os.path.join(data_root(), "odd")


def test_backfill_rerun_replaces(spark, scratch_dir):
    store = os.path.join(scratch_dir, "store")
    first = rows_of(jobs.price_store_backfill(spark, ODD, store))
    second = rows_of(jobs.price_store_backfill(spark, ODD, store))
    assert first == second
    raw = sum(n for k, n in first.items() if k[-1] == "0")
    assert raw == read_table(spark, ODD, "feed_records").count()


def test_compaction_keeps_one_of_each_and_loses_nothing(spark, scratch_dir):
    store = read_table(spark, ODD, "coin_values")
    compacted = jobs.price_store_compact(spark, ODD, os.path.join(scratch_dir, "c"))
    others = [c for c in prices.STORE_COLUMNS if c != "_id"]
    copies = compacted.groupBy(*others).agg(F.count(F.lit(1)).alias("copies"))
    assert copies.where(F.col("copies") > 1).count() == 0
    assert set(rows_of(store, others)) == set(rows_of(compacted, others))
    assert compacted.count() < store.count()


def test_all_hosts_downsample_equals_one_host(spark, scratch_dir):
    every = jobs.sensor_downsample_all(spark, ODD, os.path.join(scratch_dir, "d"))
    one = every.where((F.col("host_name") == jobs.HOST) & (F.col("sensor_type") == jobs.SENSOR_TYPE))
    single = sensors.sensor_downsample(
        read_table(spark, ODD, "sensor_value"), jobs.HOST, jobs.SENSOR_TYPE, jobs.RANGE_FROM, jobs.RANGE_TO,
        jobs.INTERVAL_MS,
    )
    assert_same(rows_of(one, ["ts", "value"]), rows_of(single, ["ts", "value"]))


def test_all_symbols_panel_equals_one_symbol(spark, scratch_dir):
    every = jobs.price_panels_all(spark, ODD, os.path.join(scratch_dir, "p"))
    one = every.where(F.col("symbol") == jobs.SYMBOL)
    assert_same(rows_of(one, ["name", "value", "ts"]), rows_of(jobs.price_panel_1min(spark, ODD), ["name", "value", "ts"]))


def test_streamed_store_law(spark):
    from tickbars.streaming.jobs import tick_stream_ingest

    stored = tick_stream_ingest(spark, ODD)
    feed_rows = read_table(spark, ODD, "feed_records").count()
    assert stored.where(F.col("interval") == "0").count() == feed_rows
    batch = jobs.bars_1min(spark, ODD).select("symbol", "start", F.col("count").alias("batch_count"))
    streamed = stored.where(F.col("interval") == "1mn").select("symbol", "start", "count")
    joined = streamed.join(batch, streamed["symbol"].eqNullSafe(batch["symbol"]) & (streamed["start"] == batch["start"]))
    assert joined.where(F.col("count") > F.col("batch_count")).count() == 0
    assert joined.count() == streamed.count()


def test_compact_table_repoints_the_store(spark, scratch_dir):
    store = read_table(spark, ODD, "coin_values")
    old = os.path.join(scratch_dir, "store_v1")
    store.write.partitionBy("interval").parquet(old)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in store.schema.fields)
    spark.sql(f"CREATE TABLE price_store_odd ({columns}) USING parquet PARTITIONED BY (interval) LOCATION '{old}'")
    try:
        spark.sql("ALTER TABLE price_store_odd RECOVER PARTITIONS")
        before = spark.table("price_store_odd").count()
        after = prices.compact_table("price_store_odd", os.path.join(scratch_dir, "store_v2"), spark)
        assert after.count() == prices.compact(store).count() < before
        assert spark.read.parquet(old).count() == before
    finally:
        spark.sql("DROP TABLE IF EXISTS price_store_odd")
