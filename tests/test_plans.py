"""Physical plans: no Python in any query, filters reach the scans."""

from __future__ import annotations

import pytest

from tickbars import jobs

BATCH_QUERIES = [
    "feed_decode", "feed_quarantine", "feed_quality_daily", "raw_points", "bars_1min", "bars_5min",
    "bars_custom_width", "feed_symbol_catalog", "session_daily_enrich", "session_rollup_29d",
    "session_rollup_custom", "host_options", "sensor_type_options", "option_list_objects",
    "panel_bucket_plan", "panel_visible_targets", "panel_sensor_batch", "sensor_trend_panel",
    "dashboard_render", "sensor_series", "sensor_downsample", "trend_downsample", "sensor_compare",
    "sensor_counts", "sensor_inventory", "sensor_series_assembled", "trend_status_band",
    "trend_latest_status", "price_store_scan", "price_panel_raw", "price_panel_1min", "price_panel_5min",
    "price_panel_range", "price_series_assembled", "price_threshold_band", "store_rebar_1min",
    "store_bar_audit", "symbol_options",
]

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_no_python_in_plan(spark, sf0001, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_price_panel_filters_reach_the_scan(spark, sf0001):
    plan = _plan(jobs.price_panel_range(spark, sf0001))
    assert "PushedFilters" in plan
    for needle in ("EqualTo(interval,1mn)", "EqualTo(symbol,KVT)", "GreaterThanOrEqual(start"):
        assert needle in plan, plan


def test_sensor_downsample_prunes_columns_and_pushes_tags(spark, sf0001):
    plan = _plan(jobs.sensor_downsample(spark, sf0001))
    assert "EqualTo(host_name,rpi-aa03)" in plan and "EqualTo(sensor_type,temperature)" in plan
    schemas = [part.split("\n")[0] for part in plan.split("ReadSchema: ")[1:]]
    assert schemas and all("_id" not in s and "sensor_name" not in s for s in schemas), schemas


def test_auto_buckets_rank_within_slices(spark, sf0001):
    plan = _plan(jobs.sensor_downsample(spark, sf0001))
    assert "windowspecdefinition(_slice" in plan, plan
    assert "hashpartitioning(_slice" in plan, plan


def test_feed_lookback_windows_by_chunk(spark, sf0001):
    plan = _plan(jobs.feed_quality_daily(spark, sf0001))
    windows = [line for line in plan.split("\n") if "Window [" in line and "lag(" in line]
    assert windows and all("_chunk" in line for line in windows), plan
