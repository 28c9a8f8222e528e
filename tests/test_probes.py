"""Rates of change and spikes of sensor readings: SQL, hand-made rows and a plain-Python version."""

from __future__ import annotations

import datetime as dt
import os
import random
from statistics import median

import pytest

from tickbars import jobs
from tickbars.operators import nearby
from tickbars.plans import probes
from tickbars.plans.sensors import trend_downsample
from tickbars.sources.catalog import schema_of

from helpers import assert_same, data_root, duck_rows, rows_of

T0 = dt.datetime(2024, 1, 1)
NAN, INF = float("nan"), float("inf")


def readings(spark, rows: list[tuple]):
    """Made-up readings from (second, probe, value)."""
    documents = [
        (f"{n:024x}", None if second is None else T0 + dt.timedelta(seconds=second), None, "t", probe, value)
        for n, (second, probe, value) in enumerate(rows)
    ]
    return spark.createDataFrame(documents, schema_of("sensor_value"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,columns", [
    ("sensor_trend_build", probes.SENSOR_TREND_BUILD_SQL, ["ts", *probes.PROBE, "trend_value"]),
    ("sensor_spikes", probes.SENSOR_SPIKES_SQL, ["_id", "ts", *probes.PROBE, "sensor_value", "median", "deviation"]),
])
def test_jobs_match_sql(spark, folder, job, sql, columns):
    root = os.path.join(data_root(), folder)
    got = rows_of(getattr(jobs, job)(spark, root), columns, digits=7)
    assert_same(got, duck_rows(sql, root, ["sensor_value"], columns, digits=7))


def test_trend_is_the_slope_of_the_last_hour(spark):
    rows = [
        (0, "a", 1.0),
        (1800, "a", 2.0),
        (1800, "a", 2.0),  # sent again
        (3600, "a", 9.0),  # the first reading is one hour old and no longer counts
        (3600, "a", 5.0),  # another value at one time counts too
        (0, None, 4.0),
        (900, None, 3.0),
        (900, "b", NAN),
        (900, "b", INF),
        (900, "b", None),
        (None, "b", 1.0),
    ]
    found = probes.trends(readings(spark, rows))
    assert {(r["sensor_name"], int((r["ts"] - T0).total_seconds())): r["trend_value"] for r in found.collect()} == {
        ("a", 0): None,
        ("a", 1800): pytest.approx(2.0),
        ("a", 3600): pytest.approx(10.0),
        (None, 0): None,
        (None, 900): pytest.approx(-4.0),
    }
    assert found.count() == 5
    assert found.select("_id").distinct().count() == 5
    assert found.schema.simpleString() == schema_of("trend_value").simpleString()


def test_trend_charts_read_the_computed_collection(spark, sf0001, scratch_dir):
    jobs.sensor_trend_build(spark, sf0001, scratch_dir)
    jobs.sensor_trend_build(spark, sf0001, scratch_dir)
    from tickbars.sources.store import latest_version

    trends = spark.read.parquet(latest_version(spark, scratch_dir))
    assert trends.count() == trends.select("ts", *probes.PROBE).distinct().count() > 0
    chart = trend_downsample(trends, jobs.HOST, jobs.SENSOR_TYPE, jobs.PROBE, "trend", jobs.RANGE_FROM, jobs.RANGE_TO, 3_600_000)
    assert 0 < chart.count() <= 72


@pytest.mark.parametrize("spans", [1, 3, 1000])
def test_spikes_equal_brute_force_for_any_slice(spark, monkeypatch, spans):
    monkeypatch.setattr(nearby, "SPANS_PER_SLICE", spans)
    rng = random.Random(5)
    rows = [(rng.randrange(-4000, 9000), rng.choice(["a", "a", None]), rng.choice([1.0, 1.1, 1.3, 9.0, -9.0])) for _ in range(300)]
    rows += rows[:20] + [(5, "alone", 1.0), (6, "alone", 99.0), (None, "a", 7.0), (5, "a", NAN), (5, "a", None)]
    expected = set()
    for n, (second, probe, value) in enumerate(rows[:-3]):
        near = [v for s, p, v in rows[:-3] if p == probe and abs(s - second) <= 600]
        middle = median(near)
        deviation = median(abs(v - middle) for v in near)
        if len(near) >= 5 and abs(value - middle) > 2 * deviation:
            expected.add((f"{n:024x}", middle, deviation))
    found = probes.spikes(readings(spark, rows), 600, 2)
    assert {(r["_id"], r["median"], r["deviation"]) for r in found.collect()} == expected
    assert expected and found.count() == len(expected)


def test_empty_collections_have_no_trends_and_no_spikes(spark):
    none = readings(spark, [])
    assert probes.trends(none).isEmpty() and probes.spikes(none).isEmpty()
    with pytest.raises(ValueError, match="positive"):
        probes.spikes(none, 0)
