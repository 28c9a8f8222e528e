"""Sensor dashboards: series, downsampled peaks, counts, inventories and bands.

Readings are documents ``ts, host_name, sensor_type, sensor_name`` with a
measure (``sensor_value`` or ``trend_value``). Tags compare exactly: case and
blanks matter. Time ranges for downsampling are half-open ``[from, to)``;
the plain series uses a closed range.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbars.functions.labels import series_label, trend_band
from tickbars.operators.downsample import auto_buckets, scalar_bucket_count
from tickbars.operators.selection import (
    count_and_latest,
    match_tags,
    range_closed,
    range_half_open,
    sort_by_time,
)
from tickbars.operators.series import assemble_series, series_points


def _tags(df: DataFrame, host: str | None = None, sensor_type: str | None = None,
          sensor_name: str | None = None) -> DataFrame:
    return match_tags(df, {"host_name": host, "sensor_type": sensor_type, "sensor_name": sensor_name})



def sensor_series(readings: DataFrame, host: str, sensor_type: str,
                  start: dt.datetime, end: dt.datetime) -> DataFrame:
    """One host's readings of one type in the closed range ``[start, end]``, by time."""
    rows = range_closed(_tags(readings, host, sensor_type), start, end)
    return sort_by_time(series_points(rows, "ts", "sensor_value", "value"))


def downsample(readings: DataFrame, measure: str, name: str, start: dt.datetime, end: dt.datetime,
               interval_ms: int, host: str | None = None, sensor_type: str | None = None,
               sensor_name: str | None = None) -> DataFrame:
    """Peak ``measure`` per automatic bucket of one selected series: ``name, value, ts``.

    The bucket count is ``ceil((end - start) / interval_ms)``; an empty range
    gives no rows and a non-positive interval is rejected.
    """
    n = scalar_bucket_count(start, end, interval_ms)
    rows = range_half_open(_tags(readings, host, sensor_type, sensor_name), start, end)
    if n == 0:
        rows = rows.limit(0)
        n = 1
    peaks = auto_buckets(rows.select("ts", F.col(measure).alias("value")), n)
    return peaks.select(F.lit(name).alias("name"), "value", "ts")


def sensor_downsample(readings: DataFrame, host: str, sensor_type: str, start: dt.datetime,
                      end: dt.datetime, interval_ms: int, sensor_name: str | None = None,
                      name: str = "value") -> DataFrame:
    """Peak reading per automatic bucket of one host's sensor type."""
    return downsample(readings, "sensor_value", name, start, end, interval_ms, host, sensor_type, sensor_name)


def trend_downsample(trends: DataFrame, host: str, sensor_type: str, sensor_name: str, label: str,
                     start: dt.datetime, end: dt.datetime, interval_ms: int) -> DataFrame:
    """Peak trend per automatic bucket of one probe, named ``label``."""
    return downsample(trends, "trend_value", label, start, end, interval_ms, host, sensor_type, sensor_name)


def sensor_compare(readings: DataFrame, host: str, sensor_type: str, start: dt.datetime,
                   end: dt.datetime, interval_ms: int,
                   probes: Sequence[tuple[str, str]]) -> DataFrame:
    """Several probes of one host and type, each downsampled on its own and labelled.

    ``probes`` holds ``(sensor_name, label)`` pairs; a small parameter table
    joined by broadcast attaches each label, so one probe may carry several.
    """
    n = scalar_bucket_count(start, end, interval_ms)
    spark = readings.sparkSession
    pairs = [(place, *pair) for place, pair in enumerate(probes)]
    labels = spark.createDataFrame(pairs, "pair int, sensor_name string, name string")
    rows = range_half_open(_tags(readings, host, sensor_type), start, end)
    rows = rows.join(F.broadcast(labels), on="sensor_name")
    if n == 0:
        rows = rows.limit(0)
        n = 1
    # Pairs may share a label, so each is bucketed under its place in the list.
    rows = rows.select("pair", "name", "ts", F.col("sensor_value").alias("value"))
    peaks = auto_buckets(rows, n, keys=["pair", "name"])
    return peaks.select("name", "value", "ts")


def sensor_series_assembled(points: DataFrame) -> DataFrame:
    """Chart points gathered into one ``(ms, value)`` array per series name."""
    return assemble_series(points)


def sensor_counts(readings: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Reading count and latest time per ``sensor_name:sensor_type`` in ``[start, end)``.

    Shown by count, descending.
    """
    counted = count_and_latest(range_half_open(readings, start, end), ["sensor_name", "sensor_type"])
    return counted.select(
        series_label(F.col("sensor_name"), F.col("sensor_type")).alias("name"),
        F.col("n").alias("value"),
        F.col("latest").alias("ts"),
    ).orderBy(F.col("value").desc())


def sensor_inventory(readings: DataFrame) -> DataFrame:
    """Every host, type and probe with its reading count and first and last time."""
    return readings.groupBy("host_name", "sensor_type", "sensor_name").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def downsample_all(readings: DataFrame, start: dt.datetime, end: dt.datetime,
                   interval_ms: int) -> DataFrame:
    """Peak series of every host and sensor type for one range, each bucketed alone."""
    n = scalar_bucket_count(start, end, interval_ms)
    rows = range_half_open(readings, start, end).where(
        F.col("host_name").isNotNull() & F.col("sensor_type").isNotNull()
    )
    if n == 0:
        rows = rows.limit(0)
        n = 1
    peaks = auto_buckets(
        rows.select("host_name", "sensor_type", "ts", F.col("sensor_value").alias("value")),
        n,
        keys=["host_name", "sensor_type"],
    )
    return peaks.select("host_name", "sensor_type", "ts", "value")


def trend_status_band(trends: DataFrame) -> DataFrame:
    """Each trend reading with ``band``: critical when falling, ok when rising."""
    return trends.withColumn("band", trend_band(F.col("trend_value")))


def trend_latest_status(trends: DataFrame) -> DataFrame:
    """Latest trend reading and its band per host, type and probe.

    The latest reading is the greatest ``(ts, _id)``, found by a plain
    aggregate, so each group reduces on its map side before the shuffle.
    """
    latest = trends.where(F.col("ts").isNotNull()).groupBy("host_name", "sensor_type", "sensor_name").agg(
        F.max(F.struct("ts", "_id", "trend_value")).alias("_last")
    )
    return latest.select(
        "host_name", "sensor_type", "sensor_name",
        F.col("_last.ts").alias("ts"),
        F.col("_last.trend_value").alias("trend_value"),
        trend_band(F.col("_last.trend_value")).alias("band"),
    )


# --- the same queries in portable SQL (DuckDB dialect), used to test this module.
# Each runs over views named after the tables, with the example dashboard's
# panel settings.

def downsample_sql(table: str, measure: str, name: str, where: str, n: int, keys: str = "") -> str:
    """Automatic-bucket peaks in SQL, ranking with a window over each series."""
    part = f"PARTITION BY {keys}" if keys else ""
    key_cols = f"{keys}, " if keys else ""
    return f"""
WITH sel AS (SELECT * FROM {table} WHERE {where}),
ranked AS (
  SELECT *, rank() OVER ({part} ORDER BY ts) AS r, count(*) OVER ({part}) AS total FROM sel
)
SELECT {key_cols}'{name}' AS name, max({measure}) AS value, min(ts) AS ts
FROM ranked GROUP BY {key_cols}((r - 1) * {n}) // total
"""


_RANGE = "ts >= TIMESTAMP '2026-03-02 00:00:00' AND ts < TIMESTAMP '2026-03-05 00:00:00'"

SENSOR_SERIES_SQL = """
SELECT 'value' AS name, sensor_value AS value, ts FROM sensor_value
WHERE host_name = 'rpi-aa03' AND sensor_type = 'temperature'
  AND ts BETWEEN TIMESTAMP '2026-03-02 06:00:00' AND TIMESTAMP '2026-03-02 18:00:00'
"""

SENSOR_DOWNSAMPLE_SQL = downsample_sql(
    "sensor_value", "sensor_value", "value",
    f"host_name = 'rpi-aa03' AND sensor_type = 'temperature' AND {_RANGE}", 432,
)

TREND_DOWNSAMPLE_SQL = downsample_sql(
    "trend_value", "trend_value", "trend",
    f"host_name = 'rpi-aa03' AND sensor_type = 'temperature' AND sensor_name = 'dht22-1' AND {_RANGE}", 432,
)

SENSOR_COMPARE_SQL = f"""
SELECT name, value, ts FROM ({downsample_sql(
    "(SELECT *, CASE sensor_name WHEN 'dht22-1' THEN 'indoor' ELSE 'outdoor' END AS label FROM sensor_value)",
    "sensor_value", "x",
    f"host_name = 'rpi-aa03' AND sensor_type = 'temperature' AND sensor_name IN ('dht22-1', 'ds18b20-out') AND {_RANGE}",
    432, keys="label",
).replace("'x' AS name", "label AS name")})
"""

SENSOR_TREND_PANEL_SQL = f"""
SELECT 0 AS target_index, name, ts, value FROM ({TREND_DOWNSAMPLE_SQL})
UNION ALL
SELECT 1 AS target_index, name, ts, value FROM ({downsample_sql(
    "sensor_value", "sensor_value", "value",
    f"host_name = 'rpi-aa03' AND sensor_type = 'temperature' AND sensor_name = 'dht22-1' AND {_RANGE}", 432,
)})
"""

SENSOR_COUNTS_SQL = """
SELECT sensor_name || ':' || sensor_type AS name, count(*) AS value, max(ts) AS ts FROM sensor_value
WHERE ts >= TIMESTAMP '2026-03-03 00:00:00' AND ts < TIMESTAMP '2026-03-04 00:00:00'
GROUP BY sensor_name, sensor_type
"""

SENSOR_INVENTORY_SQL = """
SELECT host_name, sensor_type, sensor_name, count(*) AS readings, min(ts) AS first_ts, max(ts) AS last_ts
FROM sensor_value GROUP BY ALL
"""

SENSOR_DOWNSAMPLE_ALL_SQL = f"""
SELECT host_name, sensor_type, ts, value FROM ({downsample_sql(
    "sensor_value", "sensor_value", "value",
    f"host_name IS NOT NULL AND sensor_type IS NOT NULL AND {_RANGE}", 432, keys="host_name, sensor_type",
)})
"""

TREND_STATUS_BAND_SQL = """
SELECT *, CASE WHEN isnan(trend_value) THEN NULL WHEN trend_value < 0 THEN 'critical'
               WHEN trend_value > 0 THEN 'ok' END AS band
FROM trend_value
"""

TREND_LATEST_STATUS_SQL = """
SELECT host_name, sensor_type, sensor_name, ts, trend_value,
       CASE WHEN isnan(trend_value) THEN NULL WHEN trend_value < 0 THEN 'critical'
            WHEN trend_value > 0 THEN 'ok' END AS band
FROM (SELECT *, row_number() OVER (PARTITION BY host_name, sensor_type, sensor_name
                                   ORDER BY ts DESC, _id DESC) AS rn
      FROM trend_value WHERE ts IS NOT NULL)
WHERE rn = 1
"""

HOST_OPTIONS_SQL = """
SELECT DISTINCT host_name AS text, host_name AS value FROM sensor_value WHERE host_name IS NOT NULL
"""

SENSOR_TYPE_OPTIONS_SQL = """
SELECT DISTINCT sensor_type AS text, sensor_type AS value FROM sensor_value WHERE sensor_type IS NOT NULL
"""

OPTION_LIST_OBJECTS_SQL = """
SELECT {'host_name': host_name, 'sensor_type': sensor_type} AS text,
       row_number() OVER (ORDER BY host_name COLLATE "C", sensor_type COLLATE "C") - 1 AS value
FROM (SELECT DISTINCT host_name, sensor_type FROM sensor_value
      WHERE host_name IS NOT NULL AND sensor_type IS NOT NULL)
"""

SENSOR_SERIES_ASSEMBLED_SQL = f"""
SELECT name AS target,
       list({{'ms': epoch_us(ts) // 1000, 'value': value}} ORDER BY epoch_us(ts) // 1000 NULLS FIRST, value NULLS FIRST)
         AS datapoints
FROM ({SENSOR_COMPARE_SQL}) GROUP BY name
"""

READINGS_TABLE_PANEL_SQL = """
SELECT * FROM (SELECT * FROM sensor_value UNION ALL BY NAME SELECT * FROM trend_value)
WHERE ts >= TIMESTAMP '2026-03-03 00:00:00' AND ts < TIMESTAMP '2026-03-04 00:00:00'
"""
