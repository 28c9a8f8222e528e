"""What each probe's readings say over time: rates of change, and readings that stand out.

A probe is a host, sensor type and sensor name, compared exactly; a null one is
a value like others. Readings without a time or a finite value are left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickbars.operators.nearby import with_nearby

PROBE = ["host_name", "sensor_type", "sensor_name"]

MICROS_PER_HOUR = 3_600_000_000

# Fewer neighbours than this don't tell what is usual.
LEAST_NEIGHBOURS = 5


def measured(readings: DataFrame) -> DataFrame:
    """Readings with a time and a finite value."""
    # NaN is above infinity, and a null comparison keeps no row.
    return readings.where(F.col("ts").isNotNull() & (F.abs("sensor_value") < float("inf")))


def trends(readings: DataFrame, span_seconds: int = 3600) -> DataFrame:
    """Each probe's rate of change at every time it was read, as documents of the trend collection.

    ``trend_value`` is the slope per hour of the least-squares line through
    the readings of the last ``span_seconds``, null if these all have one time.
    A reading sent again counts once. ``_id`` follows from the probe and the time.
    """
    once = measured(readings).select("ts", *PROBE, "sensor_value").distinct()
    # A reading exactly one span old no longer counts.
    sloped = with_nearby(once, PROBE, "ts", span_seconds * 1_000_000 - 1, 0, {
        "slope": lambda near, since: F.regr_slope("sensor_value", since.cast("double")).over(near),
        "previous": lambda near, since: F.max("ts").over(near.rowsBetween(-1, -1)),
    })
    # Readings of one time have the same slope; the first stands for them.
    first = sloped.where(F.col("previous").isNull() | (F.col("previous") < F.col("ts")))
    key = F.to_json(F.struct(*PROBE, F.unix_micros("ts").alias("ts")))
    return first.select(
        F.left(F.sha2(key, 256), F.lit(24)).alias("_id"), "ts", *PROBE,
        (F.col("slope") * MICROS_PER_HOUR).alias("trend_value"),
    )


def median(values: Column) -> Column:
    """The middle value of a sorted array, the mean of the middle two for an even number."""
    size = F.size(values)
    low, high = (F.element_at(values, F.floor(n / 2).cast("int")) for n in (size + 1, size + 2))
    return (low + high) / 2


def spikes(readings: DataFrame, span_seconds: int = 3600, factor: float = 4.4478) -> DataFrame:
    """Readings that lie far from the others their probe gave around the same time.

    A reading's neighbours are its probe's readings up to ``span_seconds``
    before or after it, itself included. It is a spike if its distance from
    their ``median`` is more than ``factor`` times their ``deviation``, the
    median of their distances. 4.4478 is three standard deviations of normally
    distributed values.
    """
    span = span_seconds * 1_000_000
    near = with_nearby(measured(readings), PROBE, "ts", span, span, {
        "near": lambda near, since: F.collect_list("sensor_value").over(near),
    })
    usual = _computed(near.where(F.size("near") >= LEAST_NEIGHBOURS), "ranked", F.sort_array("near"))
    usual = usual.withColumn("median", median(F.col("ranked")))
    distances = F.transform("ranked", lambda value: F.abs(value - F.col("median")))
    spread = _computed(usual, "distances", F.sort_array(distances)).withColumn("deviation", median(F.col("distances")))
    far = F.abs(F.col("sensor_value") - F.col("median")) > factor * F.col("deviation")
    return spread.where(far).drop("near", "ranked", "distances")


def _computed(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a costly column once: Catalyst copies no expression through an ``explode`` into later filters."""
    return rows.select("*", F.explode(F.array(value)).alias(name))


# --- the same queries in DuckDB SQL over a ``sensor_value`` view; used to test this module.

_MEASURED_SQL = "SELECT * FROM sensor_value WHERE ts IS NOT NULL AND isfinite(sensor_value)"

# DuckDB gives NaN for readings of one time.
SENSOR_TREND_BUILD_SQL = f"""
SELECT DISTINCT ON (host_name, sensor_type, sensor_name, ts) * REPLACE (if(isnan(trend_value), NULL, trend_value) AS trend_value)
FROM (SELECT ts, host_name, sensor_type, sensor_name,
       regr_slope(sensor_value, epoch_us(ts - TIMESTAMP '2026-03-02') / 3600000000) OVER (
         PARTITION BY host_name, sensor_type, sensor_name ORDER BY ts
         RANGE BETWEEN INTERVAL 3599999999 MICROSECONDS PRECEDING AND CURRENT ROW) AS trend_value
FROM (SELECT DISTINCT ts, host_name, sensor_type, sensor_name, sensor_value FROM ({_MEASURED_SQL})))
"""

SENSOR_SPIKES_SQL = f"""
SELECT * FROM (
  SELECT *, median(sensor_value) OVER near AS median, mad(sensor_value) OVER near AS deviation,
         count(*) OVER near AS neighbours
  FROM ({_MEASURED_SQL})
  WINDOW near AS (PARTITION BY host_name, sensor_type, sensor_name ORDER BY ts
                  RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND INTERVAL 1 HOUR FOLLOWING)
) WHERE neighbours >= 5 AND abs(sensor_value - median) > 4.4478 * deviation
"""
