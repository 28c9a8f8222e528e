"""Tumbling-window bars: mean, count, maximum and minimum price per key.

One function serves every width and both execution modes. Windows are
half-open and aligned to the Unix epoch (Spark's ``window``); rows with a
null time fall out, and a null key forms its own group. ``count`` counts
rows, the other measures skip null prices, and NaN propagates into the mean
and wins the maximum, as Spark's aggregates do.

The grouping key includes the window, so a hot symbol spreads over as many
shuffle partitions as it has windows, and the partial aggregate runs before
the exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BAR_COLUMNS = ["start", "end", "symbol", "averageRate", "count", "max", "min", "interval"]

# Resolution tags of the price store.
RAW_TAG = "0"
ONE_MINUTE_TAG = "1mn"
FIVE_MINUTE_TAG = "5mn"


def width_string(seconds: int) -> str:
    """A window width in seconds as Spark's duration text."""
    if int(seconds) != seconds or seconds <= 0:
        raise ValueError(f"bar width must be a positive whole number of seconds, got {seconds!r}")
    return f"{int(seconds)} seconds"


def window_bars(
    ticks: DataFrame,
    width_seconds: int,
    tag: str,
    time_col: str = "timestamp",
    price_col: str = "rateUsd",
    key_col: str = "symbol",
) -> DataFrame:
    """Bars of ``width_seconds`` per ``key_col``, tagged ``interval = tag``.

    Works on a batch or a streaming DataFrame; for streams, set the watermark
    on ``time_col`` first.
    """
    price = F.col(price_col)
    grouped = ticks.groupBy(F.col(key_col).alias("symbol"), F.window(time_col, width_string(width_seconds)))
    bars = grouped.agg(
        F.avg(price).alias("averageRate"),
        F.count(F.lit(1)).alias("count"),
        F.max(price).alias("max"),
        F.min(price).alias("min"),
    )
    return bars.select(
        F.col("window.start").alias("start"),
        F.col("window.end").alias("end"),
        "symbol",
        "averageRate",
        "count",
        "max",
        "min",
        F.lit(tag).alias("interval"),
    )


def multi_width_bars(
    ticks: DataFrame,
    widths: list[tuple[int, str]],
    time_col: str = "timestamp",
    price_col: str = "rateUsd",
    key_col: str = "symbol",
) -> DataFrame:
    """Bars of several widths in one aggregation (batch only).

    Each tick is tagged once per ``(width_seconds, tag)`` with its window
    start, and a single grouped aggregate over ``(tag, key, start)`` builds
    every width: one scan and one shuffle instead of one per width. Window
    starts follow the same epoch alignment as :func:`window_bars`.
    """
    for seconds, _tag in widths:
        width_string(seconds)
    specs = F.array(*[
        F.struct(F.lit(tag).alias("interval"), F.lit(int(seconds) * 1_000_000).alias("w")) for seconds, tag in widths
    ])
    ts_us = F.unix_micros(F.col(time_col))
    tagged = ticks.where(F.col(time_col).isNotNull()).select(
        F.col(key_col).alias("symbol"), F.col(price_col).alias("_p"), ts_us.alias("_us"), F.inline(specs)
    )
    starts = tagged.withColumn("_start", F.col("_us") - F.pmod(F.col("_us"), F.col("w")))
    bars = starts.groupBy("interval", "symbol", "_start", "w").agg(
        F.avg("_p").alias("averageRate"),
        F.count(F.lit(1)).alias("count"),
        F.max("_p").alias("max"),
        F.min("_p").alias("min"),
    )
    return bars.select(
        F.timestamp_micros(F.col("_start")).alias("start"),
        F.timestamp_micros(F.col("_start") + F.col("w")).alias("end"),
        "symbol", "averageRate", "count", "max", "min", "interval",
    )


def raw_points(ticks: DataFrame) -> DataFrame:
    """Each tick as a raw point of the store: ``start, interval="0", averageRate, symbol``."""
    return ticks.select(
        F.col("timestamp").alias("start"),
        F.lit(RAW_TAG).alias("interval"),
        F.col("rateUsd").alias("averageRate"),
        F.col("symbol"),
    )


def raw_points_as_store_rows(ticks: DataFrame) -> DataFrame:
    """Raw points widened to the store's columns, with null bar measures."""
    return raw_points(ticks).select(
        "start",
        F.lit(None).cast("timestamp").alias("end"),
        "symbol",
        "averageRate",
        F.lit(None).cast("bigint").alias("count"),
        F.lit(None).cast("double").alias("max"),
        F.lit(None).cast("double").alias("min"),
        "interval",
    )
