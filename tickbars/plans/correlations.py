"""Which symbols move together: correlations of price changes for every pair of symbols.

Each symbol's changes become one series, as long as the feed has windows. The
symbols are dealt into blocks, and each pair of blocks is one group that works
out all its pairs of symbols at once. So a series is copied once per block, not
once per symbol, and no window's symbols are joined with each other.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickbars.plans.feed import BARS_1H_SQL

CORRELATION_SCHEMA = "symbol_a string, symbol_b string, windows bigint, correlation double"

# Symbols per block: two blocks of ten years of hourly changes take some 90 MB.
BLOCK_SYMBOLS = 64

# Changes that all lie this close together don't move, and have no correlation.
STILL = 1e-9


def price_changes(bars: DataFrame) -> DataFrame:
    """The share by which each bar's average differs from that of the bar just before it: ``symbol, start, change``.

    Both averages must be finite and above 0, and the windows adjacent.
    """
    price = F.col("averageRate")
    priced = bars.where(F.col("symbol").isNotNull() & (price > 0) & (price < float("inf")))
    in_order = Window.partitionBy("symbol").orderBy("start")
    before = priced.withColumn("last_end", F.lag("end").over(in_order)).withColumn("last", F.lag(price).over(in_order))
    return before.where(F.col("last_end") == F.col("start")).select("symbol", "start", (price / F.col("last") - 1).alias("change"))


def correlations(changes: DataFrame, least_windows: int = 10) -> DataFrame:
    """Pearson's coefficient of the changes of every two symbols over the windows that both have.

    Pairs need ``least_windows`` of these. The coefficient is null if either
    symbol's changes there are all the same. ``symbol_a`` comes before ``symbol_b``.
    """
    series = changes.groupBy("symbol").agg(
        F.collect_list(F.unix_micros("start")).alias("starts"), F.collect_list("change").alias("changes")
    ).checkpoint()
    blocks = max(1, math.ceil(series.count() / BLOCK_SYMBOLS))
    block = F.pmod(F.xxhash64("symbol"), F.lit(blocks))
    others = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("other")
    dealt = series.select("*", block.alias("block"), others)
    pairs = dealt.groupBy(F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    return pairs.applyInPandas(lambda key, group: _block_pairs(key, group, least_windows), CORRELATION_SCHEMA)


def _block_pairs(key: tuple, series: pd.DataFrame, least_windows: int) -> pd.DataFrame:
    """The correlations between the symbols of two blocks, or of one block with itself."""
    low, high = key
    slots = np.unique(np.concatenate(series["starts"].to_list()))
    table = np.full((len(slots), len(series)), np.nan)
    for place, (starts, changes) in enumerate(zip(series["starts"], series["changes"])):
        table[np.searchsorted(slots, starts), place] = changes
    names, blocks = series["symbol"].to_numpy(), series["block"].to_numpy()
    found = []
    for place in np.flatnonzero(blocks == low):
        partners = np.flatnonzero((blocks == high) & ((low != high) | (names > names[place])))
        both = ~np.isnan(table[:, partners]) & ~np.isnan(table[:, [place]])
        shared = both.sum(axis=0)
        partners, both, shared = (part[..., shared >= least_windows] for part in (partners, both, shared))
        if not len(partners):
            continue
        (x, x_still), (y, y_still) = (_centred(table[:, columns], both, shared) for columns in ([place], partners))
        with np.errstate(invalid="ignore", divide="ignore"):
            rate = (x * y).sum(axis=0) / np.sqrt((x * x).sum(axis=0) * (y * y).sum(axis=0))
        rate = np.where(x_still | y_still, np.nan, np.clip(rate, -1, 1))
        for partner, windows, value in zip(names[partners], shared, rate):
            found.append((*sorted((names[place], partner)), windows, None if np.isnan(value) else value))
    return pd.DataFrame(found, columns=["symbol_a", "symbol_b", "windows", "correlation"])


def _centred(values: np.ndarray, both: np.ndarray, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Changes less their mean over the shared windows, 0 elsewhere, and whether all are the same."""
    kept = np.where(both, values, 0)
    still = np.where(both, values, -np.inf).max(axis=0) - np.where(both, values, np.inf).min(axis=0) <= STILL
    return np.where(both, kept - kept.sum(axis=0) / shared, 0), still


# --- the same in DuckDB SQL over a ``feed_records`` view; used to test this module.

PRICE_CORRELATIONS_SQL = f"""
WITH bars AS MATERIALIZED (
  SELECT * FROM ({BARS_1H_SQL}) WHERE symbol IS NOT NULL AND isfinite(averageRate) AND averageRate > 0
), changes AS MATERIALIZED (
  SELECT b.symbol, b.start, b.averageRate / a.averageRate - 1 AS change
  FROM bars b JOIN bars a ON a.symbol = b.symbol AND a."end" = b.start
)
SELECT x.symbol AS symbol_a, y.symbol AS symbol_b, count(*) AS windows,
       CASE WHEN max(x.change) - min(x.change) > 1e-9 AND max(y.change) - min(y.change) > 1e-9
            THEN corr(x.change, y.change) END AS correlation
FROM changes x JOIN changes y ON x.start = y.start AND x.symbol < y.symbol
GROUP BY x.symbol, y.symbol HAVING count(*) >= 10
"""
