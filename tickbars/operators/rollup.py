"""Fixed-width rollups of daily sessions.

Windows are ``k`` days wide, half-open and aligned to 1970-01-01 00:00 UTC,
so 29-day windows put 2024-01-01 in ``[2023-12-29, 2024-01-27)``. Each
instrument rolls up on its own. Days without a date fall out; a window
exists only if it holds a day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROLLUP_COLUMNS = ["symbol", "start", "end", "avg", "High", "Low", "interval", "Date"]


def rollup_tag(days: int) -> str:
    """Store tag of a k-day rollup: the 29-day rollup is ``1m``, others ``<k>d``."""
    return "1m" if days == 29 else f"{days}d"


def session_rollup(daily: DataFrame, days: int = 29, by: tuple[str, ...] = ("symbol",)) -> DataFrame:
    """Mean mid-price, highest high and lowest low per key and k-day window.

    ``daily`` needs ``Date`` (timestamp), ``avg`` (mid-price), ``High`` and
    ``Low``. The mean is unweighted over days with a mid-price.
    """
    if int(days) != days or days <= 0:
        raise ValueError(f"rollup width must be a positive whole number of days, got {days!r}")
    grouped = daily.groupBy(*by, F.window("Date", f"{int(days)} days"))
    rolled = grouped.agg(
        F.avg("avg").alias("avg"),
        F.max("High").alias("High"),
        F.min("Low").alias("Low"),
    )
    return rolled.select(
        *by,
        F.col("window.start").alias("start"),
        F.col("window.end").alias("end"),
        "avg",
        "High",
        "Low",
        F.lit(rollup_tag(int(days))).alias("interval"),
        F.col("window.start").alias("Date"),
    )
