"""Expressions for daily trading sessions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickbars.functions.timefns import utc_midnight

_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def session_date(text: Column) -> Column:
    """A session date written ``YYYY-MM-DD`` (blanks trimmed), at 00:00 UTC.

    Other layouts and impossible days (a 31st in a short month) give null.
    """
    trimmed = F.trim(text)
    day = F.when(trimmed.rlike(_ISO_DATE), F.try_to_date(trimmed, "yyyy-MM-dd"))
    return utc_midnight(day)


def session_direction(open_: Column, close: Column) -> Column:
    """1 for an up day (``Open < Close``), otherwise -1; flat or unknown days count as down."""
    return F.when(open_ < close, F.lit(1)).otherwise(F.lit(-1)).cast("int")


def mid_price(high: Column, low: Column) -> Column:
    """Midpoint of the day's high and low; null if either is missing."""
    return (high.cast("double") + low.cast("double")) / 2
