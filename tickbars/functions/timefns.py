"""Time conversions that do not depend on the session time zone.

Spark's ``to_date`` and date-to-timestamp casts follow
``spark.sql.session.timeZone``. The helpers here work on the epoch value
directly, so "UTC day" and "midnight UTC" mean the same on every cluster.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
# Largest epoch-millisecond magnitude that still fits a microsecond timestamp.
_MAX_EPOCH_MS = 9_223_372_036_854_775


def event_time(epoch_ms: Column) -> Column:
    """Epoch milliseconds to a timestamp, truncated to whole seconds.

    Values outside the timestamp range give null instead of failing the task.
    """
    ms = epoch_ms.cast("bigint")
    return F.when(
        ms.between(-_MAX_EPOCH_MS, _MAX_EPOCH_MS), F.timestamp_millis(ms - ms % 1000)
    )


def epoch_millis(ts: Column) -> Column:
    """A timestamp's epoch milliseconds, dropping microseconds."""
    return F.unix_millis(ts)


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / MICROS_PER_DAY).cast("int"))


def utc_midnight(day: Column) -> Column:
    """A date as the timestamp of its 00:00 UTC."""
    return F.timestamp_seconds(F.unix_date(day).cast("bigint") * 86_400)


def micros_between(later: Column, earlier: Column) -> Column:
    """Microseconds from ``earlier`` to ``later``."""
    return F.unix_micros(later) - F.unix_micros(earlier)
