"""Aggregates over the rows near each row in time, without a task per series.

A plain range window sends a whole series, possibly a third of all readings,
through one task. Here time is cut into slices a few spans wide. A row is
copied to the next slice only if rows there can see it, so every slice holds
all that its own rows need and can be worked on alone.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

# Width of a slice in spans: a wider one copies fewer rows, a narrower one makes smaller tasks.
SPANS_PER_SLICE = 8


def with_nearby(rows: DataFrame, keys: Sequence[str], time_col: str, before: int, after: int,
                measures: dict[str, Callable[[WindowSpec, Column], Column]]) -> DataFrame:
    """Add columns computed over rows of the same keys from ``before`` to ``after`` microseconds away.

    Each measure gets the window of a row's neighbours, itself included, and
    the row's time as microseconds since the start of its slice. Null keys are
    a key like others. Rows need a time.
    """
    if before < 0 or after < 0 or before + after == 0:
        raise ValueError(f"the span around a row must be positive, got {before} and {after}")
    width = SPANS_PER_SLICE * (before + after)
    moment = F.unix_micros(time_col)
    seen_from = F.sequence(_slice(moment - after, width), _slice(moment + before, width))
    copies = rows.select("*", moment.alias("_moment"), F.explode(seen_from).alias("_slice"))
    near = Window.partitionBy(*keys, "_slice").orderBy("_moment").rangeBetween(-before, after)
    since = F.col("_moment") - F.col("_slice") * width
    found = copies.select("*", *(measure(near, since).alias(name) for name, measure in measures.items()))
    return found.where(F.col("_slice") == _slice(F.col("_moment"), width)).drop("_moment", "_slice")


def _slice(moment: Column, width: int) -> Column:
    """The number of the slice that holds a moment."""
    return ((moment - F.pmod(moment, F.lit(width))) / width).cast("bigint")
