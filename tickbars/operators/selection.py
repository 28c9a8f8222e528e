"""Selections every chart query starts with: tags, time ranges, fields, order.

They are plain filters and projections, so Catalyst pushes the equality and
range tests into the Parquet scan and prunes the columns that are dropped.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def match_tags(df: DataFrame, tags: Mapping[str, object]) -> DataFrame:
    """Rows whose columns equal every given value (ANDed); a ``None`` value is skipped.

    Comparison is exact: case and blanks matter, and null never matches.
    """
    cond: Column = F.lit(True)
    for column, value in tags.items():
        if value is not None:
            cond = cond & (F.col(column) == F.lit(value))
    return df.where(cond)


def range_half_open(df: DataFrame, start: dt.datetime, end: dt.datetime, ts: str = "ts") -> DataFrame:
    """Rows with ``start <= ts < end``; rows without a time drop out."""
    return df.where((F.col(ts) >= F.lit(start)) & (F.col(ts) < F.lit(end)))


def range_closed(df: DataFrame, start: dt.datetime, end: dt.datetime, ts: str = "ts") -> DataFrame:
    """Rows with ``start <= ts <= end``; rows without a time drop out."""
    return df.where(F.col(ts).between(F.lit(start), F.lit(end)))


def select_fields(df: DataFrame, keep: Iterable[str] | None = None, drop: Iterable[str] = ()) -> DataFrame:
    """Keep the listed columns (all when ``None``), then drop others such as a document id."""
    out = df if keep is None else df.select(*keep)
    return out.drop(*drop)


def tag_resolution(df: DataFrame, tag: str) -> DataFrame:
    """Add or replace the constant ``interval`` tag of a store row."""
    return df.withColumn("interval", F.lit(tag))


def sort_by_time(df: DataFrame, ts: str = "ts", descending: bool = False) -> DataFrame:
    """Order rows by time; a distributed range-partitioned sort."""
    return df.orderBy(F.col(ts).desc() if descending else F.col(ts).asc())


def count_and_latest(df: DataFrame, keys: Iterable[str], ts: str = "ts") -> DataFrame:
    """Per key (nulls form groups): ``n``, the row count, and ``latest``, the greatest time."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.max(ts).alias("latest"))


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """The distinct non-null values of one column, in no particular order."""
    return df.select(column).where(F.col(column).isNotNull()).distinct()
