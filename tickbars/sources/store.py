"""The price store and the session store: tables partitioned by resolution.

Raw points and bars share one table, told apart by the ``interval`` tag, so
a chart reading one resolution prunes every other partition. Within one, the
rows of a symbol and an hour share a file, so a chart of one symbol skips most
files' row groups. Whole rewrites are new versions of a store, of which readers
take the last complete one.
"""

from __future__ import annotations

import time
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.operators.bars import FIVE_MINUTE_TAG, ONE_MINUTE_TAG, RAW_TAG, multi_width_bars

# Width in seconds and tag of the bars that a backfill writes; each width divides the last.
BACKFILL_BARS = [(60, ONE_MINUTE_TAG), (300, FIVE_MINUTE_TAG)]

# Columns of the price store, without a document id.
PRICE_STORE_SCHEMA = (
    "start timestamp, end timestamp, symbol string, averageRate double, count bigint, "
    "max double, min double, interval string"
)

# Columns of the session store.
SESSION_STORE_SCHEMA = (
    "symbol string, interval string, Date timestamp, start timestamp, end timestamp, "
    "Open double, High double, Low double, Close double, Volume bigint, state int, avg double"
)


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_cols: Iterable[str] = ("interval",),
    fmt: str = "parquet",
    replace: bool = True,
    complete: bool = True,
    cluster_by: Iterable[Column] | None = None,
) -> None:
    """Write ``df`` partitioned by ``partition_cols``.

    With ``replace`` the partitions present in ``df`` are overwritten and
    others kept; without it rows are appended. For a partition column with
    many values, ``cluster_by`` first hash-partitions rows on the partition
    columns plus these extra keys: each task then writes few folders (no
    tasks-times-values explosion of small files), and the extra keys keep a
    hot value spread over many tasks. A write that others will follow is not
    ``complete`` and leaves no success mark.
    """
    partition_cols = list(partition_cols)
    if cluster_by is not None:
        df = df.repartition(*[F.col(c) for c in partition_cols], *cluster_by)
    writer = df.write.format(fmt).partitionBy(*partition_cols)
    if not complete:
        writer = writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    if replace:
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.mode("append")
    writer.save(path)


def clustered(rows: DataFrame) -> DataFrame:
    """Price store rows with those of one symbol and hour in one partition, to be written together.

    A busy symbol still spreads over as many partitions as it has hours. In a
    batch, rows are sorted too, so that each row group holds few symbols.
    """
    dealt = rows.repartition(F.col("symbol"), F.date_trunc("hour", "start"))
    return dealt if rows.isStreaming else dealt.sortWithinPartitions("interval", "symbol", "start")


def make_folder(spark: SparkSession, path: str) -> None:
    """Make a folder in any file system that Spark reads, if it isn't there."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(folder)


def _matches(spark: SparkSession, pattern: str) -> list[str]:
    """The paths that a glob pattern finds in any file system that Spark reads."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return [status.getPath().toString() for status in found or []]


def new_version(path: str) -> str:
    """A folder for one complete write of a store.

    A rerun writes a version of its own and readers take the last complete one,
    so nothing of an earlier result shows through and no file is deleted.
    """
    return f"{path.rstrip('/')}/version={time.time_ns()}"


def latest_version(spark: SparkSession, path: str) -> str:
    """The folder of the last complete version, or the path itself if it has none."""
    done = _matches(spark, f"{path.rstrip('/')}/version=*/_SUCCESS")
    return max(done).rpartition("/")[0] if done else path


def with_live_rows(backfill: DataFrame, live: DataFrame) -> DataFrame:
    """The price store that a backfill and the live job wrote together, every tick once.

    Their rows meet in the five-minute windows from the live job's first tick
    to the backfill's last. Outside these, rows are taken as they are. Inside,
    the live job adds the points that the backfill lacks, and bars are made
    anew from the points of both, so that late ticks and windows of which each
    writer saw a part are whole. Points without a time are compared likewise.
    Points carry no message id: equal ones count as often as the writer with
    more of them has them.
    """
    width = BACKFILL_BARS[-1][0] * 1_000_000
    tags = [RAW_TAG, *(tag for _, tag in BACKFILL_BARS)]
    shared = F.col("interval").isin(tags)
    first = live.where(shared).agg(F.unix_micros(F.min("start"))).first()[0]
    last = backfill.where(F.col("interval") == RAW_TAG).agg(F.unix_micros(F.max("start"))).first()[0]
    inside = F.col("start").isNull()
    if first is not None and last is not None:
        low, high = (F.timestamp_micros(F.lit(t // width * width)) for t in (first, last + width))
        inside = inside | ((F.col("start") >= low) & (F.col("start") < high))

    here = inside & (F.col("interval") == RAW_TAG)
    points = backfill.where(here).unionByName(live.where(here).exceptAll(backfill.where(here)))
    bars = multi_width_bars(points, BACKFILL_BARS, time_col="start", price_col="averageRate")
    parts = [backfill.where(~inside), live.where(~inside | ~shared), points, bars]
    return reduce(DataFrame.unionByName, parts)


def read_store(
    spark: SparkSession, path: str, schema: str, tags: Iterable[str] | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Read a store with its fixed schema, optionally only some ``interval`` tags.

    The tag filter is on the partition column, so unread partitions are
    never listed or opened. Of a versioned store the last complete version is
    read, and of streamed folders only what their commit logs list. A store
    that has both is read as :func:`with_live_rows` combines them.
    """
    version = latest_version(spark, path)
    streamed = [p.rpartition("/")[0] for p in _matches(spark, f"{path.rstrip('/')}/interval=*/_spark_metadata")]
    reader = spark.read.format(fmt).schema(schema)
    columns = [f.split()[0] for f in schema.split(", ")]
    if streamed:
        df = reduce(DataFrame.unionByName, map(reader.load, streamed)).select(*columns)
        if version != path:
            df = with_live_rows(reader.load(version).select(*columns), df)
    else:
        df = reader.load(version)
    if tags is not None:
        df = df.where(F.col("interval").isin(list(tags)))
    return df.select(*columns)
