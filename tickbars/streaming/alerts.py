"""Alerts while the feed runs: a symbol's price has moved by a chosen share since its last alert.

Every topic partition and symbol is watched on its own. Its state is the price
of the last alert and the time of the last tick, kept in Spark's state store, so
that neither a restart nor the cut into micro-batches changes an alert.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tickbars.functions.decode import with_ticks
from tickbars.plans.feed import MESSAGE_KEY
from tickbars.sources.catalog import table_path
from tickbars.sources.feed import archived_feed_stream
from tickbars.sources.store import make_folder
from tickbars.sources.workdir import fresh_dir
from tickbars.streaming.jobs import AVAILABLE_NOW, await_all, state_partitions

ALERT_SCHEMA = "topic_partition int, msg_offset bigint, symbol string, timestamp timestamp, base double, price double"


def _watch(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState, share: float) -> Iterator[pd.DataFrame]:
    """Alerts of one topic partition and symbol from the new ticks of a micro-batch."""
    base, latest = state.get if state.exists else (None, np.iinfo(np.int64).min)
    ticks = pd.concat(frames).sort_values("msg_offset")
    # A tick older than one before it is skipped.
    newest = np.maximum(np.maximum.accumulate(ticks["micros"].to_numpy()), latest)
    ticks = ticks[ticks["micros"].to_numpy() >= newest]
    alerts = []
    for offset, micros, price in zip(ticks["msg_offset"], ticks["micros"], ticks["price"]):
        if base is None:
            base = price
        elif abs(price - base) >= share * base:
            alerts.append((*key, offset, micros, base, price))
            base = price
    state.update((float(base), int(newest[-1])))
    if alerts:
        yield pd.DataFrame(alerts, columns=["topic_partition", "symbol", "msg_offset", "micros", "base", "price"])


def price_alerts(records: DataFrame, share: float, spread: int | None = None) -> DataFrame:
    """A stream of alerts from a feed stream: ticks whose price differs from ``base`` by ``share`` of it or more.

    The first tick's price is the first ``base``, then that of each alert.
    Ticks count in the order of their offsets. They need a symbol, a time and a
    finite price above 0. A task holds the offsets, times and prices that one
    micro-batch has of a symbol, so limit how much of a backlog one takes where
    the stream is opened.
    """
    if not share > 0:
        raise ValueError(f"the share must be positive, got {share}")
    values = records.select(*MESSAGE_KEY, "value")
    ticks = with_ticks(values.repartition(spread) if spread else values)
    price = F.col("rateUsd")
    whole = F.col("symbol").isNotNull() & F.col("timestamp").isNotNull() & (price > 0) & (price < float("inf"))
    watched = ticks.where(whole).select(*MESSAGE_KEY, "symbol", F.unix_micros("timestamp").alias("micros"), price.alias("price"))
    alerts = watched.groupBy("topic_partition", "symbol").applyInPandasWithState(
        partial(_watch, share=share),
        "topic_partition int, symbol string, msg_offset bigint, micros bigint, base double, price double",
        "base double, latest bigint", "append", GroupStateTimeout.NoTimeout,
    )
    return alerts.select("topic_partition", "msg_offset", "symbol", F.timestamp_micros("micros").alias("timestamp"), "base", "price")


def start_alerts(records: DataFrame, output: str, checkpoint: str, share: float = 0.02, trigger: dict = AVAILABLE_NOW,
                 spread: int | None = None, name: str = "price_alerts") -> StreamingQuery:
    """Append the alerts of a feed stream to a folder, each once."""
    make_folder(records.sparkSession, output)
    writer = price_alerts(records, share, spread).writeStream.format("parquet").queryName(name)
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start(output)


def live_price_alerts(spark: SparkSession, root: str, share: float = 0.02, output: str | None = None,
                      checkpoint: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Replay the archived feed and return the alerts that it raises."""
    work = fresh_dir(spark, "price-alerts")
    output = output or f"{work}/alerts"
    records = archived_feed_stream(spark, table_path(root, "feed_records"), files_per_batch)
    cores = spark.sparkContext.defaultParallelism
    with state_partitions(spark, cores):
        query = start_alerts(records, output, checkpoint or f"{work}/checkpoint", share, spread=cores)
    await_all(spark, [query])
    return spark.read.schema(ALERT_SCHEMA).parquet(output)
