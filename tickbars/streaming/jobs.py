"""The live ingest job: decoded ticks to raw points and bars in one store.

One streaming query decodes the feed and appends every tick as a raw point.
The raw points are the log from which the bars are made: one-minute bars with
a one-minute watermark and five-minute bars with a five-minute watermark. Bars
use append mode, so each bar is written once, when the watermark passes its
end; ticks arriving for a closed bar are dropped by Spark and counted in the
query's progress.

Each output is a Parquet file sink under ``<store>/interval=<tag>`` with its
own checkpoint. The file sink's commit log makes every micro-batch
exactly-once: a restart from the checkpoints neither duplicates nor loses
rows, and readers see only committed files.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickbars.functions.decode import TICK_COLUMNS, with_ticks
from tickbars.operators.bars import (
    BAR_COLUMNS,
    FIVE_MINUTE_TAG,
    ONE_MINUTE_TAG,
    RAW_TAG,
    multi_width_bars,
    raw_points_as_store_rows,
    window_bars,
)
from tickbars.plans.prices import charts_all
from tickbars.sources.catalog import table_path
from tickbars.sources.feed import archived_feed_stream, kafka_feed_stream
from tickbars.sources.store import PRICE_STORE_SCHEMA, clustered, make_folder, read_store
from tickbars.sources.workdir import fresh_dir

# (tag, width in seconds, lateness allowance in seconds) of the streamed bars.
BAR_SPECS = ((ONE_MINUTE_TAG, 60, 60), (FIVE_MINUTE_TAG, 300, 300))

AVAILABLE_NOW = {"availableNow": True}

# State store that keeps bar state off the JVM heap; suits many symbols.
# Set it on the session before a query's first run (it is fixed per checkpoint).
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def stream_ticks(records: DataFrame, spread: int | None = None) -> DataFrame:
    """Decoded ticks of a feed stream; nothing is filtered.

    With ``spread``, each micro-batch is repartitioned round-robin into that
    many partitions before the CPU-heavy decoding, for sources that arrive
    in fewer splits than there are cores.
    """
    values = records.select("value")
    if spread:
        values = values.repartition(spread)
    return with_ticks(values).select(*TICK_COLUMNS)


def streamed_bars(ticks: DataFrame, width_seconds: int, tag: str, delay_seconds: int) -> DataFrame:
    """Watermarked tumbling bars of a tick stream."""
    marked = ticks.withWatermark("timestamp", f"{int(delay_seconds)} seconds")
    return window_bars(marked, width_seconds, tag)


def _sink(df: DataFrame, path: str, checkpoint: str, trigger: dict, name: str) -> StreamingQuery:
    return (
        df.writeStream.format("parquet")
        .queryName(name)
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start(path)
    )


def start_raw_points(ticks: DataFrame, store: str, checkpoints: str, trigger: dict = AVAILABLE_NOW,
                     name: str = "raw_points") -> StreamingQuery:
    """Append every tick as a raw point (tag ``0``) to the store."""
    return _sink(clustered(raw_points_as_store_rows(ticks)), f"{store}/interval={RAW_TAG}",
                 f"{checkpoints}/{RAW_TAG}", trigger, name)


@contextmanager
def state_partitions(spark: SparkSession, n: int | None):
    """Start stateful queries with ``n`` state partitions (Spark reads the count at a
    query's first start and keeps it in the checkpoint); the session setting is
    restored afterwards. ``None`` keeps the session's own setting."""
    if n is None:
        yield
        return
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(int(n)))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def start_bars(ticks: DataFrame, tag: str, width_seconds: int, delay_seconds: int, store: str,
               checkpoints: str, trigger: dict = AVAILABLE_NOW, name: str | None = None) -> StreamingQuery:
    """Append closed bars of one width to the store."""
    bars = clustered(streamed_bars(ticks, width_seconds, tag, delay_seconds))
    return _sink(bars, f"{store}/interval={tag}", f"{checkpoints}/{tag}", trigger, name or f"bars_{tag}")


def logged_ticks(spark: SparkSession, store: str, max_files: int | None = None) -> DataFrame:
    """The ticks that the live job has stored as raw points, as a stream: each committed one once.

    ``max_files`` limits the files, oldest first, that one micro-batch takes.
    """
    reader = spark.readStream.schema(PRICE_STORE_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    points = reader.parquet(f"{store}/interval={RAW_TAG}")
    return points.select("symbol", F.col("averageRate").alias("rateUsd"), F.col("start").alias("timestamp"))


def await_all(spark: SparkSession, queries: Sequence[StreamingQuery]) -> None:
    """Wait until every query ends; if one fails, stop the others and raise its error."""
    try:
        while any(q.isActive for q in queries):
            spark.streams.awaitAnyTermination()
            spark.streams.resetTerminated()
            for q in queries:
                if q.exception() is not None:
                    raise q.exception()
        for q in queries:
            if q.exception() is not None:
                raise q.exception()
    except BaseException:
        for q in queries:
            if q.isActive:
                q.stop()
        # Otherwise the failure would end later waits of the session too.
        spark.streams.resetTerminated()
        raise


def run_ingest(spark: SparkSession, open_feed: Callable[[], DataFrame], store: str, checkpoints: str,
               trigger: dict = AVAILABLE_NOW, spread: int | None = None,
               specs: Sequence[tuple[str, int, int]] = BAR_SPECS,
               partitions: int | None = None, max_log_files: int | None = None) -> list[StreamingQuery]:
    """Run raw points and every bar width together into one store and wait for them.

    ``specs`` lists ``(tag, width seconds, lateness allowance seconds)`` per
    bar resolution. ``open_feed`` returns the feed as a stream. Only the query
    for raw points reads and decodes it; bars are made from the points it
    commits, so a restart of any query neither loses nor repeats a tick.
    ``max_log_files`` limits how much of them one micro-batch of bars takes.
    """
    make_folder(spark, f"{store}/interval={RAW_TAG}")
    queries = [start_raw_points(stream_ticks(open_feed(), spread), store, checkpoints, trigger)]
    if trigger.get("availableNow") or trigger.get("once"):
        # These triggers read what is there at the start, so the points must be.
        await_all(spark, queries)
    with state_partitions(spark, partitions):
        for tag, width, delay in specs:
            ticks = logged_ticks(spark, store, max_log_files)
            queries.append(start_bars(ticks, tag, width, delay, store, checkpoints, trigger))
    await_all(spark, queries)
    return queries


def read_streamed_store(spark: SparkSession, store: str, tags: Sequence[str] = (RAW_TAG, ONE_MINUTE_TAG,
                                                                                  FIVE_MINUTE_TAG)) -> DataFrame:
    """Committed rows of the live job alone, one folder per tag.

    ``sources.store.read_store`` also reads what a backfill wrote to the store.
    """
    parts = [spark.read.schema(PRICE_STORE_SCHEMA).parquet(f"{store}/interval={tag}") for tag in tags]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*BAR_COLUMNS)


def ingest_from_kafka(spark: SparkSession, bootstrap_servers: str, topic: str, store: str,
                      checkpoints: str, trigger: dict | None = None,
                      max_offsets: int | None = None) -> list[StreamingQuery]:
    """The live job: subscribe to the feed topic and keep the store up to date.

    ``max_offsets`` limits the messages of a micro-batch, so that a first run
    works off the topic's backlog in steps.

    Without a trigger the queries run until stopped or until one fails.
    """
    trig = trigger or {"processingTime": "10 seconds"}
    cores = spark.sparkContext.defaultParallelism
    return run_ingest(
        spark, lambda: kafka_feed_stream(spark, bootstrap_servers, topic, max_offsets_per_trigger=max_offsets,
                                         min_partitions=cores),
        store, checkpoints, trig,
    )


def final_watermark(query: StreamingQuery) -> dt.datetime:
    """The event-time watermark a query reached in its last micro-batch (epoch if none)."""
    progress = query.lastProgress or {}
    mark = (progress.get("eventTime") or {}).get("watermark")
    if not mark:
        return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return dt.datetime.fromisoformat(mark.replace("Z", "+00:00"))


def late_tick_report(spark: SparkSession, open_feed: Callable[[], DataFrame], batch_ticks: DataFrame,
                     store: str, checkpoints: str, trigger: dict = AVAILABLE_NOW, spread: int | None = None,
                     specs: Sequence[tuple[str, int, int]] = BAR_SPECS, partitions: int | None = None) -> DataFrame:
    """Run the bar streams, then report per bar width every closed bar that lost ticks.

    A bar is closed once the stream's watermark has passed its end. Its
    ``ticks`` come from the same feed read as a batch (``batch_ticks``), its
    ``counted`` ticks from the bar the stream emitted (0 if it emitted none
    because every tick came after the bar closed); ``dropped`` is the
    difference, the ticks that arrived behind the watermark. Spark tests
    incoming ticks against the watermark of the previous micro-batch, so a
    tick is dropped once its bar's end is at or behind that. Rows:
    ``interval, symbol, start, end, ticks, counted, dropped, watermark``.
    """
    with state_partitions(spark, partitions):
        queries = [
            start_bars(stream_ticks(open_feed(), spread), tag, width, delay, store, checkpoints, trigger)
            for tag, width, delay in specs
        ]
    await_all(spark, queries)
    marks = [F.when(F.col("interval") == tag, F.lit(final_watermark(q))) for (tag, _, _), q in zip(specs, queries)]
    # All widths in one aggregation, so that the batch is decoded once.
    batch = multi_width_bars(batch_ticks, [(width, tag) for tag, width, _ in specs]).select(
        "interval", "symbol", "start", "end", F.col("count").alias("ticks"), F.coalesce(*marks).alias("watermark")
    )
    streamed = read_streamed_store(spark, store, [tag for tag, _, _ in specs]).select(
        F.col("interval").alias("s_interval"), F.col("symbol").alias("s_symbol"), F.col("start").alias("s_start"),
        F.col("count").alias("counted"),
    )
    joined = batch.where(F.col("end") <= F.col("watermark")).join(
        streamed,
        (batch["interval"] == streamed["s_interval"])
        & batch["symbol"].eqNullSafe(streamed["s_symbol"])
        & (batch["start"] == streamed["s_start"]),
        "left",
    )
    counted = F.coalesce(F.col("counted"), F.lit(0)).cast("bigint")
    return joined.select(
        "interval", "symbol", "start", "end", "ticks",
        counted.alias("counted"), (F.col("ticks") - counted).alias("dropped"), "watermark",
    ).where(F.col("dropped") > 0)


# --- entry points over a catalog of tables ---------------------------------------


def _archive(spark: SparkSession, root: str) -> Callable[[], DataFrame]:
    return lambda: archived_feed_stream(spark, table_path(root, "feed_records"))


def _cores(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


def tick_stream_ingest(spark: SparkSession, root: str, store: str | None = None,
                       checkpoints: str | None = None) -> DataFrame:
    """Replay the archived feed through the live job to its end; return the store."""
    work = fresh_dir(spark, "tick-ingest")
    store = store or f"{work}/store"
    checkpoints = checkpoints or f"{work}/checkpoints"
    run_ingest(spark, _archive(spark, root), store, checkpoints, spread=_cores(spark), partitions=_cores(spark))
    return read_store(spark, store, PRICE_STORE_SCHEMA)


def price_store_live_charts(spark: SparkSession, root: str) -> DataFrame:
    """Run the live job over the archived feed and draw every symbol's charts from its store."""
    return charts_all(tick_stream_ingest(spark, root))


def stream_raw_points(spark: SparkSession, root: str) -> DataFrame:
    """Stream every tick to the store as a raw point; return what was stored."""
    work = fresh_dir(spark, "stream-raw")
    q = start_raw_points(stream_ticks(_archive(spark, root)(), _cores(spark)), f"{work}/store", f"{work}/checkpoints")
    await_all(spark, [q])
    return read_streamed_store(spark, f"{work}/store", [RAW_TAG]).select(
        "start", "interval", "averageRate", "symbol"
    )


def _stream_bars(spark: SparkSession, root: str, tag: str, width: int, delay: int) -> DataFrame:
    work = fresh_dir(spark, f"stream-{tag}")
    with state_partitions(spark, _cores(spark)):
        q = start_bars(stream_ticks(_archive(spark, root)(), _cores(spark)), tag, width, delay,
                       f"{work}/store", f"{work}/checkpoints")
    await_all(spark, [q])
    return read_streamed_store(spark, f"{work}/store", [tag])


def stream_bars_1min(spark: SparkSession, root: str) -> DataFrame:
    """Stream one-minute bars with a one-minute lateness allowance; return the emitted bars."""
    return _stream_bars(spark, root, ONE_MINUTE_TAG, 60, 60)


def stream_bars_5min(spark: SparkSession, root: str) -> DataFrame:
    """Stream five-minute bars with a five-minute lateness allowance; return the emitted bars."""
    return _stream_bars(spark, root, FIVE_MINUTE_TAG, 300, 300)


def decode_line_stream(spark: SparkSession, path: str, output: str, checkpoint: str,
                       trigger: dict = AVAILABLE_NOW) -> DataFrame:
    """Decode a text feed (one payload per line) as a stream into ``output``; return the ticks.

    Each line, empty ones included, gives one tick row.
    """
    from tickbars.functions.decode import decode_text
    from tickbars.sources.feed import line_feed_stream

    ticks = decode_text(line_feed_stream(spark, path)).select(*TICK_COLUMNS)
    q = (
        ticks.writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", checkpoint).trigger(**trigger).start(output)
    )
    await_all(spark, [q])
    return spark.read.schema("id string, symbol string, rateUsd double, timestamp timestamp").parquet(output)
