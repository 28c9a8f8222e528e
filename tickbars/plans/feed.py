"""Feed queries: decoding, quarantine, health, raw points, bars and replay.

All of them start from feed records (``value`` bytes plus the broker's
``topic_partition, msg_offset, msg_ts``) and decode once with
:func:`tickbars.functions.decode.with_ticks`. Nothing is dropped at decoding;
each query decides what to keep.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickbars.functions.decode import TICK_COLUMNS, with_ticks
from tickbars.functions.timefns import micros_between, utc_day
from tickbars.operators.bars import (
    FIVE_MINUTE_TAG,
    ONE_MINUTE_TAG,
    BAR_COLUMNS,
    multi_width_bars,
    raw_points,
    raw_points_as_store_rows,
    window_bars,
)
from tickbars.operators.sequence import with_previous
from tickbars.sources.spread import spread_for_cpu
from tickbars.sources.workdir import has_checkpoint_dir

MESSAGE_KEY = ["topic_partition", "msg_offset"]

# A tick is late when its event time trails the broker time by more than this.
LATE_AFTER_SECONDS = 60


def decode_feed(feed: DataFrame) -> DataFrame:
    """Feed records with their ticks: ``topic_partition, msg_offset, id, symbol, rateUsd, timestamp``."""
    return with_ticks(spread_for_cpu(feed.select(*MESSAGE_KEY, "value"))).select(*MESSAGE_KEY, *TICK_COLUMNS)


def ticks_of(feed: DataFrame) -> DataFrame:
    """Just the tick columns of every message, in no particular order.

    Decoding is the CPU-heavy first step, so a narrow input is spread over
    the cluster's cores before it (see :mod:`tickbars.sources.spread`).
    """
    return with_ticks(spread_for_cpu(feed.select("value"))).select(*TICK_COLUMNS)


def quarantine(feed: DataFrame) -> DataFrame:
    """Messages that give no usable tick, with the first reason found.

    Reasons, in order: ``undecodable``, ``no_symbol``, ``no_time``,
    ``no_price``. NaN counts as a price.
    """
    return (
        _with_reason(feed)
        .where(F.col("reason").isNotNull())
        .select(*MESSAGE_KEY, "reason", F.col("value").cast("string").alias("payload"))
    )


def _with_reason(feed: DataFrame) -> DataFrame:
    decoded = with_ticks(spread_for_cpu(feed.select(*MESSAGE_KEY, "value")))
    reason = (
        F.when(~F.col("decoded"), F.lit("undecodable"))
        .when(F.col("symbol").isNull(), F.lit("no_symbol"))
        .when(F.col("timestamp").isNull(), F.lit("no_time"))
        .when(F.col("rateUsd").isNull(), F.lit("no_price"))
    )
    return decoded.withColumn("reason", reason)


QUARANTINE_SCHEMA = "topic_partition int, msg_offset bigint, reason string, payload string"
GOOD_TICK_SCHEMA = (
    "topic_partition int, msg_offset bigint, id string, symbol string, rateUsd double, timestamp timestamp"
)


def write_split(feed: DataFrame, path: str) -> tuple[str, str]:
    """Decode once and write good ticks and quarantined messages apart, in one pass.

    Rows land under ``<path>/quarantined=false`` (usable ticks) and
    ``<path>/quarantined=true`` (message key, first reason, payload text).
    Returns the two folders.
    """
    staged = _with_reason(feed).select(
        *MESSAGE_KEY, "id", "symbol", "rateUsd", "timestamp", "reason",
        F.when(F.col("reason").isNotNull(), F.col("value").cast("string")).alias("payload"),
        F.col("reason").isNotNull().alias("quarantined"),
    )
    staged.write.mode("overwrite").partitionBy("quarantined").parquet(path)
    return f"{path}/quarantined=false", f"{path}/quarantined=true"


def usable_ticks(feed: DataFrame) -> DataFrame:
    """Decoded messages that carry a symbol, a time and a price."""
    return decode_feed(feed).where(
        F.col("symbol").isNotNull() & F.col("timestamp").isNotNull() & F.col("rateUsd").isNotNull()
    )


def quality_daily(feed: DataFrame, chunk: int | None = None) -> DataFrame:
    """Feed health per UTC day of broker time.

    ``repeats`` compares each payload byte for byte with the payload at the
    next lower offset of its topic partition; ``late`` counts ticks whose
    event time trails the broker time by more than a minute.
    """
    kwargs = {} if chunk is None else {"chunk": chunk}
    # Decode first, spread over all cores; the look-back then shuffles the
    # decoded rows by (topic partition, offset chunk).
    decoded = with_ticks(spread_for_cpu(feed.select(*MESSAGE_KEY, "value", "msg_ts")))
    decoded = with_previous(
        decoded, ["topic_partition"], "msg_offset", "value", "prev_value",
        summary_source=feed.select(*MESSAGE_KEY, "value"), **kwargs
    )
    late = micros_between(F.col("msg_ts"), F.col("timestamp")) > LATE_AFTER_SECONDS * 1_000_000

    def flag(cond):
        return F.count_if(F.coalesce(cond, F.lit(False)))

    return decoded.groupBy(utc_day(F.col("msg_ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("messages"),
        flag(~F.col("decoded")).alias("undecodable"),
        flag(F.col("timestamp").isNull()).alias("no_time"),
        flag(F.col("rateUsd").isNull()).alias("no_price"),
        flag(F.col("value") == F.col("prev_value")).alias("repeats"),
        flag(late).alias("late"),
    )


def raw_point_rows(feed: DataFrame) -> DataFrame:
    """Every tick as a raw price point, undecodable and repeated ones included."""
    return raw_points(ticks_of(feed))


def bars(feed: DataFrame, width_seconds: int, tag: str) -> DataFrame:
    """Bars of any width over the whole feed; ticks without a time fall out."""
    return window_bars(ticks_of(feed), width_seconds, tag)


def bars_1min(feed: DataFrame) -> DataFrame:
    """One-minute bars per symbol, tagged ``1mn``."""
    return bars(feed, 60, ONE_MINUTE_TAG)


def bars_5min(feed: DataFrame) -> DataFrame:
    """Five-minute bars per symbol from ticks, tagged ``5mn``."""
    return bars(feed, 300, FIVE_MINUTE_TAG)


# The order of ticks: by event time, then as the broker holds them.
TICK_ORDER = ["timestamp", *MESSAGE_KEY]


def daily_sessions(feed: DataFrame) -> DataFrame:
    """Open, high, low and close price per symbol and UTC day of event time.

    Ticks need a symbol, a time and a price; NaN is a price above every number.
    ``Volume`` is null, as the feed has none.
    """
    order = F.struct(*TICK_ORDER)
    days = usable_ticks(feed).groupBy("symbol", utc_day(F.col("timestamp")).cast("string").alias("Date"))
    return days.agg(
        F.min_by("rateUsd", order).alias("Open"),
        F.max("rateUsd").alias("High"),
        F.min("rateUsd").alias("Low"),
        F.max_by("rateUsd", order).alias("Close"),
        F.lit(None).cast("bigint").alias("Volume"),
    )


def outages(feed: DataFrame, longer_than: int, slice_seconds: int = 3600) -> DataFrame:
    """Stretches of more than ``longer_than`` seconds in which a symbol had no tick.

    Rows: ``symbol, last_ts, next_ts, seconds``. A symbol that is silent at the
    end of the feed has a row without ``next_ts``, up to the feed's last tick.
    Every slice of a symbol finds its own gaps, and only its first and last time
    meet those of other slices, so a busy symbol spreads over many tasks.
    """
    if longer_than <= 0:
        raise ValueError(f"an outage must be longer than a positive number of seconds, got {longer_than!r}")
    seconds = F.unix_seconds("timestamp")
    ticks = ticks_of(feed).where(F.col("symbol").isNotNull() & F.col("timestamp").isNotNull())
    # Event times are whole seconds, so a slice has no more distinct ones than it has seconds.
    slices = ticks.groupBy("symbol", F.floor(seconds / slice_seconds).alias("slice")).agg(
        F.array_sort(F.collect_set(seconds)).alias("times")
    )
    pairs = F.arrays_zip(F.col("times").alias("last"), F.slice("times", 2, F.size("times")).alias("next"))
    edges = slices.select(
        "symbol", "slice", F.element_at("times", 1).alias("first"), F.element_at("times", -1).alias("last"),
        F.filter(pairs, lambda p: p["next"] - p["last"] > longer_than).alias("inside"),
    )
    if has_checkpoint_dir(feed.sparkSession):
        edges = edges.checkpoint()
    end = edges.agg(F.max("last")).first()[0]
    following = F.lead("first").over(Window.partitionBy("symbol").orderBy("slice"))
    edges = edges.withColumn("next", following)
    gaps = edges.select("symbol", F.inline(F.concat("inside", F.array(F.struct("last", "next")))))
    length = F.coalesce("next", F.lit(end)) - F.col("last")
    return gaps.where(length > longer_than).select(
        "symbol", F.timestamp_seconds("last").alias("last_ts"), F.timestamp_seconds("next").alias("next_ts"),
        length.alias("seconds"),
    )


# Arrival-delay bands of the lateness profile: (column, lower bound in seconds);
# each band ends where the next begins.
DELAY_BANDS = [("on_time", None), ("within_1min", 1.5), ("within_5min", 60), ("within_1h", 300), ("beyond_1h", 3600)]


def lateness_profile(feed: DataFrame) -> DataFrame:
    """Per symbol, ticks by arrival delay (broker time minus event time).

    Bands: ``on_time`` (under 1.5 s, or ahead of the broker), then up to one
    minute, five minutes, one hour, and beyond. A tick more than a bar
    stream's lateness allowance behind is at risk of arriving after its bar
    closed, so the bands size the one- and five-minute watermarks. Only
    ticks with a symbol and a time count; ``max_delay_s`` is the largest
    delay seen.
    """
    decoded = with_ticks(spread_for_cpu(feed.select("value", "msg_ts")), event_ms="event_ms").where(
        F.col("symbol").isNotNull() & F.col("timestamp").isNotNull()
    )
    delay = F.unix_micros("msg_ts") - 1000 * F.col("event_ms")
    aggs = [F.count(F.lit(1)).alias("ticks")]
    for i, (name, low) in enumerate(DELAY_BANDS):
        cond = F.lit(True)
        if low is not None:
            cond = cond & (delay >= int(low * 1_000_000))
        if i + 1 < len(DELAY_BANDS):
            cond = cond & (delay < int(DELAY_BANDS[i + 1][1] * 1_000_000))
        aggs.append(F.count_if(cond).alias(name))
    aggs.append((F.max(delay) / 1_000_000).alias("max_delay_s"))
    return decoded.groupBy("symbol").agg(*aggs)


def write_backfill(feed: DataFrame, store_path: str) -> None:
    """Write the rebuilt price store, partitioned by ``interval``, as a new version of it.

    The feed is decoded once: raw points are written first, and both bar
    widths aggregate the compact raw-point partition read back from storage,
    which also cuts the lineage back to the JSON payloads.
    """
    from tickbars.sources.store import (
        BACKFILL_BARS,
        PRICE_STORE_SCHEMA,
        clustered,
        new_version,
        read_store,
        write_partitioned,
    )

    spark = feed.sparkSession
    store_path = new_version(store_path)
    rows = clustered(raw_points_as_store_rows(ticks_of(feed)))
    write_partitioned(rows, store_path, ("interval",), replace=False, complete=False)
    points = read_store(spark, store_path, PRICE_STORE_SCHEMA, tags=["0"]).select(
        F.col("start").alias("timestamp"), F.col("averageRate").alias("rateUsd"), "symbol"
    )
    bars_rows = multi_width_bars(points, BACKFILL_BARS)
    write_partitioned(clustered(bars_rows.select(*BAR_COLUMNS)), store_path, ("interval",), replace=False)


def replay_envelopes(feed: DataFrame) -> DataFrame:
    """Ticks re-encoded as clean JSON envelopes, keyed by symbol.

    Only ticks with a symbol and a time are published. ``rateUsd`` travels
    as text, as producers send it, and decodes back to the same double.
    """
    ticks = ticks_of(feed).where(F.col("symbol").isNotNull() & F.col("timestamp").isNotNull())
    envelope = F.struct(
        F.struct(
            F.col("id").alias("id"),
            F.col("symbol").alias("symbol"),
            F.col("rateUsd").cast("string").alias("rateUsd"),
        ).alias("data"),
        F.unix_millis("timestamp").alias("timestamp"),
    )
    return ticks.select(
        F.col("symbol").alias("key"),
        F.to_json(envelope, {"ignoreNullFields": "false"}).alias("value"),
    )


def symbol_catalog(feed: DataFrame) -> DataFrame:
    """Instruments seen in the feed, per asset id and symbol.

    ``ticks`` counts every tick, ``priced`` those with a price (NaN counts),
    ``first_ts``/``last_ts`` the earliest and latest event time.
    """
    ticks = ticks_of(feed).where(F.col("symbol").isNotNull())
    return ticks.groupBy("id", "symbol").agg(
        F.count(F.lit(1)).alias("ticks"),
        F.count("rateUsd").alias("priced"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )


# Decoded ticks in portable SQL over a ``feed_records`` view (DuckDB dialect);
# the other feed queries' SQL builds on it. Used to test this module.
FEED_TICKS_SQL = r"""
WITH raw AS (
  SELECT topic_partition, msg_offset, msg_ts, value, try(decode(value)) AS txt FROM feed_records
), doc AS (
  SELECT *, CASE
      WHEN json_valid(txt) AND json_type(txt::JSON) = 'OBJECT' THEN txt::JSON
      WHEN json_valid(replace(txt, '''', '"')) AND json_type(replace(txt, '''', '"')::JSON) = 'OBJECT'
        THEN replace(txt, '''', '"')::JSON
    END AS j
  FROM raw
), fields AS (
  SELECT *, j IS NOT NULL AS decoded,
    CASE WHEN json_type(j, '$.data') = 'OBJECT' THEN json_extract_string(j, '$.data.id') END AS id,
    CASE WHEN json_type(j, '$.data') = 'OBJECT' THEN json_extract_string(j, '$.data.symbol') END AS symbol,
    CASE WHEN json_type(j, '$.data') = 'OBJECT'
          AND json_type(j, '$.data.rateUsd') IN ('VARCHAR', 'DOUBLE', 'UBIGINT', 'BIGINT')
         THEN json_extract_string(j, '$.data.rateUsd') END AS rate_text,
    CASE WHEN json_type(j, '$.timestamp') IN ('UBIGINT', 'BIGINT')
         THEN make_timestamp(CAST(json_extract(j, '$.timestamp') AS BIGINT) // 1000 * 1000000) END AS "timestamp",
    CASE WHEN json_type(j, '$.timestamp') IN ('UBIGINT', 'BIGINT')
         THEN CAST(json_extract(j, '$.timestamp') AS BIGINT) END AS event_ms
  FROM doc
)
SELECT topic_partition, msg_offset, msg_ts, value, decoded, id, symbol,
       CASE WHEN regexp_matches(rate_text, '^\s*(NaN|[+-]?(Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?))\s*$')
            THEN TRY_CAST(trim(rate_text) AS DOUBLE) END AS rateUsd,
       "timestamp", event_ms
FROM fields
"""

FEED_DECODE_SQL = f"""
SELECT topic_partition, msg_offset, id, symbol, rateUsd, "timestamp" FROM ({FEED_TICKS_SQL})
"""

FEED_QUARANTINE_SQL = f"""
SELECT topic_partition, msg_offset, reason, decode(value) AS payload FROM (
  SELECT *, CASE WHEN NOT decoded THEN 'undecodable' WHEN symbol IS NULL THEN 'no_symbol'
                 WHEN "timestamp" IS NULL THEN 'no_time' WHEN rateUsd IS NULL THEN 'no_price' END AS reason
  FROM ({FEED_TICKS_SQL})
) WHERE reason IS NOT NULL
"""

FEED_QUALITY_DAILY_SQL = f"""
WITH t AS (
  SELECT *, lag(value) OVER (PARTITION BY topic_partition ORDER BY msg_offset) AS prev FROM ({FEED_TICKS_SQL})
)
SELECT CAST(msg_ts AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS messages,
       count(*) FILTER (WHERE NOT decoded) AS undecodable,
       count(*) FILTER (WHERE "timestamp" IS NULL) AS no_time,
       count(*) FILTER (WHERE rateUsd IS NULL) AS no_price,
       count(*) FILTER (WHERE value = prev) AS repeats,
       count(*) FILTER (WHERE epoch_us(msg_ts) - epoch_us("timestamp") > 60000000) AS late
FROM t GROUP BY 1
"""

RAW_POINTS_SQL = f"""
SELECT "timestamp" AS start, '0' AS interval, rateUsd AS averageRate, symbol FROM ({FEED_TICKS_SQL})
"""


def bars_sql(width_seconds: int, tag: str) -> str:
    """Bars of a width in portable SQL over a ``feed_records`` view."""
    bucket = f"time_bucket(INTERVAL '{int(width_seconds)} seconds', \"timestamp\", TIMESTAMP '1970-01-01')"
    return f"""
SELECT {bucket} AS start, {bucket} + INTERVAL '{int(width_seconds)} seconds' AS "end", symbol,
       avg(rateUsd) AS averageRate, count(*) AS count, max(rateUsd) AS max, min(rateUsd) AS min,
       '{tag}' AS interval
FROM ({FEED_TICKS_SQL}) WHERE "timestamp" IS NOT NULL GROUP BY {bucket}, symbol
"""


BARS_1MIN_SQL = bars_sql(60, "1mn")
BARS_5MIN_SQL = bars_sql(300, "5mn")
BARS_1H_SQL = bars_sql(3600, "1h")

PRICE_STORE_BACKFILL_SQL = f"""
SELECT start, NULL::TIMESTAMP AS "end", symbol, averageRate, NULL::BIGINT AS count,
       NULL::DOUBLE AS max, NULL::DOUBLE AS min, interval FROM ({RAW_POINTS_SQL})
UNION ALL SELECT start, "end", symbol, averageRate, count, max, min, interval FROM ({BARS_1MIN_SQL})
UNION ALL SELECT start, "end", symbol, averageRate, count, max, min, interval FROM ({BARS_5MIN_SQL})
"""

FEED_SYMBOL_CATALOG_SQL = f"""
SELECT id, symbol, count(*) AS ticks, count(rateUsd) AS priced,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM ({FEED_TICKS_SQL}) WHERE symbol IS NOT NULL GROUP BY id, symbol
"""


def streamed_bars_sql(width_seconds: int, tag: str, delay_seconds: int) -> str:
    """Bars a stream emits when read as one micro-batch: closed by the watermark."""
    return f"""
SELECT * FROM ({bars_sql(width_seconds, tag)})
WHERE "end" <= (SELECT max("timestamp") FROM ({FEED_TICKS_SQL})) - INTERVAL '{int(delay_seconds)} seconds'
"""


STREAM_BARS_1MIN_SQL = streamed_bars_sql(60, "1mn", 60)
STREAM_BARS_5MIN_SQL = streamed_bars_sql(300, "5mn", 300)

# What the live job leaves in the store when the feed is read as one micro-batch.
TICK_STREAM_INGEST_SQL = f"""
SELECT start, NULL::TIMESTAMP AS "end", symbol, averageRate, NULL::BIGINT AS count,
       NULL::DOUBLE AS max, NULL::DOUBLE AS min, interval FROM ({RAW_POINTS_SQL})
UNION ALL SELECT start, "end", symbol, averageRate, count, max, min, interval FROM ({STREAM_BARS_1MIN_SQL})
UNION ALL SELECT start, "end", symbol, averageRate, count, max, min, interval FROM ({STREAM_BARS_5MIN_SQL})
"""

_USABLE_SQL = f"""
SELECT * FROM ({FEED_TICKS_SQL}) WHERE symbol IS NOT NULL AND "timestamp" IS NOT NULL
"""

FEED_DAILY_SESSIONS_SQL = f"""
SELECT symbol, strftime("timestamp", '%Y-%m-%d') AS Date,
       arg_min(rateUsd, ("timestamp", topic_partition, msg_offset)) AS Open, max(rateUsd) AS High,
       min(rateUsd) AS Low, arg_max(rateUsd, ("timestamp", topic_partition, msg_offset)) AS Close,
       NULL::BIGINT AS Volume
FROM ({_USABLE_SQL}) WHERE rateUsd IS NOT NULL GROUP BY ALL
"""

FEED_OUTAGES_SQL = f"""
WITH t AS (SELECT DISTINCT symbol, "timestamp" AS ts FROM ({_USABLE_SQL})),
gaps AS (
  SELECT symbol, ts AS last_ts, lead(ts) OVER (PARTITION BY symbol ORDER BY ts) AS next_ts,
         max(ts) OVER () AS feed_end
  FROM t
)
SELECT symbol, last_ts, next_ts, (epoch_us(coalesce(next_ts, feed_end)) - epoch_us(last_ts)) // 1000000 AS seconds
FROM gaps WHERE seconds > 600
"""

LIVE_PRICE_BOARD_SQL = f"""
SELECT symbol, max("timestamp") AS "timestamp",
       arg_max(rateUsd, ("timestamp", topic_partition, msg_offset)) AS rateUsd
FROM ({_USABLE_SQL}) WHERE rateUsd IS NOT NULL GROUP BY symbol
"""

# What the charts of every symbol show after the live job read the feed as one micro-batch.
PRICE_STORE_LIVE_CHARTS_SQL = f"""
SELECT symbol, '0' AS resolution, symbol AS name, start AS ts, averageRate AS value
FROM ({RAW_POINTS_SQL}) WHERE symbol IS NOT NULL
UNION ALL
SELECT b.symbol, b.interval, m.name, b.start, m.value
FROM (SELECT * FROM ({STREAM_BARS_1MIN_SQL}) UNION ALL SELECT * FROM ({STREAM_BARS_5MIN_SQL})) b,
LATERAL (VALUES ('Avg', b.averageRate), ('Max', b.max), ('Min', b.min)) m(name, value)
WHERE b.symbol IS NOT NULL
"""

FEED_LATENESS_PROFILE_SQL = f"""
SELECT symbol, count(*) AS ticks,
       count(*) FILTER (WHERE d < 1500000) AS on_time,
       count(*) FILTER (WHERE d >= 1500000 AND d < 60000000) AS within_1min,
       count(*) FILTER (WHERE d >= 60000000 AND d < 300000000) AS within_5min,
       count(*) FILTER (WHERE d >= 300000000 AND d < 3600000000) AS within_1h,
       count(*) FILTER (WHERE d >= 3600000000) AS beyond_1h,
       max(d) / 1000000 AS max_delay_s
FROM (SELECT symbol, epoch_us(msg_ts) - 1000 * event_ms AS d FROM ({FEED_TICKS_SQL})
      WHERE symbol IS NOT NULL AND "timestamp" IS NOT NULL)
GROUP BY symbol
"""
