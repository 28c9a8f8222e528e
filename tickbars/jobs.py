"""Job entry points: each takes a SparkSession and a catalog root folder.

A catalog root holds one Parquet table per name (see
:mod:`tickbars.sources.catalog`). Each function reads the tables it needs,
runs one query and returns its DataFrame; jobs whose purpose is to write
also write, into a fresh folder under the cluster's checkpoint directory, and
return what they wrote as read back from storage.

Parameters that a dashboard would choose (host, symbol, range) default to
the example dashboard's panel settings; pass others as keywords.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.plans import correlations as correlation_plans
from tickbars.plans import dashboard as dashboard_plans
from tickbars.plans import feed as feed_plans
from tickbars.plans import prices as price_plans
from tickbars.plans import probes as probe_plans
from tickbars.plans import sensors as sensor_plans
from tickbars.plans import sessions as session_plans
from tickbars.plans import words as word_plans
from tickbars.sources.catalog import read_table, schema_of, table_path
from tickbars.functions.timefns import utc_day
from tickbars.operators.options import pair_options, scalar_options
from tickbars.operators.series import combine_targets, superset_table
from tickbars.operators.selection import range_half_open
from tickbars.sources.feed import publish
from tickbars.sources.files import export_sessions, read_session_exports
from tickbars.sources.store import PRICE_STORE_SCHEMA, new_version, read_store, write_partitioned
from tickbars.sources.workdir import fresh_dir

UTC = dt.timezone.utc

# The example sensor dashboard's panel settings, used as defaults.
HOST = "rpi-aa03"
SENSOR_TYPE = "temperature"
PROBE = "dht22-1"
RANGE_FROM = dt.datetime(2026, 3, 2, tzinfo=UTC)
RANGE_TO = dt.datetime(2026, 3, 5, tzinfo=UTC)
INTERVAL_MS = 600_000
COMPARE_PROBES = (("dht22-1", "indoor"), ("ds18b20-out", "outdoor"))

# The example price dashboard's symbol.
SYMBOL = "KVT"


def _feed(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "feed_records")


# --- feed -------------------------------------------------------------------


def feed_decode(spark: SparkSession, root: str) -> DataFrame:
    """Every feed message decoded into a tick, keyed by partition and offset."""
    return feed_plans.decode_feed(_feed(spark, root))


def feed_quarantine(spark: SparkSession, root: str, output_path: str | None = None) -> DataFrame:
    """Feed messages that give no usable tick, with the first reason.

    Good ticks and quarantined messages are written apart in one pass; the
    quarantined ones are returned as read back.
    """
    output_path = output_path or fresh_dir(spark, "feed-split")
    feed_plans.write_split(_feed(spark, root), output_path)
    # The parent folder exists even if no message is held back.
    split = spark.read.schema(f"{feed_plans.QUARANTINE_SCHEMA}, quarantined boolean").parquet(output_path)
    return split.where("quarantined").drop("quarantined")


def feed_quality_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily feed health counts."""
    return feed_plans.quality_daily(_feed(spark, root))


def raw_points(spark: SparkSession, root: str) -> DataFrame:
    """Every tick as a raw price point tagged ``0``."""
    return feed_plans.raw_point_rows(_feed(spark, root))


def bars_1min(spark: SparkSession, root: str) -> DataFrame:
    """One-minute bars per symbol."""
    return feed_plans.bars_1min(_feed(spark, root))


def bars_5min(spark: SparkSession, root: str) -> DataFrame:
    """Five-minute bars per symbol, from ticks."""
    return feed_plans.bars_5min(_feed(spark, root))


def bars_custom_width(
    spark: SparkSession, root: str, width_seconds: int = 3600, tag: str = "1h"
) -> DataFrame:
    """Bars of any width and tag; hourly ``1h`` bars by default."""
    return feed_plans.bars(_feed(spark, root), width_seconds, tag)


def tick_replay_publish(
    spark: SparkSession, root: str, output_path: str | None = None, topic: str | None = None,
    bootstrap_servers: str | None = None,
) -> DataFrame:
    """Ticks re-encoded as clean JSON envelopes keyed by symbol and published.

    With a topic the envelopes go to Kafka; otherwise they are written to a
    folder (Parquet ``key, value``) and returned as read back.
    """
    envelopes = feed_plans.replay_envelopes(_feed(spark, root))
    if topic:
        publish(envelopes, "", topic, bootstrap_servers)
        return envelopes
    output_path = output_path or fresh_dir(spark, "tick-replay")
    envelopes.write.mode("overwrite").parquet(output_path)
    return spark.read.schema("key string, value string").parquet(output_path)


def price_store_backfill(spark: SparkSession, root: str, store_path: str | None = None) -> DataFrame:
    """Rebuild the price store from the archived feed, partitioned by interval.

    Rerunning writes a new version, which readers then take.
    """
    store_path = store_path or fresh_dir(spark, "price-store")
    feed_plans.write_backfill(_feed(spark, root), store_path)
    return read_store(spark, store_path, PRICE_STORE_SCHEMA)


def feed_lateness_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol, ticks by arrival delay band, for sizing stream watermarks."""
    return feed_plans.lateness_profile(_feed(spark, root))


def feed_symbol_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Instruments seen in the feed with tick counts and time span."""
    return feed_plans.symbol_catalog(_feed(spark, root))


def feed_daily_sessions(spark: SparkSession, root: str, output_path: str | None = None) -> DataFrame:
    """Daily price sessions of the feed, exported as CSV for the daily-session job and read back as it does."""
    output_path = output_path or fresh_dir(spark, "feed-sessions")
    export_sessions(feed_plans.daily_sessions(_feed(spark, root)), output_path)
    return read_session_exports(spark, output_path)


def feed_outages(spark: SparkSession, root: str, longer_than: int = 600) -> DataFrame:
    """Stretches in which a symbol had no tick for more than ``longer_than`` seconds."""
    return feed_plans.outages(_feed(spark, root), longer_than)


def price_correlations(spark: SparkSession, root: str, width_seconds: int = 3600) -> DataFrame:
    """How closely the price changes of every two symbols go together, hourly by default."""
    bars = feed_plans.bars(_feed(spark, root), width_seconds, "change")
    return correlation_plans.correlations(correlation_plans.price_changes(bars))


# --- daily sessions -----------------------------------------------------------


def _sessions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "daily_sessions")


def session_daily_enrich(spark: SparkSession, root: str) -> DataFrame:
    """Daily sessions with direction and mid-price."""
    return session_plans.enrich_daily(_sessions(spark, root))


def session_rollup_29d(spark: SparkSession, root: str) -> DataFrame:
    """29-day rollups per instrument."""
    return session_plans.rollup(_sessions(spark, root), 29)


def session_rollup_custom(spark: SparkSession, root: str, days: int = 7) -> DataFrame:
    """k-day rollups per instrument; weekly by default."""
    return session_plans.rollup(_sessions(spark, root), days)


def session_batch(
    spark: SparkSession, root: str, store_path: str | None = None, export_root: str | None = None
) -> DataFrame:
    """Store daily and rollup rows, export both as CSV, and return the store."""
    store_path = store_path or fresh_dir(spark, "session-store")
    export_root = export_root or fresh_dir(spark, "session-export")
    return session_plans.run_session_job(_sessions(spark, root), store_path, export_root)


def session_export_csv(spark: SparkSession, root: str, export_root: str | None = None) -> DataFrame:
    """Export daily and rollup rows as header-less CSV and return them as read back."""
    export_root = export_root or fresh_dir(spark, "session-export")
    store = session_plans.write_store(_sessions(spark, root), f"{export_root}/store")
    daily, rolled = session_plans.export_store(store, export_root)
    return session_plans.read_exports(spark, daily, rolled)


# --- text -----------------------------------------------------------------------


def word_count_batch(spark: SparkSession, root: str, output_path: str | None = None) -> DataFrame:
    """Word counts of the purchase log, written and read back."""
    output_path = output_path or fresh_dir(spark, "word-count")
    return word_plans.run_word_count(spark, table_path(root, "purchase_lines"), output_path)


# --- sensors --------------------------------------------------------------------


def _sensors(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sensor_value")


def _trends(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "trend_value")


def host_options(spark: SparkSession, root: str) -> DataFrame:
    """Host drop-down: each distinct host name."""
    return scalar_options(_sensors(spark, root), "host_name")


def sensor_type_options(spark: SparkSession, root: str) -> DataFrame:
    """Sensor-type drop-down: each distinct sensor type."""
    return scalar_options(_sensors(spark, root), "sensor_type")


def option_list_objects(spark: SparkSession, root: str) -> DataFrame:
    """Drop-down of distinct (host, type) pairs numbered by position."""
    return pair_options(_sensors(spark, root), "host_name", "sensor_type")


def sensor_series(
    spark: SparkSession, root: str, host: str = HOST, sensor_type: str = SENSOR_TYPE,
    start: dt.datetime = dt.datetime(2026, 3, 2, 6, tzinfo=UTC),
    end: dt.datetime = dt.datetime(2026, 3, 2, 18, tzinfo=UTC),
) -> DataFrame:
    """One host's readings of one type in a closed range, by time."""
    return sensor_plans.sensor_series(_sensors(spark, root), host, sensor_type, start, end)


def sensor_downsample(
    spark: SparkSession, root: str, host: str = HOST, sensor_type: str = SENSOR_TYPE,
    start: dt.datetime = RANGE_FROM, end: dt.datetime = RANGE_TO, interval_ms: int = INTERVAL_MS,
) -> DataFrame:
    """Peak reading per automatic bucket of one host's sensor type."""
    return sensor_plans.sensor_downsample(_sensors(spark, root), host, sensor_type, start, end, interval_ms)


def trend_downsample(
    spark: SparkSession, root: str, host: str = HOST, sensor_type: str = SENSOR_TYPE,
    probe: str = PROBE, label: str = "trend", start: dt.datetime = RANGE_FROM,
    end: dt.datetime = RANGE_TO, interval_ms: int = INTERVAL_MS,
) -> DataFrame:
    """Peak trend per automatic bucket of one probe."""
    return sensor_plans.trend_downsample(
        _trends(spark, root), host, sensor_type, probe, label, start, end, interval_ms
    )


def sensor_trend_panel(spark: SparkSession, root: str) -> DataFrame:
    """A probe's peak trend (target 0) and peak readings (target 1) on one chart."""
    trend = trend_downsample(spark, root)
    value = sensor_plans.sensor_downsample(
        _sensors(spark, root), HOST, SENSOR_TYPE, RANGE_FROM, RANGE_TO, INTERVAL_MS, sensor_name=PROBE
    )
    combined = combine_targets([trend, value])
    return combined.select(F.col("target_index").cast("int"), "name", "ts", "value").orderBy("target_index", "ts")


def sensor_compare(spark: SparkSession, root: str, probes=COMPARE_PROBES) -> DataFrame:
    """Two or more probes of one host and type, downsampled separately and labelled."""
    return sensor_plans.sensor_compare(
        _sensors(spark, root), HOST, SENSOR_TYPE, RANGE_FROM, RANGE_TO, INTERVAL_MS, probes
    )


def sensor_series_assembled(spark: SparkSession, root: str) -> DataFrame:
    """The comparison chart's points as one (ms, value) array per label."""
    return sensor_plans.sensor_series_assembled(sensor_compare(spark, root))


def sensor_counts(
    spark: SparkSession, root: str, start: dt.datetime = dt.datetime(2026, 3, 3, tzinfo=UTC),
    end: dt.datetime = dt.datetime(2026, 3, 4, tzinfo=UTC),
) -> DataFrame:
    """Reading counts and latest time per probe and type in a range."""
    return sensor_plans.sensor_counts(_sensors(spark, root), start, end)


def readings_table_panel(
    spark: SparkSession, root: str, start: dt.datetime = dt.datetime(2026, 3, 3, tzinfo=UTC),
    end: dt.datetime = dt.datetime(2026, 3, 4, tzinfo=UTC),
) -> DataFrame:
    """Sensor and trend readings of ``[start, end)`` in one table with the columns of both."""
    inside = (range_half_open(df, start, end) for df in (_sensors(spark, root), _trends(spark, root)))
    return superset_table(list(inside))


def sensor_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Every host, type and probe with its reading count and time span."""
    return sensor_plans.sensor_inventory(_sensors(spark, root))


def sensor_downsample_all(spark: SparkSession, root: str, output_path: str | None = None) -> DataFrame:
    """Peak series of every host and type, written partitioned by host and read back."""
    output_path = new_version(output_path or fresh_dir(spark, "sensor-peaks"))
    peaks = sensor_plans.downsample_all(_sensors(spark, root), RANGE_FROM, RANGE_TO, INTERVAL_MS)
    # An empty name can't be told from a null one in a folder's name, so the column stays in the files.
    peaks = peaks.withColumn("host", F.col("host_name"))
    write_partitioned(peaks, output_path, ("host",), replace=False, cluster_by=[F.col("sensor_type")])
    back = spark.read.schema("host_name string, sensor_type string, ts timestamp, value double").parquet(output_path)
    return back.select("host_name", "sensor_type", "ts", "value")


def sensor_trend_build(spark: SparkSession, root: str, output_path: str | None = None) -> DataFrame:
    """The trend collection computed from the readings: every probe's rate of change over the last hour.

    It is written as a new version of ``output_path`` in the form that the trend charts read.
    """
    output_path = new_version(output_path or fresh_dir(spark, "trends"))
    probe_plans.trends(_sensors(spark, root)).write.parquet(output_path)
    return spark.read.schema(schema_of("trend_value")).parquet(output_path).drop("_id")


def sensor_spikes(spark: SparkSession, root: str, span_seconds: int = 3600, factor: float = 4.4478) -> DataFrame:
    """Faulty readings that stand out from what their probe gave around the same time."""
    return probe_plans.spikes(_sensors(spark, root), span_seconds, factor)


def trend_status_band(spark: SparkSession, root: str) -> DataFrame:
    """Each trend reading marked critical when falling, ok when rising."""
    return sensor_plans.trend_status_band(_trends(spark, root))


def trend_latest_status(spark: SparkSession, root: str) -> DataFrame:
    """Latest trend reading and band per host, type and probe."""
    return sensor_plans.trend_latest_status(_trends(spark, root))


# --- price store ------------------------------------------------------------------


def _store(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "coin_values")


def price_store_scan(spark: SparkSession, root: str, tags=("1mn", "5mn")) -> DataFrame:
    """The price store's rows of chosen resolutions, fixed schema."""
    return price_plans.store_scan(_store(spark, root), tags)


def price_panel_raw(spark: SparkSession, root: str, symbol: str = SYMBOL) -> DataFrame:
    """The raw price chart of one symbol."""
    return price_plans.panel_raw(_store(spark, root), symbol)


def price_panel_1min(spark: SparkSession, root: str, symbol: str = SYMBOL) -> DataFrame:
    """The one-minute price chart of one symbol."""
    return price_plans.panel_1min(_store(spark, root), symbol)


def price_panel_5min(spark: SparkSession, root: str, symbol: str = SYMBOL) -> DataFrame:
    """The five-minute price chart of one symbol."""
    return price_plans.panel_5min(_store(spark, root), symbol)


def price_panel_range(
    spark: SparkSession, root: str, symbol: str = SYMBOL, resolution: str = "1mn",
    start: dt.datetime = dt.datetime(2026, 3, 3, tzinfo=UTC),
    end: dt.datetime = dt.datetime(2026, 3, 3, 12, tzinfo=UTC),
) -> DataFrame:
    """A price chart limited to a half-open range."""
    return price_plans.panel_range(_store(spark, root), symbol, resolution, start, end)


def price_panels_all(spark: SparkSession, root: str, output_path: str | None = None) -> DataFrame:
    """One-minute Avg/Max/Min series of every symbol, written partitioned by symbol."""
    output_path = new_version(output_path or fresh_dir(spark, "price-panels"))
    panels = price_plans.panels_all(_store(spark, root)).withColumn("of", F.col("symbol"))
    write_partitioned(panels, output_path, ("of",), replace=False, cluster_by=[utc_day(F.col("ts"))])
    back = spark.read.schema("symbol string, name string, value double, ts timestamp").parquet(output_path)
    return back.select("symbol", "name", "value", "ts")


def price_store_compact(spark: SparkSession, root: str, output_path: str | None = None) -> DataFrame:
    """The price store without restart copies, written as a new store version."""
    output_path = output_path or fresh_dir(spark, "price-store-compact")
    write_partitioned(price_plans.compact(_store(spark, root)), output_path, ("interval",))
    back = spark.read.schema(
        "_id string, start timestamp, end timestamp, symbol string, averageRate double, "
        "count bigint, max double, min double, interval string"
    ).parquet(output_path)
    return back.select(*price_plans.STORE_COLUMNS)


def price_store_repair(spark: SparkSession, root: str, store_path: str | None = None) -> DataFrame:
    """The price store with its bars rebuilt from its raw points, so that ticks dropped as late count.

    It becomes the new version of the store at ``store_path``.
    """
    store_path = store_path or fresh_dir(spark, "price-store-repair")
    price_plans.write_repaired(_store(spark, root), store_path)
    return read_store(spark, store_path, PRICE_STORE_SCHEMA)


def price_series_assembled(spark: SparkSession, root: str, symbol: str = SYMBOL) -> DataFrame:
    """One symbol's one-minute chart points as (ms, value) arrays per series."""
    points = price_plans.panels_all(_store(spark, root).where(F.col("symbol") == symbol))
    return price_plans.series_assembled(points.drop("symbol"))


def price_threshold_band(spark: SparkSession, root: str, symbol: str = SYMBOL) -> DataFrame:
    """Raw price points of one symbol marked green or red against 80."""
    return price_plans.threshold_band(price_plans.panel_raw(_store(spark, root), symbol))


def store_rebar_1min(spark: SparkSession, root: str) -> DataFrame:
    """One-minute bars rebuilt from the store's raw points."""
    return price_plans.rebar(_store(spark, root))


def store_bar_audit(spark: SparkSession, root: str) -> DataFrame:
    """Stored one-minute bars checked against bars rebuilt from raw points."""
    return price_plans.bar_audit(_store(spark, root))


def symbol_options(spark: SparkSession, root: str) -> DataFrame:
    """Symbol drop-down: each distinct symbol in the store."""
    return scalar_options(_store(spark, root), "symbol")


# --- dashboard requests -------------------------------------------------------------


def _requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "panel_requests")


def panel_bucket_plan(spark: SparkSession, root: str) -> DataFrame:
    """Each request's bucket count and status."""
    return dashboard_plans.bucket_plan(_requests(spark, root))


def panel_visible_targets(spark: SparkSession, root: str) -> DataFrame:
    """Targets each request runs, in display order."""
    return dashboard_plans.visible_targets(_requests(spark, root))


def panel_sensor_batch(spark: SparkSession, root: str) -> DataFrame:
    """Downsampled series of every running sensor chart target."""
    return dashboard_plans.sensor_batch(_requests(spark, root), _sensors(spark, root))


def dashboard_render(spark: SparkSession, root: str) -> DataFrame:
    """Every running target of every planned request, combined per request."""
    return dashboard_plans.render(
        _requests(spark, root), _sensors(spark, root), _trends(spark, root), _store(spark, root)
    )


def dashboard_responses(spark: SparkSession, root: str) -> DataFrame:
    """Every planned request's answer: arrays of points per chart series, a row list per table."""
    return dashboard_plans.responses(
        _requests(spark, root), _sensors(spark, root), _trends(spark, root), _store(spark, root)
    )
