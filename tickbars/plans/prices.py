"""Price charts over the price store: panels, ranges, compaction, rebars, audits.

The store holds raw points (``interval = "0"``) and bars (``"1mn"``,
``"5mn"``) together. Every panel filters on ``interval`` first, which prunes
partitions of a store partitioned by resolution, and on ``symbol``, which
Parquet pushes down as a row-group filter.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbars.functions.labels import price_band
from tickbars.operators.bars import BAR_COLUMNS, FIVE_MINUTE_TAG, ONE_MINUTE_TAG, RAW_TAG, multi_width_bars, window_bars
from tickbars.operators.series import assemble_series, measure_points
from tickbars.sources.store import BACKFILL_BARS, clustered, new_version, write_partitioned

STORE_COLUMNS = ["_id", "start", "end", "symbol", "averageRate", "count", "max", "min", "interval"]

# Chart series of a bar resolution: (series name, store column).
BAR_MEASURES = [("Avg", "averageRate"), ("Max", "max"), ("Min", "min")]


def store_scan(store: DataFrame, tags: Iterable[str]) -> DataFrame:
    """Store rows whose ``interval`` is one of ``tags``, all columns unchanged.

    Stores written by the backfill and the live job have no ``_id``.
    """
    return store.where(F.col("interval").isin(list(tags))).select(*store_columns(store))


def store_columns(store: DataFrame) -> list[str]:
    """The columns of the price store that this one has."""
    return [c for c in STORE_COLUMNS if c in store.columns]


def _of(store: DataFrame, tag: str, symbol: str) -> DataFrame:
    return store.where((F.col("interval") == F.lit(tag)) & (F.col("symbol") == F.lit(symbol)))


def panel_raw(store: DataFrame, symbol: str) -> DataFrame:
    """One symbol's raw prices as a series named after the symbol, by time."""
    rows = _of(store, RAW_TAG, symbol)
    return rows.select(
        F.lit(symbol).alias("name"), F.col("averageRate").alias("value"), F.col("start").alias("ts")
    ).orderBy("ts")


def panel_bars(store: DataFrame, symbol: str, tag: str) -> DataFrame:
    """``Avg``, ``Max`` and ``Min`` series of one symbol's bars of one resolution.

    One scan feeds all three series: each row unpivots into three points.
    """
    return measure_points(_of(store, tag, symbol), "start", BAR_MEASURES).orderBy("ts")


def panel_1min(store: DataFrame, symbol: str) -> DataFrame:
    """The one-minute price chart of a symbol."""
    return panel_bars(store, symbol, ONE_MINUTE_TAG)


def panel_5min(store: DataFrame, symbol: str) -> DataFrame:
    """The five-minute price chart of a symbol."""
    return panel_bars(store, symbol, FIVE_MINUTE_TAG)


def panel_range(store: DataFrame, symbol: str, resolution: str, start: dt.datetime,
                end: dt.datetime) -> DataFrame:
    """Any price chart restricted to ``[start, end)``; rows without a time drop out.

    The range filter is applied to the store's ``start`` before unpivoting,
    so it reaches the Parquet scan.
    """
    rows = _of(store, resolution, symbol).where(
        (F.col("start") >= F.lit(start)) & (F.col("start") < F.lit(end))
    )
    if resolution == RAW_TAG:
        points = rows.select(
            F.lit(symbol).alias("name"), F.col("averageRate").alias("value"), F.col("start").alias("ts")
        )
    else:
        points = measure_points(rows, "start", BAR_MEASURES)
    return points.orderBy("ts")


def panels_all(store: DataFrame, tag: str = ONE_MINUTE_TAG) -> DataFrame:
    """Avg, Max and Min series of every symbol's bars: ``symbol, name, value, ts``."""
    rows = store.where((F.col("interval") == F.lit(tag)) & F.col("symbol").isNotNull())
    return measure_points(rows, "start", BAR_MEASURES, keep=["symbol"])


def charts_all(store: DataFrame) -> DataFrame:
    """Every price chart of every symbol, from one scan: ``symbol, resolution, name, ts, value``.

    Raw prices are a series named after the symbol, bars the series ``Avg``, ``Max`` and ``Min``.
    """
    def point(name, value):
        return F.struct(name.alias("name"), F.col(value).alias("value"))

    raw = F.array(point(F.col("symbol"), "averageRate"))
    bar = F.array(*(point(F.lit(label), column) for label, column in BAR_MEASURES))
    points = F.when(F.col("interval") == RAW_TAG, raw).otherwise(bar)
    shown = store.where(F.col("symbol").isNotNull() & F.col("interval").isin(RAW_TAG, ONE_MINUTE_TAG, FIVE_MINUTE_TAG))
    return shown.select("symbol", F.col("interval").alias("resolution"), F.col("start").alias("ts"), F.inline(points)).select(
        "symbol", "resolution", "name", "ts", "value"
    )


def compact(store: DataFrame) -> DataFrame:
    """One row per set of copies (rows equal except ``_id``), keeping the smallest ``_id``.

    Grouping treats nulls as equal and NaN as equal to NaN. Copies of one
    row are few, so this is an ordinary partial-then-final aggregate.
    """
    columns = store_columns(store)
    if "_id" not in columns:
        return store.select(*columns).distinct()
    kept = store.groupBy(*[c for c in columns if c != "_id"]).agg(F.min("_id").alias("_id"))
    return kept.select(*columns)


def compact_table(table: str, new_location: str, spark=None) -> DataFrame:
    """Replace a catalog table of the price store by its compacted rows.

    The compacted rows are written, partitioned by ``interval``, to
    ``new_location``, and the table is then pointed there: readers of the
    table see one copy of every row, and no file is deleted (the old folder
    stays for its owner to retire). Returns the table as it now reads.
    """
    from pyspark.sql import SparkSession

    spark = spark or SparkSession.getActiveSession()
    write_partitioned(compact(spark.table(table)), new_location, ("interval",))
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{new_location}'")
    spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
    spark.catalog.refreshTable(table)
    return spark.table(table)


def series_assembled(points: DataFrame) -> DataFrame:
    """Chart points gathered into one ``(ms, value)`` array per series name."""
    return assemble_series(points)


def threshold_band(points: DataFrame) -> DataFrame:
    """Raw price points with ``band``: green below 80, red at or above."""
    return points.withColumn("band", price_band(F.col("value")))


def rebar(store: DataFrame, width_seconds: int = 60, tag: str = ONE_MINUTE_TAG) -> DataFrame:
    """Bars rebuilt from the store's raw points, copies from restarts included."""
    points = store.where((F.col("interval") == F.lit(RAW_TAG)) & F.col("start").isNotNull())
    return window_bars(points, width_seconds, tag, time_col="start", price_col="averageRate")


def repaired(store: DataFrame) -> DataFrame:
    """The store's rows with one- and five-minute bars rebuilt from its raw points.

    A rebuilt bar takes the place of all stored ones of its width, symbol and
    start, or is added. Bars without a raw point stay, since their points may
    be gone; so do copies. Symbols compare exactly, and a null one matches a null one.
    """
    rows = store.select(*BAR_COLUMNS)
    bars = multi_width_bars(rows.where(F.col("interval") == RAW_TAG), BACKFILL_BARS, time_col="start", price_col="averageRate")
    made = bars.select(*(F.col(c).alias(f"made_{c}") for c in ("interval", "symbol", "start")))
    replaced = (
        (F.col("interval") == F.col("made_interval"))
        & F.col("symbol").eqNullSafe(F.col("made_symbol"))
        & (F.col("start") == F.col("made_start"))
    )
    widths = F.col("interval").isin([tag for _, tag in BACKFILL_BARS])
    kept = rows.where(widths).join(made, replaced, "left_anti")
    return rows.where(~widths).unionByName(kept).unionByName(bars)


def write_repaired(store: DataFrame, path: str) -> None:
    """Put the repaired rows of a price store in its place at ``path``.

    They are a new version, which readers take once it is complete. Until then
    they read the old rows, also if the repair fails.
    """
    write_partitioned(clustered(repaired(store)), new_version(path), ("interval",), replace=False)


def bar_audit(store: DataFrame) -> DataFrame:
    """Stored one-minute bars against bars rebuilt from raw points, per symbol and minute.

    A key agrees when exactly one stored bar has it and its count equals the
    rebuilt count. Null symbols match null symbols.
    """
    stored = store.where(F.col("interval") == F.lit(ONE_MINUTE_TAG)).groupBy("symbol", "start").agg(
        F.count(F.lit(1)).alias("stored_rows"), F.max("count").alias("stored_count")
    )
    rebuilt = rebar(store).select(
        F.col("symbol").alias("r_symbol"), F.col("start").alias("r_start"), F.col("count").alias("rebuilt_count")
    )
    joined = stored.join(
        rebuilt,
        (stored["symbol"].eqNullSafe(rebuilt["r_symbol"])) & (stored["start"] == rebuilt["r_start"]),
        "full_outer",
    )
    in_stored = F.col("stored_rows").isNotNull()
    return joined.select(
        F.when(in_stored, F.col("symbol")).otherwise(F.col("r_symbol")).alias("symbol"),
        F.coalesce(F.col("start"), F.col("r_start")).alias("start"),
        F.coalesce(F.col("stored_rows"), F.lit(0)).cast("bigint").alias("stored_rows"),
        F.col("stored_count"),
        F.coalesce(F.col("rebuilt_count"), F.lit(0)).cast("bigint").alias("rebuilt_count"),
        F.coalesce(
            (F.col("stored_rows") == 1) & (F.col("stored_count") == F.coalesce(F.col("rebuilt_count"), F.lit(0))),
            F.lit(False),
        ).alias("agree"),
    )


# --- the same queries in portable SQL (DuckDB dialect) over a ``coin_values``
# view, with the example dashboard's settings; used to test this module.

PRICE_STORE_SCAN_SQL = "SELECT * FROM coin_values WHERE interval IN ('1mn', '5mn')"

PRICE_PANEL_RAW_SQL = """
SELECT 'KVT' AS name, averageRate AS value, start AS ts FROM coin_values WHERE interval = '0' AND symbol = 'KVT'
"""


def _bar_panel_sql(tag: str, extra: str = "") -> str:
    return f"""
SELECT name, value, ts FROM (
  SELECT start AS ts, 'Avg' AS name, averageRate AS value FROM coin_values WHERE interval = '{tag}' AND symbol = 'KVT' {extra}
  UNION ALL SELECT start, 'Max', max FROM coin_values WHERE interval = '{tag}' AND symbol = 'KVT' {extra}
  UNION ALL SELECT start, 'Min', min FROM coin_values WHERE interval = '{tag}' AND symbol = 'KVT' {extra}
)
"""


PRICE_PANEL_1MIN_SQL = _bar_panel_sql("1mn")
PRICE_PANEL_5MIN_SQL = _bar_panel_sql("5mn")
PRICE_PANEL_RANGE_SQL = _bar_panel_sql(
    "1mn", "AND start >= TIMESTAMP '2026-03-03 00:00:00' AND start < TIMESTAMP '2026-03-03 12:00:00'"
)

PRICE_PANELS_ALL_SQL = """
SELECT symbol, 'Avg' AS name, averageRate AS value, start AS ts FROM coin_values WHERE interval = '1mn' AND symbol IS NOT NULL
UNION ALL SELECT symbol, 'Max', max, start FROM coin_values WHERE interval = '1mn' AND symbol IS NOT NULL
UNION ALL SELECT symbol, 'Min', min, start FROM coin_values WHERE interval = '1mn' AND symbol IS NOT NULL
"""

PRICE_STORE_COMPACT_SQL = """
SELECT min(_id COLLATE "C") AS _id, start, "end", symbol, averageRate, count, max, min, interval
FROM coin_values GROUP BY ALL
"""

PRICE_THRESHOLD_BAND_SQL = f"""
SELECT *, CASE WHEN value IS NULL OR isnan(value) THEN NULL WHEN value < 80 THEN 'green' ELSE 'red' END AS band
FROM ({PRICE_PANEL_RAW_SQL})
"""

STORE_REBAR_1MIN_SQL = """
SELECT time_bucket(INTERVAL '1 minute', start, TIMESTAMP '1970-01-01') AS start,
       time_bucket(INTERVAL '1 minute', start, TIMESTAMP '1970-01-01') + INTERVAL '1 minute' AS "end",
       symbol, avg(averageRate) AS averageRate, count(*) AS count, max(averageRate) AS max,
       min(averageRate) AS min, '1mn' AS interval
FROM coin_values WHERE interval = '0' AND start IS NOT NULL GROUP BY 1, symbol
"""

_REBUILT_SQL = f"""
{STORE_REBAR_1MIN_SQL}
UNION ALL {STORE_REBAR_1MIN_SQL.replace("1 minute", "5 minutes").replace("1mn", "5mn")}
"""

PRICE_STORE_REPAIR_SQL = f"""
WITH rebuilt AS ({_REBUILT_SQL})
SELECT * FROM rebuilt UNION ALL
SELECT start, "end", symbol, averageRate, count, max, min, interval FROM coin_values c WHERE NOT EXISTS (
  FROM rebuilt r WHERE r.interval = c.interval AND r.start = c.start AND r.symbol IS NOT DISTINCT FROM c.symbol)
"""

STORE_BAR_AUDIT_SQL = f"""
WITH stored AS (
  SELECT symbol, start, count(*) AS stored_rows, max(count) AS stored_count
  FROM coin_values WHERE interval = '1mn' GROUP BY symbol, start
), rebuilt AS (SELECT symbol, start, count AS rebuilt_count FROM ({STORE_REBAR_1MIN_SQL}))
SELECT coalesce(s.symbol, r.symbol) AS symbol, coalesce(s.start, r.start) AS start,
       coalesce(s.stored_rows, 0) AS stored_rows, s.stored_count,
       coalesce(r.rebuilt_count, 0) AS rebuilt_count,
       coalesce(s.stored_rows = 1 AND s.stored_count = coalesce(r.rebuilt_count, 0), false) AS agree
FROM stored s FULL OUTER JOIN rebuilt r
  ON s.symbol IS NOT DISTINCT FROM r.symbol AND s.start = r.start
"""

SYMBOL_OPTIONS_SQL = """
SELECT DISTINCT symbol AS text, symbol AS value FROM coin_values WHERE symbol IS NOT NULL
"""

PRICE_SERIES_ASSEMBLED_SQL = f"""
SELECT name AS target,
       list({{'ms': epoch_us(ts) // 1000, 'value': value}} ORDER BY epoch_us(ts) // 1000 NULLS FIRST, value NULLS FIRST)
         AS datapoints
FROM ({PRICE_PANEL_1MIN_SQL}) GROUP BY name
"""
