"""The daily-session job: enrich days, roll them up, store and export both.

Input rows are sessions as exported to CSV, one file per instrument, with
``symbol`` naming the file. Every input row yields one daily row; rollups
follow :mod:`tickbars.operators.rollup`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbars.functions.sessions import mid_price, session_date, session_direction
from tickbars.operators.rollup import session_rollup

DAILY_TAG = "1d"

DAILY_COLUMNS = ["symbol", "Date", "Open", "High", "Low", "Close", "Volume", "state", "avg", "interval"]

# Columns of the session store, which holds daily and rollup rows together.
STORE_COLUMNS = [
    "symbol", "interval", "Date", "start", "end", "Open", "High", "Low", "Close", "Volume", "state", "avg",
]


def enrich_daily(sessions: DataFrame) -> DataFrame:
    """Each session with its parsed date, direction ``state`` and mid-price ``avg``."""
    return sessions.select(
        "symbol",
        session_date(F.col("Date")).alias("Date"),
        "Open",
        "High",
        "Low",
        "Close",
        "Volume",
        session_direction(F.col("Open"), F.col("Close")).alias("state"),
        mid_price(F.col("High"), F.col("Low")).alias("avg"),
        F.lit(DAILY_TAG).alias("interval"),
    )


def rollup(sessions: DataFrame, days: int = 29) -> DataFrame:
    """k-day rollups of the enriched daily rows."""
    return session_rollup(enrich_daily(sessions), days)


def store_rows(sessions: DataFrame, days: int = 29) -> DataFrame:
    """Daily and rollup rows in the session store's common shape."""
    daily = enrich_daily(sessions)
    rolled = session_rollup(daily, days)
    null = F.lit(None)
    daily_rows = daily.select(
        "symbol", "interval", "Date",
        null.cast("timestamp").alias("start"), null.cast("timestamp").alias("end"),
        "Open", "High", "Low", "Close", "Volume", "state", "avg",
    )
    rollup_rows = rolled.select(
        "symbol", "interval", "Date", "start", "end",
        null.cast("double").alias("Open"), "High", "Low", null.cast("double").alias("Close"),
        null.cast("bigint").alias("Volume"), null.cast("int").alias("state"), "avg",
    )
    return daily_rows.unionByName(rollup_rows).select(*STORE_COLUMNS)


DAILY_EXPORT_COLUMNS = DAILY_COLUMNS
ROLLUP_EXPORT_COLUMNS = ["symbol", "start", "end", "avg", "High", "Low", "interval", "Date"]


def write_store(sessions: DataFrame, store_path: str, days: int = 29) -> DataFrame:
    """Write daily and rollup rows to the session store as a new version of it.

    Readers take the last complete version, so no row of an earlier run stays.

    Returns the store as read back, so later steps reuse the written rows
    instead of recomputing them from the input.
    """
    from tickbars.sources.store import SESSION_STORE_SCHEMA, new_version, read_store, write_partitioned

    write_partitioned(store_rows(sessions, days), new_version(store_path), ("interval",), replace=False)
    return read_store(sessions.sparkSession, store_path, SESSION_STORE_SCHEMA)


def export_store(store: DataFrame, export_root: str, days: int = 29) -> tuple[str, str]:
    """Export daily and rollup rows as two header-less CSV folders, replacing old exports."""
    from tickbars.operators.rollup import rollup_tag
    from tickbars.sources.files import export_csv

    daily_path = f"{export_root}/daily"
    rollup_path = f"{export_root}/rollup"
    export_csv(store.where(F.col("interval") == DAILY_TAG).select(*DAILY_EXPORT_COLUMNS), daily_path)
    export_csv(
        store.where(F.col("interval") == rollup_tag(days)).select(*ROLLUP_EXPORT_COLUMNS), rollup_path
    )
    return daily_path, rollup_path


def read_exports(spark, daily_path: str, rollup_path: str) -> DataFrame:
    """Read both header-less exports back, tagged by ``export`` (``daily`` or ``rollup``)."""
    daily_schema = (
        "symbol string, Date timestamp, Open double, High double, Low double, Close double, "
        "Volume bigint, state int, avg double, interval string"
    )
    rollup_schema = (
        "symbol string, start timestamp, end timestamp, avg double, High double, Low double, "
        "interval string, Date timestamp"
    )
    daily = spark.read.schema(daily_schema).csv(daily_path).withColumn("export", F.lit("daily"))
    rolled = spark.read.schema(rollup_schema).csv(rollup_path).withColumn("export", F.lit("rollup"))
    return daily.unionByName(rolled, allowMissingColumns=True)


def run_session_job(sessions: DataFrame, store_path: str, export_root: str, days: int = 29) -> DataFrame:
    """The whole daily-session job: store both kinds of rows, then export them."""
    store = write_store(sessions, store_path, days)
    export_store(store, export_root, days)
    return store


# The daily enrichment in portable SQL over a ``daily_sessions`` view; used to
# test this module against another engine.
DAILY_ENRICH_SQL = """
SELECT symbol,
       CASE WHEN regexp_matches(trim(Date), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
            THEN CAST(try_strptime(trim(Date), '%Y-%m-%d') AS TIMESTAMP) END AS Date,
       Open, High, Low, Close, Volume,
       CASE WHEN Open < Close THEN 1 ELSE -1 END AS state,
       (High + Low) / 2 AS avg,
       '1d' AS interval
FROM daily_sessions
"""

# The 29-day rollup in portable SQL over a ``daily_sessions`` view.
SESSION_ROLLUP_29D_SQL = f"""
WITH daily AS ({DAILY_ENRICH_SQL})
SELECT symbol,
       time_bucket(INTERVAL '29 days', Date, TIMESTAMP '1970-01-01') AS start,
       time_bucket(INTERVAL '29 days', Date, TIMESTAMP '1970-01-01') + INTERVAL '29 days' AS "end",
       avg(avg) AS avg, max(High) AS High, min(Low) AS Low,
       '1m' AS interval,
       time_bucket(INTERVAL '29 days', Date, TIMESTAMP '1970-01-01') AS Date
FROM daily
WHERE Date IS NOT NULL
GROUP BY ALL
"""

# The weekly rollup in portable SQL over a ``daily_sessions`` view.
SESSION_ROLLUP_7D_SQL = SESSION_ROLLUP_29D_SQL.replace("29 days", "7 days").replace("'1m'", "'7d'")

# The session store's rows (daily and 29-day rollup) in portable SQL.
SESSION_BATCH_SQL = f"""
SELECT symbol, interval, Date, NULL::TIMESTAMP AS start, NULL::TIMESTAMP AS "end", Open, High, Low, Close,
       Volume, state, avg
FROM ({DAILY_ENRICH_SQL})
UNION ALL
SELECT symbol, interval, Date, start, "end", NULL::DOUBLE AS Open, High, Low, NULL::DOUBLE AS Close,
       NULL::BIGINT AS Volume, NULL::INTEGER AS state, avg
FROM ({SESSION_ROLLUP_29D_SQL})
"""
