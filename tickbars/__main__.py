"""Command-line entry points for the batch and streaming jobs.

    python -m tickbars session-batch EXPORTS --store STORE --exports OUT
    python -m tickbars word-count INPUT OUTPUT
    python -m tickbars backfill FEED STORE
    python -m tickbars repair STORE
    python -m tickbars replay FEED (--out DIR | --topic T --bootstrap-servers HOSTS)
    python -m tickbars ingest --bootstrap-servers HOSTS --topic T --store STORE --checkpoints CK

Run them with ``spark-submit -m tickbars ...`` or plain ``python`` with
PySpark installed; the session takes its settings from the environment.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def _session(name: str) -> SparkSession:
    spark = SparkSession.builder.appName(f"tickbars-{name}").getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def _session_batch(args) -> int:
    if not args.exports_path:
        print("missing args: session-batch needs the path of the session exports", file=sys.stderr)
        return 2
    from tickbars.plans.sessions import run_session_job
    from tickbars.sources.catalog import SCHEMAS
    from tickbars.sources.files import read_session_exports

    spark = _session("session-batch")
    if args.exports_path.rstrip("/").endswith(".parquet"):
        sessions = spark.read.schema(SCHEMAS["daily_sessions"]).parquet(args.exports_path)
    else:
        sessions = read_session_exports(spark, args.exports_path)
    run_session_job(sessions, args.store, args.exports, args.days)
    return 0


def _word_count(args) -> int:
    from tickbars.plans.words import run_word_count

    run_word_count(_session("word-count"), args.input, args.output)
    return 0


def _backfill(args) -> int:
    from tickbars.plans.feed import write_backfill
    from tickbars.sources.catalog import SCHEMAS

    spark = _session("backfill")
    write_backfill(spark.read.schema(SCHEMAS["feed_records"]).parquet(args.feed), args.store)
    return 0


def _repair(args) -> int:
    from tickbars.plans.prices import write_repaired
    from tickbars.sources.store import PRICE_STORE_SCHEMA, read_store

    write_repaired(read_store(_session("repair"), args.store, PRICE_STORE_SCHEMA), args.store)
    return 0


def _replay(args) -> int:
    from tickbars.plans.feed import replay_envelopes
    from tickbars.sources.catalog import SCHEMAS
    from tickbars.sources.feed import publish

    spark = _session("replay")
    envelopes = replay_envelopes(spark.read.schema(SCHEMAS["feed_records"]).parquet(args.feed))
    publish(envelopes, args.out, args.topic, args.bootstrap_servers)
    return 0


def _ingest(args) -> int:
    from tickbars.streaming.jobs import ROCKSDB_STATE_STORE, ingest_from_kafka

    spark = _session("ingest")
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE_STORE)
    ingest_from_kafka(spark, args.bootstrap_servers, args.topic, args.store, args.checkpoints,
                      max_offsets=args.max_offsets)
    return 0


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tickbars")
    sub = parser.add_subparsers(dest="command", required=True)

    p = sub.add_parser("session-batch", help="enrich, roll up, store and export daily sessions")
    p.add_argument("exports_path", nargs="?", help="CSV session exports (one file per instrument)")
    p.add_argument("--store", required=True, help="session store folder")
    p.add_argument("--exports", required=True, help="folder for the two CSV exports")
    p.add_argument("--days", type=int, default=29, help="rollup width in days")
    p.set_defaults(run=_session_batch)

    p = sub.add_parser("word-count", help="count words of a text log")
    p.add_argument("input")
    p.add_argument("output")
    p.set_defaults(run=_word_count)

    p = sub.add_parser("backfill", help="rebuild the price store from an archived feed")
    p.add_argument("feed")
    p.add_argument("store")
    p.set_defaults(run=_backfill)

    p = sub.add_parser("repair", help="rebuild the bars of a price store from its raw points")
    p.add_argument("store")
    p.set_defaults(run=_repair)

    p = sub.add_parser("replay", help="re-publish decoded ticks as clean envelopes")
    p.add_argument("feed")
    p.add_argument("--out", default="")
    p.add_argument("--topic")
    p.add_argument("--bootstrap-servers")
    p.set_defaults(run=_replay)

    p = sub.add_parser("ingest", help="the live job: feed topic to the price store")
    p.add_argument("--bootstrap-servers", required=True)
    p.add_argument("--topic", required=True)
    p.add_argument("--store", required=True)
    p.add_argument("--checkpoints", required=True)
    p.add_argument("--max-offsets", type=int, default=1_000_000, help="messages per micro-batch at most")
    p.set_defaults(run=_ingest)

    args = parser.parse_args(argv)
    return args.run(args)


if __name__ == "__main__":
    sys.exit(main())
