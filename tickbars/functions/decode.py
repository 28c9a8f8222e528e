"""Decoding of the price feed's payloads into ticks.

A payload is one polled rate envelope, ``{"data": {"id", "symbol",
"rateUsd", ...}, "timestamp": <epoch ms>}``, sent as UTF-8 bytes. Producers
are sloppy: some write a Python dict (single quotes), some quote the time,
some send error bodies, plain lines or truncated text. Decoding is Spark's
``from_json`` with a fixed envelope schema, which accepts single quotes and
ignores unknown fields and key order. A field of the wrong type (a quoted
``timestamp``) only nulls that field; text that is not one whole JSON object
nulls the whole tick.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickbars.functions.timefns import event_time

# The envelope as the producer writes it; prices travel as text.
ENVELOPE_SCHEMA = "struct<data:struct<id:string, symbol:string, rateUsd:string>, timestamp:bigint>"

TICK_COLUMNS = ["id", "symbol", "rateUsd", "timestamp"]

# A price is a decimal or scientific number, NaN or Infinity, optionally
# surrounded by blanks. Java's own parser would also take "1d" or hex floats.
NUMBER_PATTERN = r"^\s*(NaN|[+-]?(Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?))\s*$"


def payload_text(value: Column) -> Column:
    """Message bytes read as UTF-8 text."""
    return value.cast("string")


def decode_envelope(text: Column) -> Column:
    """The envelopes in a payload: one if it is one whole JSON object, else none, several or a null.

    Alone, a payload would lose text after the object and keep the fields read
    before an error. As the only element of an array it must parse to its end.
    """
    return F.from_json(F.concat(F.lit("["), text, F.lit("]")), f"array<{ENVELOPE_SCHEMA}>")


def parse_price(rate: Column) -> Column:
    """A price given as text or a bare number, as a double; null if not a number."""
    return F.when(rate.rlike(NUMBER_PATTERN), rate.try_cast("double"))


def with_ticks(records: DataFrame, value_col: str = "value", event_ms: str | None = None) -> DataFrame:
    """Add ``decoded, id, symbol, rateUsd, timestamp`` decoded from a payload column.

    ``event_ms`` names a further column for the event time in milliseconds,
    which ``timestamp`` cuts to whole seconds.

    Every input row stays; a payload that does not decode gets ``decoded``
    false and null tick fields.
    """
    text = payload_text(F.col(value_col))
    # The one-element explode is a Generate node: Catalyst cannot push a
    # later filter on tick fields below it, so the payload is parsed once
    # instead of once per predicate that mentions a tick field.
    staged = records.select("*", F.explode(F.array(decode_envelope(text))).alias("_env"))
    env = F.get("_env", F.lit(0))
    ok = F.coalesce((F.size("_env") == 1) & env.isNotNull(), F.lit(False))
    return staged.select(
        "*",
        ok.alias("decoded"),
        F.when(ok, env["data"]["id"]).alias("id"),
        F.when(ok, env["data"]["symbol"]).alias("symbol"),
        F.when(ok, parse_price(env["data"]["rateUsd"])).alias("rateUsd"),
        F.when(ok, event_time(env["timestamp"])).alias("timestamp"),
        *([F.when(ok, env["timestamp"]).alias(event_ms)] if event_ms else []),
    ).drop("_env")


def decode_text(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """Decode a column that already holds payload text (one payload per line)."""
    return with_ticks(lines, text_col)
