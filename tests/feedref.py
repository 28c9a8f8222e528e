"""A plain-Python decoder of feed payloads, used to check the Spark decoder.

It follows the same rules independently: a payload decodes if it is a JSON
object, single quotes standing for double quotes; a quoted or missing time
gives no time; a price must be a number.
"""

from __future__ import annotations

import datetime as dt
import json
import re

_NUMBER = re.compile(r"^\s*(NaN|[+-]?(Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?))\s*$")
EPOCH = dt.datetime(1970, 1, 1)


def _text(v):
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v)


def decode(value):
    """(decoded, id, symbol, rateUsd, timestamp) of one payload."""
    if value is None:
        return (False, None, None, None, None)
    text = bytes(value).decode("utf-8")
    obj = None
    for candidate in (text, text.replace("'", '"')):
        try:
            obj = json.loads(candidate)
            break
        except ValueError:
            continue
    if not isinstance(obj, dict):
        return (False, None, None, None, None)
    data = obj.get("data")
    ident = symbol = price = None
    if isinstance(data, dict):
        ident = _text(data.get("id"))
        symbol = _text(data.get("symbol"))
        rate = data.get("rateUsd")
        if isinstance(rate, bool):
            price = None
        elif isinstance(rate, (int, float)):
            price = float(rate)
        elif isinstance(rate, str) and _NUMBER.match(rate):
            price = float(rate.strip())
    ms = obj.get("timestamp")
    ts = None
    if isinstance(ms, int) and not isinstance(ms, bool):
        ts = EPOCH + dt.timedelta(seconds=int(ms / 1000) if ms >= 0 else -int(-ms / 1000))
    return (True, ident, symbol, price, ts)
