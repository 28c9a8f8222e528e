"""tickbars: price-tick and sensor time-series analytics on Spark.

The library turns a raw price feed into per-symbol bars, rolls daily trading
sessions up into fixed windows, and reshapes stored price and sensor series
into chart-ready tables. Every operator is a ``DataFrame -> DataFrame``
function built from Spark's own expressions, so batch and streaming share
them and Catalyst plans them.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "jobs"]
