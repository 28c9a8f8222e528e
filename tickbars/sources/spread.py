"""Spreading CPU-heavy work when the input has too few splits.

A Parquet file with a single row group scans in one task. Decoding JSON is
CPU bound, so such an input is spread round-robin over the cluster's cores
before the heavy expressions run, if the session sets :data:`SPREAD_PARTITIONS`.
Large tables have many splits and need no such shuffle, so it is off by default.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


# The session setting that names the number of partitions to spread feeds over.
SPREAD_PARTITIONS = "tickbars.spread.partitions"


def spread_for_cpu(df: DataFrame) -> DataFrame:
    """Repartition round-robin to the number of partitions that the session sets."""
    partitions = int(df.sparkSession.conf.get(SPREAD_PARTITIONS, "0"))
    return df.repartition(partitions) if partitions and not df.isStreaming else df
