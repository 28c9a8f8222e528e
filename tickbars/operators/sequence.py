"""Look-back along an ordered sequence without a single-task window.

A plain ``lag`` over ``partitionBy(topic_partition).orderBy(offset)`` sends a
whole topic partition, possibly a third of the feed, through one task. Here
the sequence is cut into fixed chunks of the order column: ``lag`` runs per
(group, chunk), and the first row of each chunk takes the last value of the
nearest earlier non-empty chunk from a small per-chunk summary. The result is
exact whatever the gaps in the sequence.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_CHUNK = 1 << 16


def with_previous(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    value_col: str,
    out_col: str,
    chunk: int = DEFAULT_CHUNK,
    summary_source: DataFrame | None = None,
) -> DataFrame:
    """Add ``out_col``: ``value_col`` of the row with the next lower ``order_col``.

    The order column must be integral and unique within a group. Rows with no
    earlier row in their group get null. ``summary_source`` may supply the
    same group, order and value columns more cheaply than ``df`` (for
    example before costly derived columns were added); the per-chunk summary
    is then built from it.
    """
    group = list(group_cols)
    staged = df.withColumn("_chunk", F.floor(F.col(order_col) / F.lit(chunk)))
    source = staged if summary_source is None else summary_source.withColumn(
        "_chunk", F.floor(F.col(order_col) / F.lit(chunk))
    )
    in_chunk = Window.partitionBy(*group, "_chunk").orderBy(order_col)
    staged = staged.withColumn("_prev_in", F.lag(value_col).over(in_chunk)).withColumn(
        "_first", F.lag(order_col).over(in_chunk).isNull()
    )
    lasts = source.groupBy(*group, "_chunk").agg(F.max_by(value_col, order_col).alias("_last"))
    by_chunk = Window.partitionBy(*group).orderBy("_chunk")
    carry = lasts.select(*group, "_chunk", F.lag("_last").over(by_chunk).alias("_carry"))
    joined = staged.join(carry, on=[*group, "_chunk"], how="left")
    return joined.withColumn(
        out_col, F.when(F.col("_first"), F.col("_carry")).otherwise(F.col("_prev_in"))
    ).drop("_chunk", "_prev_in", "_first", "_carry")
