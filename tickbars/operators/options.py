"""Drop-down option lists: ``text, value`` choices in code-point order.

A list is built from the distinct values of one column:

- a scalar fills both ``text`` and ``value``;
- a ``struct<text, value>`` passes through as it is;
- any other struct becomes ``text``, numbered by its zero-based position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickbars.operators.selection import distinct_values


def scalar_options(df: DataFrame, column: str) -> DataFrame:
    """Each distinct non-null value of ``column`` as both ``text`` and ``value``."""
    values = distinct_values(df, column).select(F.col(column).alias("text"))
    return values.select("text", F.col("text").alias("value")).orderBy("text")


def numbered_options(df: DataFrame, column: str) -> DataFrame:
    """Distinct non-null structs of ``column`` as ``text``, numbered from 0 in order.

    A struct's position is the number of distinct structs before it,
    computed in two levels without a single-partition window over all of
    them: structs are counted per value of their first field, a running sum
    over that small table gives each value's offset, and ``row_number``
    within each first-field value adds the rest.
    """
    first_field = df.schema[column].dataType.fields[0].name
    structs = distinct_values(df, column).select(
        F.col(column).alias("text"), F.col(column)[first_field].alias("_first")
    )
    per_first = structs.groupBy("_first").agg(F.count(F.lit(1)).alias("_k"))
    earlier = Window.orderBy(F.col("_first").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_first.select(
        F.col("_first").alias("_of"), F.coalesce(F.sum("_k").over(earlier), F.lit(0)).alias("_off")
    )
    within = Window.partitionBy("_first").orderBy("text")
    numbered = structs.join(offsets, on=F.col("_first").eqNullSafe(F.col("_of"))).select(
        "text", (F.col("_off") + F.row_number().over(within) - 1).cast("bigint").alias("value")
    )
    return numbered.orderBy("value")


def pair_options(df: DataFrame, first: str, second: str) -> DataFrame:
    """Distinct ``(first, second)`` pairs, both non-null, as numbered ``text`` structs."""
    pairs = df.where(F.col(first).isNotNull() & F.col(second).isNotNull()).select(
        F.struct(F.col(first), F.col(second)).alias("_pair")
    )
    return numbered_options(pairs, "_pair")


def option_list(df: DataFrame, column: str) -> DataFrame:
    """Options from one column, by its type (see the module notes)."""
    dtype = df.schema[column].dataType
    if not isinstance(dtype, StructType):
        return scalar_options(df, column)
    if [f.name for f in dtype.fields] == ["text", "value"]:
        rows = distinct_values(df, column)
        return rows.select(F.col(f"{column}.text").alias("text"), F.col(f"{column}.value").alias("value")).orderBy(
            "text"
        )
    return numbered_options(df, column)
