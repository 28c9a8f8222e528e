"""The table catalog: named Parquet tables under one root folder.

Every job reads its inputs through :func:`read_table`, which applies the fixed
schema of the table, so a store that happens to hold only some tags or only
some columns still reads back with the same types. Reading with an explicit
schema also keeps Parquet column pruning and filter pushdown intact.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Fixed schemas of the workload's tables, in Spark DDL.
SCHEMAS: dict[str, str] = {
    "feed_records": (
        "msg_offset bigint, topic_partition int, topic string, msg_key binary, "
        "value binary, msg_ts timestamp"
    ),
    "sensor_value": (
        "_id string, ts timestamp, host_name string, sensor_type string, "
        "sensor_name string, sensor_value double"
    ),
    "trend_value": (
        "_id string, ts timestamp, host_name string, sensor_type string, "
        "sensor_name string, trend_value double"
    ),
    "coin_values": (
        "_id string, start timestamp, end timestamp, symbol string, averageRate double, "
        "count bigint, max double, min double, interval string"
    ),
    "daily_sessions": (
        "symbol string, Date string, Open double, High double, Low double, "
        "Close double, Volume bigint"
    ),
    "purchase_lines": "line_no bigint, line string",
    "panel_requests": (
        "request_id bigint, target_index int, ref_id string, hide boolean, "
        "target_kind string, collection string, host_name string, sensor_type string, "
        "sensor_name string, symbol string, resolution string, range_from timestamp, "
        "range_to timestamp, interval_ms bigint, max_points int"
    ),
}


def schema_of(name: str) -> StructType:
    """The fixed schema of a catalog table as a StructType."""
    return StructType.fromDDL(SCHEMAS[name])


def table_path(root: str, name: str) -> str:
    """Location of a named table under a catalog root."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a catalog table with its fixed schema (unknown names are inferred)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))
