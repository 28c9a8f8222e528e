"""The price feed as a batch table or a stream.

A live feed comes from a Kafka topic, subscribed from the earliest offset;
an archived feed is a folder of Parquet files with the same fields. Both
normalise to ``topic_partition, msg_offset, topic, msg_key, value, msg_ts``.
A feed kept as text has one payload per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.sources.catalog import SCHEMAS

FEED_COLUMNS = ["topic_partition", "msg_offset", "topic", "msg_key", "value", "msg_ts"]


def stream_path(path: str) -> str:
    """A path a file stream accepts: a single ``*.parquet`` file becomes a one-match glob."""
    stripped = path.rstrip("/")
    if stripped.endswith(".parquet") and "[" not in stripped:
        return f"{stripped[:-1]}[{stripped[-1]}]"
    return path


def kafka_feed_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
    min_partitions: int | None = None,
) -> DataFrame:
    """Subscribe to a feed topic. Needs the Spark Kafka connector on the classpath.

    ``min_partitions`` splits each topic partition's offset range so a topic
    with few partitions still decodes on every core, without a shuffle.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    if min_partitions:
        reader = reader.option("minPartitions", min_partitions)
    return reader.load().select(
        F.col("partition").alias("topic_partition"),
        F.col("offset").alias("msg_offset"),
        "topic",
        F.col("key").alias("msg_key"),
        "value",
        F.col("timestamp").alias("msg_ts"),
    )


def archived_feed_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Replay archived feed records (Parquet) as a stream, oldest files first."""
    reader = spark.readStream.schema(SCHEMAS["feed_records"]).option("ignoreMissingFiles", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(path)).select(*FEED_COLUMNS)


def line_feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A feed kept as text files, one payload per line, as a stream of ``value`` strings."""
    reader = spark.readStream.option("ignoreMissingFiles", True).option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(path)


def publish(envelopes: DataFrame, target: str, topic: str | None = None,
            bootstrap_servers: str | None = None) -> None:
    """Publish ``key, value`` envelopes to a Kafka topic, or as text lines to a folder."""
    if topic:
        (
            envelopes.selectExpr("CAST(key AS BINARY) AS key", "CAST(value AS BINARY) AS value")
            .write.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("topic", topic)
            .save()
        )
    else:
        envelopes.select("value").write.mode("overwrite").text(target)
