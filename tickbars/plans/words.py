"""Word counts over a log of text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickbars.operators.text import word_count


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a log: a Parquet table with a ``line`` column, or plain text files."""
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.schema("line string").parquet(path)
    return spark.read.text(path).withColumnRenamed("value", "line")


def run_word_count(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Count words of ``input_path``, write the counts to ``output_path`` and return them."""
    word_count(read_lines(spark, input_path)).write.mode("overwrite").parquet(output_path)
    return spark.read.schema("word string, count bigint").parquet(output_path)
