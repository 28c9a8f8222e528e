"""CSV input and export.

Session exports are read with a fixed schema rather than inferred, which
saves the extra scan that inference costs and keeps types stable when a
file holds only blanks in a column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Columns of one session export file.
SESSION_CSV_SCHEMA = "Date string, Open double, High double, Low double, Close double, Volume bigint"


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    header: bool = True,
    ignore_missing_files: bool = False,
) -> DataFrame:
    """Read CSV with a header; infer types only when no schema is given."""
    reader = spark.read.option("header", header).option("ignoreMissingFiles", ignore_missing_files)
    if schema is None:
        reader = reader.option("inferSchema", True)
    else:
        reader = reader.schema(schema)
    return reader.csv(path)


def read_session_exports(spark: SparkSession, path: str, symbol_from_file: bool = True) -> DataFrame:
    """Session CSV files; each file's base name becomes its ``symbol``, unless they have such a column.

    The columns of :data:`SESSION_CSV_SCHEMA` are found by their names in the
    header, in any order and among others; a missing one is an error, and so
    are files of one folder with different headers. ``Date`` stays text, parsed
    later by the session job.
    """
    df = spark.read.option("header", True).option("enforceSchema", False).option("escape", '"').csv(path)
    fields = StructType.fromDDL(SESSION_CSV_SCHEMA)
    missing = [f.name for f in fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"session export {path} has no column {', '.join(missing)}")
    columns = [F.col(f"`{f.name}`").try_cast(f.dataType).alias(f.name) for f in fields]
    if "symbol" in df.columns:
        # CSV can't tell an empty text from a null, and exported sessions have no null symbol.
        columns.insert(0, F.coalesce("symbol", F.lit("")).alias("symbol"))
    elif symbol_from_file:
        columns.insert(0, F.regexp_extract("_metadata.file_name", r"^(.*?)(\.csv)?$", 1).alias("symbol"))
    return df.select(*columns)


def export_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with header-less CSV files of ``df``."""
    df.write.mode("overwrite").option("header", False).csv(path)


def export_sessions(sessions: DataFrame, path: str) -> None:
    """Write sessions as CSV with a header, for :func:`read_session_exports`; blanks in symbols stay."""
    writer = sessions.write.option("header", True).option("escape", '"')
    writer.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)
