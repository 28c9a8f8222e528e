"""Word counting over lines of text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Tokens are separated by runs of spaces, tabs, carriage returns and line feeds.
SEPARATORS = r"[ \t\r\n]+"


def word_count(lines: DataFrame, text_col: str = "line") -> DataFrame:
    """Occurrences of each distinct token; case, accents and punctuation kept.

    Counting partially aggregates on each task before the shuffle, so a very
    common word costs one row per task, not one per occurrence.
    """
    words = lines.select(F.explode(F.split(F.col(text_col), SEPARATORS)).alias("word"))
    return words.where(F.col("word") != "").groupBy("word").agg(F.count(F.lit(1)).alias("count"))


# Word counts in portable SQL over a ``purchase_lines`` view; used in tests.
WORD_COUNT_SQL = r"""
SELECT word, count(*) AS count
FROM (SELECT unnest(regexp_split_to_array(line, '[ \t\r\n]+')) AS word FROM purchase_lines)
WHERE word <> ''
GROUP BY word
"""
