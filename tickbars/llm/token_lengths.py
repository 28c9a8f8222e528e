"""Token totals of a corpus under every context limit.

Documents are counted by their exact encoded length. Sums over all longer
lengths then answer, for any limit, how many documents reach it, how many
tokens they hold and what is left after truncation, without reading the
documents again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickbars.llm.encoder import ID_BYTES, text_encoder
from tickbars.llm.texts import map_texts

# Lengths are summed in spans of this many, and the spans' totals once more,
# so that no task orders all lengths.
SPAN = 1024


def length_histogram(docs: DataFrame, tokenizer: str, text_col: str = "text") -> DataFrame:
    """``n_tokens, n_docs``: documents by exact length. A null text has length 0."""

    def start():
        encode = text_encoder(tokenizer).encode_texts
        return lambda texts: [(len(ids) // ID_BYTES,) for ids in encode(texts)]

    lengths = map_texts(docs.select(F.col(text_col).alias("text")), start, "n_tokens long")
    return lengths.groupBy("n_tokens").agg(F.count("*").alias("n_docs"))


def context_totals(histogram: DataFrame) -> DataFrame:
    """For each length that occurs, taken as the context limit:

    ``docs_at_least`` and ``tokens_at_least`` count documents of this length or
    more, ``kept_tokens`` and ``cut_tokens`` what truncation keeps and cuts,
    ``docs_share`` the share of documents that fit. An empty corpus gives no rows.
    """
    longer_first = F.col("n_tokens").desc()
    counted = histogram.select(
        "*",
        (F.col("n_tokens") * F.col("n_docs")).alias("tokens"),
        F.floor(F.col("n_tokens") / SPAN).alias("span"),
    )
    spans = counted.groupBy("span").agg(
        F.sum("n_docs").alias("span_docs"), F.sum("tokens").alias("span_tokens")
    )
    everything = Window.partitionBy(F.lit(0))
    longer = everything.orderBy(F.col("span").desc()).rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.select(
        "span",
        F.coalesce(F.sum("span_docs").over(longer), F.lit(0)).alias("longer_docs"),
        F.coalesce(F.sum("span_tokens").over(longer), F.lit(0)).alias("longer_tokens"),
        F.sum("span_docs").over(everything).alias("all_docs"),
        F.sum("span_tokens").over(everything).alias("all_tokens"),
    )
    within = Window.partitionBy("span").orderBy(longer_first)
    summed = counted.join(spans, "span").select(
        "n_tokens",
        "n_docs",
        (F.sum("n_docs").over(within) + F.col("longer_docs")).alias("docs_at_least"),
        (F.sum("tokens").over(within) + F.col("longer_tokens")).alias("tokens_at_least"),
        "all_docs",
        "all_tokens",
    )
    kept = F.col("all_tokens") - F.col("tokens_at_least") + F.col("n_tokens") * F.col("docs_at_least")
    fitting = F.col("all_docs") - F.col("docs_at_least") + F.col("n_docs")
    return summed.select(
        "n_tokens",
        "n_docs",
        "docs_at_least",
        "tokens_at_least",
        kept.alias("kept_tokens"),
        (F.col("all_tokens") - kept).alias("cut_tokens"),
        (fitting / F.col("all_docs")).alias("docs_share"),
    )


def totals_at(totals: DataFrame, limit: int) -> DataFrame:
    """One row for any context limit: ``docs_over, kept_tokens, cut_tokens``.

    Documents longer than the limit are those of the next length that occurs.
    """
    over = F.col("n_tokens") > limit

    def highest(column: str, where=F.lit(True)):
        return F.coalesce(F.max(F.when(where, F.col(column))), F.lit(0))

    cut = highest("tokens_at_least", over) - limit * highest("docs_at_least", over)
    return totals.agg(
        F.lit(limit).alias("context"),
        highest("docs_at_least", over).alias("docs_over"),
        (highest("tokens_at_least") - cut).alias("kept_tokens"),
        cut.alias("cut_tokens"),
    )


def length_quantile(totals: DataFrame, share: float) -> DataFrame:
    """The shortest context that holds this share of the documents whole."""
    return totals.where(F.col("docs_share") >= share).agg(F.min("n_tokens").alias("n_tokens"))
