"""Text jobs: each takes a SparkSession and a folder of Parquet tables.

``documents`` holds ``doc_id, text, lang, source, n_chars``; ``labels`` holds
``doc_id, quality, toxic`` for some of them. Every job reads whole tables and
whole texts. Vocabulary files come from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.llm import (
    bpe,
    divergence,
    fingerprints,
    languages,
    lattice,
    minmax,
    packing,
    passages,
    quality_rules,
    similarity,
    token_lengths,
    token_store,
    whitening,
)
from tickbars.llm.encoder import tokenizer_file
from tickbars.llm.texts import in_remainder, stored
from tickbars.sources.catalog import read_table
from tickbars.sources.workdir import fresh_dir


def context_token_totals(spark: SparkSession, root: str) -> DataFrame:
    """Documents and tokens kept and cut under every context limit that matters."""
    docs = read_table(spark, root, "documents")
    histogram = stored(token_lengths.length_histogram(docs, tokenizer_file()), "lengths")
    return token_lengths.context_totals(histogram)


def token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write the corpus as token files and list each document as read back."""
    folder = fresh_dir(spark, "tokens")
    token_store.write_shards(read_table(spark, root, "documents"), folder, tokenizer_file(), end_id=2)
    return token_store.read_shards(spark, folder)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Pack the corpus into sequences of at most 2048 tokens."""
    return pack_documents(read_table(spark, root, "documents"))


def pack_documents(docs: DataFrame) -> DataFrame:
    """Encode documents, end each with id 1 and pack them along the curve."""
    encoded = stored(packing.encode_on_curve(docs, tokenizer_file(), end_id=1), "encoded")
    return packing.pack_along_curve(encoded)


def bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document by its distinct words and decode it again."""
    tokenizer = tokenizer_file()
    return bpe.round_trip_digests(bpe.encode_by_word(read_table(spark, root, "documents"), tokenizer), tokenizer)


def edit_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint every document, an edited copy of it and the next document."""
    return fingerprints.edit_sensitivity(read_table(spark, root, "documents"))


def rule_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Judge every document by quality rules learned from the labelled ones."""
    stats = stored(quality_rules.text_statistics(read_table(spark, root, "documents")), "statistics")
    kept = quality_rules.learn_verdict(stats, read_table(spark, root, "labels"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return stats.select(*first, quality_rules.fails_base().alias("base_failed"), kept.alias("kept"))


def language_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Predict every document's language; a quarter of them is held out of learning."""
    docs = read_table(spark, root, "documents")
    held_out = in_remainder(F.col("doc_id"), 4, 2)
    found = languages.identify(docs, languages.learn_prototypes(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every document's quality; a fifth of the labels is held out of learning."""
    docs, labels = (read_table(spark, root, t) for t in ("documents", "labels"))
    held_out = in_remainder(F.col("doc_id"), 5, 0)
    scores = passages.score_quality(docs, passages.learn_quality(docs, labels.where(~held_out)))
    predicted = (F.col("score") >= 0.3).cast("int").alias("predicted")
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted)


def lattice_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every document with a subword model; a seventh is held out of learning."""
    held_out = in_remainder(F.col("doc_id"), 7, 2)
    docs = read_table(spark, root, "documents").select("doc_id", "text", (~held_out).alias("marked"))
    scores = lattice.score_texts(docs, tokenizer_file())
    return scores.withColumn("marked", ~F.col("marked")).withColumnRenamed("marked", "held_out")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group every document with its near duplicates."""
    return similarity.linked_groups(read_table(spark, root, "documents"))


def source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """Compare the words of every source with those of the other sources of its language."""
    return divergence.audit_sources(read_table(spark, root, "documents"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Whiten all embeddings to their four leading components."""
    return whitening.whiten(read_table(spark, root, "embeddings"))


def near_copy_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Group every document with its near copies and keep the first of each group."""
    groups = minmax.near_copies(read_table(spark, root, "documents"))
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))
