"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept and writes its own
result, so a lost executor or a failed stage never costs earlier work. All
stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.llm import languages, quality_rules, similarity
from tickbars.llm.jobs import pack_documents
from tickbars.llm.texts import stored
from tickbars.sources.catalog import read_table

# Text of at least fifty words in a language that was learned is far nearer to it.
LEAST_LIKENESS = 0.3


def boxed(docs: DataFrame) -> DataFrame:
    """``text`` and the whole ``row``, so that no added column can clash with one of the input."""
    return docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), "text")


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the base test or the learned quality rules reject."""
    stats = stored(quality_rules.text_statistics(docs), "statistics")
    kept = quality_rules.learn_verdict(stats, read_table(spark, sf_dir, "labels"))
    return quality_rules.with_statistics(boxed(docs)).select("row", "counts.*").where(kept).select("row.*")


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no learned language; ``lang`` becomes the identified one.

    If no language was learned, only texts that are null or have no letter go.
    """
    prototypes = languages.learn_prototypes(docs)
    if not prototypes:
        return languages.with_letters(boxed(docs)).select("row.*")
    found = languages.with_language(boxed(docs), prototypes, "found")
    known = (F.col("found.lang_pred") != languages.UNKNOWN) & (F.col("found.score") >= LEAST_LIKENESS)
    named = F.col("row").withField("lang", F.col("found.lang_pred"))
    return found.where(known).select(named.alias("row")).select("row.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the near duplicate with the least id; rows without an id stay.

    Rows are compared under numbers of their own, so different texts that share
    an id all stay. The numbers are written, as they may differ if found again.
    """
    numbered = stored(boxed(docs).select("row", F.monotonically_increasing_id().alias("number")), "numbered")
    known = numbered.where(F.col("row.doc_id").isNotNull())
    groups = similarity.linked_groups(known.select(F.col("number").alias("doc_id"), "row.text"))
    ids = known.select("number", "row.doc_id")
    placed = groups.select(F.col("doc_id").alias("number"), "component_id").join(ids, "number")
    first = placed.groupBy("component_id").agg(F.min(F.struct("doc_id", "number")).alias("least"))
    kept = known.join(first.select("least.number"), "number", "left_semi")
    return kept.unionByName(numbered.where(F.col("row.doc_id").isNull())).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the documents and pack them into sequences."""
    return pack_documents(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_rules", keep_good),
    ("language", keep_identified),
    ("near_duplicates", keep_one_of_each_group),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; returns the pieces of the packed sequences."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
