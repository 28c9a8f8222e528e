"""Language and quality jobs on made-up texts: who is held out, what is predicted, what labels may not leak."""

from __future__ import annotations

import random
import zlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tickbars.llm import jobs, quality_rules

from test_text_operators import LABELS, SCHEMA

LETTERS = {"aa": "abcde", "bb": "vwxyz", "cc": "абвгд"}


def made_up(lang: str, pick: random.Random) -> str:
    return " ".join("".join(pick.choices(LETTERS[lang], k=pick.randrange(2, 8))) for _ in range(80))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Three languages with letters of their own; poor texts are full of symbols and repeats."""
    pick, docs, labels = random.Random(7), [], []
    for n in range(240):
        lang, poor = pick.choice(list(LETTERS)), n % 3 == 0
        text = made_up(lang, pick)
        docs.append((n, text + " ### $$$ " * 60 + "!!! " * 60 if poor else text, lang, "s", 0))
        labels.append((n, 0 if poor else 1, 0))
    docs += [(900, None, "aa", "s", 0), (901, "12 34", None, "s", 0)]
    folder = str(tmp_path_factory.mktemp("learned"))
    spark.createDataFrame(docs, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, LABELS).write.parquet(f"{folder}/labels.parquet")
    return folder, {d[0]: d[2] for d in docs}, {i: q for i, q, _ in labels}


def test_languages_of_held_out_texts(spark, corpus):
    folder, langs, _ = corpus
    found = {r["doc_id"]: r for r in jobs.language_predictions(spark, folder).collect()}
    assert set(found) == set(langs)
    assert all(r["held_out"] == (zlib.crc32(str(i).encode()) % 4 == 2) for i, r in found.items())
    assert all(found[i]["lang_pred"] == lang for i, lang in langs.items() if i < 900)
    assert all(0 <= r["score"] <= 1 for r in found.values())
    assert {found[900]["lang_pred"], found[901]["lang_pred"]} == {"und"}


def test_quality_of_held_out_texts(spark, corpus):
    folder, _, quality = corpus
    found = {r["doc_id"]: r for r in jobs.quality_scores(spark, folder).collect()}
    held_out = {i for i in found if zlib.crc32(str(i).encode()) % 5 == 0}
    assert {i for i, r in found.items() if r["held_out"]} == held_out
    assert all(r["predicted"] == (r["score"] >= 0.3) and 0 <= r["score"] <= 1 for r in found.values())
    right = [found[i]["predicted"] == quality[i] for i in held_out if i in quality]
    assert sum(right) >= 0.95 * len(right)


def test_rules_learn_from_a_bounded_sample(spark, monkeypatch):
    """However many rows are labelled, the driver gets no more than the limit."""
    texts = spark.range(3000).selectExpr("id AS doc_id", "repeat(concat('word', id % 7, ' other text '), 40) AS text")
    stats = quality_rules.text_statistics(texts.withColumn("text", F.concat("text", F.expr("uuid()"))))
    stats = stats.withColumn("n_repeat_words", F.lit(0).cast("long"))
    labels = spark.range(3000).selectExpr("id AS doc_id", "CAST(id % 2 AS INT) AS quality")
    seen = []
    monkeypatch.setattr(quality_rules, "learn_rules", lambda values, poor: seen.append((len(values), poor.mean())) or [])
    quality_rules.learn_verdict(stats, labels, most_labels=1000)
    quality_rules.learn_verdict(stats, labels, most_labels=3000)
    assert 800 < seen[0][0] <= 1000 and seen[1][0] == 3000
    assert 0.4 < seen[0][1] < 0.6


def test_pipeline_keeps_columns_of_any_name(spark, corpus):
    """Columns named like those that the stages add keep their values."""
    folder, *_ = corpus
    names = ["row", "row_", "found", "found_", "counts", "counts_", "number", "n_words", "a.b"]
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    docs = docs.withColumns({name: F.col("doc_id") + at for at, name in enumerate(names)})
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns
        rows = kept.collect()
        assert rows and all(r[name] == r["doc_id"] + at for r in rows for at, name in enumerate(names))
