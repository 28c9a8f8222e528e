"""Exact comparison of pairs of documents by their sets of word shingles.

Searches for near duplicates propose pairs of ids. Only the texts of documents
that are in a pair are read for their sets, and sets travel only to their pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickbars.llm.texts import join_hashes, map_rows, map_texts, number_lower_words, stored, word_hashes

# The pairs of one document are dealt over tasks in parts of about this many.
PAIRS_AT_ONCE = 1 << 10


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The distinct shingles of each lower-cased text as sorted signed 64-bit hashes."""
    found, numbers = number_lower_words(texts)
    hashes = word_hashes(found)
    return [np.unique(join_hashes(hashes[text]).view(np.int64)) for text in numbers]


def set_key(found: np.ndarray) -> str | None:
    """A text that equal sets share; None for an empty set."""
    if len(found) == 0:
        return None
    weights = np.arange(1, 2 * len(found), 2, dtype=np.int64)
    return f"{len(found)}-{int((found * weights).sum())}-{int(np.bitwise_xor.reduce(found))}"


def sets_link(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    """Whether the intersection of two sorted sets is at least ``percent`` per cent of their union."""
    union = len(np.unique(np.concatenate([x, y])))
    return 100 * (len(x) + len(y) - union) >= percent * union


def compare_sets(pairs: DataFrame, percent: int) -> DataFrame:
    """The ``a, b`` of pairs whose sets, ``first`` and ``second``, link."""

    def start():
        def link(a: int, b: int, first: bytes, second: bytes) -> list[tuple]:
            return [(a, b)] if sets_link(np.frombuffer(first, np.int64), np.frombuffer(second, np.int64), percent) else []

        return link

    return map_rows(pairs.select("a", "b", "first", "second"), start, "a long, b long")


def paired_sets(docs: DataFrame, pairs: DataFrame, name: str) -> DataFrame:
    """``a, b, first, second``: the pairs ``a, b`` with the sets of both, given ``doc_id, text`` of all documents.

    ``a`` may be in very many pairs: its set is then copied to several tasks.
    Of rows that repeat an id, each is paired.
    """
    dealt = pairs.select("a", "b", F.count("*").over(Window.partitionBy("a")).alias("n"))
    parts = F.call_function("div", F.col("n"), F.lit(PAIRS_AT_ONCE)) + 1
    dealt = stored(dealt.select("a", "b", parts.alias("parts")), f"{name}-dealt")
    paired = dealt.select(F.col("a").alias("doc_id")).union(dealt.select("b")).distinct()
    sets = map_texts(
        docs.select("doc_id", "text").join(stored(paired, f"{name}-paired"), "doc_id"),
        lambda: lambda ids, texts: zip(ids.to_pylist(), (s.tobytes() for s in shingle_sets(texts))),
        "doc_id long, shingles binary",
    )
    sets = stored(sets, f"{name}-sets")
    copies = dealt.select("a", "parts").distinct()
    copies = copies.select("a", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"))
    first = copies.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("first")), "a")
    part = F.pmod(F.xxhash64("b"), F.col("parts")).alias("part")
    second = dealt.select("a", "b", part).join(
        sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("second")), "b"
    )
    return second.join(first, ["a", "part"]).select("a", "b", "first", "second")


def linked_pairs(docs: DataFrame, pairs: DataFrame, percent: int, name: str) -> DataFrame:
    """The pairs ``a, b`` whose documents link.

    The intersection of linked sets is at least ``percent`` per cent of their union.
    """
    return compare_sets(paired_sets(docs, pairs, name), percent).distinct()
