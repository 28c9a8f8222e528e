"""How the sources of a language differ in the words they use, and which words set one apart.

Every source of a language is compared with every other one over all terms that
the language keeps. Comparing term by term would repeat the same sum for the very
many terms that occur as often as each other. Instead, each count that a source
has for some term is a *level*. A matrix marks, with a one per term and source,
the level that the term has there. Its product with its own transpose holds, for
each two levels, the number of terms that have both: the joint table of every
pair of sources. Each entry is then priced once and weighed with that number.

A null text, language or source counts as an empty one. Rows that repeat a
document count again. All values are exact integers; they fit a long while a
language has fewer than 9e15 words.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickbars.llm.texts import stored

# Terms are runs of letters from A to Z and of everything beyond ASCII, A to Z in lower case.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))
LEAST_DOCUMENTS = 3
SHARES = 1_000_000_000
MOST_TERMS = 200

# A task passes its counts on when it holds this many.
HELD_COUNTS = 1 << 20
# Terms found up to so often share few levels and are multiplied many at a time, others few.
RARE = 64
RARE_TERMS, FREQUENT_TERMS = 1 << 13, 1 << 6
# Counts of a language that one task compares, and levels in one strip of the product.
BLOCK_COUNTS = 1 << 18
STRIP = 1 << 11


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text as UTF-8, in order."""
    return text.encode().translate(TERM_BYTES).split() if text else []


def count_terms(docs: DataFrame) -> DataFrame:
    """``lang, source, term, n, docs``: occurrences and documents of every term of a source.

    Every source has one more row with an empty term, so that none without terms is lost.
    """
    schema = "lang string, source string, term string, n long, docs long"
    out = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple[str, str], tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))

        def counted() -> Iterator[pa.RecordBatch]:
            for (lang, source), (occurrences, documents) in found.items():
                names = pa.array([b"", *occurrences], pa.binary()).cast(pa.string())
                columns = [
                    pa.repeat(lang, len(names)),
                    pa.repeat(source, len(names)),
                    names,
                    pa.array([0, *occurrences.values()], pa.int64()),
                    pa.array([0, *map(documents.__getitem__, occurrences)], pa.int64()),
                ]
                yield pa.RecordBatch.from_arrays(columns, schema=out)

        for batch in batches:
            for lang, source, text in zip(*(c.to_pylist() for c in batch.columns)):
                occurrences, documents = found[lang or "", source or ""]
                terms = terms_of(text)
                occurrences.update(terms)
                documents.update(set(terms))
            if sum(len(occurrences) for occurrences, _ in found.values()) >= HELD_COUNTS:
                yield from counted()
                found.clear()
        yield from counted()

    parts = docs.select("lang", "source", "text").mapInArrow(run, schema)
    return parts.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def share(count: Column, total: Column, terms: Column) -> Column:
    """A count's smoothed share of the total in billionths, at least one."""
    return F.call_function("div", F.lit(SHARES).cast("decimal(10,0)") * (count + 1), total + terms) + 1


def excess(share_here: Column, share_there: Column) -> Column:
    """The price of a term: the squared difference of two shares over the second one."""
    difference = share_here - share_there
    return F.call_function("div", difference * difference, share_there)


def exact_shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """As :func:`share`, for arrays, where ``totals`` include the number of terms.

    Three decimal digits are found at a time, so that no product overflows.
    """
    found, rest = np.zeros_like(counts), counts + 1
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, totals)
        found = found * 1000 + digits
    return found + 1


def compare_sources(counts: np.ndarray, totals: np.ndarray, at_once: int) -> np.ndarray:
    """The summed price of terms for each pair of sources; ``counts`` has a row per source, a column per term."""
    sums = np.zeros((len(counts), len(counts)), np.int64)
    sources = np.arange(len(counts), dtype=np.int64)[:, None] << 48
    for start in range(0, counts.shape[1], at_once):
        part = counts[:, start : start + at_once]
        levels, places = np.unique(sources + part, return_inverse=True)
        marks = np.zeros((len(levels), part.shape[1]), np.float32)
        marks[places.reshape(part.shape), np.arange(part.shape[1])] = 1
        of = levels >> 48
        shares = exact_shares(levels & ((1 << 48) - 1), totals[of])
        for first in range(0, len(levels), STRIP):
            joint = marks[first : first + STRIP] @ marks.T
            here, there = np.nonzero(joint)
            weight = joint[here, there].astype(np.int64)
            here += first
            price = (shares[here] - shares[there]) ** 2 // shares[there]
            np.add.at(sums, (of[here], of[there]), weight * price)
    return sums


def differences(kept: DataFrame, sizes: DataFrame, blocks: int) -> DataFrame:
    """``lang, source, item, value``: the price of each two sources over all terms of their language.

    ``kept`` holds ``lang, term, total`` and the ``counts`` by source; ``sizes`` the
    number of counted words and of terms that each source is measured by.
    """
    schema = "lang string, source string, item string, value long"
    out = to_arrow_schema(StructType.fromDDL(schema))

    def run(found: pa.Table, sources: pa.Table) -> pa.Table:
        if not found.num_rows:
            return out.empty_table()
        names = sources["source"].combine_chunks()
        terms = found["term"].combine_chunks().dictionary_encode()
        counts = np.zeros((len(names), len(terms.dictionary)), np.int64)
        counts[pc.index_in(found["source"].combine_chunks(), names).to_numpy(), terms.indices.to_numpy()] = found["n"]
        at_once = RARE_TERMS if pc.max(found["total"]).as_py() <= RARE else FREQUENT_TERMS
        sums = compare_sources(counts, sources["size"].to_numpy(), at_once)
        here, there = np.nonzero(~np.eye(len(names), dtype=bool))
        columns = [pa.repeat(sources["lang"][0], len(here)), names.take(here), names.take(there), sums[here, there]]
        return pa.Table.from_arrays([pa.array(c) for c in columns], schema=out)

    dealt = (2 * F.pmod(F.xxhash64("term"), F.lit(blocks)) + (F.col("total") > RARE).cast("int")).alias("block")
    counts = kept.select("lang", dealt, "term", "total", F.inline("counts"))
    each = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(2 * blocks - 1).cast("long"))).alias("block")
    measured = sizes.select("lang", "source", (F.col("n_words") + F.col("n_terms")).alias("size"), each)
    parts = counts.groupBy("lang", "block").cogroup(measured.groupBy("lang", "block")).applyInArrow(run, schema)
    return parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def audit_sources(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, most_terms: int = MOST_TERMS) -> DataFrame:
    """``lang, source, part, item, value, rank`` of ``text, lang, source``.

    A language keeps the terms of at least ``least_documents`` of its documents.
    Part ``pair`` ranks all other sources of the language by how much the source
    differs from them. Part ``term`` ranks the terms that are more common in the
    source than in its language, ``most_terms`` at most. A source without terms
    is compared too; a source alone in its language has no pairs.
    """
    counted = stored(count_terms(docs), "term-counts")
    kept = counted.where("term <> ''").groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"), F.sum("n").alias("total"), F.collect_list(F.struct("source", "n")).alias("counts")
    )
    kept = stored(kept.where(F.col("docs") >= least_documents).drop("docs"), "kept-terms")

    languages = kept.groupBy("lang").agg(
        F.count("*").alias("n_terms"), F.sum("total").alias("lang_words"), F.sum(F.size("counts")).alias("n_counts")
    )
    words = kept.select("lang", F.inline("counts")).groupBy("lang", "source").agg(F.sum("n").alias("n_words"))
    sizes = counted.where("term = ''").select("lang", "source").join(words, ["lang", "source"], "left")
    sizes = stored(sizes.join(languages, "lang", "left").fillna(0), "source-sizes")

    largest = sizes.agg(F.max("n_counts")).first()[0] or 0
    others = sizes.select("lang", F.col("source").alias("item"))
    pairs = sizes.select("lang", "source").join(others, "lang").where(F.col("source") != F.col("item"))
    priced = differences(kept, sizes, largest // BLOCK_COUNTS + 1)
    pairs = pairs.join(priced, ["lang", "source", "item"], "left").fillna(0, ["value"])

    here = share(F.col("n"), F.col("n_words"), F.col("n_terms"))
    there = share(F.col("total"), F.col("lang_words"), F.col("n_terms"))
    terms = (
        kept.select("lang", F.col("term").alias("item"), "total", F.inline("counts"))
        .join(sizes, ["lang", "source"])
        .select("lang", "source", "item", here.alias("here"), there.alias("there"))
        .where("here > there")
        .select("lang", "source", "item", excess(F.col("here"), F.col("there")).alias("value"))
    )
    order = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")

    def ranked(rows: DataFrame, part: str) -> DataFrame:
        return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))

    return ranked(pairs, "pair").unionByName(ranked(terms, "term").where(F.col("rank") <= most_terms))
